"""Stupid Backoff scoring (Brants et al., 2007) by joining each document's n-grams to corpus-wide count tables.

1. Documents are hash-partitioned into blocks of bounded size. Each block explodes and pre-aggregates its n-grams, so
   even the most frequent word produces only one row per block.
2. Those rows are partitioned by n-gram hash. Each partition aggregates them into its shard of the count table and
   joins the totals back to them.
3. The totals are shuffled back to their blocks, where each word is scored with backoff and summed per document.

Counts are never pruned, and the model is never collected or broadcast. Rows are shuffled packed; see ``ngram_cells``.

The numbers of blocks and partitions both grow with the corpus, so rows are shuffled in hops that each use at most
``HOP_BITS`` hash bits. Between hops, a *relay* partially aggregates one hash prefix over a range of blocks, and later
returns the totals to those blocks. This bounds each task's fan-in and avoids tiny cells at any scale.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.corpus import map_texts, deduplicate_by_id, select_texts
from cohortlab.llm.hashing import (
    GOLDEN,
    Words,
    alphanumeric,
    is_run_start,
    fold,
    mix64,
    run_starts,
    sort_with_indices,
    encode_utf8_lines,
)
from cohortlab.llm.ngram_cells import (
    CELL_COLUMNS,
    pack_cells,
    pack_numbers,
    unpack_cells,
    unpack_numbers,
)
from cohortlab.runtime import materialize, task_count

BLOCK_BYTES = 2**21
HOP_BITS = 13
_BLOCKS_PER_TASK = 64

# Key bits in addition to the partition prefix; the full key is capped at 64 bits. With roughly a million keys per
# partition, about one lookup in a billion hits a hash collision with another n-gram.
_REMAINDER_BITS = 48

_CELLS_SCHEMA = f"partition bigint, block bigint, {CELL_COLUMNS}"
_RESPONSES_SCHEMA = "partition bigint, block bigint, counts binary"
_SUMS_SCHEMA = (
    "doc_id bigint, n_words bigint, n_unigrams bigint, n_unknown bigint, log_sum double"
)


@dataclass(frozen=True)
class _PartitionLayout:
    """Hashing and partitioning scheme for n-grams. The partition id is the top ``partition_bits`` of the key."""

    order: int
    n_blocks: int
    n_tasks: int

    @property
    def partition_bits(self) -> int:
        return (self.n_blocks // 2).bit_length()

    @property
    def key_bits(self) -> int:
        return min(64, self.partition_bits + _REMAINDER_BITS)

    @property
    def hops(self) -> list[int]:
        """The number of additional key bits that each shuffle hop partitions by."""
        n_hops = max(1, math.ceil(self.partition_bits / HOP_BITS))
        return [(self.partition_bits + hop) // n_hops for hop in range(n_hops)]

    def cut(
        self, keys: np.ndarray, counts: np.ndarray, prefix_bits: int, block: pa.Scalar
    ) -> pa.Table:
        """Split the sorted keys and counts of a block or relay into one cell per key prefix."""
        prefixes = (keys >> self.key_bits - prefix_bits).view(np.int64)
        starts = run_starts(prefixes)
        cells = pack_cells(keys, counts, np.append(starts, len(keys)))
        return pa.table(
            {
                "partition": prefixes[starts],
                "block": pa.repeat(block, len(starts)),
                **cells,
            }
        )

    def explode(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return all n-gram keys (by order, then end position) and each word's document index and position in it."""
        codec = pa.Codec("zstd")
        compressed_lines = zip(
            block["packed"].to_pylist(), block["n_bytes"].to_pylist(), strict=True
        )
        words = Words.of_lines(
            b"".join(codec.decompress(*line) for line in compressed_lines)
        )
        doc_indices = words.owners()
        hashes = words.hashes()
        positions = np.arange(len(doc_indices)) - words.offsets[doc_indices]
        keys, ngrams = [], np.zeros_like(hashes)
        for context_length in range(self.order):
            ngrams = mix64(ngrams * GOLDEN + np.roll(hashes, context_length))
            keys.append(ngrams[positions >= context_length] >> 64 - self.key_bits)
        return np.concatenate(keys), doc_indices, positions


@dataclass(frozen=True)
class _CountTable:
    """Counts aggregated by key across cells. ``rows`` maps each key of each input cell to its row in this table."""

    cells: pa.Table
    keys: np.ndarray
    counts: np.ndarray
    rows: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, cells: pa.Table) -> Self:
        keys, counts, offsets = unpack_cells(cells)
        counts *= np.repeat(cells["is_counted"].to_numpy(), np.diff(offsets))
        keys, sort_indices = sort_with_indices(keys)
        is_new_key = is_run_start(keys)
        rows = np.empty_like(sort_indices)
        rows[sort_indices] = _run_numbers(is_new_key)
        return cls(
            cells,
            keys.compress(is_new_key),
            np.bincount(rows, counts).astype(np.int64),
            rows,
            offsets,
        )

    def answer(self, totals: np.ndarray) -> pa.Table:
        """Join ``totals``, one per distinct key, back to the cells that requested a lookup (``is_asking``)."""
        packed_totals = pack_numbers(totals.take(self.rows), self.offsets)
        cell_ids = self.cells.select(["partition", "block"])
        return cell_ids.append_column("counts", packed_totals).filter(
            self.cells["is_asking"]
        )


def score_documents(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_unknown``, ``log10_score`` and ``perplexity`` per document.

    Words are lowercased runs of letters and digits. A word's score is the count of the longest known n-gram ending in
    it divided by the count of that n-gram's context, times ``backoff`` for each context word dropped. A unigram's
    score is its count divided by the corpus size; out-of-vocabulary words get a count of one.

    Counts come from ``corpus``. By default they come from all *other* documents (leave-one-out), since a text would
    otherwise predict itself. Texts that are null or have no words get score 0 and null perplexity. Null and duplicate
    ids follow :func:`deduplicate_by_id`.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError(
            "The order must be positive, and the backoff factor above 0 and at most 1."
        )
    tables = [
        select_texts(deduplicate_by_id(table))
        for table in (docs, corpus)
        if table is not None
    ]
    n_bytes = sum(
        table.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
        for table in tables
    )
    n_blocks = math.ceil(n_bytes / BLOCK_BYTES)
    n_tasks = task_count(docs.sparkSession)
    layout = _PartitionLayout(
        order, max(n_blocks, n_tasks), max(n_blocks // _BLOCKS_PER_TASK, n_tasks)
    )

    blocks = _partition_into_blocks(tables[0], layout)
    cells = _build_cells(blocks, layout, is_counted=corpus is None, is_asking=True)
    if corpus is not None:
        cells = cells.union(
            _build_cells(
                _partition_into_blocks(tables[1], layout),
                layout,
                is_counted=True,
                is_asking=False,
            )
        )
    cogrouped = blocks.groupBy("block").cogroup(
        _lookup_counts(cells, layout).groupBy("block")
    )
    score_block = partial(_sum_block_scores, layout, backoff, corpus is None)
    sums = materialize(
        cogrouped.applyInArrow(
            lambda block, counts: score_block(block, counts), _SUMS_SCHEMA
        )
    )

    word_counts = (
        sums if corpus is None else map_texts(tables[1], _count_words, "n_words bigint")
    )
    total_words = word_counts.agg(F.sum("n_words")).first()[0] or 0
    corpus_size = total_words - (F.col("n_words") if corpus is None else F.lit(0))
    score = F.col("log_sum") - F.col("n_unigrams") * F.log10(
        F.greatest(corpus_size, F.lit(1))
    )
    perplexity = F.pow(10.0, F.try_divide(-score, "n_words"))
    return sums.select(
        "doc_id",
        "n_words",
        "n_unknown",
        score.alias("log10_score"),
        perplexity.alias("perplexity"),
    )


def _partition_into_blocks(texts: DataFrame, layout: _PartitionLayout) -> DataFrame:
    """Normalize and compress texts, then repartition by ``block``. Both passes over the blocks reuse this shuffle."""
    compressed = map_texts(
        texts, _compress_batch, "doc_id bigint, n_bytes bigint, packed binary"
    )
    with_block_ids = compressed.withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), F.lit(layout.n_blocks))
    )
    return with_block_ids.repartition(layout.n_tasks, "block")


def _build_cells(
    blocks: DataFrame, layout: _PartitionLayout, is_counted: bool, is_asking: bool
) -> DataFrame:
    cells = blocks.groupBy("block").applyInArrow(
        lambda block: _count_block(layout, block), _CELLS_SCHEMA
    )
    return cells.withColumns(
        {"is_counted": F.lit(is_counted), "is_asking": F.lit(is_asking)}
    )


def _lookup_counts(
    cells: DataFrame, layout: _PartitionLayout, hop: int = 0
) -> DataFrame:
    """Look up corpus-wide counts for the keys of each ``is_asking`` cell. The next hop treats each relay as a block."""
    if hop + 1 == len(layout.hops):
        return cells.groupBy("partition").applyInArrow(_join_counts, _RESPONSES_SCHEMA)
    relay_keys = ["partition", "run"]
    partitioned = cells.withColumn(
        "run", F.shiftright("block", layout.hops[hop])
    ).repartition(layout.n_tasks, *relay_keys)
    merged = partitioned.groupBy(relay_keys).applyInArrow(
        lambda group: _merge_cells(layout, hop + 1, group), _CELLS_SCHEMA
    )
    totals = _lookup_counts(
        merged.withColumns({"is_counted": F.lit(True), "is_asking": F.lit(True)}),
        layout,
        hop + 1,
    )
    totals_by_relay = totals.withColumn(
        "prefix", F.shiftright("partition", layout.hops[hop + 1])
    ).groupBy("prefix", "block")
    return (
        partitioned.groupBy(relay_keys)
        .cogroup(totals_by_relay)
        .applyInArrow(_relay_responses, _RESPONSES_SCHEMA)
    )


def _compress_batch(batch: pa.RecordBatch) -> dict:
    codec = pa.Codec("zstd")
    lines = encode_utf8_lines(fold(batch["text"].to_pylist(), alphanumeric)).splitlines(
        keepends=True
    )
    compressed = [codec.compress(line, asbytes=True) for line in lines]
    return {
        "doc_id": batch["doc_id"],
        "n_bytes": list(map(len, lines)),
        "packed": compressed,
    }


def _count_words(batch: pa.RecordBatch) -> dict:
    return {
        "n_words": [len(Words.of(fold(batch["text"].to_pylist(), alphanumeric)).starts)]
    }


def _count_block(layout: _PartitionLayout, block: pa.Table) -> pa.Table:
    return layout.cut(
        *np.unique_counts(layout.explode(block)[0]), layout.hops[0], block["block"][0]
    )


def _merge_cells(layout: _PartitionLayout, next_hop: int, cells: pa.Table) -> pa.Table:
    table = _CountTable.of(cells)
    return layout.cut(
        table.keys, table.counts, sum(layout.hops[: next_hop + 1]), cells["run"][0]
    )


def _join_counts(cells: pa.Table) -> pa.Table:
    table = _CountTable.of(cells)
    return table.answer(table.counts)


def _relay_responses(cells: pa.Table, answers: pa.Table) -> pa.Table:
    return _CountTable.of(cells).answer(_unpack_response_counts(answers))


def _unpack_response_counts(answers: pa.Table) -> np.ndarray:
    """Decode the counts returned to one block or relay, in sorted key order."""
    return unpack_numbers(answers.sort_by("partition")["counts"])


def _sum_block_scores(
    layout: _PartitionLayout,
    backoff: float,
    leave_one_out: bool,
    block: pa.Table,
    answers: pa.Table,
) -> pa.Table:
    """Sum log scores per document. The ``n_unigrams`` unigram scores are not yet normalized by corpus size."""
    keys, doc_indices, positions = layout.explode(block)
    keys, sort_indices = sort_with_indices(keys)
    flat_indices = np.flatnonzero(positions >= np.arange(layout.order)[:, None]).take(
        sort_indices
    )
    is_new_key = is_run_start(keys)
    counts = _unpack_response_counts(answers).take(_run_numbers(is_new_key))
    if leave_one_out:
        counts -= _per_document_counts(
            is_new_key,
            np.tile(doc_indices.astype(np.int32), layout.order).take(flat_indices),
        )
    counts_by_order = np.zeros((layout.order, len(doc_indices)), np.int64)
    counts_by_order.ravel()[flat_indices] = counts

    word_indices = np.arange(len(doc_indices))
    context_lengths = sum(
        accumulate(counts_by_order[1:] > 0, np.logical_and), np.zeros_like(word_indices)
    )
    ngram_counts = counts_by_order[context_lengths, word_indices]
    context_counts = np.where(
        context_lengths > 0, counts_by_order[context_lengths - 1, word_indices - 1], 1
    )
    n_backoffs = np.minimum(positions, layout.order - 1) - context_lengths
    scores = np.log10(
        np.maximum(ngram_counts, 1) / np.maximum(context_counts, 1)
    ) + n_backoffs * math.log10(backoff)
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_words": np.bincount(doc_indices, minlength=len(block)),
            "n_unigrams": np.bincount(
                doc_indices.compress(context_lengths == 0), minlength=len(block)
            ),
            "n_unknown": np.bincount(
                doc_indices[ngram_counts == 0], minlength=len(block)
            ),
            "log_sum": np.bincount(doc_indices, scores, len(block)).astype(float),
        }
    )


def _per_document_counts(is_new_key: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    """Return each occurrence's n-gram count within its document. Input must be sorted by n-gram, then document."""
    run_ids = _run_numbers(is_new_key | is_run_start(doc_indices))
    return np.bincount(run_ids).take(run_ids)


def _run_numbers(is_start: np.ndarray) -> np.ndarray:
    """Return the zero-based run index of each element, given a mask of run starts."""
    run_ids = is_start.astype(np.int64)
    run_ids[:1] = 0
    return run_ids.cumsum(out=run_ids)
