"""Benchmark decontamination: a MinHash containment search for short test items inside long documents.

Jaccard similarity is unsuitable here, because it stays low even when a long document quotes an item in full. Instead,
an item's sketch (its k smallest shingle hashes) is tested for containment in the document's hashes (Koslicki and
Zabeti, 2019). As in LSH Ensemble (Zhu et al., 2016), items are partitioned by size and each partition is tuned to its
upper bound: its sketch size exceeds the number of shingles a match may be missing, so there are no false negatives.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.corpus import drop_texts, map_texts, deduplicate_by_id, select_texts
from cohortlab.llm.hashing import HashIndex, Words, alphanumeric, distinct, fold
from cohortlab.runtime import materialize, broadcast_object

MAX_INDEX_BYTES = 16 * 2**20
_SPARE_HASHES = 3


@dataclass(frozen=True)
class _SizePartition:
    """Inverted index over the sketches of items with the same shingle width and sizes within a factor of two."""

    width: int
    items: np.ndarray
    needed_votes: np.ndarray
    hashes: HashIndex
    owner_of_hash: np.ndarray

    @classmethod
    def of(
        cls,
        width: int,
        items: Sequence[int],
        shingle_sets: Sequence[np.ndarray],
        percent: int,
    ) -> Self:
        max_missing = np.array(
            [len(shingles) * (100 - percent) // 100 for shingles in shingle_sets]
        )
        sketch_size = max_missing.max() + _SPARE_HASHES
        sketches = [shingles[:sketch_size] for shingles in shingle_sets]
        lengths = np.array(list(map(len, sketches)))
        hashes = np.concatenate(sketches)
        order = np.argsort(hashes)
        sketch_indices = np.repeat(np.arange(len(shingle_sets)), lengths)[order]
        return cls(
            width,
            np.array(items),
            lengths - max_missing,
            HashIndex(hashes[order]),
            sketch_indices,
        )

    def candidates(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return (text index, item index) pairs where the text contains enough of the item's sketch.

        Hashes above the largest indexed hash cannot match and are skipped.
        """
        in_range = np.flatnonzero(shingles <= self.hashes.hashes[-1])
        positions, entries = self.hashes.find(shingles[in_range])
        hits = distinct(
            np.searchsorted(offsets, in_range[positions], "right") - 1 << 32 | entries
        )
        pairs, votes = np.unique_counts(
            hits >> 32 << 32 | self.owner_of_hash[hits & 0xFFFFFFFF]
        )
        text_indices, sketch_indices = np.divmod(pairs, 2**32)
        return np.column_stack([text_indices, self.items[sketch_indices]])[
            votes >= self.needed_votes[sketch_indices]
        ]


@dataclass(frozen=True)
class _ItemIndex:
    """Index for one block of benchmark items: texts for verification, and sketches partitioned by size."""

    ids: list
    texts: list[str]
    percent: int
    partitions: list[_SizePartition]

    @classmethod
    def of(cls, items: pa.Table, percent: int, width: int, min_item_words: int) -> Self:
        texts = items["text"].to_pylist()
        shingled = [
            entry
            for batch in items.to_batches(500)
            for entry in _describe(batch, width, min_item_words)
        ]
        entries = sorted(
            (item_width, len(hashes).bit_length(), i)
            for i, (item_width, hashes) in enumerate(shingled)
        )
        partitions = []
        for (item_width, size_class), group in groupby(
            entries, lambda entry: entry[:2]
        ):
            indices = [i for *_, i in group]
            if size_class:
                partitions.append(
                    _SizePartition.of(
                        item_width, indices, [shingled[i][1] for i in indices], percent
                    )
                )
        return cls(items["item_id"].to_pylist(), texts, percent, partitions)

    def matches(self, texts: list[str]) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, item index, item shingle count, shared shingle count) for each match.

        Candidates are verified and counted on the actual words rather than their hashes.
        """
        words = Words.of(fold(texts, alphanumeric))
        for width, group in groupby(self.partitions, lambda partition: partition.width):
            shingles, offsets = words.shingles(width)
            candidates = sorted(
                pair
                for part in group
                for pair in part.candidates(shingles, offsets).tolist()
            )
            for text_idx, pairs in groupby(candidates, lambda pair: pair[0]):
                text_shingles = _word_shingles(texts[text_idx], width)
                for _, item_idx in pairs:
                    item_shingles = _word_shingles(self.texts[item_idx], width)
                    if 100 * len(item_shingles & text_shingles) >= self.percent * len(
                        item_shingles
                    ):
                        yield text_idx, item_idx, len(item_shingles), len(
                            item_shingles & text_shingles
                        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    percent: int = 80,
    width: int = 5,
    min_item_words: int = 3,
) -> DataFrame:
    """Return each (document, item) pair where the document contains at least ``percent`` of the item's shingles.

    ``benchmark`` needs the columns ``item_id`` and ``text``. The output columns are ``doc_id``, ``item_id``,
    ``item_shingles``, ``shared_shingles`` and ``containment``. Shingles are the distinct sequences of ``width`` words,
    ignoring case and punctuation. A shorter item is matched as a single phrase. An item with fewer than
    ``min_item_words`` words would occur by chance, so it only matches a document with no other words.
    Texts that are null or have no words never match, and duplicate items count once. Null and duplicate document ids
    are handled as in :func:`deduplicate_by_id`.

    Documents are not shuffled. Items are broadcast in blocks of about ``MAX_INDEX_BYTES``, with one pass per block.
    """
    texts = select_texts(deduplicate_by_id(docs))
    id_type = dict(benchmark.dtypes)["item_id"]
    schema = f"doc_id bigint, item_id {id_type}, item_shingles bigint, shared_shingles bigint"
    matches = []
    for shared in _broadcast_indexes(benchmark, percent, width, min_item_words):
        matches.append(
            materialize(map_texts(texts, partial(_match_batch, shared), schema))
        )
        shared.unpersist()
    return reduce(DataFrame.union, matches).withColumn(
        "containment", F.col("shared_shingles") / F.col("item_shingles")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    percent: int = 80,
    width: int = 5,
    min_item_words: int = 3,
) -> DataFrame:
    """Drop the documents flagged by :func:`find_contamination`, preserving all columns.

    Filtering is done map-side. The remaining documents are materialized between item blocks, so that an executor
    holds only one block at a time.
    """
    docs, previous = deduplicate_by_id(docs), None
    for shared in _broadcast_indexes(benchmark, percent, width, min_item_words):
        if previous is not None:
            docs = materialize(docs)
            previous.unpersist()
        docs = drop_texts(docs, partial(_is_contaminated, shared))
        previous = shared
    return docs


def _broadcast_indexes(
    benchmark: DataFrame, percent: int, width: int, min_item_words: int
) -> Iterator[Broadcast]:
    """Lazily build and broadcast an index for each block of items."""
    if not 0 < percent <= 100 or min(width, min_item_words) < 1:
        raise ValueError(
            "The containment must be 1 to 100 percent, and shingles and items need at least a word."
        )
    items = benchmark.select("item_id", F.make_valid_utf8("text").alias("text")).dropna(
        subset="text"
    )
    items = materialize(items.distinct())
    n_blocks = math.ceil(
        (items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 1)
        / MAX_INDEX_BYTES
    )
    for block in range(n_blocks):
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block
        ).toArrow()
        yield broadcast_object(
            benchmark.sparkSession,
            _ItemIndex.of(block_items, percent, width, min_item_words),
        )


def _describe(
    items: pa.RecordBatch, width: int, min_item_words: int
) -> list[tuple[int, np.ndarray]]:
    """Return each item's shingle width and sorted shingle hashes."""
    words = Words.of(fold(items["text"].to_pylist(), alphanumeric))
    widths = [
        n_words if min_item_words <= n_words < width else width
        for n_words in np.diff(words.offsets).tolist()
    ]
    sets_by_width = {
        item_width: words.shingle_sets(item_width) for item_width in set(widths)
    }
    return [
        (item_width, sets_by_width[item_width][item_idx])
        for item_idx, item_width in enumerate(widths)
    ]


def _word_shingles(text: str, width: int) -> set[tuple[str, ...]]:
    words = str(fold([text], alphanumeric).data, "utf-32-le").split()
    return set(
        zip(*(words[start:] for start in range(min(width, len(words)))), strict=False)
    )


def _is_contaminated(shared: Broadcast, texts: list[str]) -> np.ndarray:
    return np.isin(
        np.arange(len(texts)),
        [text_idx for text_idx, *_ in shared.value.matches(texts)],
    )


def _match_batch(shared: Broadcast, batch: pa.RecordBatch) -> dict:
    index = shared.value
    rows, items, sizes, overlaps = (
        np.array(list(index.matches(batch["text"].to_pylist())), np.int64)
        .reshape(-1, 4)
        .T
    )
    return {
        "doc_id": batch["doc_id"].take(rows),
        "item_id": [index.ids[item_idx] for item_idx in items],
        "item_shingles": sizes,
        "shared_shingles": overlaps,
    }
