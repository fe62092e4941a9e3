"""Pack documents into training batches, using length buckets that minimize padding."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.corpus import map_texts, deduplicate_by_id, select_texts
from cohortlab.llm.tokenizer import Tokenizer
from cohortlab.operators.windows import BUCKETS_PER_TASK, with_running_sums
from cohortlab.runtime import materialize, broadcast_object, task_count

_SEQUENCES_SCHEMA = "doc_id bigint, token_start bigint, n_tokens int, tokens binary"
_BATCHES_SCHEMA = (
    "batch_id bigint, doc_ids array<bigint>, lengths array<int>, input_ids array<array<int>>, "
    "token_starts array<bigint>"
)


def plan_batches(
    docs: DataFrame,
    tokenizer: Tokenizer,
    max_length: int = 4096,
    n_buckets: int = 16,
    token_budget: int = 65_536,
    seed: int = 42,
) -> DataFrame:
    """Assign every token of every document to a batch, returning one row per *sequence*.

    Each document ends with an end-of-text token and is split into sequences of up to ``max_length`` tokens, so a null
    or empty text yields a single one-token sequence. Sequences are padded to their bucket boundary. A batch holds as
    many padded sequences from one bucket as fit in ``token_budget``, in seeded random order, and only the last batch
    of a bucket can be partial. Null and duplicate ids follow :func:`deduplicate_by_id`.

    The columns are ``doc_id``, ``token_start``, ``n_tokens``, ``padded_length``, ``batch_id`` and ``slot``. Batch ids,
    and the slots within each batch, are zero-based and contiguous.
    """
    _validate_settings(max_length, n_buckets, token_budget)
    return _plan_sequences(
        _tokenize_sequences(docs, tokenizer, max_length),
        max_length,
        n_buckets,
        token_budget,
        seed,
    )


def fill_batches(docs: DataFrame, plan: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Build the batches described by ``plan``, returning one row per ``batch_id``.

    ``doc_ids``, ``lengths``, ``input_ids`` and ``token_starts`` are arrays indexed by slot. ``input_ids`` is padded
    with the end-of-text token; ``lengths`` holds the unpadded lengths.
    """
    spans = plan.groupBy("doc_id").agg(
        F.collect_set(F.array("token_start", "n_tokens")).alias("spans")
    )
    split_fn = partial(_split_by_plan, broadcast_object(docs.sparkSession, tokenizer))
    sequences = map_texts(
        select_texts(deduplicate_by_id(docs)).join(spans, "doc_id"),
        split_fn,
        _SEQUENCES_SCHEMA,
    )
    return _assemble_batches(sequences, plan, tokenizer)


def pack_batches(
    docs: DataFrame,
    tokenizer: Tokenizer,
    max_length: int = 4096,
    n_buckets: int = 16,
    token_budget: int = 65_536,
    seed: int = 42,
) -> DataFrame:
    """Run the equivalent of :func:`plan_batches` followed by :func:`fill_batches`, tokenizing each text only once."""
    _validate_settings(max_length, n_buckets, token_budget)
    sequences = materialize(_tokenize_sequences(docs, tokenizer, max_length))
    return _assemble_batches(
        sequences,
        _plan_sequences(sequences, max_length, n_buckets, token_budget, seed),
        tokenizer,
    )


def explode_batches(batches: DataFrame) -> DataFrame:
    """Explode filled batches into one row per slot, with the plan columns and the padded ``input_ids``."""
    slots = F.posexplode(
        F.arrays_zip("doc_ids", "token_starts", "lengths", "input_ids")
    ).alias("slot", "held")
    return batches.select("batch_id", slots).selectExpr(
        "held.doc_ids doc_id",
        "held.token_starts token_start",
        "held.lengths n_tokens",
        "size(held.input_ids) padded_length",
        "batch_id",
        "slot",
        "held.input_ids input_ids",
    )


def _validate_settings(max_length: int, n_buckets: int, token_budget: int) -> None:
    if not 1 <= max_length <= token_budget or n_buckets < 1:
        raise ValueError(
            "There must be a bucket, and the budget must hold one sequence of the greatest length."
        )


def _tokenize_sequences(
    docs: DataFrame, tokenizer: Tokenizer, max_length: int
) -> DataFrame:
    split_fn = partial(
        _split_evenly, broadcast_object(docs.sparkSession, tokenizer), max_length
    )
    return map_texts(select_texts(deduplicate_by_id(docs)), split_fn, _SEQUENCES_SCHEMA)


def _plan_sequences(
    sequences: DataFrame, max_length: int, n_buckets: int, token_budget: int, seed: int
) -> DataFrame:
    spark = sequences.sparkSession
    sequences = materialize(sequences.drop("tokens"))
    lengths, counts = (
        np.array(sorted(sequences.groupBy("n_tokens").count().collect()), np.int64)
        .reshape(-1, 2)
        .T
    )
    boundaries = optimal_boundaries(lengths, counts, n_buckets) or [max_length]
    bucket_counts = np.bincount(
        np.searchsorted(boundaries, lengths), counts, len(boundaries)
    ).astype(np.int64)
    n_batches = -(-bucket_counts // (token_budget // np.array(boundaries)))
    batch_offsets = (np.cumsum(n_batches) - n_batches).tolist()

    # Rank each length bucket in parallel over hash ranges to avoid skew, as most sequences may share one length.
    sort_hash = F.xxhash64("doc_id", "token_start", F.lit(seed))
    bucketed = sequences.withColumns(
        {
            "length_bucket": F.size(
                F.filter(
                    F.lit(boundaries), lambda boundary: boundary < F.col("n_tokens")
                )
            ),
            "bucket": F.shiftright(
                sort_hash, 64 - (BUCKETS_PER_TASK * task_count(spark)).bit_length()
            ),
        }
    )
    ranked = with_running_sums(
        bucketed,
        ["length_bucket"],
        [sort_hash, "doc_id", "token_start"],
        {"rank": F.lit(1)},
    )
    batch_size = f"({token_budget} div padded_length)"
    return ranked.withColumn(
        "padded_length", F.lit(boundaries)[F.col("length_bucket")]
    ).select(
        "doc_id",
        "token_start",
        "n_tokens",
        "padded_length",
        (
            F.lit(batch_offsets)[F.col("length_bucket")]
            + F.expr(f"(rank - 1) div {batch_size}")
        ).alias("batch_id"),
        F.expr(f"int((rank - 1) % {batch_size})").alias("slot"),
    )


def _assemble_batches(
    sequences: DataFrame, plan: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    end_of_text = tokenizer.end_of_text
    joined = sequences.join(plan.hint("merge"), ["doc_id", "token_start", "n_tokens"])
    return joined.groupBy("batch_id").applyInArrow(
        lambda rows: _pad_batch(end_of_text, rows), _BATCHES_SCHEMA
    )


def optimal_boundaries(
    lengths: np.ndarray, counts: np.ndarray, n_buckets: int
) -> list[int]:
    """Return up to ``n_buckets`` bucket boundaries that minimize padding for a histogram of ascending ``lengths``.

    Uses dynamic programming: ``cost[j]`` is the minimum padded token count for the first ``j`` lengths with the current
    number of buckets. The optimal start of the last bucket is non-decreasing in its end, so each additional bucket is
    solved by divide and conquer.
    """
    prefix_sums = np.concatenate([[0], np.cumsum(counts)])
    cost = prefix_sums * np.concatenate([[0], lengths])
    best_starts = [np.zeros(len(cost), int)]
    for _ in range(1, min(n_buckets, len(lengths))):
        starts = np.zeros(len(cost), int)
        next_cost = np.zeros_like(cost)
        stack = [(1, len(lengths), 0, len(lengths) - 1)]
        while stack:
            first_end, last_end, low, high = stack.pop()
            if first_end <= last_end:
                end = (first_end + last_end) // 2
                candidates = slice(low, min(high + 1, end))
                totals = cost[candidates] + lengths[end - 1] * (
                    prefix_sums[end] - prefix_sums[candidates]
                )
                starts[end], next_cost[end] = low + totals.argmin(), totals.min()
                stack += [
                    (first_end, end - 1, low, starts[end]),
                    (end + 1, last_end, starts[end], high),
                ]
        best_starts.append(starts)
        cost = next_cost

    boundaries, end = [], len(lengths)
    while end:
        boundaries.append(int(lengths[end - 1]))
        end = best_starts.pop()[end]
    return boundaries[::-1]


def _split_evenly(shared: Broadcast, max_length: int, batch: pa.RecordBatch) -> dict:
    encoded = [shared.value.encode(text) for text in batch["text"].to_pylist()]
    spans = [
        [(start, max_length) for start in range(0, len(token_ids), max_length)]
        for token_ids in encoded
    ]
    return _split_sequences(
        batch["doc_id"].to_pylist(), encoded, spans, shared.value.end_of_text
    )


def _split_by_plan(shared: Broadcast, batch: pa.RecordBatch) -> dict:
    encoded = [shared.value.encode(text) for text in batch["text"].to_pylist()]
    return _split_sequences(
        batch["doc_id"].to_pylist(),
        encoded,
        batch["spans"].to_pylist(),
        shared.value.end_of_text,
    )


def _split_sequences(
    doc_ids: list[int], encoded: list[list[int]], spans: list[list], end_of_text: int
) -> dict:
    """Emit one row per (start, length) span. Token ids are downcast and compressed for storage and shuffling."""
    codec = pa.Codec("zstd")
    token_dtype = np.min_scalar_type(end_of_text)
    rows = []
    for doc_id, token_ids, doc_spans in zip(doc_ids, encoded, spans, strict=True):
        for start, length in doc_spans:
            tokens = np.array(token_ids[start : start + length], token_dtype)
            rows.append(
                (
                    doc_id,
                    start,
                    len(tokens),
                    codec.compress(tokens.tobytes(), asbytes=True),
                )
            )
    return dict(
        zip(
            ("doc_id", "token_start", "n_tokens", "tokens"),
            zip(*rows, strict=True),
            strict=True,
        )
    )


def _pad_batch(end_of_text: int, rows: pa.Table) -> pa.Table:
    codec = pa.Codec("zstd")
    token_dtype = np.min_scalar_type(end_of_text)
    (rows,) = rows.sort_by("slot").combine_chunks().to_batches()
    padded_length = rows["padded_length"][0].as_py()
    input_ids = np.full((len(rows), padded_length), end_of_text, np.int32)
    for slot, (tokens, length) in enumerate(
        zip(rows["tokens"].to_pylist(), rows["n_tokens"].to_pylist(), strict=True)
    ):
        input_ids[slot, :length] = np.frombuffer(
            codec.decompress(tokens, length * token_dtype.itemsize), token_dtype
        )
    slot_columns = {
        "doc_ids": rows["doc_id"],
        "lengths": rows["n_tokens"],
        "input_ids": pa.ListArray.from_arrays(
            np.arange(0, input_ids.size + 1, padded_length, np.int32), input_ids.ravel()
        ),
        "token_starts": rows["token_start"],
    }
    list_columns = {
        name: pa.ListArray.from_arrays([0, len(rows)], values)
        for name, values in slot_columns.items()
    }
    return pa.table({"batch_id": rows["batch_id"][:1], **list_columns})
