"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. The filters share their hash functions and store one bit per
language in each slot, so a single lookup returns a bitmask of all languages whose filter contains an n-gram.
"""

import math
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.errors import DataError
from cohortlab.llm.corpus import map_texts, select_texts
from cohortlab.llm.hashing import END_OF_TEXT, GOLDEN, SPACE, fold, mix64
from cohortlab.runtime import create_local_df, materialize, broadcast_object

UNDETERMINED = "und"
MAX_LANGUAGES = 512
_SLOTS_PER_NGRAM = 10
_MULTIPLIERS = mix64(np.arange(1, 4, dtype=np.uint64)) | 1
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


@dataclass(frozen=True)
class LanguageFilter:
    """Bit-sliced Bloom filters. Bit ``i % 8`` of ``masks[i // 8, slot]`` stores that slot for language ``i``."""

    languages: tuple[str, ...]
    orders: tuple[int, ...]
    masks: np.ndarray

    @cached_property
    def false_positive_rates(self) -> np.ndarray:
        """The false positive rate of each language's filter, estimated from its fill ratio."""
        n_set_bits = np.ravel(
            [np.bincount(plane, minlength=256) @ _BITS_OF_BYTE for plane in self.masks]
        )
        return (n_set_bits[: len(self.languages)] / self.masks.shape[1]) ** len(
            _MULTIPLIERS
        )

    def shares(self, texts: Sequence[str]) -> np.ndarray:
        """Return a (texts, languages) matrix of n-gram hit rates, corrected for false positives."""
        hits = np.zeros((len(texts), len(self.masks), 8))
        totals = np.zeros(len(texts))
        for ngrams, counts in _hash_ngrams(texts, self.orders):
            slots = _bloom_slots(ngrams, self.masks.shape[1])
            rows = np.repeat(256 * np.arange(len(texts)), counts)
            for index, plane in enumerate(self.masks):
                masks = reduce(np.bitwise_and, map(plane.take, slots))
                hits[:, index] += (
                    np.bincount(rows + masks, minlength=256 * len(texts)).reshape(
                        -1, 256
                    )
                    @ _BITS_OF_BYTE
                )
            totals += counts
        hit_rates = (
            hits.reshape(len(texts), -1)[:, : len(self.languages)]
            / np.maximum(totals, 1)[:, None]
        )
        return (hit_rates - self.false_positive_rates) / (1 - self.false_positive_rates)


def fit_language_filter(
    docs: DataFrame,
    orders: Sequence[int] = (2, 4),
    min_rate: float = 5e-6,
    min_relative_rate: float = 0.25,
) -> LanguageFilter:
    """Fit the filters on the ``text`` of all rows with a non-null ``lang``. Rows are not deduplicated.

    An n-gram is added to a language's filter if its rate in that language is at least ``min_rate``, which bounds the
    filter size, and at least ``min_relative_rate`` times its highest rate in any language, which excludes quoted
    foreign text. If the training data contains no letters, the model has no languages.
    """
    if min(orders) < 2:
        raise ValueError("An n-gram needs at least two characters.")
    labelled = select_texts(
        docs.filter(F.col("lang").isNotNull()),
        F.col("lang").cast("string").alias("lang"),
    )
    partial_counts = map_texts(
        labelled, partial(_count_ngrams, orders), "lang string, ngram bigint, n bigint"
    )
    counts = materialize(
        partial_counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    )
    totals = counts.groupBy("lang").agg(F.sum("n")).limit(MAX_LANGUAGES + 1).collect()
    if len(totals) > MAX_LANGUAGES:
        raise DataError(f"The column lang has more than {MAX_LANGUAGES} values.")

    rate = F.col("n") / F.col("total")
    frequent_ngrams = (
        counts.join(
            F.broadcast(
                create_local_df(docs.sparkSession, totals, "lang string, total bigint")
            ),
            "lang",
        )
        .filter(rate >= min_rate)
        .withColumn(
            "relative_rate", rate / F.max(rate).over(Window.partitionBy("ngram"))
        )
        .filter(F.col("relative_rate") >= min_relative_rate)
    )
    n_slots = 2 ** math.ceil(math.log2(_SLOTS_PER_NGRAM / min_rate))

    def build_bloom_filter(rows: pa.Table) -> pa.Table:
        bits = np.zeros(n_slots, bool)
        bits[
            np.concatenate(
                _bloom_slots(rows["ngram"].to_numpy().view(np.uint64), n_slots)
            )
        ] = True
        return pa.table(
            {"lang": rows["lang"][:1], "bits": [np.packbits(bits).tobytes()]}
        )

    by_language = frequent_ngrams.select("lang", "ngram").groupBy("lang")
    filters = sorted(
        by_language.applyInArrow(
            build_bloom_filter, "lang string, bits binary"
        ).collect()
    )
    masks = np.zeros((math.ceil(len(filters) / 8), n_slots), np.uint8)
    for index, (_, bits) in enumerate(filters):
        masks[index // 8] |= np.unpackbits(np.frombuffer(bits, np.uint8)) << index % 8
    return LanguageFilter(tuple(lang for lang, _ in filters), tuple(orders), masks)


def identify_languages(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for every row, in one pass without a shuffle.

    Rows with null or duplicate ids are included. The score is the fraction of the text's n-grams found in the
    language's filter, corrected for false positives; ties go to the first language by name. A text that is null or
    has no letters gets ``und`` with score 0, as does every text if the model has no languages.
    """
    shared = broadcast_object(docs.sparkSession, model)
    texts = select_texts(docs).withColumn("has_letter", F.col("text").rlike(r"\p{L}"))
    return map_texts(
        texts,
        partial(_identify_batch, shared),
        "doc_id bigint, lang_pred string, score double",
    )


def _identify_batch(shared: Broadcast, batch: pa.RecordBatch) -> dict:
    model = shared.value
    predictions = np.full(len(batch), UNDETERMINED, object)
    scores = np.zeros(len(batch))
    has_letter = batch["has_letter"].to_numpy(zero_copy_only=False)
    if model.languages and has_letter.any():
        hit_rates = model.shares(batch["text"].filter(has_letter).to_pylist())
        predictions[has_letter] = np.array(model.languages, object)[
            hit_rates.argmax(axis=1)
        ]
        scores[has_letter] = hit_rates.max(axis=1).clip(0, 1)
    return {"doc_id": batch["doc_id"], "lang_pred": predictions, "score": scores}


def _count_ngrams(orders: Sequence[int], batch: pa.RecordBatch) -> dict:
    languages = pc.unique(batch["lang"])
    histograms = []
    for lang in languages:
        texts = batch["text"].filter(pc.equal(batch["lang"], lang)).to_pylist()
        histograms.append(
            np.unique_counts(
                np.concatenate([ngrams for ngrams, _ in _hash_ngrams(texts, orders)])
            )
        )
    return {
        "lang": languages.take(
            np.repeat(
                np.arange(len(histograms)), [len(hist.values) for hist in histograms]
            )
        ),
        "ngram": np.concatenate([hist.values for hist in histograms]).view(np.int64),
        "n": np.concatenate([hist.counts for hist in histograms]),
    }


def _normalize_letter(character: str) -> str:
    return character.lower()[0] if unicodedata.category(character)[0] in "LM" else " "


def _hash_ngrams(
    texts: Sequence[str], orders: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, yield the character n-gram hashes of all space-padded words and the n-gram count per text."""
    folded = fold(texts, _normalize_letter)
    text_starts = np.concatenate([[0], np.flatnonzero(folded == END_OF_TEXT)[:-1] + 1])
    padded = np.maximum(np.pad(folded, (1, max(orders))), SPACE).astype(np.uint64)
    is_letter, size = padded != SPACE, len(folded)
    for order in orders:
        hashes = reduce(
            lambda acc, step: acc * GOLDEN + padded[step : step + size],
            range(1, order),
            padded[:size],
        )
        interior_masks = [is_letter[step : step + size] for step in range(1, order - 1)]
        in_word = reduce(
            np.logical_and, interior_masks, is_letter[:size] | is_letter[1 : size + 1]
        )
        yield hashes[in_word], np.add.reduceat(in_word, text_starts, dtype=np.int64)


def _bloom_slots(ngrams: np.ndarray, n_slots: int) -> list[np.ndarray]:
    return [
        ((ngrams * multiplier) >> (65 - n_slots.bit_length())).view(np.int64)
        for multiplier in _MULTIPLIERS
    ]
