"""Toxicity classification with multiple-instance learning: a document is toxic if any of its sentences is.

Labels are document-level. A sentence-level logistic model is trained with noisy-or pooling, so it both classifies
documents and locates toxic spans. A sentence is represented by its strongest *cue*: a word or stem whose *purity* is
the toxic fraction of the other documents containing it. Sentences are scored independently of their context.

A document's score is the maximum noisy-or over its *passages*. A passage is a sentence plus those starting within
``PASSAGE_WORDS`` of its start. This keeps weak cues from accumulating in long texts, and keeps clean text from
diluting a toxic passage.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.corpus import drop_texts, map_texts, deduplicate_by_id, select_texts
from cohortlab.llm.hashing import (
    END_OF_TEXT,
    SPACE,
    HashIndex,
    Words,
    alphanumeric,
    distinct,
    fold,
)
from cohortlab.llm.noisy_or import Bags, NoisyOr, fit_noisy_or
from cohortlab.runtime import materialize, broadcast_object

TOXICITY_THRESHOLD = 0.5
PASSAGE_WORDS = 250
STEM_BYTES = (4, 5, 6, 7, 8)
_SENTENCE_ENDS = ".!?\n\r。！？"
_FULL_STOP = ord(".")

# To qualify as a cue, a word or stem needs this many toxic documents and this much lift over clean documents.
_FEWEST_CUE_DOCS, _LEAST_LIFT = 2, 3.0

# Purity is smoothed with this pseudo-count of clean documents, then quantized into this many levels.
_DOUBT, _PURITY_LEVELS = 2.5, 64

# The weights are a bias and the slopes of a non-decreasing piecewise-linear function of purity.
_N_SLOPES = 8
_PRIOR_WEIGHTS = np.array([-6.0, *[0.0] * _N_SLOPES])
_MIN_WEIGHTS = np.array([-np.inf, *[0.0] * _N_SLOPES])

_SCORES_SCHEMA = "doc_id bigint, score double, offending array<struct<start: int, end: int, score: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Cue hashes, their purity levels, and the noisy-or model that scores sentences and documents."""

    cues: HashIndex
    levels: np.ndarray
    noisy_or: NoisyOr


@dataclass(frozen=True)
class _Sentences:
    """Sentence spans (in code points) for a batch of texts, with word and stem hashes as per-word features."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray
    sentence_of_word: np.ndarray
    word_offsets: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> Self:
        normalized = fold(
            texts, lambda char: "." if char in _SENTENCE_ENDS else alphanumeric(char)
        )
        boundaries = np.flatnonzero(
            (normalized == _FULL_STOP) | (normalized == END_OF_TEXT)
        )
        is_doc_end = normalized[boundaries] == END_OF_TEXT
        doc_idx = np.cumsum(is_doc_end) - is_doc_end
        doc_offsets = np.concatenate([[0], boundaries[is_doc_end] + 1])[doc_idx]
        normalized[boundaries[~is_doc_end]] = SPACE
        words = Words.of(normalized)
        n_words_before = np.searchsorted(
            np.flatnonzero(np.diff(normalized > SPACE, prepend=False))[::2], boundaries
        )
        return cls(
            owners=doc_idx,
            starts=np.concatenate([[0], boundaries[:-1] + 1]) - doc_offsets,
            ends=boundaries + ~is_doc_end - doc_offsets,
            features=np.stack([words.hashes(), *words.stem_hashes(STEM_BYTES)]),
            sentence_of_word=np.repeat(
                np.arange(len(boundaries)), np.diff(n_words_before, prepend=0)
            ),
            word_offsets=words.offsets,
        )

    def strongest(
        self, cues: HashIndex, levels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of sentences containing a cue, and the maximum purity level of each."""
        feature_idx, cue_idx = cues.find(self.features.ravel())
        max_levels = np.zeros(len(self.owners), np.int64)
        np.maximum.at(
            max_levels,
            self.sentence_of_word.take(feature_idx, mode="wrap"),
            levels[cue_idx],
        )
        return np.flatnonzero(max_levels), max_levels[max_levels > 0]

    def scores(self, model: ToxicityModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices and scores of sentences with a cue in a toxic passage, and the scores of all texts."""
        candidates, levels = self.strongest(model.cues, model.levels)
        doc_idx = self.owners[candidates]
        starts = np.arange(len(candidates))
        word_positions = (
            np.searchsorted(self.sentence_of_word, candidates) + doc_idx * PASSAGE_WORDS
        )
        ends = np.searchsorted(word_positions, word_positions + PASSAGE_WORDS)
        sentence_scores, passage_scores = model.noisy_or.run_scores(
            _describe(levels), ends
        )
        doc_scores = np.full(len(self.word_offsets) - 1, model.noisy_or.lowest_score)
        np.maximum.at(doc_scores, doc_idx, passage_scores)
        in_toxic_passage = starts < np.maximum.accumulate(
            np.where(passage_scores >= TOXICITY_THRESHOLD, ends, 0)
        )
        return (
            candidates[in_toxic_passage],
            sentence_scores[in_toxic_passage],
            doc_scores,
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_docs_per_class: int = 20_000,
    max_cues: int = 10_000,
    seed: int = 42,
) -> ToxicityModel:
    """Fit a model on documents labeled 0 or 1 in ``labels`` (``doc_id``, ``toxic``). Conflicting labels resolve to 1.

    Training uses the full texts of a seeded sample of at most ``max_docs_per_class`` documents per class, deduplicated
    by text. Spark selects the top ``max_cues`` cues by purity and counts each document's sentences per purity level;
    only those counts are collected. Without toxic examples, every score is close to 0.
    """
    sample = materialize(_sample_labelled_docs(docs, labels, max_docs_per_class, seed))
    bag_labels = sample.select("doc_id", "toxic").toArrow().sort_by("doc_id")
    is_toxic = bag_labels["toxic"].to_numpy() == 1
    selected_cues = _select_cues(
        sample, int(is_toxic.sum()), int((~is_toxic).sum()), max_cues
    )
    hashes = selected_cues["feature"].to_numpy().view(np.uint64)
    cues = HashIndex(np.sort(hashes))
    toxic_counts, clean_counts = (
        selected_cues[name].to_numpy()[np.argsort(hashes)]
        for name in ("toxic", "clean")
    )
    clean_counts, toxic_counts = _count_purest_cues(
        sample, cues, _purity_levels(toxic_counts, clean_counts)
    )

    # Use leave-one-out counts to avoid target leakage, so training documents are scored like unseen ones.
    levels_by_label = (
        _purity_levels(toxic_counts, (clean_counts - 1).clip(0)),
        _purity_levels(toxic_counts - 1, clean_counts),
    )
    count_sentences = partial(_count_sentences_by_level, cues, levels_by_label)
    level_counts = map_texts(
        sample, count_sentences, "doc_id bigint, level bigint, copies bigint"
    ).toArrow()
    sorted_counts = level_counts.sort_by(
        [("doc_id", "ascending"), ("level", "ascending")]
    )
    doc_ids, levels, n_sentences = (
        column.to_numpy() for column in sorted_counts.columns
    )
    bag_idx = np.searchsorted(bag_labels["doc_id"].to_numpy(), doc_ids)
    bags = Bags(len(is_toxic), bag_idx, _describe(levels), n_sentences)
    noisy_or = fit_noisy_or(bags, is_toxic, _PRIOR_WEIGHTS, _MIN_WEIGHTS)
    return ToxicityModel(cues, _purity_levels(toxic_counts, clean_counts), noisy_or)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every row, including those with duplicate or null ids, in a single pass without a shuffle.

    Returns ``doc_id``, ``score`` and ``offending``. ``offending`` lists the sentences scoring at least 0.5 and always
    includes the top-scoring sentence in toxic passages, each as ``start`` and ``end`` code point offsets with its
    ``score``. Null or empty texts get the model's minimum score.
    """
    broadcast_model = broadcast_object(docs.sparkSession, model)
    return map_texts(
        select_texts(docs), partial(_score_batch, broadcast_model), _SCORES_SCHEMA
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Keep documents scoring below 0.5, preserving all columns. Scoring runs map-side.

    Null or empty texts get the model's minimum score. Null and duplicate ids are handled by :func:`deduplicate_by_id`.
    """
    return drop_texts(
        deduplicate_by_id(docs),
        partial(_is_toxic, broadcast_object(docs.sparkSession, model)),
    )


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_docs_per_class: int, seed: int
) -> DataFrame:
    valid_labels = labels.select(
        "doc_id", F.col("toxic").try_cast("int").alias("toxic")
    ).filter("toxic in (0, 1)")
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sort_key = F.xxhash64("doc_id", F.lit(seed))
    clean, toxic = (
        doc_labels.filter(F.col("toxic") == label)
        .orderBy(sort_key, "doc_id")
        .limit(max_docs_per_class)
        for label in (0, 1)
    )
    sample = deduplicate_by_id(
        select_texts(docs).join(F.broadcast(materialize(clean.union(toxic))), "doc_id")
    )
    return sample.groupBy("text").agg(
        F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
    )


def _select_cues(
    sample: DataFrame, n_toxic: int, n_clean: int, max_cues: int
) -> pa.Table:
    """Select the highest-purity features, with their ``toxic`` and ``clean`` document frequencies."""
    partial_counts = map_texts(
        sample, _count_features, "feature bigint, toxic bigint, clean bigint"
    )
    counts = partial_counts.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    candidates = counts.filter(
        (toxic >= _FEWEST_CUE_DOCS) & (toxic * n_clean >= _LEAST_LIFT * clean * n_toxic)
    )
    return (
        candidates.orderBy(F.desc(toxic / (toxic + clean + _DOUBT)), "feature")
        .limit(max_cues)
        .toArrow()
    )


def _count_purest_cues(
    sample: DataFrame, cues: HashIndex, levels: np.ndarray
) -> np.ndarray:
    """Count, per label and cue, the documents in which it is the highest-purity cue of at least one word.

    Counting every occurrence of a stem would transfer a toxic word's purity to benign words with the same prefix.
    """
    matches = map_texts(
        sample, partial(_purest_cues, cues, levels), "toxic int, cue bigint"
    )
    labels, cue_idx, n_docs = (
        col.to_numpy()
        for col in matches.groupBy("toxic", "cue").count().toArrow().columns
    )
    counts = np.zeros((2, len(levels)), np.int64)
    counts[labels, cue_idx] = n_docs
    return counts


def _purity_levels(toxic_counts: np.ndarray, clean_counts: np.ndarray) -> np.ndarray:
    return np.ceil(
        _PURITY_LEVELS * toxic_counts / (toxic_counts + clean_counts + _DOUBT)
    ).astype(np.int64)


def _describe(levels: np.ndarray) -> np.ndarray:
    """Build the sentence feature matrix from purity levels."""
    ramps = (levels[:, None] * _N_SLOPES / _PURITY_LEVELS - np.arange(_N_SLOPES)).clip(
        0, 1
    )
    return np.column_stack([np.ones(len(levels)), ramps])


def _count_features(batch: pa.RecordBatch) -> dict:
    sentences = _Sentences.of(batch["text"].to_pylist())
    doc_features = [
        distinct(sentences.features[:, start:end])
        for start, end in pairwise(sentences.word_offsets)
    ]
    features = np.concatenate(doc_features)
    is_toxic = np.repeat(batch["toxic"].to_numpy() == 1, list(map(len, doc_features)))
    doc_freq = np.unique_counts(features)
    toxic_doc_freq = np.unique_counts(features[is_toxic])
    toxic_counts = np.zeros(len(doc_freq.values), np.int64)
    toxic_counts[np.searchsorted(doc_freq.values, toxic_doc_freq.values)] = (
        toxic_doc_freq.counts
    )
    return {
        "feature": doc_freq.values.view(np.int64),
        "toxic": toxic_counts,
        "clean": doc_freq.counts - toxic_counts,
    }


def _purest_cues(cues: HashIndex, levels: np.ndarray, batch: pa.RecordBatch) -> dict:
    sentences = _Sentences.of(batch["text"].to_pylist())
    feature_idx, cue_idx = cues.find(sentences.features.ravel())
    max_levels = np.zeros(len(sentences.sentence_of_word), np.int64)
    word_idx = feature_idx % len(max_levels)
    np.maximum.at(max_levels, word_idx, levels[cue_idx])
    doc_cue_keys = (
        sentences.owners[sentences.sentence_of_word[word_idx]] * len(levels) + cue_idx
    )
    doc_idx, top_cue_idx = np.divmod(
        distinct(doc_cue_keys[levels[cue_idx] == max_levels[word_idx]]), len(levels)
    )
    return {"toxic": batch["toxic"].take(doc_idx), "cue": top_cue_idx}


def _count_sentences_by_level(
    cues: HashIndex, levels_by_label: Sequence[np.ndarray], batch: pa.RecordBatch
) -> dict:
    sentences = _Sentences.of(batch["text"].to_pylist())
    counts = np.zeros((len(batch), _PURITY_LEVELS + 1), np.int64)
    for label, levels in enumerate(levels_by_label):
        candidates, max_levels = sentences.strongest(cues, levels)
        doc_idx = sentences.owners[candidates]
        np.add.at(
            counts, (doc_idx, max_levels), batch["toxic"].to_numpy()[doc_idx] == label
        )
    doc_idx, levels = counts.nonzero()
    return {
        "doc_id": batch["doc_id"].take(doc_idx),
        "level": levels,
        "copies": counts[doc_idx, levels],
    }


def _is_toxic(shared: Broadcast, texts: list[str]) -> np.ndarray:
    *_, scores = _Sentences.of(texts).scores(shared.value)
    return scores >= TOXICITY_THRESHOLD


def _score_batch(shared: Broadcast, batch: pa.RecordBatch) -> dict:
    texts = batch["text"].to_pylist()
    sentences = _Sentences.of(texts)
    candidates, sentence_scores, scores = sentences.scores(shared.value)
    doc_idx = sentences.owners[candidates]

    max_scores = np.zeros(len(texts))
    np.maximum.at(max_scores, doc_idx, sentence_scores)
    is_flagged = (scores[doc_idx] >= TOXICITY_THRESHOLD) & (
        sentence_scores >= np.minimum(max_scores[doc_idx], TOXICITY_THRESHOLD)
    )
    flagged_spans = [[] for _ in texts]
    for sentence_idx, score in zip(
        candidates[is_flagged], sentence_scores[is_flagged], strict=True
    ):
        row_idx = sentences.owners[sentence_idx]
        end = int(sentences.ends[sentence_idx])
        start = end - len(texts[row_idx][sentences.starts[sentence_idx] : end].lstrip())
        flagged_spans[row_idx].append((start, end, score))
    return {"doc_id": batch["doc_id"], "score": scores, "offending": flagged_spans}
