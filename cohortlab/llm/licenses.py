"""License scanning by diagonal voting, using only built-in DataFrame functions.

Each word trigram is hashed and joined to the template trigrams. A hit votes for its *diagonal*: its position in the
document minus its position in the template. An exact match puts all its votes on one diagonal, while each inserted or
deleted word shifts later hits to an adjacent one, so nearby diagonals are merged into a band. Each band's span is then
verified by its word-level edit distance from the template.
"""

import math
import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.functions.arrays import array_literal
from cohortlab.llm.corpus import ascii_lower, deduplicate_by_id, select_texts
from cohortlab.llm.license_templates import TEMPLATES, Template

GRAM_WORDS = 3
MAX_GAP = 12
MAX_TEMPLATE_WORDS = 500_000

# A word is a sequence of ASCII alphanumerics and non-ASCII characters. The separators are listed individually:
# Java's regex engine uses a lookup table for those, but tests ranges through a call chain that is several times slower.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
WORD = f"[^{_SEPARATORS}]+"

# For the edit distance, each word is encoded as one character, indexed by its first position in the template.
# The first character is reserved for words that are not in the template.
_LETTERS = range(0x100, 0xD800)
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column) -> Column:
    """Count the words in a non-null text."""
    return F.regexp_count(text, F.lit(WORD)).cast("bigint")


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Return one row per template match in a document, ignoring punctuation and ASCII case.

    The columns are ``doc_id``, ``template_no``, ``label``, ``start_word`` and ``end_word`` (zero-based, end exclusive),
    ``similarity`` (1 minus the edits per template word) and ``quotation``. A match may deviate from its template for
    up to ``MAX_GAP`` consecutive words. Null and empty texts produce no rows. Null and duplicate ids are handled as in
    :func:`deduplicate_by_id`. The templates are broadcast, so only hits are shuffled.
    """
    ngrams, templates_df = _build_template_tables(docs.sparkSession, templates)
    bands = _merge_diagonals(
        _find_ngram_hits(select_texts(deduplicate_by_id(docs)), ngrams)
    )
    candidates = bands.join(F.broadcast(templates_df), "template_no").filter(
        F.col("votes") >= F.col("min_votes")
    )

    def encode_words(words_col: str) -> Column:
        chars = F.transform(
            words_col,
            lambda word: F.col("letters")[
                F.array_position("wording", word).cast("int")
            ],
        )
        return F.array_join(chars, "")

    edit_distance = F.levenshtein(encode_words("span"), encode_words("wording"))
    scored = candidates.withColumn("span", _span_words()).withColumn(
        "edits", edit_distance
    )
    start = F.col("hits")[0]["place"]
    return scored.filter(F.col("edits") <= F.col("max_edits")).select(
        "doc_id",
        "template_no",
        "label",
        start.cast("bigint").alias("start_word"),
        (start + F.size("span")).cast("bigint").alias("end_word"),
        (1 - F.col("edits") / F.size("wording")).alias("similarity"),
        F.array_join("span", " ").alias("quotation"),
    )


def _find_ngram_hits(texts: DataFrame, ngrams: DataFrame) -> DataFrame:
    """Join document n-grams to template n-grams. Hits include lookahead words, so spans need no second scan."""
    words = F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(WORD), 0)
    # posexplode_outer stops the optimizer from adding an empty-array filter that would tokenize each text twice.
    tokens = texts.select("doc_id", words.alias("words")).select(
        "*", F.posexplode_outer("words").alias("place", "_")
    )
    ngram_hash = F.xxhash64(
        *(F.get("words", F.col("place") + step) for step in range(GRAM_WORDS))
    )
    lookahead = F.slice("words", F.col("place") + 1, GRAM_WORDS + MAX_GAP)
    return tokens.join(F.broadcast(ngrams), ngram_hash == ngrams["gram"]).select(
        "doc_id",
        "template_no",
        "max_drift",
        (F.col("place") - F.col("offset")).alias("diagonal"),
        F.struct("place", "offset", lookahead.alias("ahead")).alias("hit"),
    )


def _merge_diagonals(hits: DataFrame) -> DataFrame:
    """Return one row per band of nearby diagonals, with its ``votes`` and its ``hits`` sorted by position."""
    diagonals = hits.groupBy("doc_id", "template_no", "max_drift", "diagonal").agg(
        F.collect_list("hit").alias("hits")
    )
    window = Window.partitionBy("doc_id", "template_no").orderBy("diagonal")
    is_new_band = F.col("diagonal") - F.lag("diagonal").over(window) > F.col(
        "max_drift"
    )
    banded = diagonals.withColumn("is_apart", is_new_band).withColumn(
        "band", F.count_if("is_apart").over(window)
    )
    return banded.groupBy("doc_id", "template_no", "band").agg(
        F.sum(F.size("hits")).alias("votes"),
        F.sort_array(F.flatten(F.collect_list("hits"))).alias("hits"),
    )


def _span_words() -> Column:
    """Return the words from a band's first hit through its last. Gaps beyond ``MAX_GAP`` are padded with ``_``."""

    def slice_to_next_hit(hit: Column, index: Column) -> Column:
        n_words = F.coalesce(
            F.get("hits", index + 1)["place"] - hit["place"], F.lit(GRAM_WORDS)
        )
        return F.concat(
            F.slice(hit["ahead"], 1, n_words),
            F.array_repeat(F.lit("_"), n_words - F.size(hit["ahead"])),
        )

    return F.flatten(F.transform("hits", slice_to_next_hit))


def _build_template_tables(
    spark: SparkSession, templates: Sequence[Template]
) -> tuple[DataFrame, DataFrame]:
    """Build a table of template n-gram hashes and offsets, and a verification table with one row per template."""
    rows = []
    for template_no, (label, text, min_similarity) in enumerate(templates):
        words = re.findall(WORD, text.translate(_LOWER_CASE))
        if not GRAM_WORDS <= len(words) < len(_LETTERS):
            raise ValueError(
                f"A template for {label} needs {GRAM_WORDS} to {len(_LETTERS) - 1} words."
            )
        max_edits = math.floor(round((1 - min_similarity) * len(words), 9))
        rows.append(
            {
                "template_no": template_no,
                "label": label,
                "wording": words,
                "letters": list(map(chr, _LETTERS[: len(words) + 1])),
                "max_edits": max_edits,
                "min_votes": len(words) + 1 - GRAM_WORDS * (max_edits + 1),
            }
        )
    if sum(len(row["wording"]) for row in rows) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"Templates of more than {MAX_TEMPLATE_WORDS} words in all need more than one scan."
        )

    fields = "template_no int, label string, wording array<string>, letters array<string>, max_edits int, min_votes int"
    templates_df = spark.range(1, numPartitions=1).select(
        F.inline(array_literal(rows, f"struct<{fields}>"))
    )
    ngrams = templates_df.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.size("wording") - GRAM_WORDS))
    ).select(
        F.xxhash64(
            *(F.col("wording")[F.col("offset") + step] for step in range(GRAM_WORDS))
        ).alias("gram"),
        "template_no",
        "offset",
        F.least("max_edits", F.lit(MAX_GAP)).alias("max_drift"),
    )
    return ngrams, templates_df
