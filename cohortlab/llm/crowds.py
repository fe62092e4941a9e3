"""Exact set-similarity join for documents with too many LSH forest neighbours to compare pairwise.

Based on prefix and positional filtering (Xiao et al., 2008). Each set's shingles are sorted by ascending frequency.
The overlap of two sets is bounded by the length of either suffix starting at their first common shingle. This gives
each shingle in a set a ``reach``: the maximum size of another set that can still meet the similarity threshold if that
shingle is the first one they share.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.operators.skew import join_salted
from cohortlab.runtime import materialize


def prefix_postings(sets_df: DataFrame, threshold_pct: int) -> DataFrame:
    """Build an inverted index of shared prefix shingles: ``shingle``, ``doc_id``, ``size`` and ``reach``."""
    shingles_df = sets_df.select(
        "doc_id",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    shared_shingles_df = (
        shingles_df.groupBy("shingle")
        .agg(F.count("*").alias("n_sets"))
        .filter("n_sets > 1")
    )
    suffix_length = (
        F.row_number()
        .over(Window.partitionBy("doc_id").orderBy(F.desc("n_sets"), "shingle"))
        .cast("bigint")
    )
    max_match_size = F.expr(f"left * {100 + threshold_pct} div {threshold_pct} - size")
    ranked_df = join_salted(shingles_df, shared_shingles_df, ["shingle"]).withColumn(
        "left", suffix_length
    )
    prefixes_df = ranked_df.filter(
        100 * F.col("left") >= threshold_pct * F.col("size").cast("bigint")
    )
    return materialize(
        prefixes_df.select("shingle", "doc_id", "size", max_match_size.alias("reach"))
    )


def hub_candidate_pairs(postings_df: DataFrame) -> DataFrame:
    """Generate candidate pairs between each set and the hub of each of its prefix shingles.

    A shingle's hub is the set containing it that has the smallest fraction of rarer shingles. In a group of edited
    copies this is the original, if present, so a linear number of pairs connects most of the group.
    """
    hub_candidate = F.struct(
        (F.col("reach") / F.col("size")).alias("typicality"), "doc_id", "size", "reach"
    )
    hubs_df = postings_df.groupBy("shingle").agg(F.max(hub_candidate).alias("hub"))
    candidates_df = join_salted(postings_df, hubs_df, ["shingle"]).filter(
        "hub.size <= reach and size <= hub.reach"
    )
    return _as_pairs(candidates_df, "hub.doc_id")


def cross_component_pairs(
    postings_df: DataFrame, components_df: DataFrame
) -> DataFrame:
    """Return all pairs that may meet the similarity threshold and span two different components.

    The smaller set of each pair is bucketed by shingle, size and component. The larger set probes bucket
    summaries first, which prunes sets in its own component and sets whose size exceeds its ``reach``.
    """
    component_id = F.coalesce("component_id", "doc_id")
    labelled_df = materialize(
        postings_df.join(components_df, "doc_id", "left").withColumn(
            "component_id", component_id
        )
    )
    indexed_df = labelled_df.filter("size <= reach").select(
        "shingle",
        *(
            F.col(name).alias(f"other_{name}")
            for name in ("doc_id", "size", "reach", "component_id")
        ),
    )
    bucket_keys = ["shingle", "other_size", "other_component_id"]
    buckets_df = indexed_df.groupBy(bucket_keys).agg(
        F.max("other_reach").alias("longest_reach")
    )
    probes_df = join_salted(labelled_df, buckets_df, ["shingle"]).filter(
        "component_id != other_component_id and other_size <= least(size, reach) and size <= longest_reach"
    )
    return _as_pairs(
        join_salted(indexed_df, probes_df, bucket_keys).filter("size <= other_reach"),
        "other_doc_id",
    )


def _as_pairs(df: DataFrame, other_id_col: str) -> DataFrame:
    pairs_df = df.select(
        F.least("doc_id", other_id_col).alias("a"),
        F.greatest("doc_id", other_id_col).alias("b"),
    )
    return pairs_df.filter("a < b")
