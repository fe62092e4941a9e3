"""Balancing two classes with synthetic minority rows (SMOTE; Chawla et al., 2002)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.errors import DataError
from cohortlab.functions.draws import DEFAULT_SEED, seeded_hash, uniform
from cohortlab.functions.sparse import between
from cohortlab.operators.neighbours import build_knn_graph
from cohortlab.operators.splitting import count_rows_per_class, with_random_class_rank
from cohortlab.runtime import broadcast_if_small, materialize, task_count

N_NEIGHBOURS = 5
_DRAWS_PER_CHUNK = 2048


def oversample(
    rows: DataFrame, by: Sequence[str] = (), seed: int = DEFAULT_SEED
) -> DataFrame:
    """The rows and their :func:`synthetic_rows` together, told apart by ``synthetic``."""
    return mark_as_original(rows).unionByName(
        generate_synthetic_rows(rows, by, seed), allowMissingColumns=True
    )


def mark_as_original(rows: DataFrame) -> DataFrame:
    """Give real rows the provenance columns that synthetic ones have."""
    return rows.withColumns({"synthetic": F.lit(False), "base_id": F.col("id")})


def generate_synthetic_rows(
    rows: DataFrame,
    by: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
    n_neighbours: int = N_NEIGHBOURS,
) -> DataFrame:
    """The rows that make both classes of each data set equally large.

    Each lies at a random ``gap`` along the line from a random minority row (``base_id``) to one of its
    nearest minority rows (``neighbour_id``), and has a hash for an ``id``. The input has ``id``,
    ``features`` and ``label``. With ``by``, every group is balanced on its own, all in the same jobs.
    """
    shortfalls = broadcast_if_small(_compute_class_deficits(rows, by))
    if scarce := shortfalls.filter(F.col("n_minority") <= n_neighbours).first():
        raise DataError(
            f"Class {scarce.label} has {scarce.n_minority} training rows; "
            f"oversampling needs at least {n_neighbours + 1}."
        )
    minority = rows.select(*by, "id", "features", "label").join(
        shortfalls, [*by, "label"], "left_semi"
    )
    minority = materialize(
        with_random_class_rank(minority, "oversample", by, seed).drop("label")
    )
    edges = build_knn_graph(minority, n_neighbours, by).select(
        *by,
        "class_rank",
        "place",
        F.col("id").alias("base_id"),
        "neighbour_id",
        (F.col("distance") == 0).alias("copy"),
    )
    lines = _generate_draws(shortfalls, by, seed, n_neighbours).join(
        edges, [*by, "class_rank", "place"]
    )

    # All copies of one vector share their neighbours. Looking up the base row in their place gives the
    # same vector and keeps a large group of copies from becoming a hot join key.
    lines = lines.withColumn(
        "end_id",
        F.when(F.col("copy"), F.col("base_id")).otherwise(F.col("neighbour_id")),
    )
    # The two lookups differ in their names alone, so one shuffle of the vectors serves both.
    starts = minority.select(
        *by, F.col("id").alias("base_id"), F.col("features").alias("start")
    )
    ends = minority.select(
        *by, F.col("id").alias("end_id"), F.col("features").alias("end")
    )
    return (
        lines.join(ends, [*by, "end_id"])
        .join(starts, [*by, "base_id"])
        .withColumn("gap", uniform(seed, "gap", "draw_no"))
        .select(
            *by,
            seeded_hash(seed, "synthetic", "draw_no").alias("id"),
            between(rows, F.col("start"), F.col("end"), F.col("gap")).alias("features"),
            "label",
            F.lit(True).alias("synthetic"),
            "base_id",
            "neighbour_id",
            "gap",
        )
    )


def _compute_class_deficits(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per unbalanced data set: its minority ``label``, ``n_minority`` and the ``n_missing`` rows."""
    surplus = F.col("n_negative") - F.col("n_positive")
    return (
        count_rows_per_class(rows, by)
        .filter(surplus != 0)
        .select(
            *by,
            (surplus > 0).cast("int").alias("label"),
            F.least("n_negative", "n_positive").alias("n_minority"),
            F.abs(surplus).alias("n_missing"),
        )
    )


def _generate_draws(
    shortfalls: DataFrame, by: Sequence[str], seed: int, n_neighbours: int
) -> DataFrame:
    """One row per missing row, generated in chunks all over the cluster."""
    last = F.col("n_missing") - 1
    chunks = shortfalls.withColumn(
        "first", F.explode(F.sequence(F.lit(0), last, F.lit(_DRAWS_PER_CHUNK)))
    )
    chunks = chunks.repartition(task_count(shortfalls.sparkSession), *by, "first")
    numbers = F.sequence("first", F.least(F.col("first") + _DRAWS_PER_CHUNK - 1, last))
    draws = chunks.withColumn("draw_no", F.explode(numbers)).select(
        *by,
        "label",
        "draw_no",
        F.floor(uniform(seed, "base", "draw_no") * F.col("n_minority")).alias(
            "class_rank"
        ),
        (F.floor(uniform(seed, "neighbour", "draw_no") * n_neighbours) + 1)
        .cast("int")
        .alias("place"),
    )
    # The optimiser takes the draws for as small as the table they are exploded from.
    return draws.hint("merge")
