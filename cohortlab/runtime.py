"""Spark runtime utilities: shared storage, checkpoints, size-checked broadcasts and concurrent actions."""

import math
import pickle
import tempfile
import threading
import uuid
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 * 2**20
CONCURRENT_ACTIONS = 8
_FEWEST_PARTITION_ROWS = 1_000
_MOST_PARTITION_ROWS = 500_000

# Checkpoint paths per open scratch scope. A Spark local property holds the scope ID, so worker threads inherit it.
_SCRATCH_PROPERTY = "cohortlab.scratch"
_scratch_checkpoints: dict[str, list[str]] = {}

Item = TypeVar("Item")
Result = TypeVar("Result")


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session without that setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="cohortlab-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage so that it survives executor loss.

    A single-partition result is marked as such, so that later aggregations avoid a shuffle.
    """
    return _checkpoint(df, _get_active_scratch(df.sparkSession))


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scope that cleans up its temporary files, which Spark would keep until garbage collection.

    For DataFrames materialized in the scope, shuffle files are deleted immediately and checkpoints on exit, after
    which the DataFrames cannot be read. Yields a function that materializes a result that outlives the scope.
    """
    parent_id = _get_active_scratch(spark)
    scratch_id = uuid.uuid4().hex
    _scratch_checkpoints[scratch_id] = []
    spark.sparkContext.setLocalProperty(_SCRATCH_PROPERTY, scratch_id)
    try:
        yield lambda df: _checkpoint(df, parent_id)
    finally:
        spark.sparkContext.setLocalProperty(_SCRATCH_PROPERTY, parent_id)
        for checkpoint in map(
            spark._jvm.org.apache.hadoop.fs.Path, _scratch_checkpoints.pop(scratch_id)
        ):
            checkpoint.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                checkpoint, True
            )


def _get_active_scratch(spark: SparkSession) -> str | None:
    scratch_id = spark.sparkContext.getLocalProperty(_SCRATCH_PROPERTY)
    return scratch_id if scratch_id in _scratch_checkpoints else None


def _checkpoint(df: DataFrame, scratch_id: str | None) -> DataFrame:
    """Checkpoint a DataFrame until scope ``scratch_id`` exits or, without a scope, while it is referenced."""
    get_shared_dir(df.sparkSession)
    checkpointed_df = df.checkpoint()
    rdd = checkpointed_df._jdf.queryExecution().logical().rdd()
    if scratch_id:
        _scratch_checkpoints[scratch_id].append(rdd.getCheckpointFile().get())
    if _get_active_scratch(df.sparkSession):
        df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return (
        checkpointed_df.coalesce(1) if rdd.getNumPartitions() == 1 else checkpointed_df
    )


class ResultCache:
    """Cache of results shared between steps, keyed per :func:`scratch` scope because they depend on its files."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._results = {}
        self._locks = {}

    def once(self, key: Hashable, compute: Callable[[], Result]) -> Result:
        """Return the cached result for a key. On a miss, the first thread computes it while the others block."""
        key = (_get_active_scratch(self._spark), key)
        with self._locks.setdefault(key, threading.Lock()):
            if key not in self._results:
                self._results[key] = compute()
            return self._results[key]

    def keep(self, key: Hashable, result: object) -> None:
        """Cache a result for later lookup with :meth:`recall`."""
        self._results[_get_active_scratch(self._spark), key] = result

    def recall(self, key: Hashable, default: Result) -> Result:
        """Return the cached result for a key, or ``default`` on a miss."""
        return self._results.get((_get_active_scratch(self._spark), key), default)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block. Lost partitions are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks for a CPU-bound stage."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0)
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def partition_count(spark: SparkSession, n_rows: int) -> int:
    """Return the partition count for iterative workloads: one per core, within partition size limits."""
    n_partitions = min(
        spark.sparkContext.defaultParallelism, n_rows // _FEWEST_PARTITION_ROWS
    )
    return max(1, n_partitions, math.ceil(n_rows / _MOST_PARTITION_ROWS))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has too few splits. Large scans are returned unchanged."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if 2 * df.rdd.getNumPartitions() <= n_cores else df


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so that the optimiser knows its size."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def to_single_partition(small_df: DataFrame) -> DataFrame:
    """Collect a DataFrame of bounded size into one partition, so that aggregations and joins run in one task."""
    if not small_df.isLocal():
        small_df = small_df.sparkSession.createDataFrame(
            small_df.toArrow(), small_df.schema
        )
    return small_df.coalesce(1).hint("merge")


def is_broadcastable(df: DataFrame) -> bool:
    """Check on the executors whether a flat, materialized DataFrame is within the broadcast limits."""
    string_sizes = [
        F.coalesce(F.octet_length(name), F.lit(0))
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    n_rows, n_bytes = df.agg(
        F.count("*"), F.sum(sum(string_sizes, F.lit(8 * len(df.columns))))
    ).first()
    return n_rows <= MAX_BROADCAST_ROWS and (n_bytes or 0) <= MAX_BROADCAST_BYTES


def collect_if_small(df: DataFrame) -> pa.Table | None:
    """Collect a materialized DataFrame if it passes :func:`is_broadcastable`, otherwise return ``None``."""
    return df.toArrow() if is_broadcastable(df) else None


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize the lookup side of a join and broadcast it if it is within the broadcast limits.

    A larger one is read from its checkpoint for a sort-merge join. Both sides then come directly
    from a shuffle, which is the plan shape that AQE needs to split skewed partitions.
    """
    checkpointed_df = materialize(df)
    table = collect_if_small(checkpointed_df)
    if table is None:
        return checkpointed_df.hint("merge")
    return F.broadcast(df.sparkSession.createDataFrame(table, df.schema))


class _PickleByValue:
    """Wrapper that serializes an object and its classes with cloudpickle, and unpickles as that object."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_object(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size once per executor, for reuse across stages and tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


@contextmanager
def background(
    spark: SparkSession, parallelism: int = CONCURRENT_ACTIONS
) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits Spark actions to a thread pool, with the caller's job group and scheduler pool."""
    with ThreadPoolExecutor(parallelism) as pool:
        try:
            yield lambda action, *args: pool.submit(
                inheritable_thread_target(spark)(action), *args
            )
        except BaseException:
            pool.shutdown(cancel_futures=True)
            raise


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    parallelism: int = CONCURRENT_ACTIONS,
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with background(spark, parallelism) as submit:
        futures = [submit(action, item) for item in items]
        return [future.result() for future in futures]
