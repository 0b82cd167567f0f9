"""Size checks that operators use to choose between a simple plan and a scalable one.

The checks affect only plan selection. Every plan produces the same complete result.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, count, desc, lit, xxhash64

from emberline.session import temporary_settings

GROUP_ROW_LIMIT = "spark.emberline.groupRowLimit"
SMALL_INPUT_BYTES = "spark.emberline.smallInputBytes"
BUCKET_BYTES = "spark.emberline.bucketBytes"
TASK_ROWS = "spark.emberline.taskRows"

# A task can write reasonably sized files to this many partition directories without a shuffle.
FOLDERS_PER_TASK = 100

# The size Spark reports for an input with no statistics.
_UNKNOWN_SIZE_BYTES = 2**63 - 1

# Expected number of rows in the hot key sample for a key that is exactly at the row limit.
_SAMPLED_ROWS_AT_LIMIT = 200

_SORTABLE_SPLIT_BYTES = 24 * 2**20
_split_lock = Lock()
_split_ref_counts: Counter[SparkSession] = Counter()
_split_settings: dict[SparkSession, ExitStack] = {}


def get_group_row_limit(spark: SparkSession) -> int:
    """Return the maximum rows per group for a single task. Larger groups are split."""
    return int(spark.conf.get(GROUP_ROW_LIMIT, "200000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_bucket_bytes(spark: SparkSession) -> int:
    """Return the target bucket size in bytes for incrementally updated tables."""
    return int(spark.conf.get(BUCKET_BYTES, str(128 * 2**20)))


def compute_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks to use for processing `row_count` rows in memory.

    The result is a power of two, so hash buckets align across tables of different sizes.
    """
    min_tasks = -(-row_count // int(spark.conf.get(TASK_ROWS, "500000")))
    cores = min(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))
    return 1 << (max(min_tasks, cores) - 1).bit_length()


@contextmanager
def sortable_splits(spark: SparkSession) -> Iterator[None]:
    """Cap the file split size so a task can sort its split in memory, where Parquet expands ~20x.

    Contexts may overlap across threads. The last one to exit restores the session's setting.
    """
    with _split_lock:
        if not _split_ref_counts[spark]:
            max_bytes = (
                spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
            )
            overrides = {
                "spark.sql.files.maxPartitionBytes": str(
                    min(max_bytes, _SORTABLE_SPLIT_BYTES)
                )
            }
            _split_settings[spark] = ExitStack()
            _split_settings[spark].enter_context(temporary_settings(spark, overrides))
        _split_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _split_lock:
            _split_ref_counts[spark] -= 1
            if not _split_ref_counts[spark]:
                del _split_ref_counts[spark]
                _split_settings.pop(spark).close()


def _get_small_input_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(SMALL_INPUT_BYTES, str(8 * 2**20)))


def _estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total stored size of the inputs of `df`. Spark treats unknown sizes as huge."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def get_known_input_bytes(df: DataFrame) -> int:
    """Return the total stored size of the inputs of `df`, or 0 if unknown."""
    size = _estimate_input_bytes(df)
    return size if size < _UNKNOWN_SIZE_BYTES else 0


def is_small(df: DataFrame) -> bool:
    """Return whether the input of `df` is small enough to ignore skew and recomputation cost."""
    return _estimate_input_bytes(df) <= _get_small_input_bytes(df.sparkSession)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether `df` is within the session's automatic broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition an input that is too small to use every core, ahead of expensive per-row work."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    needs_repartition = _estimate_input_bytes(df) <= cores * _get_small_input_bytes(
        spark
    )
    return df.repartition(cores) if needs_repartition else df


def key_hash(key_columns: Sequence[str]) -> Column:
    """Return the key hash used by `find_hot_keys`. It is constant if there are no key columns."""
    return xxhash64(lit(0), *key_columns)


def find_hot_keys(df: DataFrame, key_columns: Sequence[str]) -> dict[int, int]:
    """Return a map of `key_hash` to estimated row count for keys above the group row limit.

    Only the top N keys are returned, where N is the shuffle partition count. Any other key has
    fewer rows than an average partition, so splitting it would not reduce skew.
    """
    if is_small(df):
        return {}
    spark = df.sparkSession
    row_limit = get_group_row_limit(spark)
    fraction = min(1.0, _SAMPLED_ROWS_AT_LIMIT / row_limit)
    hot_keys_df = (
        df.select(key_hash(key_columns).alias("hash"))
        .sample(fraction=fraction, seed=0)
        .groupBy("hash")
        .agg(ceil(count("*") / fraction).alias("rows"))
        .filter(col("rows") > row_limit)
        .orderBy(desc("rows"))
    )
    return dict(hot_keys_df.take(get_shuffle_partitions(spark)))
