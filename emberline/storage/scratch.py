"""Stage intermediate tables in the cluster's shared checkpoint directory.

A staged table survives executor loss, is computed once regardless of how often it is read, and
has an on-disk size that Spark can use to choose a join strategy. It is deleted at the end of the
enclosing `job_scratch` block, or otherwise when the application exits.
"""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from emberline.session import is_local
from emberline.sizing import is_small, sortable_splits, compute_task_count
from emberline.storage.files import ManagedFolder, qualify_path

# Each task writes one file per bucket. Above this limit, the files are too small to save space.
_MAX_UNSHUFFLED_BUCKETS = 1024

_job_folder: ContextVar[str | None] = ContextVar("job_folder", default=None)
_application_folders: dict[str, str] = {}
_application_folders_lock = Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only a local session may leave it unset."""
    spark_context = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="emberline-"))
    return spark_context.getCheckpointDir()


def _get_application_folder(spark: SparkSession) -> str:
    with _application_folders_lock:
        checkpoint_dir = get_checkpoint_dir(spark)
        if checkpoint_dir not in _application_folders:
            folder = ManagedFolder(spark, checkpoint_dir)
            folder.remove_at_exit()
            _application_folders[checkpoint_dir] = folder.path
        return _application_folders[checkpoint_dir]


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in scratch space."""
    return f"{_job_folder.get() or _get_application_folder(spark)}/{name}-{uuid4().hex}"


def is_scratch(path: str) -> bool:
    """Return whether `path` is in scratch space, which is deleted on application exit."""
    with _application_folders_lock:
        return path.startswith(tuple(_application_folders.values()))


def resolve_output_path(spark: SparkSession, output: str | None) -> str:
    """Return `output` if set, otherwise a new scratch path."""
    return output or new_scratch_path(spark, "output")


def stage(table: DataFrame) -> DataFrame:
    """Write `table` to scratch space and return a DataFrame that reads it back."""
    spark = table.sparkSession
    path = new_scratch_path(spark, "stage")
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def stage_if_large(table: DataFrame) -> DataFrame:
    """Stage a large `table` so that repeated reads are cheap. Small inputs are recomputed."""
    return table if is_small(table) else stage(table)


def stage_bucketed(table: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Stage `table` bucketed by `key_columns`, so joins and aggregations on them avoid a shuffle.

    Spark reads bucketing metadata only from the catalog, so the files are temporarily registered as
    an external table. Also runs a count on `table` to size each bucket for one task.
    """
    spark = table.sparkSession
    table_name = f"emberline_stage_{uuid4().hex}"
    path = qualify_path(spark, new_scratch_path(spark, "buckets"))
    num_buckets = compute_task_count(spark, table.count())
    # Use positional column names, since a catalog may reject characters in the original names.
    renamed_df = table.toDF(*(f"c{i}" for i in range(len(table.columns))))
    bucket_columns = [
        renamed_df.columns[table.columns.index(column)] for column in key_columns
    ]
    if num_buckets > _MAX_UNSHUFFLED_BUCKETS:
        renamed_df = renamed_df.repartition(num_buckets, *bucket_columns)
    try:
        with sortable_splits(spark):
            writer = renamed_df.write.bucketBy(num_buckets, *bucket_columns)
            writer.saveAsTable(table_name, "parquet", path=path, compression="zstd")
        return spark.table(table_name).toDF(*table.columns)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@contextmanager
def job_scratch(spark: SparkSession) -> Iterator[None]:
    """Stage tables in a per-job scratch folder that is deleted when the block exits."""
    folder = ManagedFolder(spark, _get_application_folder(spark))
    token = _job_folder.set(folder.path)
    try:
        yield
    finally:
        _job_folder.reset(token)
        folder.remove()
