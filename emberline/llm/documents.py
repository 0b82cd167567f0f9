"""Helpers for building document keys and joining results back to documents."""

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, row_number

from emberline.functions.text import quoted_name
from emberline.llm.blocks import SMALL_BATCH_CONF
from emberline.session import temporary_settings
from emberline.storage.scratch import job_scratch, new_scratch_path

DOC_KEY = ["doc", "variant"]

_NULL_ID_SENTINEL = 2**63 - 1
_JOB_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Let AQE use a shuffled hash join when the smaller side fits in memory, avoiding a sort.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    **SMALL_BATCH_CONF,
}


def document_key(content_cols: Sequence[str] = ("text",)) -> list[Column]:
    """Return the `DOC_KEY` columns, which are never null and sort documents by id.

    Null ids sort last. Rows with the same id are distinguished by a hash of `content_cols`, so
    only duplicate rows share a key.
    """
    return [
        to_sortable_id("doc_id").alias("doc"),
        F.hash(*content_cols).alias("variant"),
    ]


def to_sortable_id(id_col: str) -> Column:
    """Cast an id column to long, replacing null with the maximum value so that it sorts last."""
    return coalesce(col(id_col).cast("long"), lit(_NULL_ID_SENTINEL))


def from_sortable_id(sortable_id: Column) -> Column:
    """Recover the nullable id from a `to_sortable_id` value, such as the `doc` key column."""
    return nullif(sortable_id, lit(_NULL_ID_SENTINEL))


def join_results(
    docs: DataFrame,
    results: DataFrame,
    how: str = "left",
    content_cols: Sequence[str] = ("text",),
) -> DataFrame:
    """Join `results` (one row per `DOC_KEY`) to `docs`, replacing columns with the same names."""
    result_cols = [name for name in results.columns if name not in DOC_KEY]
    alias_to_name = {
        f"_{i}": name
        for i, name in enumerate(docs.columns)
        if name.lower() not in result_cols
    }
    keyed_df = docs.select(
        *(col(quoted_name(name)).alias(alias) for alias, name in alias_to_name.items()),
        *document_key(content_cols),
    )
    restored_cols = (col(alias).alias(name) for alias, name in alias_to_name.items())
    return keyed_df.join(results, DOC_KEY, how).select(*restored_cols, *result_cols)


def top_n_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top `count` rows per key, with a 1-based `rank` column.

    For `count` up to 1000, Spark also applies the limit within each task before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= count)


def temp_column_name() -> str:
    """Generate a unique temporary column name that won't collide with input columns."""
    return f"_{uuid4().int}"


def add_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of `struct_col` as top-level columns, replacing any with the same names."""
    temp_col = temp_column_name()
    extended_df = df.withColumn(temp_col, struct_col)
    fields = extended_df.schema[temp_col].dataType.names
    return extended_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def run_staged_job(spark: SparkSession, job_fn: Callable[[], DataFrame]) -> DataFrame:
    """Run a multi-step job and keep only its result in the shared scratch space.

    Shuffle files are deleted after each step, and staged tables are deleted when the job ends.
    """
    path = new_scratch_path(spark, "result")
    with job_scratch(spark), temporary_settings(spark, _JOB_SETTINGS):
        result_df = job_fn()
        result_df.write.parquet(path)
    return spark.read.schema(result_df.schema).parquet(path)
