"""Maintenance queries for a published release."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from emberline import schemas
from emberline.operators.context import build_company_context
from emberline.plans.linked import LinkedTables
from emberline.plans.refresh import publish_release, refresh_release
from emberline.session import create_literal_df
from emberline.sources.tables import DataFolder
from emberline.storage.releases import Release, new_release
from emberline.storage.retention import find_expired_paths
from emberline.storage.scratch import resolve_output_path, stage
from emberline.storage.sql_tables import MONTH_COLUMNS, ContextTables

_INVENTORY_SCHEMA = schemas.record(
    table_name=schemas.STRING, row_count=schemas.LONG, column_count=schemas.INT
)


def release_context_sync(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str | None = None,
    cut_off: str = "2026-04-01 00:00:00Z",
) -> DataFrame:
    """Refresh a release in two batches; return the SQL tables' company context at each stage."""
    data = DataFolder(spark, data_dir)
    output = resolve_output_path(spark, output)
    release_dir = f"{output}/release"
    sql_tables = ContextTables(spark, database)
    is_before_cutoff = col("changed_at") < lit(cut_off).cast("timestamp")

    tables = LinkedTables.of(data, extra_columns=True)
    snapshots = [
        _snapshot_sql_context(
            0,
            sql_tables,
            publish_release(tables, release_dir, database=sql_tables.database),
        )
    ]
    for batch_filter in (is_before_cutoff, ~is_before_cutoff):
        release = refresh_release(
            spark, release_dir, changes=data.intervention_changes.filter(batch_filter)
        )
        snapshots.append(_snapshot_sql_context(len(snapshots), sql_tables, release))
    with new_release(spark, f"{output}/upkeep") as maintenance_release:
        maintenance_release.write_document(
            "superseded", {"paths": list(find_expired_paths(spark, release_dir))}
        )
    return reduce(DataFrame.union, snapshots)


def _snapshot_sql_context(
    stage_number: int, sql_tables: ContextTables, release: Release
) -> DataFrame:
    context = build_company_context(
        *(sql_tables.spark.table(sql_tables.full_name(name)) for name in MONTH_COLUMNS)
    )
    gap_respondents = release.read("enriched_respondents").filter(
        "intervention_gap = 1"
    )
    joined = context.join(
        gap_respondents.groupBy("company_id").count(), "company_id", "left"
    )
    return stage(
        joined.filter("company_id IS NOT NULL").selectExpr(
            f"{stage_number} AS stage",
            *context.columns,
            "coalesce(count, 0) AS gap_respondents",
        )
    )


def release_inventory(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a release and list its tables with the row counts recorded at write time."""
    tables = LinkedTables.of(DataFolder(spark, data_dir))
    release = publish_release(tables, resolve_output_path(spark, output))
    table_names = (
        name for name in release.names if not name.startswith("quality_report/")
    )
    table_stats = [
        (name, release.rows_of(name), len(release.read(name).columns))
        for name in table_names
    ]
    return create_literal_df(spark, table_stats, _INVENTORY_SCHEMA)
