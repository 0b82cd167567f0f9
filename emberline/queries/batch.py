"""Batch jobs. Each job publishes its outputs and returns a DataFrame read back from them."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, from_json, lit, struct

from emberline import schemas
from emberline.operators.enrichment import sort_by_risk_desc
from emberline.operators.joins import lookup
from emberline.operators.risk import risk_threshold
from emberline.plans import exports, ingest
from emberline.plans.etl import EtlOptions, run_etl
from emberline.plans.gate import REPORT, publish_if_sound
from emberline.plans.linked import LinkedTables
from emberline.session import run_concurrently
from emberline.sources.csv_lines import LINE_KEY
from emberline.sources.tables import DataFolder
from emberline.storage.releases import Release, publish_table
from emberline.storage.scratch import job_scratch, resolve_output_path
from emberline.storage.sql_tables import (
    INTERVENTIONS_TABLE,
    MONTH_COLUMNS,
    OPERATIONS_TABLE,
)
from emberline.vocabulary import PLANNING_SEED, RESPONDENT_SEED

# Column summed as a control total to reconcile each context table after publishing.
_CONTROL_COLUMNS = {
    INTERVENTIONS_TABLE: "monthly_cost",
    OPERATIONS_TABLE: "avg_overtime_hours",
}


def _load_stored_sources(
    data: DataFolder,
) -> tuple[ingest.SourceTable, ingest.SourceTable]:
    return (
        ingest.stored_answers(data.spark, data.path("survey")),
        ingest.read_companies(data.spark, data.path("companies")),
    )


def _get_supplied_context(data: DataFolder) -> tuple[DataFrame, DataFrame]:
    return data.interventions, data.monthly_operations


def _read_respondents_with_gap(release: Release) -> DataFrame:
    return release.read("enriched_respondents").select(
        "respondent_id",
        *schemas.ANSWERS.names,
        "high_burnout_risk",
        "company_id",
        "company_alias",
        "country",
        "active_interventions",
        "intervention_gap",
    )


def survey_etl(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = RESPONDENT_SEED,
) -> DataFrame:
    """Run the ETL with supplied context; return accepted respondents with risk flag and company."""
    data = DataFolder(spark, data_dir)
    release = run_etl(
        *_load_stored_sources(data),
        resolve_output_path(spark, output),
        *_get_supplied_context(data),
        EtlOptions(seed=seed),
    )
    return _read_respondents_with_gap(release)


def survey_etl_planned_context(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = RESPONDENT_SEED,
    planning_seed: int = PLANNING_SEED,
) -> DataFrame:
    """Run the ETL with generated interventions and operations; return quality report metrics."""
    release = run_etl(
        *_load_stored_sources(DataFolder(spark, data_dir)),
        resolve_output_path(spark, output),
        options=EtlOptions(seed=seed, planning_seed=planning_seed),
    )
    return release.read(REPORT).selectExpr(
        "source_rows",
        "respondent_rows AS accepted_rows",
        "columns_source",
        "columns_enriched",
        "company_aliases",
        "metric_rows",
        "intervention_rows",
        "operation_months",
        "operation_rows",
        "burnout_risk_threshold_p75",
        "high_burnout_risk_rate",
        "respondent_id_unique",
        "company_size_mismatches",
        "missing_coordinates",
    )


def survey_etl_from_raw_sources(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = RESPONDENT_SEED,
) -> DataFrame:
    """Run the ETL on raw CSV lines and API pages; return respondents with company lineage."""
    data = DataFolder(spark, data_dir)
    output = resolve_output_path(spark, output)
    with job_scratch(spark):
        sources = run_concurrently(
            spark,
            lambda: ingest.parse_answer_exports(
                data.survey_lines, data.path("survey_lines")
            ),
            lambda: ingest.parse_company_pages(
                data.company_feed, data.path("company_feed")
            ),
        )
        release = run_etl(
            *sources, output, *_get_supplied_context(data), EtlOptions(seed=seed)
        )
    return lookup(
        _read_respondents_with_gap(release),
        release.read("company_origins"),
        "company_id",
    )


def survey_csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse raw CSV lines into typed answers, quarantining malformed files and lines."""
    lines_df = DataFolder(spark, data_dir).survey_lines
    answers_df = ingest.ingest_exports(
        lines_df, resolve_output_path(spark, output)
    ).read("answers")
    return answers_df.select(*LINE_KEY, *schemas.ANSWERS.names)


def company_feed_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the company catalogue from valid API pages, recording each company's lineage."""
    pages_df = DataFolder(spark, data_dir).company_feed
    return ingest.load_company_pages(pages_df, resolve_output_path(spark, output)).read(
        "companies"
    )


def quality_report_gate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the data quality report, publishing enriched respondents only if its checks pass."""
    tables = LinkedTables.of(DataFolder(spark, data_dir))
    return publish_if_sound(tables, resolve_output_path(spark, output)).read(REPORT)


def context_tables_publish(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Overwrite the two SQL context tables; return control totals per table and company."""
    data = DataFolder(spark, data_dir)
    tables = exports.publish_context_tables(
        data.interventions,
        data.monthly_operations,
        resolve_output_path(spark, output),
        database,
    )
    return reduce(
        DataFrame.union, (_compute_control_totals(*item) for item in tables.items())
    )


def _compute_control_totals(table_name: str, df: DataFrame) -> DataFrame:
    # Group by a struct to avoid skew: grouping directly by the bucket column would process the
    # largest company's bucket in a single task.
    totals_df = df.groupBy(struct("company_id").alias("key")).agg(
        count("*").alias("row_count"),
        F.min(MONTH_COLUMNS[table_name]).alias("first_month"),
        F.max(MONTH_COLUMNS[table_name]).alias("last_month"),
        F.sum(_CONTROL_COLUMNS[table_name]).alias("control_sum"),
    )
    return totals_df.select(
        lit(table_name).alias("table_name"), "key.*", *totals_df.columns[1:]
    )


def company_service_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the catalogue as JSON; return each written record with its null field count."""
    companies_df = DataFolder(spark, data_dir).companies
    release = exports.export_catalogue(companies_df, resolve_output_path(spark, output))
    return (
        spark.read.text(release.path_of("companies"))
        .withColumn("fields", from_json("value", "MAP<STRING, STRING>"))
        .selectExpr(
            "fields['company_id'] AS company_id",
            "value AS record",
            "size(filter(map_values(fields), field -> field IS NULL)) AS null_fields",
        )
    )


def enriched_respondents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the 52-column table of respondents enriched with risk flag, company and context."""
    tables = LinkedTables.of(DataFolder(spark, data_dir))
    enriched_df = tables.enriched(risk_threshold(tables.respondents))
    return publish_table(
        resolve_output_path(spark, output), "enriched_respondents", enriched_df
    )


def company_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the 29-column table of each company's risk, working conditions and context."""
    metrics_df = LinkedTables.of(DataFolder(spark, data_dir)).metrics()
    return publish_table(
        resolve_output_path(spark, output),
        "company_metrics",
        sort_by_risk_desc(metrics_df),
    )
