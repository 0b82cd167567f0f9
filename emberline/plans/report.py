"""Report job: applies the six filters once and builds fourteen datasets from the filtered view."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emberline import schemas
from emberline.operators import company_panels, context_panels, people_panels
from emberline.operators.context import CONTEXT_MEASURES
from emberline.operators.joins import lookup
from emberline.operators.risk import add_experience_group, flag_high_risk
from emberline.operators.tallies import preaggregate
from emberline.operators.views import (
    ANSWER_FILTERS,
    FilterSelection,
    filter_isin,
    select_view,
)
from emberline.plans.linked import LinkedTables
from emberline.session import run_concurrently
from emberline.sources.tables import DataFolder, read_table
from emberline.storage.formats import infer_format, read_table_manifest
from emberline.storage.releases import Release, publish, require_separate_output
from emberline.storage.scratch import job_scratch, stage
from emberline.vocabulary import RISK_FACTORS

# Respondent columns required by the report.
_REQUIRED_COLUMNS = [
    "respondent_id",
    "company_id",
    "burnout_score",
    "experience_years",
    *ANSWER_FILTERS.values(),
    *RISK_FACTORS,
]

# Additional columns read from the enriched table, starting with the company-level ones.
_COMPANY_COLUMNS = [
    "company_alias",
    "company_size_company",
    "country",
    "city",
    "latitude",
    "longitude",
    *CONTEXT_MEASURES,
]
_STORED_COLUMNS = [
    *_REQUIRED_COLUMNS,
    *_COMPANY_COLUMNS,
    "high_burnout_risk",
    "intervention_gap",
]


class _ReportView(NamedTuple):
    """Filtered respondents, their shared aggregates, and company attributes and context."""

    people: DataFrame
    by_company: DataFrame
    by_segment: DataFrame
    companies: DataFrame
    context: DataFrame


def build_report_datasets(
    tables: LinkedTables, selection: FilterSelection = FilterSelection()
) -> dict[str, DataFrame]:
    """Build the KPIs, the twelve chart datasets and the executive table for a filtered view.

    The risk threshold is computed over all respondents and the baseline over the filtered view.
    The status filter also applies to the action mix, but never to company context.
    """
    flagged_df = flag_high_risk(tables.respondents.select(_REQUIRED_COLUMNS))
    filtered_df = select_view(
        flagged_df, selection, tables.companies, tables.interventions
    )
    if selection.filters_companies:
        filtered_df = stage(filtered_df)
    view = _ReportView(
        filtered_df,
        *stage_shared_aggregates(filtered_df),
        tables.companies,
        tables.context()
    )
    interventions_df = filter_isin(
        tables.interventions, "status", selection.intervention_statuses
    )
    return _build_datasets(view, flagged_df, interventions_df, tables.operations)


def read_release_view(data_folder: DataFolder, selection: FilterSelection) -> DataFrame:
    """Read the rows of a release's enriched table that match `selection`, with partition pruning.

    Derives `experience_group` if it isn't stored.
    """
    schema = StructType(
        [schemas.ENRICHED_RESPONDENTS[name] for name in _STORED_COLUMNS]
    )
    path = data_folder.path("enriched_respondents")
    respondents_df = _ensure_experience_group(
        read_table(data_folder.spark, path, schema, selection.by_column())
    )
    respondents_df = respondents_df.select(*_STORED_COLUMNS, "experience_group")
    status_filter = FilterSelection(
        intervention_statuses=selection.intervention_statuses
    )
    return select_view(
        respondents_df,
        status_filter,
        interventions=data_folder.or_empty("interventions"),
    )


def build_release_report_datasets(
    data_folder: DataFolder, selection: FilterSelection = FilterSelection()
) -> dict[str, DataFrame]:
    """Build the report datasets using only a release's enriched table and context tables.

    Flags, gaps, experience groups, company attributes and context are used as stored, so no
    threshold is computed and no respondents outside the view are read. If a company's rows have
    conflicting values for an attribute, the maximum is used.
    """
    spark = data_folder.spark
    path = data_folder.path("enriched_respondents")
    filtered_df = read_release_view(data_folder, selection)
    if selection.intervention_statuses or infer_format(path) != "parquet":
        filtered_df = stage(filtered_df)
    company_agg_df, segment_agg_df = stage_shared_aggregates(
        filtered_df, *_COMPANY_COLUMNS, gaps=F.sum("intervention_gap")
    )
    attribute_aggs = (F.max(name).alias(name) for name in _COMPANY_COLUMNS)
    company_dim_df = stage(
        company_agg_df.groupBy("company_id").agg(
            *attribute_aggs, F.sum("gaps").alias("gaps")
        )
    )
    companies_df = company_dim_df.withColumnRenamed(
        "company_size_company", "company_size"
    )
    context_df = company_dim_df.select("company_id", *CONTEXT_MEASURES, "gaps")

    manifest = read_table_manifest(spark, path)
    population = manifest.rows if manifest else read_table(spark, path, StructType())
    interventions_df = filter_isin(
        data_folder.or_empty("interventions"), "status", selection.intervention_statuses
    )
    view = _ReportView(
        filtered_df, company_agg_df, segment_agg_df, companies_df, context_df
    )
    return _build_datasets(
        view, population, interventions_df, data_folder.or_empty("monthly_operations")
    )


def _build_datasets(
    view: _ReportView,
    population: DataFrame | int,
    interventions_df: DataFrame,
    operations_df: DataFrame,
) -> dict[str, DataFrame]:
    respondents_df, company_agg_df, segment_agg_df, companies_df, context_df = view
    rollup_df = stage(
        company_panels.company_rollup(company_agg_df, companies_df, context_df)
    )

    def filter_to_view_companies(df: DataFrame) -> DataFrame:
        return lookup(df, rollup_df.select("company_id"), "company_id", "left_semi")

    builders: dict[str, Callable[[], DataFrame]] = {
        "view_kpis": lambda: company_panels.view_kpis(rollup_df, population),
        "level_composition": lambda: company_panels.level_composition(
            company_agg_df, companies_df
        ),
        "risk_vs_response": lambda: company_panels.risk_vs_response(rollup_df),
        "monthly_trend": lambda: context_panels.monthly_trend(
            filter_to_view_companies(operations_df)
        ),
        "investment_vs_risk": lambda: company_panels.investment_vs_risk(rollup_df),
        "role_risk": lambda: people_panels.role_risk(segment_agg_df),
        "driver_contrast": lambda: people_panels.factor_contrast(segment_agg_df),
        "action_mix": lambda: context_panels.action_mix(
            filter_to_view_companies(interventions_df)
        ),
        "top_risk_companies": lambda: company_panels.top_risk_companies(rollup_df),
        "experience_risk": lambda: people_panels.experience_risk(segment_agg_df),
        "role_mode_matrix": lambda: people_panels.role_mode_matrix(segment_agg_df),
        "recovery_profile": lambda: company_panels.recovery_profile(
            company_agg_df, companies_df
        ),
        "stress_sample": lambda: people_panels.stress_sample(
            respondents_df, companies_df, tallied=segment_agg_df
        ),
        "executive_table": lambda: company_panels.executive_table(rollup_df),
    }
    return dict(
        zip(
            builders,
            run_concurrently(respondents_df.sparkSession, *builders.values()),
            strict=True,
        )
    )


def _ensure_experience_group(df: DataFrame) -> DataFrame:
    return df if "experience_group" in df.columns else add_experience_group(df)


def stage_shared_aggregates(
    view_df: DataFrame, *company_columns: str, **extra_aggs: Column
) -> list[DataFrame]:
    """Pre-aggregate the view by company and by segment, and stage both for reuse across charts.

    The company aggregate also includes `company_columns` and `extra_aggs`.
    """
    segment_columns = ["job_role", "work_mode", "experience_group", "high_burnout_risk"]
    return run_concurrently(
        view_df.sparkSession,
        lambda: stage(
            preaggregate(
                view_df, "company_id", "burnout_level", *company_columns, **extra_aggs
            )
        ),
        lambda: stage(
            preaggregate(_ensure_experience_group(view_df), *segment_columns)
        ),
    )


def publish_report(
    data_folder: DataFolder,
    output_dir: str,
    selection: FilterSelection = FilterSelection(),
    file_format: str = "parquet",
) -> Release:
    """Overwrite `output_dir` with the report datasets.

    `data_folder` must contain respondents and companies; missing interventions or operations are
    treated as empty. If it is a batch job release, its stored flags and values are used as is.
    """
    if data_folder.is_release:
        return publish_release_report(
            data_folder.spark, data_folder.folder, output_dir, selection, file_format
        )
    with job_scratch(data_folder.spark):
        respondents_df = data_folder.read("respondents").select(_REQUIRED_COLUMNS)
        if infer_format(data_folder.path("respondents")) != "parquet":
            # Respondents are scanned several times, so stage text input to avoid reparsing it.
            respondents_df = stage(respondents_df)
        context_dfs = data_folder.or_empty("interventions"), data_folder.or_empty(
            "monthly_operations"
        )
        tables = LinkedTables(
            respondents_df, data_folder.read("companies"), *context_dfs
        )
        return publish(
            data_folder.spark,
            output_dir,
            build_report_datasets(tables, selection),
            file_format,
        )


def publish_release_report(
    spark: SparkSession,
    release_dir: str,
    output_dir: str,
    selection: FilterSelection = FilterSelection(),
    file_format: str = "parquet",
) -> Release:
    """Overwrite `output_dir` with the datasets from `build_release_report_datasets`.

    Raises if the enriched table is missing. Missing interventions or operations are treated as empty.
    """
    require_separate_output(spark, release_dir, output_dir)
    with job_scratch(spark):
        datasets = build_release_report_datasets(
            DataFolder(spark, release_dir), selection
        )
        return publish(spark, output_dir, datasets, file_format)
