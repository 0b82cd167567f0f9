"""Build the two analysis tables: enriched respondents and company metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, when

from emberline import schemas
from emberline.functions.text import quoted_name
from emberline.operators.context import CONTEXT_MEASURES, has_no_active_intervention
from emberline.operators.joins import lookup
from emberline.operators.risk import add_experience_group, add_risk_flag
from emberline.operators.tallies import CONDITION_MEANS, aggregate_risk_by
from emberline.operators.wide_rows import BucketedTable

# Catalogue columns in the metrics table. Companies with a null in any of them are excluded.
METRIC_IDENTITY_COLUMNS = [
    "company_id",
    "company_alias",
    "company_size",
    "country",
    "city",
    "region",
    "latitude",
    "longitude",
    "remote_policy",
    "primary_segment",
]

# Columns of an enriched row in addition to the survey answers.
ADDED_COLUMNS = [
    "respondent_id",
    "high_burnout_risk",
    "experience_group",
    "company_size_company",
    *(name for name in schemas.COMPANIES.names if name != "company_size"),
    *CONTEXT_MEASURES,
    "intervention_gap",
]


def prepare_respondents(respondents: DataFrame, threshold: float | None) -> DataFrame:
    """Add the risk flag and experience group, and move `company_id` to the last column."""
    derived = add_experience_group(add_risk_flag(respondents, threshold))
    respondent_cols = [
        quoted_name(name) for name in derived.columns if name != "company_id"
    ]
    return derived.select(*respondent_cols, "company_id")


def select_company_attributes(companies: DataFrame) -> DataFrame:
    """Select the catalogue columns, renaming `company_size` to avoid colliding with the survey's."""
    catalogue = companies.select(schemas.COMPANIES.names)
    return catalogue.withColumnRenamed("company_size", "company_size_company")


def add_intervention_gap(enriched: DataFrame) -> DataFrame:
    """Add `intervention_gap`: 1 for high-risk respondents whose company has no active intervention."""
    gap = when(
        (col("high_burnout_risk") == 1) & has_no_active_intervention(), 1
    ).otherwise(0)
    return enriched.withColumn("intervention_gap", gap)


def build_company_dimension(companies: DataFrame, context: DataFrame) -> DataFrame:
    """Full outer join the catalogue attributes and company context on `company_id`."""
    return select_company_attributes(companies).join(context, "company_id", "full")


def by_company(flagged: DataFrame) -> BucketedTable:
    """Stage respondents bucketed by `company_id`, so aggregation and enrichment avoid a shuffle."""
    return BucketedTable(flagged, ["company_id"])


def enrich_respondents(
    flagged: DataFrame | BucketedTable, company_dim: DataFrame
) -> DataFrame:
    """Enrich respondents with the company dimension in a single join and add `intervention_gap`.

    `company_dim` is the output of `build_company_dimension`.
    """
    if isinstance(flagged, BucketedTable):
        return add_intervention_gap(flagged.lookup(company_dim))
    return add_intervention_gap(lookup(flagged, company_dim, "company_id"))


def filter_complete_companies(companies: DataFrame) -> DataFrame:
    """Select `METRIC_IDENTITY_COLUMNS` and drop companies with a null in any of them."""
    return companies.select(METRIC_IDENTITY_COLUMNS).dropna()


def company_metrics(flagged: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute risk and working condition metrics per company.

    Companies with no respondents or with incomplete catalogue attributes are excluded.
    """
    metrics = aggregate_risk_by(flagged, "company_id").selectExpr(
        "company_id",
        "respondents",
        "burnout_avg AS burnout_score_avg",
        "high_risk_rate AS high_burnout_risk_rate",
        *CONDITION_MEANS,
    )
    return filter_complete_companies(companies).join(metrics, "company_id")


def add_context(metrics: DataFrame, context: DataFrame) -> DataFrame:
    """Left join the context columns onto a table with one row per company."""
    return metrics.join(
        context.select("company_id", *CONTEXT_MEASURES), "company_id", "left"
    )


def sort_by_risk_desc(metrics: DataFrame) -> DataFrame:
    """Sort company metrics by descending risk."""
    return metrics.orderBy(desc("high_burnout_risk_rate"), "company_id")
