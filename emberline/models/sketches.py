"""Approximate percentiles and distinct counts using fixed-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    get,
    grouping_id,
    hll_sketch_agg,
    inline,
    lit,
    percentile_approx,
    substring,
)

from emberline.functions.months import utc_date
from emberline.operators.joins import lookup

# Scope labels, indexed by the grouping id of a cube over month and country.
_PARTICIPATION_SCOPES = ["month_country", "month", "country", "all"]


def _add_country(df: DataFrame, companies: DataFrame) -> DataFrame:
    return lookup(df, companies.select("company_id", "country"), "company_id")


def approximate_thresholds(
    respondents: DataFrame,
    companies: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 5000,
) -> DataFrame:
    """Approximate burnout score percentiles overall and per country.

    The relative rank error is at most `1 / accuracy`.
    """
    fractions = [pct / 100 for pct in percentiles]
    return (
        _add_country(respondents.select("company_id", "burnout_score"), companies)
        .rollup("country")
        .agg(
            expr("if(grouping(country) = 1, 'all', 'country') AS scope"),
            count("*").alias("respondents"),
            percentile_approx("burnout_score", fractions, accuracy).alias("threshold"),
        )
        .filter("scope = 'all' OR country IS NOT NULL")
        .withColumn("pct", lit(list(percentiles)))
        .select(
            "scope", "country", "respondents", inline(arrays_zip("pct", "threshold"))
        )
        .select("scope", "country", "pct", "respondents", "threshold")
    )


def build_participation_sketches(
    submissions: DataFrame, companies: DataFrame, precision: int = 14
) -> DataFrame:
    """Aggregate delivery counts and HyperLogLog sketches by UTC month and country.

    Respondents and companies are sketched separately. The default precision gives a standard error
    of 0.8% and uses at most 16 kB per sketch.
    """
    month = substring(utc_date("submitted_at").cast("string"), 1, 7).alias(
        "period_month"
    )
    return (
        _add_country(
            submissions.select(month, "respondent_id", "company_id"), companies
        )
        .groupBy("period_month", "country")
        .agg(
            count("*").alias("deliveries"),
            hll_sketch_agg("respondent_id", precision).alias("people_sketch"),
            hll_sketch_agg("company_id", precision).alias("company_sketch"),
        )
    )


def estimate_participation(
    sketches: DataFrame, first_month: str | None = None, last_month: str | None = None
) -> DataFrame:
    """Estimate distinct respondents and companies by month, by country, by both and overall."""
    if first_month:
        sketches = sketches.filter(col("period_month") >= first_month)
    if last_month:
        sketches = sketches.filter(col("period_month") <= last_month)
    return (
        sketches.cube("period_month", "country")
        .agg(
            get(lit(_PARTICIPATION_SCOPES), grouping_id().cast("int")).alias("scope"),
            expr("sum(deliveries) AS deliveries"),
            expr("hll_sketch_estimate(hll_union_agg(people_sketch)) AS people"),
            expr("hll_sketch_estimate(hll_union_agg(company_sketch)) AS company_count"),
        )
        .select(
            "scope", "period_month", "country", "deliveries", "people", "company_count"
        )
    )
