"""Multi-level risk aggregates: a cube over the filter dimensions and rollups by territory."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from emberline import sizing
from emberline.functions.numeric import percentage_point_diff
from emberline.operators.company_panels import (
    DISPLAY_IDENTITY_COLUMNS,
    is_displayable,
    ranking_order,
)
from emberline.operators.context import summarize_interventions
from emberline.operators.joins import lookup
from emberline.operators.tallies import aggregate_risk_by
from emberline.storage.scratch import stage_if_large

# Maps each cube dimension to the bit it sets in the `rolled_up` grouping ID when aggregated away.
CUBE_DIMENSIONS = {
    "company_size": 16,
    "job_role": 8,
    "work_mode": 4,
    "country": 2,
    "burnout_level": 1,
}

# Maps each territory level to its grouping columns.
TERRITORY_LEVELS = {
    "city": ("region", "country", "city"),
    "country": ("region", "country"),
    "region": ("region",),
    "all": (),
}


def build_risk_cube(flagged_df: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute respondent counts, risk and exact company counts for a five-dimension cube.

    A distinct count of companies would normally shuffle 32 copies of the data. Instead, each
    company's subtotals are computed in the partition that already holds its cells, which makes the
    company counts additive. Roles are free text with unbounded cardinality, so per-role rows are
    partitioned by company and role, and all-role totals separately by company. Each company belongs
    to one country, so country is rolled up last.

    Spark would size these partitions by shuffle bytes, but the subtotals need many times more
    memory, so the partition count is derived from the number of subtotals.
    """
    other_dims = ["company_size", "work_mode", "burnout_level"]
    measures = ["respondents", "flagged", "score_sum"]
    cells = flagged_df.groupBy("company_id", "job_role", *other_dims).agg(
        expr("count(*) AS respondents"),
        expr("sum(high_burnout_risk) AS flagged"),
        expr("sum(burnout_score) AS score_sum"),
    )
    with_country = lookup(
        stage_if_large(cells), companies.select("company_id", "country"), "company_id"
    )
    with_country = stage_if_large(with_country)
    partition_args = []
    if not sizing.is_small(flagged_df):
        partition_args = [
            sizing.compute_task_count(
                flagged_df.sparkSession, with_country.count() * 2 ** len(other_dims)
            )
        ]
    by_role = with_country.repartition(*partition_args, "company_id", "job_role")
    by_role = by_role.withColumn("rolled_up", lit(0))
    all_roles = (
        with_country.groupBy("company_id", "country", *other_dims)
        .agg(*(F.sum(name).alias(name) for name in measures))
        .repartition(*partition_args, "company_id")
        .selectExpr(
            "*",
            "string(NULL) AS job_role",
            f"{CUBE_DIMENSIONS['job_role']} AS rolled_up",
        )
    )
    per_company = DataFrame.union(
        *(
            _add_subtotals(df, other_dims, measures, "company_id")
            for df in (by_role, all_roles)
        )
    )
    per_country = per_company.groupBy("rolled_up", *CUBE_DIMENSIONS).agg(
        *(F.sum(name).alias(name) for name in measures),
        F.count("*").alias("company_count"),
    )
    return _add_subtotals(
        per_country, ["country"], [*measures, "company_count"]
    ).selectExpr(
        "* EXCEPT (score_sum)",
        "flagged / respondents AS high_risk_rate",
        "score_sum / respondents AS burnout_avg",
    )


def _add_subtotals(
    cells: DataFrame, dimensions: list[str], measures: list[str], *group_keys: str
) -> DataFrame:
    """Add subtotals for every subset of `dimensions`. Unlike `cube`, this keeps the partitioning."""
    full_mask = sum(CUBE_DIMENSIONS[name] for name in dimensions)
    subsets = [
        subset for subset in range(full_mask + 1) if subset | full_mask == full_mask
    ]
    dimension_exprs = (
        (
            f"if(subset & {bit} = 0, {name}, NULL) AS {name}"
            if name in dimensions
            else name
        )
        for name, bit in CUBE_DIMENSIONS.items()
    )
    return (
        cells.withColumn("subset", explode(lit(subsets)))
        .selectExpr(
            *group_keys, "rolled_up + subset AS rolled_up", *dimension_exprs, *measures
        )
        .groupBy(*group_keys, "rolled_up", *CUBE_DIMENSIONS)
        .agg(*(F.sum(name).alias(name) for name in measures))
    )


def territory_rollup(
    flagged_df: DataFrame, companies: DataFrame, interventions: DataFrame
) -> DataFrame:
    """Roll up companies, respondents, risk and planned cost by city, country, region and overall."""
    location_cols = TERRITORY_LEVELS["city"]
    measures = ["company_count", "respondents", "flagged", "planned_monthly_cost"]
    sum_exprs = [expr(f"coalesce(sum({name}), 0) AS {name}") for name in measures]
    city_totals = (
        companies.select("company_id", *location_cols, lit(1).alias("company_count"))
        .dropna()
        .join(aggregate_risk_by(flagged_df, "company_id"), "company_id", "left")
        .join(summarize_interventions(interventions), "company_id", "left")
        .groupBy(*location_cols)
        .agg(*sum_exprs)
    )
    territory_structs = (
        struct(
            lit(level).alias("territory_level"),
            *(
                when(lit(name in level_cols), col(name)).alias(name)
                for name in location_cols
            ),
        )
        for level, level_cols in TERRITORY_LEVELS.items()
    )
    # Emit the grand total row even when no company has a complete location.
    grand_total = companies.sparkSession.sql("SELECT 'all' AS territory_level")
    return (
        city_totals.select(inline(array(*territory_structs)), *measures)
        .unionByName(grand_total, allowMissingColumns=True)
        .groupBy("territory_level", *location_cols)
        .agg(*sum_exprs)
        .selectExpr(
            "*",
            "try_divide(flagged, respondents) AS high_risk_rate",
            "try_divide(planned_monthly_cost, flagged) AS cost_per_flagged",
        )
    )


def top_companies_by_country(
    flagged_df: DataFrame, companies: DataFrame, count: int = 12
) -> DataFrame:
    """Return each country's highest-risk displayable companies, compared with the country's rate."""
    company_risk = stage_if_large(
        aggregate_risk_by(flagged_df, "company_id")
        .select("company_id", "respondents", "flagged", "high_risk_rate")
        .join(
            companies.select(DISPLAY_IDENTITY_COLUMNS).dropna(subset="country"),
            "company_id",
        )
    )
    country_rates = company_risk.groupBy("country").agg(
        expr("sum(flagged) / sum(respondents) AS country_risk_rate")
    )
    # Spark pushes the rank limit down to each task before shuffling by country.
    rank = row_number().over(Window.partitionBy("country").orderBy(*ranking_order()))
    top_companies = (
        company_risk.filter(is_displayable())
        .withColumn("risk_rank", rank)
        .filter(f"risk_rank <= {count:d}")
    )
    delta = percentage_point_diff(col("high_risk_rate"), col("country_risk_rate"))
    return top_companies.join(country_rates, "country").select(
        "country",
        "risk_rank",
        "company_id",
        "company_alias",
        "respondents",
        "high_risk_rate",
        "country_risk_rate",
        delta.alias("risk_delta_pp"),
    )
