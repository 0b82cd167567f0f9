"""KPIs for all saved views (filter selections), computed in one pass over the respondents.

Views are processed in blocks of 64, with one bit per view. Each filter value maps to a bitmask of
the views that accept it, and the AND of a respondent's six masks identifies the matching views.
Respondents are pre-aggregated and masks are computed per answer combination, which avoids a cross
join of respondents and views.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
)

from emberline.operators.company_panels import is_displayable
from emberline.operators.context import has_no_active_intervention
from emberline.operators.groups import add_row_number
from emberline.operators.joins import lookup
from emberline.operators.views import ANSWER_FILTERS
from emberline.storage.scratch import stage, stage_if_large

_VIEWS_PER_BLOCK = 64
_FILTER_NAMES = [*ANSWER_FILTERS, "countries", "intervention_statuses"]


def saved_view_kpis(
    views: DataFrame,
    flagged_df: DataFrame,
    companies: DataFrame,
    interventions: DataFrame,
    company_context: DataFrame,
) -> DataFrame:
    """Compute the respondent count, risk rate, gap rate and monthly company spend per saved view."""
    if interventions.isEmpty():
        views = views.withColumn("intervention_statuses", array().cast("array<string>"))
    blocks = stage(_build_bitmask_blocks(views))
    block_numbers = expr(
        f"sequence(0, {max(math.ceil(views.count() / _VIEWS_PER_BLOCK) - 1, 0)})"
    )

    def join_block_masks(df: DataFrame) -> DataFrame:
        return lookup(df.withColumn("block", explode(block_numbers)), blocks, "block")

    answer_mask = expr(
        " & ".join(_filter_bitmask_sql(*pair) for pair in ANSWER_FILTERS.items())
    )
    answer_cols = list(ANSWER_FILTERS.values())
    cells = stage_if_large(
        flagged_df.groupBy("company_id", *answer_cols).agg(
            count("*").alias("people"), F.sum("high_burnout_risk").alias("flagged")
        )
    )
    # Use a struct as the join key so that null answers compare equal.
    join_key = struct(*answer_cols).alias("combination")
    masks = (
        join_block_masks(cells.select(answer_cols).distinct())
        .select(join_key, "block", answer_mask.alias("answer_mask"))
        .filter("answer_mask != 0")
        .groupBy("combination")
        .agg(collect_list(struct("block", "answer_mask")).alias("masks"))
    )
    respondent_counts = (
        lookup(
            cells.select("*", join_key), stage_if_large(masks), "combination", "inner"
        )
        .select("company_id", "people", "flagged", inline("masks"))
        .groupBy("company_id", "block", "answer_mask")
        .agg(F.sum("people").alias("people"), F.sum("flagged").alias("flagged"))
    )
    status_masks = (
        join_block_masks(interventions.select("company_id", "status").distinct())
        .groupBy("company_id", "block")
        .agg(
            expr(
                f"bit_or({_filter_bitmask_sql('intervention_statuses', 'status')}) AS status_mask"
            )
        )
    )
    enriched = (
        lookup(respondent_counts, blocks, "block")
        .join(status_masks, ["company_id", "block"], "left")
        .join(companies, "company_id", "left")
        .join(company_context, "company_id", "left")
    )
    mask = expr(
        f"answer_mask & {_filter_bitmask_sql('countries', 'country')}"
        " & coalesce(status_mask, intervention_statuses.unset)"
    )
    totals = _aggregate_by_view(enriched.withColumn("mask", mask))
    view_ids = blocks.select("block", inline("views"))
    kpis = view_ids.join(totals, ["block", "bit"], "left").selectExpr(
        "view_id",
        "people AS view_rows",
        "flagged / people AS high_risk_rate",
        "gap / people AS gap_rate",
        "cost AS monthly_investment",
    )
    return kpis.fillna(0)


def _build_bitmask_blocks(views: DataFrame) -> DataFrame:
    """Build one row per block of 64 views, with the view IDs and a struct of masks per filter.

    `unset` is the mask of views that do not set the filter, and `listing` maps each value to the
    mask of views that select it.
    """
    numbered = add_row_number(views, "number", ["view_id"]).selectExpr(
        "*",
        f"int((number - 1) DIV {_VIEWS_PER_BLOCK}) AS block",
        f"int((number - 1) % {_VIEWS_PER_BLOCK}) AS bit",
    )
    blocks = numbered.groupBy("block").agg(
        collect_list(struct("view_id", "bit", *_FILTER_NAMES)).alias("views")
    )

    def build_mask_sql(condition: str) -> str:
        return f"aggregate(views, 0L, (mask, v) -> mask | if({condition}, shiftleft(1L, v.bit), 0))"

    def build_filter_struct_sql(name: str) -> str:
        value_lists = f"array_compact(views.{name})"
        distinct_values = f"array_distinct(array_compact(flatten({value_lists})))"
        value_mask = build_mask_sql(f"array_contains(v.{name}, value)")
        return (
            f"struct({build_mask_sql(f'coalesce(array_size(v.{name}), 0) = 0')} AS unset,"
            f" map_from_entries(transform({distinct_values}, value -> (value, {value_mask}))) AS listing)"
            f" AS {name}"
        )

    return blocks.selectExpr(
        "block", "views", *map(build_filter_struct_sql, _FILTER_NAMES)
    )


def _filter_bitmask_sql(filter_name: str, column: str) -> str:
    """Return SQL for the mask of views whose filter accepts the value of `column`."""
    value_mask = f"try_element_at({filter_name}.listing, {column})"
    return f"({filter_name}.unset | coalesce({value_mask}, 0))"


def _aggregate_by_view(groups: DataFrame) -> DataFrame:
    """Aggregate per-company respondent groups into every view set in their `mask`.

    To avoid double counting, a company's cost is added to a view only for its first matching group.
    The number of groups per company depends on the distinct masks, not on the company's headcount.
    """
    company_window = Window.partitionBy("company_id", "block").orderBy("mask")
    seen_mask = bit_or("mask").over(
        company_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    first_match_mask = col("mask").bitwiseAND(bitwise_not(coalesce(seen_mask, lit(0))))
    per_mask = (
        groups.withColumn("first_in", first_match_mask)
        .groupBy("block", "mask", "first_in")
        .agg(
            F.sum("people").alias("people"),
            F.sum("flagged").alias("flagged"),
            _sum_if(has_no_active_intervention(), "flagged").alias("gap"),
            _sum_if(is_displayable(), "planned_monthly_cost").alias("cost"),
        )
    )
    return (
        per_mask.withColumn(
            "bit", expr(f"explode(sequence(0, {_VIEWS_PER_BLOCK - 1}))")
        )
        .filter("bit_get(mask, bit) = 1")
        .groupBy("block", "bit")
        .agg(
            *(F.sum(name).alias(name) for name in ("people", "flagged", "gap")),
            _sum_if(expr("bit_get(first_in, bit) = 1"), "cost").alias("cost"),
        )
    )


def _sum_if(condition: Column, column: str) -> Column:
    return F.sum(when(condition, col(column)))
