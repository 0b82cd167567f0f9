"""Data labels for the report's bar charts."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from emberline.functions.text import points_text, share_text, signed_text
from emberline.operators.company_panels import top_risk_companies
from emberline.operators.people_panels import (
    experience_risk,
    factor_contrast,
    role_risk,
)


def build_chart_labels(rollup: DataFrame, view: DataFrame) -> DataFrame:
    """Return one row per `chart` and `item` with its `value` and formatted `label`.

    Nulls are not labelled. `rollup` is the output of `company_rollup` for `view`, and `view` may
    be pre-aggregated.
    """
    charts = {
        "role_risk": (role_risk(view), "job_role", "risk_delta_pp", points_text),
        "top_risk_companies": (
            top_risk_companies(rollup),
            "company_id",
            "risk_delta_pp",
            points_text,
        ),
        "driver_contrast": (factor_contrast(view), "driver", "delta", signed_text),
        "experience_risk": (
            experience_risk(view),
            "experience_group",
            "high_risk_rate",
            share_text,
        ),
    }
    label_dfs = (
        chart_df.dropna(subset=item_col).select(
            lit(chart).alias("chart"),
            col(item_col).alias("item"),
            col(value_col).alias("value"),
            formatter(col(value_col)).alias("label"),
        )
        for chart, (chart_df, item_col, value_col, formatter) in charts.items()
    )
    return reduce(DataFrame.union, label_dfs)
