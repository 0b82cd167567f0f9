"""Monthly deadline pressure trends per company."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, coalesce, col, lag, lit, when

from emberline.functions.months import month_label, month_number
from emberline.functions.numeric import FLOAT_TOLERANCE


def compute_monthly_pressure(operations: DataFrame) -> DataFrame:
    """Compute the mean `pressure` per company and `month` number, ignoring rows with nulls."""
    return (
        operations.select(
            "company_id",
            month_number("period_month").alias("month"),
            "deadline_pressure_index",
        )
        .dropna()
        .groupBy("company_id", "month")
        .agg(avg("deadline_pressure_index").alias("pressure"))
    )


def add_peer_pressure(monthly_df: DataFrame) -> DataFrame:
    """Add `peer_pressure`, the unweighted mean pressure of all companies in the same month."""
    peer_averages = monthly_df.groupBy("month").agg(
        avg("pressure").alias("peer_pressure")
    )
    # Safe to broadcast: four-digit years allow at most 120,000 months.
    return monthly_df.join(broadcast(peer_averages), "month")


def compute_rolling_trend(operations: DataFrame) -> DataFrame:
    """Return monthly pressure with the previous month's value, a three-month mean and the peer mean.

    `months_above` is the current streak of consecutive months above the peer mean. Each window
    partition has one row per month, so large companies do not cause skew.
    """
    month = col("month")
    pressure = col("pressure")
    company_window = Window.partitionBy("company_id").orderBy("month")
    is_consecutive = lag("month").over(company_window) == month - 1
    is_above_peers = pressure - col("peer_pressure") > FLOAT_TOLERANCE
    continues_streak = coalesce(
        is_consecutive & lag(is_above_peers).over(company_window), lit(False)
    )
    streak_start = F.max(when(~col("continues_run"), month)).over(company_window)
    return (
        add_peer_pressure(compute_monthly_pressure(operations))
        .withColumns(
            {
                "previous_pressure": when(
                    is_consecutive, lag(pressure).over(company_window)
                ),
                "pressure_3m": avg(pressure).over(company_window.rangeBetween(-2, 0)),
                "continues_run": continues_streak,
            }
        )
        .select(
            "company_id",
            month_label(month).alias("period_month"),
            "pressure",
            "previous_pressure",
            "pressure_3m",
            "peer_pressure",
            when(is_above_peers, month - streak_start + 1)
            .otherwise(0)
            .alias("months_above"),
        )
    )
