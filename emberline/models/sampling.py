"""Exact-size stratified sampling and per-stratum risk estimates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, greatest, least, lit

from emberline.functions.draws import uniform
from emberline.operators.groups import add_row_number
from emberline.operators.joins import lookup
from emberline.storage.scratch import stage_if_large
from emberline.vocabulary import RESPONDENT_SEED

SEGMENT_COLUMNS = ("job_role", "work_mode")

_NUM_BUCKETS = 256


def stratified_sample(
    respondents: DataFrame,
    strata: Sequence[str] = SEGMENT_COLUMNS,
    sample_ratio: int = 10,
    min_rows: int = 200,
    seed: int = RESPONDENT_SEED,
) -> DataFrame:
    """Sample one in `sample_ratio` rows per stratum, adding `stratum_rows` and `weight`.

    Each stratum contributes at least `min_rows` rows, or all of its rows if it has fewer. The rows
    with the lowest random values are selected. A histogram of those values locates the bucket in
    which each stratum reaches its quota, so only that boundary bucket needs sorting. Rows with a
    null in any `strata` column are excluded.
    """
    bucketed = respondents.withColumn(
        "_draw", uniform(seed, "strata", "respondent_id")
    ).withColumn("_bucket", (col("_draw") * _NUM_BUCKETS).cast("int"))
    window = Window.partitionBy(*strata)
    size = col("stratum_rows")
    offset = col("before")
    quota = col("quota")
    quotas = (
        bucketed.groupBy(*strata, "_bucket")
        .count()
        .withColumn("stratum_rows", F.sum("count").over(window))
        .withColumn(
            "before", F.sum("count").over(window.orderBy("_bucket")) - col("count")
        )
        .withColumn(
            "quota", least(size, greatest(ceil(size / sample_ratio), lit(min_rows)))
        )
        .filter((offset < quota) & (quota <= offset + col("count")))
        .select(
            *strata,
            col("_bucket").alias("_last_bucket"),
            (quota - offset).alias("_places_left"),
            size,
            (size / quota).alias("weight"),
        )
    )
    candidates = stage_if_large(
        lookup(bucketed, stage_if_large(quotas), strata).filter(
            "_bucket <= _last_bucket"
        )
    )
    boundary_rows = candidates.filter("_bucket = _last_bucket")
    ranked = add_row_number(boundary_rows, "_place", ["_draw", "respondent_id"], strata)
    columns = [*respondents.columns, "stratum_rows", "weight"]
    return (
        candidates.filter("_bucket < _last_bucket")
        .select(columns)
        .union(ranked.filter("_place <= _places_left").select(columns))
    )


def estimate_stratum_risk(
    sample: DataFrame, strata: Sequence[str] = SEGMENT_COLUMNS
) -> DataFrame:
    """Return each stratum's size and estimated high-risk rate from a sample with risk flags."""
    return sample.groupBy(*strata).agg(
        expr("max(stratum_rows) AS respondents"),
        expr("count(*) AS sample_rows"),
        expr("avg(high_burnout_risk) AS estimated_rate"),
    )
