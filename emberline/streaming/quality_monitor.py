"""Daily data quality metrics for the submission stream."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, unix_micros

from emberline.functions.months import utc_date
from emberline.operators.validation import ANSWER_DOMAINS, CRITICAL_ANSWERS
from emberline.schemas import DATE, LONG, record
from emberline.storage.incremental import KeyedTable
from emberline.streaming.deliveries import deduplicate_submissions
from emberline.streaming.job import StreamJob, consume_batch

_DAYS = record(
    received_on=DATE,
    deliveries=LONG,
    submissions=LONG,
    late=LONG,
    null_critical=LONG,
    unexpected_value=LONG,
    unknown_company=LONG,
)
_LATE_AFTER_MICROSECONDS = 24 * 3600 * 10**6


class QualityMonitor(StreamJob):
    """Count deliveries, distinct submissions and their quality issues per UTC arrival date."""

    def __init__(self, folder: str, companies: DataFrame):
        super().__init__(companies.sparkSession, folder)
        self._known = companies.select("company_id", lit(True).alias("is_known"))
        self._days = KeyedTable(self.spark, f"{folder}/days", _DAYS, ["received_on"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Emit one row per delivery, plus a row of quality flags when a submission is first seen."""
        delay_micros = unix_micros("received_at") - unix_micros("submitted_at")
        domain_violations = (
            ~col(name).isin(*allowed) for name, allowed in ANSWER_DOMAINS.items()
        )
        metric_conditions = {
            "submissions": lit(True),
            "late": delay_micros > _LATE_AFTER_MICROSECONDS,
            "null_critical": reduce(or_, map(isnull, CRITICAL_ANSWERS)),
            "unexpected_value": reduce(or_, domain_violations),
        }
        quality_flags_df = stream_df.select(
            "submission_id",
            "received_at",
            "company_id",
            *(
                condition.cast("int").alias(name)
                for name, condition in metric_conditions.items()
            ),
        )
        deliveries_df = stream_df.select("received_at", lit(1).alias("deliveries"))
        return deduplicate_submissions(quality_flags_df).unionByName(
            deliveries_df, allowMissingColumns=True
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._days.has_load(batch_id):
            consume_batch(batch_df)
            return
        count_columns = _DAYS.names[1:]
        batch_counts_df = (
            batch_df.groupBy(utc_date("received_at").alias("received_on"), "company_id")
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in count_columns
                    if name in batch_df.columns
                )
            )
            .join(self._known, "company_id", "left")
            .selectExpr(
                "*", "if(is_known, 0, submissions) AS unknown_company", "true AS is_new"
            )
        )
        changed_days_df = (
            batch_counts_df.unionByName(self._days.read(), allowMissingColumns=True)
            .groupBy("received_on")
            .agg(
                *(
                    expr(f"coalesce(sum({name}), 0) AS {name}")
                    for name in count_columns
                ),
                expr("any(is_new) AS is_changed"),
            )
            .filter("is_changed")
        )
        self._days.upsert(changed_days_df, batch_id)

    def result(self) -> DataFrame:
        return self._days.read()
