"""Streaming jobs over submissions. Each job deduplicates its input by submission id."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when, window

from emberline import schemas
from emberline.functions.months import utc_date
from emberline.functions.numeric import round_float_noise, percentage_point_diff
from emberline.operators import validation
from emberline.operators.enrichment import build_company_dimension, enrich_respondents
from emberline.operators.groups import GroupOps, apply_by_group_size
from emberline.operators.joins import lookup
from emberline.operators.risk import (
    RiskBaseline,
    add_risk_flag,
    meets_threshold,
    compute_risk_baseline,
)
from emberline.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    record,
)
from emberline.session import run_concurrently
from emberline.storage.incremental import AppendTable, KeyedTable
from emberline.storage.releases import (
    new_release,
    read_document,
    list_published_versions,
)
from emberline.storage.scratch import stage, stage_if_large
from emberline.streaming.deliveries import deduplicate_submissions
from emberline.streaming.job import StreamJob, consume_batch


def _load_or_create_baseline(
    spark: SparkSession, folder: str, respondents: DataFrame
) -> RiskBaseline:
    """Load the baseline, or compute and save it on first run, so restarts use the same threshold."""
    if versions := list_published_versions(spark, folder):
        return RiskBaseline(**read_document(spark, versions[-1].path, "baseline"))
    baseline = compute_risk_baseline(respondents)
    with new_release(spark, folder) as release:
        release.write_document("baseline", baseline._asdict())
    return baseline


class _RiskFlaggingJob(StreamJob):
    """Base class for jobs that flag submissions using a threshold computed from `respondents`."""

    def __init__(self, folder: str, respondents: DataFrame):
        super().__init__(respondents.sparkSession, folder)
        self.baseline = _load_or_create_baseline(
            self.spark, f"{folder}/baseline", respondents
        )

    def _flagged(self, stream_df: DataFrame, *columns: str) -> DataFrame:
        """Return valid, deduplicated submissions with `is_flagged` and only the required columns."""
        valid_df = validation.filter_valid_rows(
            stream_df, validation.submission_rejection_reason()
        ).select(
            "submission_id",
            "submitted_at",
            meets_threshold(self.baseline.threshold).alias("is_flagged"),
            *columns,
        )
        return deduplicate_submissions(valid_df)


class ResponseIngest(_RiskFlaggingJob):
    """Enrich and append valid submissions, and quarantine invalid ones.

    Enrichment adds the risk flag, company attributes and intervention gap. The company catalog and
    context are captured when the job is created; restart the job to refresh them.
    """

    _ENRICHED = record(
        submission_id=LONG,
        respondent_id=STRING,
        company_id=STRING,
        submitted_at=TIMESTAMP,
        job_role=STRING,
        work_mode=STRING,
        burnout_score=DOUBLE,
        high_burnout_risk=INT,
        company_alias=STRING,
        country=STRING,
        active_interventions=LONG,
        intervention_gap=INT,
    )

    def __init__(
        self,
        folder: str,
        respondents: DataFrame,
        companies: DataFrame,
        company_context: DataFrame,
    ):
        super().__init__(folder, respondents)
        dimension_columns = [
            "company_id",
            "company_alias",
            "country",
            "active_interventions",
        ]
        self._facts = stage_if_large(
            build_company_dimension(companies, company_context).select(
                dimension_columns
            )
        )
        make_table = partial(AppendTable, self.spark, bucket_by=["submission_id"])
        self._enriched = make_table(f"{folder}/enriched", self._ENRICHED)
        self._rejected = make_table(f"{folder}/rejected", schemas.REJECTED_SUBMISSIONS)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Prune columns and deduplicate. Only invalid rows are shuffled in full, as `rejected`."""
        rejection_reason = validation.submission_rejection_reason()
        rejected_struct = when(
            rejection_reason.isNotNull(),
            struct("*", rejection_reason.alias("rejection_reason")),
        )
        required_columns = [
            name for name in self._ENRICHED.names if name in stream_df.columns
        ]
        projected_df = stream_df.select(
            *required_columns, rejected_struct.alias("rejected")
        )
        return deduplicate_submissions(projected_df)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        staged_df = stage(batch_df)
        flagged_df = add_risk_flag(
            staged_df.filter("rejected IS NULL"), self.baseline.threshold
        )
        rejected_df = staged_df.filter("rejected IS NOT NULL").select("rejected.*")
        run_concurrently(
            self.spark,
            partial(
                self._enriched.append,
                enrich_respondents(flagged_df, self._facts),
                batch_id,
            ),
            partial(self._rejected.append, rejected_df, batch_id),
        )

    def result(self) -> DataFrame:
        return self._enriched.read()

    def rejected(self) -> DataFrame:
        """Return the quarantined submissions with their rejection reasons."""
        return self._rejected.read()


class DailyRisk(_RiskFlaggingJob):
    """Aggregate submission counts and high-risk rates by UTC submission date and work mode."""

    output_mode = "update"

    _DAYS = record(
        submitted_on=DATE,
        work_mode=STRING,
        submissions=LONG,
        flagged=LONG,
        high_risk_rate=DOUBLE,
        burnout_avg=DOUBLE,
    )

    @property
    def _days(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/days", self._DAYS, self._DAYS.names[:2]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            self._flagged(stream_df, "work_mode", "burnout_score")
            .groupBy(utc_date("submitted_at").alias("submitted_on"), "work_mode")
            .agg(
                expr("count(*) AS submissions"),
                expr("count_if(is_flagged) AS flagged"),
                expr("count_if(is_flagged) / count(*) AS high_risk_rate"),
                expr("avg(burnout_score) AS burnout_avg"),
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._days.upsert(batch_df)

    def result(self) -> DataFrame:
        return self._days.read()


class CompanyAlerts(_RiskFlaggingJob):
    """Alert on companies whose four-week high-risk rate is over `min_delta_pp` above the baseline.

    A sliding window starts every Monday. An alert is retracted if later rows lower the rate enough.
    """

    output_mode = "update"
    min_submissions = 5
    min_delta_pp = 2

    _PERIODS = record(
        company_id=STRING,
        window_start=DATE,
        submissions=LONG,
        high_risk_rate=DOUBLE,
        risk_delta_pp=DOUBLE,
        is_alert=BOOLEAN,
    )

    @property
    def _periods(self) -> KeyedTable:
        key = self._PERIODS.names[:2]
        return KeyedTable(self.spark, f"{self.folder}/periods", self._PERIODS, key)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # Windows align to 1970-01-01, a Thursday; a four-day offset makes them start on Monday.
        sliding_window = window("submitted_at", "28 days", "7 days", "4 days")
        return (
            self._flagged(stream_df, "company_id")
            .groupBy("company_id", sliding_window)
            .agg(
                expr("count(*) AS submissions"), expr("count_if(is_flagged) AS flagged")
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        rate = col("flagged") / col("submissions")
        delta_pp = percentage_point_diff(rate, lit(self.baseline.rate))
        # Counts never decrease, so a window below the minimum has no earlier alert to retract.
        windows_df = batch_df.filter(
            col("submissions") >= self.min_submissions
        ).withColumns(
            {
                "window_start": utc_date("window.start"),
                "high_risk_rate": rate,
                "risk_delta_pp": delta_pp,
                "is_alert": round_float_noise(delta_pp) > self.min_delta_pp,
            }
        )
        self._periods.upsert(windows_df)

    def result(self) -> DataFrame:
        return self._periods.read().filter("is_alert").drop("is_alert")


class RiskTransitions(_RiskFlaggingJob):
    """Track each respondent's transitions into and out of high risk, and their latest status.

    A late submission can fall anywhere in a respondent's history, so the full history is needed to
    recompute the counts. It is stored in a table because the history of a shared login would not
    fit in a single state store row.
    """

    _HISTORY = record(
        respondent_id=STRING,
        submitted_at=TIMESTAMP,
        submission_id=LONG,
        company_id=STRING,
        is_flagged=BOOLEAN,
    )
    _PEOPLE = record(
        respondent_id=STRING,
        submissions=LONG,
        entered_risk=LONG,
        left_risk=LONG,
        last_submission_id=LONG,
        company_id=STRING,
        is_flagged=BOOLEAN,
    )

    @property
    def _people(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/people", self._PEOPLE, ["respondent_id"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return self._flagged(stream_df, "respondent_id", "company_id")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        key = ["respondent_id"]
        history = AppendTable(self.spark, f"{self.folder}/history", self._HISTORY, key)
        if history.has_load(batch_id):
            consume_batch(batch_df)
        affected_ids_df = history.append(batch_df, batch_id).select(key).distinct()
        affected_history_df = stage_if_large(
            lookup(history.read(affected_ids_df), affected_ids_df, key, "left_semi")
        )
        self._people.upsert(compute_risk_transitions(affected_history_df))

    def result(self) -> DataFrame:
        return self._people.read()


def compute_risk_transitions(submissions: DataFrame) -> DataFrame:
    """Compute each respondent's risk transition counts and latest status, in submission order.

    `submissions` must be deduplicated and have an `is_flagged` column.
    """
    order_columns = schemas.SUBMISSION_ORDER

    def add_previous_flag(df: DataFrame, group_ops: GroupOps) -> DataFrame:
        return group_ops.shift(
            df, {"was_flagged": col("is_flagged")}, -1, order_columns
        )

    return (
        apply_by_group_size(submissions, ["respondent_id"], add_previous_flag)
        .groupBy("respondent_id")
        .agg(
            expr("count(*) AS submissions"),
            expr("count_if(is_flagged AND NOT was_flagged) AS entered_risk"),
            expr("count_if(was_flagged AND NOT is_flagged) AS left_risk"),
            F.max(struct(*order_columns, "company_id", "is_flagged")).alias("latest"),
        )
        .selectExpr(
            "* EXCEPT (latest)",
            "latest.submission_id AS last_submission_id",
            "latest.company_id",
            "latest.is_flagged",
        )
    )
