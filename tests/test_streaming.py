"""Tests that streaming jobs match batch results despite out-of-order data, duplicates and crashes."""

import pytest
from pyspark.errors import StreamingQueryException

from emberline import schemas
from emberline.operators.context import build_company_context
from emberline.queries import streams_sql
from emberline.session import temporary_settings
from emberline.sizing import BUCKET_BYTES
from emberline.sources.tables import DataFolder, read_stream
from emberline.streaming.company_context import CompanyContextJob
from emberline.streaming.deliveries import deduplicate_within_batches
from emberline.streaming.quality_monitor import QualityMonitor
from emberline.streaming.submissions import (
    CompanyAlerts,
    DailyRisk,
    ResponseIngest,
    RiskTransitions,
)
from tests import rows
from tests.compare import assert_matches_sql
from tests.messy import generate_messy_tables
from tests.rows import collect_by_key, values


class FeedDirectory:
    """Streaming source directory that receives the files for a single feed."""

    def __init__(self, spark, folder, feed: str = "response_feed"):
        self.spark = spark
        self.folder = folder / "inbox"
        self.feed = feed
        self.files = 0

    def deliver(self, *records):
        self.files += 1
        staging_path = self.folder / "_unfinished"
        rows.write_rows(staging_path, self.feed, records)
        staging_path.rename(self.folder / f"{self.files}.parquet")
        return read_stream(self.spark, str(self.folder), schemas.TABLES[self.feed])


def _inject_failure_after_write(job):
    original_write = job.write_batch

    def write_and_crash(batch_df, batch_id):
        original_write(batch_df, batch_id)
        raise RuntimeError("stopped before the batch was committed")

    job.write_batch = write_and_crash
    return job


def _get_job_inputs(job_class, data):
    if job_class is ResponseIngest:
        context_df = build_company_context(data.interventions, data.monthly_operations)
        return data.respondents, data.companies, context_df
    input_by_job = {
        CompanyContextJob: data.interventions,
        QualityMonitor: data.companies,
    }
    return (input_by_job.get(job_class, data.respondents),)


@pytest.mark.parametrize(
    ("kind", "sql"),
    [
        pytest.param(ResponseIngest, streams_sql.STREAM_RESPONSE_INGEST, id="ingest"),
        pytest.param(DailyRisk, streams_sql.STREAM_DAILY_RISK, id="daily_risk"),
        pytest.param(CompanyAlerts, streams_sql.STREAM_COMPANY_ALERTS, id="alerts"),
        pytest.param(
            RiskTransitions, streams_sql.STREAM_RISK_TRANSITIONS, id="transitions"
        ),
        pytest.param(
            CompanyContextJob, streams_sql.STREAM_COMPANY_CONTEXT, id="context"
        ),
        pytest.param(QualityMonitor, streams_sql.STREAM_QUALITY_MONITOR, id="quality"),
    ],
)
def test_crash_recovery_is_exactly_once(spark, messy_dir, tmp_path, kind, sql):
    feed = "intervention_changes" if kind is CompanyContextJob else "response_feed"
    records = generate_messy_tables()[feed]
    source = FeedDirectory(spark, tmp_path, feed)

    def make_job():
        return kind(
            str(tmp_path / "job"), *_get_job_inputs(kind, DataFolder(spark, messy_dir))
        )

    make_job().catch_up(source.deliver(*records[0::3]))
    with pytest.raises(StreamingQueryException, match="before the batch was committed"):
        _inject_failure_after_write(make_job()).catch_up(source.deliver(*records[1::3]))
    assert_matches_sql(
        make_job().catch_up(source.deliver(*records[2::3])), sql, messy_dir
    )


@pytest.fixture
def respondents(spark):
    """Return four respondents scoring 1 to 4, giving a 3.25 threshold and a 25% high-risk rate."""
    return rows.table(
        spark, "respondents", [rows.make_respondent(n, score=n) for n in range(1, 5)]
    )


def test_later_submissions_retract_alert(spark, respondents, tmp_path, output):
    source = FeedDirectory(spark, tmp_path)
    job = CompanyAlerts(output, respondents)
    scores = [9, 9, 1, 1, 1, 1, 1, 1]
    submissions = [rows.submission(i, i, score=score) for i, score in enumerate(scores)]
    alerts_df = job.catch_up(source.deliver(*submissions[:5]))
    assert sorted(values(alerts_df, "window_start")) == [
        rows.day_offset(n).date() for n in (-21, -14, -7, 0)
    ]
    assert job.catch_up(source.deliver(*submissions[5:])).isEmpty()


def test_restart_preserves_threshold_and_quarantines_duplicates_once(
    spark, respondents, tmp_path, output
):
    companies_df, *context_dfs = (
        rows.table(spark, name, [])
        for name in ("companies", "interventions", "monthly_operations")
    )
    ResponseIngest(
        output, respondents, companies_df, build_company_context(*context_dfs)
    )
    job = ResponseIngest(
        output, respondents.limit(1), companies_df, build_company_context(*context_dfs)
    )
    invalid_row = rows.submission(2, 1, work_mode="remote")
    stream_df = FeedDirectory(spark, tmp_path).deliver(
        rows.submission(1, 1, score=3), invalid_row, invalid_row
    )
    enriched_df = job.catch_up(stream_df)
    assert values(enriched_df, "high_burnout_risk") == [0]
    quarantined = values(job.rejected(), "work_mode", "rejection_reason")
    assert quarantined == [("remote", "unexpected_work_mode")]


def test_submissions_are_counted_once_regardless_of_lateness(
    spark, respondents, tmp_path, output
):
    source = FeedDirectory(spark, tmp_path)
    job = DailyRisk(output, respondents)
    job.catch_up(source.deliver(rows.submission(1, 1, at=900)))
    daily_df = job.catch_up(
        source.deliver(rows.submission(1, 1, at=900), rows.submission(2, 1, at=5))
    )
    assert collect_by_key(daily_df, "submitted_on", "submissions") == {
        rows.day_offset(n).date(): 1 for n in (5, 900)
    }


def test_late_submission_adds_adjacent_risk_transitions(
    spark, respondents, tmp_path, output
):
    source = FeedDirectory(spark, tmp_path)
    job = RiskTransitions(output, respondents)
    low_risk_rows = [
        rows.submission(1, 7, at=1, score=1),
        rows.submission(2, 7, 9, score=1, company_id="B"),
    ]
    with temporary_settings(spark, {BUCKET_BYTES: "300"}):
        assert values(job.catch_up(source.deliver(*low_risk_rows))) == [
            ("RSP-7", 2, 0, 0, 2, "B", False)
        ]
        transitions_df = job.catch_up(
            source.deliver(rows.submission(3, 7, at=5, score=9))
        )
    assert values(transitions_df) == [("RSP-7", 3, 1, 1, 2, "B", False)]


def test_quality_monitor_counts_daily_issues(spark, tmp_path, output):
    job = QualityMonitor(output, rows.table(spark, "companies", [rows.company("A")]))
    submissions = [
        rows.submission(1, 1, at=-1),
        rows.submission(2, 1, at=-1.01),
        *[rows.submission(3, 1, job_role=None)] * 2,
        rows.submission(4, 1, work_mode="remote"),
        rows.submission(5, 1, company_id="a"),
    ]
    stream_df = FeedDirectory(spark, tmp_path).deliver(
        *(row | {"received_at": rows.day_offset(0)} for row in submissions)
    )
    assert values(job.catch_up(stream_df)) == [
        (rows.day_offset(0).date(), 6, 5, 1, 1, 1, 1)
    ]


def test_company_is_dropped_when_its_last_intervention_is_removed(
    spark, tmp_path, output
):
    job = CompanyContextJob(
        output, rows.table(spark, "interventions", [rows.intervention("X", "A")])
    )
    source = FeedDirectory(spark, tmp_path, "intervention_changes")
    context_df = job.catch_up(source.deliver(rows.change(1, "X", 1, company_id="B")))
    assert values(context_df, "company_id") == ["B"]
    assert job.catch_up(source.deliver(rows.make_delete_event(2, "X", 2))).isEmpty()


def test_hot_key_duplicates_are_reduced_before_shuffle(spark):
    skewed_df = spark.range(0, 90_000, 1, 3).selectExpr(
        "if(id % 3 = 0, -1, id) AS submission_id"
    )
    remaining_ids = values(deduplicate_within_batches(skewed_df))
    assert remaining_ids.count(-1) <= 9 and len(set(remaining_ids)) == 60_001


def test_running_query_processes_new_files(spark, respondents, tmp_path, output):
    source = FeedDirectory(spark, tmp_path)
    job = DailyRisk(output, respondents)
    query = job.start(
        source.deliver(rows.submission(1, 1, score=9)), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert values(job.result(), "high_risk_rate") == [1]
        source.deliver(rows.submission(1, 1, score=9), rows.submission(2, 1, score=1))
        # The first call may return based on a directory listing that began before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        assert values(job.result(), "high_risk_rate") == [0.5]
    finally:
        query.stop()
