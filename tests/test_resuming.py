"""Tests for resuming an interrupted ETL job and for metrics observed during execution."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error

from emberline import session
from emberline.plans import etl, ingest
from emberline.session import observe_aggregate
from emberline.storage import resumable
from emberline.storage.releases import new_release
from emberline.storage.resumable import resumable_release
from tests import rows
from tests.rows import values


def stop(*_, **__):
    raise KeyboardInterrupt


def inject_enriched_write_failure(patch) -> None:
    original_write = resumable.write_table
    patch.setattr(
        resumable,
        "write_table",
        lambda df, *args: (
            stop() if "intervention_gap" in df.columns else original_write(df, *args)
        ),
    )


def test_changed_input_restarts_job_from_scratch(spark, output, monkeypatch):
    survey_df = rows.table(spark, "survey", [{"source_row": 1} | rows.answers()])
    answers = ingest.SourceTable(survey_df, ["source_row"], "answers")
    companies = ingest.SourceTable(
        rows.table(spark, "companies", [rows.company("A")]), [], "companies"
    )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(etl, "report_tally", stop)
        etl.run_etl(answers, companies, output)
    updated_answers = replace(answers, rows=survey_df.withColumn("age", lit(44.0)))
    release = etl.run_etl(updated_answers, companies, output)
    assert not release.skipped and values(release.read("respondents"), "age") == [44]


def test_resumes_only_interrupted_run_with_same_inputs(spark, output):
    def run_job(inputs: str | None, result: int, after_step=lambda: None) -> int:
        with resumable_release(spark, output, inputs and (lambda: inputs)) as run:
            run.record_inputs(inputs)
            result = run.step("a/step", lambda: result)
            after_step()
        return result

    for inputs, result in [("old", 1), ("new", 2), ("new", 3)]:
        with pytest.raises(KeyboardInterrupt):
            run_job(inputs, result, stop)
    assert run_job("new", 4) == 2
    assert run_job("old", 5) == 5
    with pytest.raises(KeyboardInterrupt):
        run_job("new", 6, stop)
    assert run_job(None, 7) == 7


def test_resume_reuses_moved_but_unrecorded_table(spark, output, monkeypatch):
    with pytest.raises(KeyboardInterrupt), resumable_release(
        spark, output, dict
    ) as run:
        run.record_inputs({})
        monkeypatch.setattr(run, "_write_text", stop)
        run.write("numbers", spark.range(3))
    with resumable_release(spark, output, dict) as run:
        run.write(
            "numbers", spark.range(3).select(raise_error("written again").cast("long"))
        )
    assert run.rows_of("numbers") == run.read("numbers").count() == 3


def test_row_count_does_not_trigger_extra_spark_job(spark, output):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", output)
    with new_release(spark, output) as release:
        release.write("numbers", spark.range(1000).filter("id % 3 = 0"))
        assert release.rows_of("numbers") == 334
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup(output)) == 1


def test_observed_aggregate_is_available_when_pruned_from_plan(spark):
    observed_df, get_total = observe_aggregate(spark.range(5), F.sum("id"))
    assert observed_df.join(spark.range(5).limit(0), "id").collect() == []
    assert get_total() == 10


def test_aggregate_is_computed_directly_when_observation_times_out(spark, monkeypatch):
    monkeypatch.setattr(session, "_OBSERVATION_SECONDS", 0.05)
    _, get_total = observe_aggregate(spark.range(5), F.sum("id"))
    assert get_total() == 10
