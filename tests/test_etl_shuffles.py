"""Tests for shuffles in the main ETL job when the company tables are too large to broadcast."""

from emberline.queries import batch
from tests.compare import assert_same_table
from tests.made_up import NUM_RESPONDENTS, write_synthetic_dataset
from tests.shuffles import no_wide_shuffle


def test_answers_are_shuffled_only_for_row_numbering(spark, tmp_path, output):
    data_dir = write_synthetic_dataset(tmp_path / "data")
    with no_wide_shuffle(spark, NUM_RESPONDENTS, but=1):
        enriched_df = batch.survey_etl(spark, data_dir, output)
    assert_same_table(enriched_df, batch.survey_etl(spark, data_dir, output))


def test_planned_context_adds_no_extra_shuffle_of_answers(spark, tmp_path, output):
    data_dir = write_synthetic_dataset(tmp_path / "data")
    with no_wide_shuffle(spark, NUM_RESPONDENTS, but=1):
        report = batch.survey_etl_planned_context(spark, data_dir, output).first()
    assert (report.accepted_rows, report.metric_rows, report.operation_rows) == (
        NUM_RESPONDENTS,
        20,
        240,
    )
