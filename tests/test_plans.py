"""Tests for Spark physical plans: column pruning, pushdown, shuffles and join strategies."""

import re

import pytest

from emberline.operators.risk import add_risk_flag
from emberline.operators.rollups import build_risk_cube
from emberline.queries import analysis, batch, linking, report
from emberline.schemas import SUBMISSION_ORDER
from emberline.session import temporary_settings
from emberline.sizing import SMALL_INPUT_BYTES, TASK_ROWS
from emberline.sources.tables import DataFolder
from tests.compare import assert_same_table, get_physical_plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny_dir):
    plan = get_physical_plan(report.role_risk(spark, tiny_dir))
    assert "PushedFilters: [In(work_mode, [Hybrid,Remote])]" in plan
    assert set(re.findall(r"ReadSchema: (.*)", plan)) == {
        "struct<job_role:string,work_mode:string,burnout_score:double>"
    }


@pytest.mark.parametrize(
    "query",
    [
        linking.company_assignment,
        report.saved_view_kpis,
        report.risk_vs_response,
        analysis.targeted_intervention_gap,
        analysis.intervention_before_after,
        analysis.monthly_intervention_spend,
    ],
)
def test_queries_use_equi_joins_and_no_python_udfs(spark, tiny_dir, query):
    plan = get_physical_plan(query(spark, tiny_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)


@pytest.mark.parametrize(
    "query",
    [
        report.company_overview,
        report.company_profile,
        report.executive_table,
        report.level_composition,
        report.recovery_profile,
        report.risk_vs_response,
        report.saved_view_kpis,
    ],
)
def test_reports_scan_once_for_threshold_and_once_for_aggregation(
    spark, tiny_dir, monkeypatch, query
):
    respondents_df = DataFolder(spark, tiny_dir).respondents
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for record_batch in batches:
            rows_read.add(record_batch.num_rows)
            yield record_batch

    monkeypatch.setattr(
        DataFolder,
        "respondents",
        respondents_df.mapInArrow(count_rows, respondents_df.schema),
    )
    with temporary_settings(spark, {SMALL_INPUT_BYTES: "0"}):
        result_df = query(spark, tiny_dir)
    assert result_df.collect() and rows_read.value == 2 * respondents_df.count()
    assert "MapInArrow" not in get_physical_plan(result_df)


def test_country_rankings_apply_top_n_limit_before_shuffle(spark, tiny_dir):
    plan = get_physical_plan(analysis.country_top_companies(spark, tiny_dir))
    assert "row_number(), 12, Partial" in plan


def test_cube_does_not_shuffle_company_level_subtotals(spark, tiny_dir, as_if_large):
    data = DataFolder(spark, tiny_dir)
    plan = get_physical_plan(
        build_risk_cube(add_risk_flag(data.respondents, 3.0), data.companies)
    )
    shuffles = re.findall(r"hashpartitioning\(.*", plan)
    assert shuffles and not any(
        "company_id" in keys and "rolled_up" in keys for keys in shuffles
    )


def test_cube_partition_count_scales_with_subtotal_count(spark, tiny_dir):
    data = DataFolder(spark, tiny_dir)
    flagged_df = add_risk_flag(data.respondents, 3.0)
    dimensions_df = flagged_df.select(
        "company_id", "job_role", "company_size", "work_mode", "burnout_level"
    )
    num_subtotals = 8 * dimensions_df.distinct().count()
    with temporary_settings(
        spark, {SMALL_INPUT_BYTES: "0", TASK_ROWS: str(num_subtotals // 20)}
    ):
        cube_df = build_risk_cube(flagged_df, data.companies)
    partition_count_pattern = (
        r"hashpartitioning\(company_id.*, (\d+)\), REPARTITION_BY_NUM"
    )
    assert re.findall(partition_count_pattern, get_physical_plan(cube_df)) == [
        "32",
        "32",
    ]
    assert_same_table(cube_df, build_risk_cube(flagged_df, data.companies))


def test_control_totals_avoid_bucketed_scan(spark, tiny_dir):
    assert "Bucketed: true" not in get_physical_plan(
        batch.context_tables_publish(spark, tiny_dir)
    )


def test_prefiltering_does_not_change_stress_sample(spark, sample_dir, request):
    expected_df = report.stress_sample(spark, sample_dir)
    request.getfixturevalue("as_if_large")
    assert_same_table(report.stress_sample(spark, sample_dir), expected_df)
