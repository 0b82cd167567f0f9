"""Example-based tests for the analyses outside the main report."""

from emberline.operators import programmes, segments, tallies, trends
from emberline.operators.risk import add_risk_flag
from emberline.sources.tables import DataFolder
from tests import rows
from tests.compare import assert_same_table
from tests.rows import collect_by_key, values


def _make_all_flagged_df(spark, respondents):
    return add_risk_flag(rows.table(spark, "respondents", respondents), threshold=0.0)


def test_preaggregated_input_matches_row_level_aggregation(spark, messy_dir):
    flagged_df = add_risk_flag(DataFolder(spark, messy_dir).respondents, threshold=7.0)
    preaggregated_df = tallies.preaggregate(flagged_df, "job_role", "burnout_level")
    assert_same_table(
        tallies.aggregate_risk_by(preaggregated_df, "job_role"),
        tallies.aggregate_risk_by(flagged_df, "job_role"),
    )


def test_single_small_group_also_suppresses_next_smallest(spark):
    group_sizes = {"Ax": 4, "Ay": 5, "Az": 5, "Bx": 1, "By": 2, "Bz": 5, "Cx": 5}
    respondents = [
        rows.make_respondent(i, company, job_role=role)
        for (company, role), size in group_sizes.items()
        for i in range(size)
    ]
    unsuppressed_df = segments.suppress_small_groups(
        _make_all_flagged_df(spark, respondents)
    ).dropna()
    assert sorted(values(unsuppressed_df, "company_id", "job_role")) == [
        ("A", "z"),
        ("B", "z"),
        ("C", "x"),
    ]


def test_targeting_gap_counts_respondent_once_across_interventions(spark):
    respondents = [
        rows.make_respondent(1),
        rows.make_respondent(2, job_role="QA Engineer", work_mode="Onsite"),
    ]
    interventions = [
        rows.intervention("1", target_role="DevOps"),
        rows.intervention("2", target_work_mode="Remote"),
        rows.intervention("3", target_role=None),
        rows.intervention("4", status="Paused"),
    ]
    gap_df = programmes.compute_targeting_gap(
        _make_all_flagged_df(spark, respondents),
        rows.table(spark, "interventions", interventions),
    )
    assert values(gap_df) == [("A", 2, 1, 1, 0.5, 3)]


def test_monthly_spend_is_clipped_to_calendar_range(spark):
    month_ranges = [
        ("2024-01", "2025-07"),
        ("2026-05", None),
        ("2026-05", "open"),
        ("2026-03", "2026-02"),
    ]
    interventions = [
        rows.intervention(str(i), start_month=start, end_month=end)
        for i, (start, end) in enumerate(month_ranges)
    ]
    spend_df = programmes.compute_monthly_spend(
        rows.table(spark, "interventions", interventions),
        rows.table(spark, "companies", []),
    )
    assert collect_by_key(spend_df, "period_month", "started", "monthly_cost") == {
        "2025-07": (0, 100),
        "2026-05": (1, 100),
        "2026-06": (0, 100),
    }


def test_missing_month_resets_above_peer_streak(spark):
    pressure_by_month = {"2025-12": 60.0, "2026-01": 70.0, "2026-03": 90.0}
    operations = [rows.operations("A", *item) for item in pressure_by_month.items()]
    operations += [rows.operations("B", month, 20.0) for month in pressure_by_month]
    trend_df = trends.compute_rolling_trend(
        rows.table(spark, "monthly_operations", operations)
    )
    company_df = trend_df.filter("company_id = 'A'").orderBy("period_month")
    expected = [(None, 60, 1), (60, 65, 2), (None, 80, 1)]
    assert (
        values(company_df, "previous_pressure", "pressure_3m", "months_above")
        == expected
    )


def test_history_and_as_of_snapshots_agree_on_delete_and_reinsert(spark):
    base_df = rows.table(spark, "interventions", [rows.intervention("X")])
    change_log = [
        rows.change(1, "X", at=0.999, monthly_cost=7.0),
        rows.make_delete_event(2, "X", at=1),
        rows.change(3, "X", at=2, status=None),
    ]
    changes_df = rows.table(spark, "intervention_changes", change_log * 2)
    history_df = programmes.build_status_history(base_df, changes_df)
    assert collect_by_key(
        history_df, "version_no", "status", "is_deleted", "is_current"
    ) == {
        1: ("Active", False, False),
        2: (None, True, False),
        3: (None, False, True),
    }
    snapshots = (
        programmes.interventions_as_of(base_df, changes_df, rows.day_offset(n).date())
        for n in (-1, 0, 1)
    )
    assert [values(snapshot_df, "monthly_cost") for snapshot_df in snapshots] == [
        [100],
        [7],
        [],
    ]
