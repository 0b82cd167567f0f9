"""Tests for the planning rules: a worked example, output rounding and sampling distributions."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import concat, lit

from emberline import schemas
from emberline.functions.months import Calendar
from emberline.operators import planning
from emberline.queries import planning as queries
from emberline.queries.shared_sql import FLAGGED_CTE
from emberline.sources.tables import DataFolder
from emberline.storage.releases import resolve_current_path
from tests.compare import assert_matches_sql, assert_same_table
from tests.rows import collect_by_key, make_df, values

NUM_DRAWS = 20_000
MODE_SHARES = {"All": 0.46, "Remote": 0.18, "Hybrid": 0.25, "Onsite": 0.11}


def _score_pressure(spark, *measures):
    schema = (
        "company_id STRING, company_size STRING, high_burnout_risk_rate DOUBLE,"
        " overtime_avg DOUBLE, manager_support_avg DOUBLE, sleep_hours_avg DOUBLE"
    )
    return planning.score_pressure(make_df(spark, schema, [("A", "Large", *measures)]))


def _make_programmes_df(spark, **columns):
    ids_df = spark.range(NUM_DRAWS).select(
        concat(lit("INT-"), "id").alias("intervention_id")
    )
    return ids_df.withColumns({name: lit(value) for name, value in columns.items()})


def _assert_shares(samples: list, expected: dict):
    shares = {value: count / len(samples) for value, count in Counter(samples).items()}
    assert shares == pytest.approx(expected, abs=2 / math.sqrt(len(samples)))


def test_intervention_plan_matches_worked_example(spark):
    scored_df = _score_pressure(spark, 0.25, 4.5, 5.5, 6.5)
    assert values(scored_df, "pressure", "intervention_count") == [
        (pytest.approx(0.9), 3)
    ]
    plan_df = planning.round_for_publishing(planning.plan_interventions(scored_df))
    assert plan_df.columns == schemas.INTERVENTIONS.names
    row = plan_df.filter("intervention_id = 'INT-001-02'").first()
    assert (row.intervention_type, row.start_month) == (
        "Mental health support",
        "2026-01",
    )
    assert (row.coverage_percent, row.expected_impact) == (53.0, 0.095)
    assert row.monthly_cost == 7427.71


@pytest.mark.parametrize(
    ("measures", "expected"),
    [
        ((1.0, 9, 1, 1), (1.6, 4)),
        ((0.0, 9, None, None), (0.5, 1)),
        ((1.0, None, 1, 1), (None, 1)),
    ],
)
def test_pressure_is_capped_and_requires_only_overtime(spark, measures, expected):
    assert values(
        _score_pressure(spark, *measures), "pressure", "intervention_count"
    ) == [expected]


def test_seasonality_follows_month_of_year_in_custom_calendar(spark):
    scored_df = _score_pressure(spark, 0.0, 0.0, 5, 7)
    operations_df = planning.project_operations(
        scored_df, Calendar.between("2027-12", "2028-01")
    )
    expected = {"2027-12": 45 + 28 * 0.10, "2028-01": 45 + 28 * 0.05}
    assert collect_by_key(
        operations_df, "period_month", "deadline_pressure_index"
    ) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("kind", "roles"),
    [
        ("Focus for every Manager", ["All roles"]),
        ("Meeting load reduction", ["Product Manager"]),
        (
            "Workload triage",
            ["Software Engineer", "Backend Developer", "DevOps", "QA Engineer"],
        ),
        (
            "overtime",
            ["All roles", "Data Scientist", "ML Engineer", "Frontend Developer"],
        ),
        (None, ["All roles", "Data Scientist", "ML Engineer", "Frontend Developer"]),
    ],
)
def test_roles_and_work_modes_are_sampled_independently_by_type(spark, kind, roles):
    targets_df = planning.add_targets(
        _make_programmes_df(spark, intervention_type=kind)
    )
    expected = {
        (role, mode): share / len(roles)
        for role in roles
        for mode, share in MODE_SHARES.items()
    }
    _assert_shares(values(targets_df, "target_role", "target_work_mode"), expected)


@pytest.mark.parametrize(("risk", "active"), [(0.0, 0.38), (0.9, 0.83)])
def test_higher_risk_increases_active_status_probability(spark, risk, active):
    status_df = planning.add_status(
        _make_programmes_df(spark, high_burnout_risk_rate=risk)
    )
    weights = {"Active": active, "Planned": 0.30, "Completed": 0.22, "Paused": 0.10}
    expected = {
        status: weight / sum(weights.values()) for status, weight in weights.items()
    }
    _assert_shares(values(status_df, "status"), expected)


def test_durations_are_uniform_and_capped_at_calendar_end(spark):
    end_months = values(
        planning.add_schedule(_make_programmes_df(spark, slot=0)), "end_month"
    )
    _assert_shares(
        end_months,
        {"2026-03": 1 / 6, "2026-04": 1 / 6, "2026-05": 1 / 6, "2026-06": 1 / 2},
    )


def test_existing_interventions_get_slot_start_month_and_active_probability(
    spark, messy_dir, either_plan
):
    proposed_df = queries.intervention_status_schedule(spark, messy_dir)
    expected_sql = f"""
        WITH {FLAGGED_CTE}
        SELECT intervention_id, company_id,
               row_number() OVER (PARTITION BY company_id ORDER BY intervention_id)::INT - 1
                   AS slot,
               least(strftime(DATE '2025-12-01' + to_months(slot), '%Y-%m'), '2026-06')
                   AS proposed_start,
               active / (active + 0.62) AS active_probability
        FROM interventions JOIN (
            SELECT company_id, 0.38 + least(avg(flag), 0.45) AS active FROM flagged GROUP BY ALL
        ) USING (company_id)"""
    assert_matches_sql(
        proposed_df.drop("proposed_end", "proposed_status"), expected_sql, messy_dir
    )


def test_proposed_targets_are_deterministic_per_seed(spark, messy_dir):
    baseline, same_seed, other_seed = (
        sorted(values(queries.intervention_target_allocation(spark, messy_dir, seed)))
        for seed in (1, 1, 2)
    )
    assert baseline == same_seed != other_seed and len(baseline) == 70


@pytest.mark.parametrize(
    ("query", "name"),
    [
        (queries.intervention_budget, "budget"),
        (queries.operations_projection, "monthly_operations"),
    ],
)
def test_published_tables_match_rounded_query_results(
    spark, messy_dir, output, query, name
):
    unrounded_df = query(spark, messy_dir, output)
    published_df = spark.read.parquet(
        f"{resolve_current_path(spark, output)}/{name}.parquet"
    )
    assert_same_table(published_df, planning.round_for_publishing(unrounded_df))


def test_full_plan_matches_component_queries(spark, messy_dir):
    plan_df = queries.planned_interventions(spark, messy_dir)
    assert plan_df.dtypes == DataFolder(spark, messy_dir).interventions.dtypes
    assert all(
        start <= end for start, end in values(plan_df, "start_month", "end_month")
    )
    components_df = queries.intervention_plan(spark, messy_dir).join(
        queries.intervention_budget(spark, messy_dir), ["company_id", "slot"]
    )
    expected_df = planning.round_for_publishing(components_df.drop("slot"))
    assert_same_table(plan_df.select(expected_df.columns), expected_df)
