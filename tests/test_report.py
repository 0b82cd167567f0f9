"""Tests for report filters, edge cases and row ordering."""

from functools import partial

import pytest

from emberline.operators import company_panels, people_panels
from emberline.operators.views import FilterSelection, select_view
from emberline.plans.report import publish_report
from emberline.queries import report
from emberline.session import run_concurrently, temporary_settings
from emberline.sources.tables import DataFolder
from tests import rows
from tests.compare import assert_same_table, get_tolerance
from tests.rows import collect_by_key, make_df, values
from tests.scale import LARGE_INPUT_CONF

NARROW_SELECTION = FilterSelection(
    work_modes=["Remote", "Onsite"],
    countries=["Valdoria"],
    intervention_statuses=["Paused"],
)


def test_published_datasets_match_corresponding_queries(spark, messy_dir, output):
    direct_release = publish_report(
        DataFolder(spark, messy_dir), output, NARROW_SELECTION
    )
    with temporary_settings(spark, LARGE_INPUT_CONF):
        preaggregated_release = publish_report(
            DataFolder(spark, messy_dir), output, NARROW_SELECTION
        )

    def assert_dataset_matches(name: str) -> None:
        query = (
            report.factor_contrast
            if name == "driver_contrast"
            else getattr(report, name)
        )
        assert not direct_release.read(name).isEmpty()
        assert_same_table(
            direct_release.read(name), query(spark, messy_dir, NARROW_SELECTION)
        )
        assert_same_table(
            preaggregated_release.read(name),
            direct_release.read(name),
            get_tolerance(name),
        )

    assert len(direct_release.names) == 14
    run_concurrently(
        spark, *(partial(assert_dataset_matches, name) for name in direct_release.names)
    )


def test_empty_view_yields_zero_kpis_and_no_other_rows(spark, tmp_path, output):
    data_dir = rows.write_dataset(
        tmp_path, respondents=[rows.make_respondent(1)], companies=[rows.company("A")]
    )
    release = publish_report(
        DataFolder(spark, data_dir), output, FilterSelection(job_roles=["Nobody"])
    )
    assert values(release.read("view_kpis")) == [
        (1, 0, 0, 0, 0, "0", "0.0%", "0.0%", "$0k")
    ]
    assert [name for name in release.names if not release.read(name).isEmpty()] == [
        "view_kpis"
    ]


def test_report_requires_companies_table(spark, tmp_path, output):
    data_dir = rows.write_dataset(tmp_path, respondents=[rows.make_respondent(1)])
    with pytest.raises(FileNotFoundError, match="companies"):
        publish_report(DataFolder(spark, data_dir), output)


def test_status_filter_selects_companies_without_filtering_their_context(
    spark, tmp_path
):
    statuses = {"1": "Paused", "2": "Paused", "3": "Active"}
    data_dir = rows.write_dataset(
        tmp_path,
        respondents=[rows.make_respondent(*pair) for pair in enumerate("AAB")],
        companies=map(rows.company, "AB"),
        interventions=[
            rows.intervention(key, status=status) for key, status in statuses.items()
        ],
    )
    kpis_df = report.view_kpis(
        spark, data_dir, FilterSelection(intervention_statuses=["Paused"])
    )
    assert values(kpis_df, "total_rows", "view_rows", "monthly_investment") == [
        (3, 2, 100)
    ]


def test_empty_filters_and_status_filter_without_interventions_are_ignored(spark):
    respondents_df = rows.table(
        spark, "respondents", [rows.make_respondent(1, burnout_level=None)]
    )
    selection = FilterSelection(
        burnout_levels=[], countries=[], intervention_statuses=["Active"]
    )
    assert (
        select_view(
            respondents_df, selection, None, rows.table(spark, "interventions", [])
        ).count()
        == 1
    )


def test_filter_rejects_string_instead_of_list():
    with pytest.raises(TypeError):
        FilterSelection(work_modes="Remote")


def test_risk_category_upper_bounds_are_inclusive(spark):
    high_risk_counts = {"A": 27, "B": 28, "C": 32, "D": 33}
    respondents = [
        rows.make_respondent(i, company_id, score=float(i < high_risk_count))
        for company_id, high_risk_count in high_risk_counts.items()
        for i in range(100)
    ]
    view_df = rows.table(spark, "respondents", respondents).selectExpr(
        "*", "int(burnout_score) AS high_burnout_risk"
    )
    rollup_df = company_panels.company_rollup(
        view_df, rows.table(spark, "companies", [])
    )
    below, similar, above = company_panels.RISK_CATEGORIES
    assert values(rollup_df.orderBy("company_id"), "risk_category") == [
        below,
        below,
        similar,
        above,
    ]


def test_dominant_level_ties_resolve_to_lower_level(spark):
    levels = [("A", "High"), ("A", "Moderate"), ("A", "odd"), ("B", "low"), ("C", None)]
    distribution_df = company_panels.burnout_level_distribution(
        make_df(spark, "company_id STRING, burnout_level STRING", levels)
    )
    assert collect_by_key(
        distribution_df, "company_id", "high_share", "dominant_burnout_level"
    ) == {
        "A": (0.5, "Moderate"),
        "B": (None, "Low"),
    }


@pytest.mark.parametrize(
    ("query", "order"),
    [
        (report.factor_contrast, "delta"),
        (report.action_mix, "-actions"),
        (report.experience_risk, "band_order"),
        (report.monthly_trend, "period_month"),
        (
            report.level_composition,
            "struct(coalesce(level_order, 4), respondents_level)",
        ),
        (report.executive_table, "-high_risk_rate"),
    ],
)
def test_rows_are_sorted_in_display_order(spark, messy_dir, query, order):
    sort_keys = values(query(spark, messy_dir).selectExpr(order))
    assert len(sort_keys) > 1 and sort_keys == sorted(sort_keys)


def test_display_headers_default_to_column_name(spark, messy_dir):
    headers = report.executive_table(spark, messy_dir, display_headers=True).columns
    assert {"Riesgo alto %", "burnout_avg"} <= set(headers)


def test_stress_sample_has_exact_size_and_is_uniform_and_reproducible(
    spark, sample_dir
):
    data = DataFolder(spark, sample_dir)
    sample_df = report.stress_sample(spark, sample_dir)
    repartitioned_df = data.respondents.repartition(7)
    assert_same_table(
        people_panels.stress_sample(repartitioned_df, data.companies), sample_df
    )

    population_df = data.respondents.join(
        data.companies.drop("company_size"), "company_id", "left"
    )
    assert sample_df.exceptAll(population_df.select(sample_df.columns)).isEmpty()
    population_pdf = population_df.orderBy("respondent_id").toPandas()
    population_pdf["tenth"] = population_pdf.index * 10 // len(population_pdf)
    sample_pdf = population_pdf[
        population_pdf.respondent_id.isin(values(sample_df, "respondent_id"))
    ]
    assert len(sample_pdf) == 6000
    for column in ("work_mode", "company_id", "tenth"):
        proportions = [
            pdf[column].value_counts(normalize=True)
            for pdf in (sample_pdf, population_pdf)
        ]
        assert proportions[0].sub(proportions[1], fill_value=0).abs().max() < 0.035


def test_stress_sample_returns_all_rows_of_small_view(spark, messy_dir):
    assert report.stress_sample(spark, messy_dir).count() == 600
