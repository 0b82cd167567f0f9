"""Tests comparing statistical estimates with exact results computed locally."""

import math
import random

import numpy as np
import pandas as pd
import pytest

from emberline.errors import ConvergenceError
from emberline.models import (
    bootstrap,
    impact,
    raking,
    regression,
    sampling,
    shrinkage,
    sketches,
)
from emberline.models.role_effects import fit_company_role_effects
from emberline.operators.risk import flag_high_risk
from emberline.queries import estimates
from emberline.sources.tables import DataFolder
from emberline.storage.releases import resolve_current_path, read_document
from emberline.vocabulary import COMPANY_SIZES, RISK_FACTORS, WORK_MODES
from tests import rows
from tests.compare import assert_same_table, create_duckdb_connection
from tests.rows import collect_by_key, values


def test_approx_thresholds_are_within_rank_tolerance(spark, sample_dir, people):
    countries_pdf = pd.read_parquet(f"{sample_dir}/companies.parquet")[
        ["company_id", "country"]
    ]
    scores_by_country = dict(
        list(people.merge(countries_pdf).groupby("country").burnout_score)
    )
    scores_by_country[None] = people.burnout_score
    estimated = estimates.approx_risk_thresholds(spark, sample_dir).collect()
    assert len(estimated) == 5 * len(scores_by_country)
    for row in estimated:
        scores = scores_by_country[row.country]
        tolerance = 0.001 + 1 / len(scores)
        assert (row.respondents, row.scope) == (
            len(scores),
            "country" if row.country else "all",
        )
        assert (scores < row.threshold).mean() - tolerance <= row.pct / 100
        assert (scores <= row.threshold).mean() + tolerance >= row.pct / 100


def test_approx_distinct_counts_for_all_months_and_month_range(
    spark, sample_dir, output
):
    all_months_df = estimates.approx_distinct_respondents(spark, sample_dir, output)
    sketches_df = spark.read.parquet(
        f"{resolve_current_path(spark, output)}/sketches.parquet"
    )
    month_range_df = sketches.estimate_participation(sketches_df, "2026-03", "2026-05")
    for estimated_df, month_bounds in [
        (all_months_df, "1 AND 12"),
        (month_range_df, "3 AND 5"),
    ]:
        exact = create_duckdb_connection(sample_dir).sql(
            f"""
            SELECT ['month_country', 'month', 'country', 'all'][grouping(label, country) + 1],
                   label, country, count(*),
                   count(DISTINCT respondent_id), count(DISTINCT company_id)
            FROM (SELECT *, strftime(submitted_at, '%Y-%m') AS label FROM response_feed)
            LEFT JOIN companies USING (company_id)
            WHERE month(submitted_at) BETWEEN {month_bounds} GROUP BY CUBE (label, country)"""
        )
        expected = {
            row[:3]: (row[3], pytest.approx(row[4:], rel=0.05, abs=3))
            for row in exact.fetchall()
        }
        assert {
            row[:3]: (row[3], row[4:]) for row in estimated_df.collect()
        } == expected


def test_sampled_risk_has_exact_quotas_and_rates_within_tolerance(
    spark, sample_dir, people
):
    segments = people.groupby(["job_role", "work_mode"]).flag
    estimated = estimates.sampled_segment_risk(spark, sample_dir).collect()
    assert len(estimated) == segments.ngroups
    for row in estimated:
        flags = segments.get_group((row.job_role, row.work_mode))
        quota = min(len(flags), max(200, math.ceil(len(flags) / 10)))
        tolerance = 1e-12 if quota == len(flags) else 3 / math.sqrt(quota)
        assert row[2:] == (
            len(flags),
            quota,
            pytest.approx(flags.mean(), abs=tolerance),
        )


def test_stratified_sample_is_partition_independent_and_weights_sum_to_population(
    spark, sample_dir, request
):
    population_df = DataFolder(spark, sample_dir).respondents.select(
        "respondent_id", *sampling.SEGMENT_COLUMNS
    )
    weights = collect_by_key(
        sampling.stratified_sample(population_df), "respondent_id", "weight"
    )
    assert sum(weights.values()) == pytest.approx(population_df.count())
    request.getfixturevalue("as_if_large")
    resampled_df = sampling.stratified_sample(population_df.repartition(5))
    assert collect_by_key(resampled_df, "respondent_id", "weight") == weights


def test_bootstrap_intervals_match_normal_approximation(spark, sample_dir, people):
    intervals_df = estimates.factor_contrast_bootstrap(spark, sample_dir)
    actual = collect_by_key(intervals_df, "driver", "delta", "ci_low", "ci_high")
    for factor in RISK_FACTORS:
        groups = people.groupby("flag")[factor]
        delta = groups.mean().diff().iloc[1]
        std_error = math.sqrt((groups.var() / groups.count()).sum())
        assert actual[factor][0] == pytest.approx(delta, abs=1e-9)
        expected = (delta - 1.96 * std_error, delta + 1.96 * std_error)
        assert actual[factor][1:] == pytest.approx(expected, abs=std_error)
    repartitioned_df = flag_high_risk(
        DataFolder(spark, sample_dir).respondents
    ).repartition(3)
    assert_same_table(
        bootstrap.bootstrap_contrast_intervals(repartitioned_df), intervals_df
    )


def test_bootstrap_interval_is_null_for_small_samples(spark):
    respondents = [
        rows.make_respondent(n, score=n, sleep_hours=None, stress_level=n)
        for n in range(40)
    ]
    intervals_df = bootstrap.bootstrap_contrast_intervals(
        flag_high_risk(rows.table(spark, "respondents", respondents))
    )
    actual = collect_by_key(intervals_df, "driver", "delta", "ci_low")
    assert (actual["sleep_hours"], actual["stress_level"]) == ((None, None), (20, None))


def test_raking_matches_both_margins_with_multiplicative_weights(spark, sample_dir):
    cells_pdf = estimates.survey_raking_weights(spark, sample_dir).toPandas()
    survey_pdf = pd.read_parquet(f"{sample_dir}/survey.parquet")
    survey_pdf = survey_pdf[
        survey_pdf.company_size.isin(COMPANY_SIZES)
        & survey_pdf.work_mode.isin(WORK_MODES)
    ]
    assert cells_pdf.converged.all()
    for margin in ("company_size", "work_mode"):
        target_shares = survey_pdf[margin].value_counts(normalize=True).to_dict()
        actual_shares = cells_pdf.groupby(margin).weighted_share.sum().to_dict()
        assert actual_shares == pytest.approx(target_shares, abs=1e-9)
    unweighted_share = cells_pdf.respondents / cells_pdf.respondents.sum()
    assert np.allclose(cells_pdf.weight * unweighted_share, cells_pdf.weighted_share)
    weights = cells_pdf.pivot(
        index="company_size", columns="work_mode", values="weight"
    )
    assert np.linalg.matrix_rank(weights, tol=1e-9) == 1


def test_raking_reports_non_convergence_for_infeasible_margins(spark):
    survey_df = rows.table(
        spark, "survey", [rows.answers(company_size=size) for size in COMPANY_SIZES]
    )
    weights_df = raking.compute_raking_weights(
        survey_df.where("company_size = 'MNC'"), survey_df
    )
    assert values(weights_df, "company_size", "converged") == [("MNC", False)]


def test_shrinkage_satisfies_estimating_equation(spark, sample_dir, people):
    shrunk_pdf = (
        estimates.company_risk_shrinkage(spark, sample_dir)
        .toPandas()
        .set_index("company_id")
    )
    rate = people.groupby("company_id").flag.mean()[shrunk_pdf.index]
    between_var = shrunk_pdf.between_variance.iloc[0]
    prior = shrunk_pdf.prior_rate.iloc[0]
    total_var = people.flag.var(ddof=0) / shrunk_pdf.respondents + between_var
    assert between_var > 0
    assert prior == pytest.approx(np.average(rate, weights=1 / total_var), rel=1e-10)
    assert ((rate - prior) ** 2 / total_var).sum() == pytest.approx(
        len(rate) - 1, rel=1e-10
    )
    assert np.allclose(
        shrunk_pdf.shrunk_rate, prior + (rate - prior) * between_var / total_var
    )


@pytest.mark.parametrize(("scores", "rate"), [([5, 5, 5, 5], 1), ([1, 1, 9, 9], 0.5)])
def test_identical_company_rates_shrink_fully_to_prior(spark, scores, rate):
    respondents = [
        rows.make_respondent(n, "AB"[n % 2], score) for n, score in enumerate(scores)
    ]
    shrunk_df = shrinkage.shrink_company_risk(
        flag_high_risk(rows.table(spark, "respondents", respondents))
    )
    assert values(shrunk_df, "between_variance", "shrunk_rate") == [(0, rate)] * 2


def test_role_effects_with_multiple_connected_components(spark):
    rng = random.Random(4)
    components = [["Ap", "Aq", "Bq", "Br", "Cr", "Cs"], ["Dt", "Du", "Eu"], ["Fv"]]
    cells = [
        cell
        for component in components
        for cell in component
        for _ in range(rng.randrange(1, 9))
    ]
    respondents = [
        rows.make_respondent(n, company, rng.uniform(1, 10), job_role=role)
        for n, (company, role) in enumerate(cells)
    ]
    fit = fit_company_role_effects(rows.table(spark, "respondents", respondents))
    adjusted_avgs = collect_by_key(fit.values, "factor_value", "adjusted_avg")
    pdf = pd.DataFrame(respondents)
    grand_mean = pdf.burnout_score.mean()
    role_avgs = pdf.job_role.map(adjusted_avgs)
    residuals = pdf.burnout_score - (
        pdf.company_id.map(adjusted_avgs) + role_avgs - grand_mean
    )
    for factor in (pdf.company_id, pdf.job_role):
        assert residuals.groupby(factor).sum().abs().max() < 1e-8
    for component in components:
        assert role_avgs[np.isin(cells, component)].mean() == pytest.approx(grand_mean)
    with pytest.raises(ConvergenceError):
        fit_company_role_effects(
            rows.table(spark, "respondents", respondents), max_iterations=1
        )


def test_role_effects_report_convergence(spark, sample_dir, people, output):
    effects_df = estimates.company_role_effects(spark, sample_dir, output)
    assert read_document(spark, resolve_current_path(spark, output), "fit")["converged"]
    raw_avgs = collect_by_key(
        effects_df.where("factor = 'role'"), "factor_value", "raw_avg"
    )
    assert raw_avgs == pytest.approx(
        people.groupby("job_role").burnout_score.mean().to_dict()
    )


def test_regression_matches_numpy(spark, sample_dir, people):
    fitted_pdf = estimates.burnout_score_regression(spark, sample_dir).toPandas()
    for mode, group_pdf in people.dropna(subset=list(RISK_FACTORS)).groupby(
        "work_mode"
    ):
        design_matrix = group_pdf.assign(intercept=1.0)[["intercept", *RISK_FACTORS]]
        coefficients, (ss_residual,), *_ = np.linalg.lstsq(
            design_matrix, group_pdf.burnout_score
        )
        terms_pdf = (
            fitted_pdf[fitted_pdf.work_mode == mode]
            .set_index("term")
            .loc[design_matrix.columns]
        )
        assert terms_pdf.coefficient.tolist() == pytest.approx(coefficients, rel=1e-8)
        assert set(terms_pdf.rows_used) == {len(group_pdf)}
        ss_total = len(group_pdf) * group_pdf.burnout_score.var(ddof=0)
        assert np.allclose(terms_pdf.r_squared, 1 - ss_residual / ss_total)


def test_degenerate_regressions_and_correlations(spark):
    rng, respondents = random.Random(5), []
    for mode, size in {
        "flat score": 40,
        "collinear": 40,
        "constant": 40,
        "few": 29,
    }.items():
        for _ in range(size):
            overrides = {name: rng.uniform(1, 10) for name in [*RISK_FACTORS, "score"]}
            overrides |= {
                "flat score": {"score": 0.1},
                "collinear": {"overtime_hours": overrides["work_hours_per_week"] - 40},
                "constant": {"sleep_hours": 0.1},
            }.get(mode, {"age": None})
            respondents.append(
                rows.make_respondent(len(respondents), work_mode=mode, **overrides)
            )
    respondents_df = rows.table(spark, "respondents", respondents).repartition(7)
    terms_df = regression.fit_score_regression(respondents_df)
    assert values(terms_df, "work_mode", "r_squared") == [("flat score", None)] * 7
    correlations = {
        row[:2]: row[2:]
        for row in regression.compute_score_correlations(respondents_df).collect()
    }
    assert correlations["flat score", "sleep_hours"] == (40, None, 0)
    assert correlations["constant", "sleep_hours"] == (40, None, None)
    assert correlations["few", "age"] == (0, None, None)


def test_recovers_true_programme_effect_despite_trend_and_selection_bias(spark):
    rng = random.Random(6)
    true_effects = {"Helpful": -6.0, "Useless": 0.0}
    operations, interventions = [], []
    for i in range(300):
        intervention_type = [*true_effects, None][i % 3]
        start_month = rng.randrange(4, 9)
        baseline = rng.uniform(40, 50) + (15 if intervention_type else 0)
        if intervention_type:
            overrides = {
                "intervention_type": intervention_type,
                "start_month": f"2026-{start_month:02d}",
            }
            interventions.append(rows.intervention(f"I{i}", f"C{i}", **overrides))
        for month in range(1, 13):
            effect = true_effects.get(intervention_type, 0) * (month > start_month)
            pressure = baseline + month + rng.gauss(0, 2) + effect
            operations.append(rows.operations(f"C{i}", f"2026-{month:02d}", pressure))
    respondents = [rows.make_respondent(i, f"C{i}") for i in range(300)]
    malformed_intervention = rows.intervention("odd", start_month="soon")
    effects = impact.estimate_programme_effects(
        flag_high_risk(rows.table(spark, "respondents", respondents)),
        rows.table(spark, "companies", (rows.company(f"C{n}") for n in range(300))),
        rows.table(spark, "interventions", [*interventions, malformed_intervention]),
        rows.table(
            spark,
            "monthly_operations",
            [*operations, rows.operations("C0", "2026-1", None)],
        ),
    ).collect()
    assert {row.intervention_type: row.measured for row in effects} == dict.fromkeys(
        true_effects, 100
    )
    for row in effects:
        assert (
            row.ci_low
            < true_effects[row.intervention_type]
            < row.ci_high
            < row.ci_low + 1.5
        )
        assert row.impact_gap == pytest.approx(-row.effect / row.pressure_before - 0.1)
