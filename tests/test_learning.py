"""Tests for the ML models: held-out accuracy, data leakage and edge-case input."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, lit, when

from emberline.errors import DataQualityError
from emberline.models import classifiers, forecast, imputation
from emberline.models.clusters import cluster_working_conditions
from emberline.models.linear import is_held_out
from emberline.operators.risk import flag_high_risk
from emberline.plans.training import load_model
from emberline.queries import learning
from emberline.queries.analysis_sql import MONTHLY_PRESSURE
from emberline.sources.tables import DataFolder
from emberline.storage.releases import resolve_current_path, read_document
from emberline.vocabulary import BURNOUT_LEVELS, RISK_FACTORS
from tests import rows
from tests.compare import assert_same_table, create_duckdb_connection
from tests.rows import collect_by_key, values

EDGE_CASE_RESPONDENTS = [
    {"respondent_id": "blank"},
    rows.make_respondent(2, job_role="Unheard of", age=1e300),
]


def _roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (1 - labels).sum()
    return (scores.rank()[labels == 1].mean() - (positives + 1) / 2) / negatives


def test_risk_classifier_beats_stress_baseline_and_reloads(
    spark, sample_dir, people, output
):
    predictions_df = learning.high_risk_classifier(spark, sample_dir, output)
    scored = people.merge(predictions_df.toPandas(), on=["respondent_id", "held_out"])
    assert (
        len(scored) == len(people) and (scored.flag == scored.high_burnout_risk).all()
    )
    test_set = scored[scored.held_out]
    auc = _roc_auc(test_set.risk_probability, test_set.flag)
    stress_baseline = test_set.stress_level.fillna(
        scored[~scored.held_out].stress_level.mean()
    )
    assert auc > _roc_auc(stress_baseline, test_set.flag) + 0.01
    assert test_set.risk_probability.mean() == pytest.approx(
        test_set.flag.mean(), abs=0.02
    )
    metrics = read_document(
        spark, resolve_current_path(spark, output), "held_out_quality"
    )
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=1e-3)

    model = load_model(spark, output)
    rescored_df = classifiers.predict_risk(
        model, DataFolder(spark, sample_dir).respondents
    )
    columns = ["respondent_id", "risk_probability"]
    assert_same_table(rescored_df.select(columns), predictions_df.select(columns))
    edge_case_df = classifiers.predict_risk(
        model, rows.table(spark, "respondents", EDGE_CASE_RESPONDENTS)
    )
    assert all(
        0 < probability < 1 for probability in values(edge_case_df, "risk_probability")
    )


def test_level_classifier_recalls_minority_class_and_reloads(spark, sample_dir, output):
    predictions_df = learning.burnout_level_classifier(spark, sample_dir, output)
    test_set = predictions_df.where("held_out").toPandas()
    recall = (
        (test_set.predicted_level == test_set.known_level)
        .groupby(test_set.known_level)
        .mean()
    )
    assert set(recall.index) == set(BURNOUT_LEVELS) and recall.min() > 0.5
    counts_df = spark.read.parquet(
        f"{resolve_current_path(spark, output)}/held_out_counts.parquet"
    )
    assert sum(values(counts_df, "respondents")) == len(test_set)

    model = load_model(spark, output)
    rescored_df = classifiers.predict_level(
        model, DataFolder(spark, sample_dir).respondents
    )
    assert_same_table(
        *(
            df.select("respondent_id", "predicted_level")
            for df in (rescored_df, predictions_df)
        )
    )
    edge_case_df = classifiers.predict_level(
        model, rows.table(spark, "respondents", EDGE_CASE_RESPONDENTS)
    )
    assert set(values(edge_case_df, "predicted_level")) <= set(BURNOUT_LEVELS)


def test_training_excludes_held_out_rows_and_sensitive_columns(spark, tiny_dir):
    flagged_df = flag_high_risk(DataFolder(spark, tiny_dir).respondents)
    train_df = flagged_df.where(~is_held_out()).drop(*classifiers.SENSITIVE_ANSWERS)
    full_scores, train_scores = (
        classifiers.fit_risk_model(df).scores for df in (flagged_df, train_df)
    )
    assert full_scores["odds"] == pytest.approx(train_scores["odds"])


def test_models_handle_high_cardinality_job_roles(spark):
    respondent_rows = [
        rows.make_respondent(
            10 * n + 5, job_role=f"Role {n % 60}", score=n % 2, sleep_hours=5 + n % 2
        )
        for n in range(12_000)
    ]
    flagged_df = flag_high_risk(rows.table(spark, "respondents", respondent_rows))
    risk_df = classifiers.predict_risk(
        classifiers.fit_risk_model(flagged_df), flagged_df
    )
    assert risk_df.where("abs(risk_probability - high_burnout_risk) > 0.1").isEmpty()
    role_only_estimates_df = imputation.add_estimates(
        flagged_df.withColumn("burnout_score", lit(5.0))
    )
    assert role_only_estimates_df.where(
        "abs(sleep_hours_estimate - sleep_hours) > 0.2"
    ).isEmpty()


def test_clusters_do_not_depend_on_partitioning(spark, tiny_dir):
    respondents_df = DataFolder(spark, tiny_dir).respondents
    input_dfs = respondents_df, respondents_df.repartition(7)
    assert_same_table(
        *(cluster_working_conditions(df, start_sample=300).members for df in input_dfs)
    )


def test_classifiers_with_constant_labels_or_empty_training_set(spark):
    constant_df = rows.table(
        spark, "respondents", [rows.make_respondent(n) for n in range(5)]
    )
    risk_df = classifiers.predict_risk(
        classifiers.fit_risk_model(flag_high_risk(constant_df)), constant_df
    )
    level_df = classifiers.predict_level(
        classifiers.fit_level_model(constant_df), constant_df
    )
    assert values(risk_df, "risk_probability") == [1] * 5
    assert values(level_df, "predicted_level") == ["Low"] * 5
    with pytest.raises(DataQualityError):
        classifiers.fit_level_model(constant_df.where(is_held_out()))


def test_clusters_are_compact_converged_and_ordered_by_burnout(
    spark, sample_dir, people, output
):
    clustered_df = learning.working_condition_clusters(spark, sample_dir, output)
    members = people.merge(clustered_df.toPandas())
    assert (members.complete == members[list(RISK_FACTORS)].notna().all(axis=1)).all()
    assert (members.complete == members.cluster_no.notna()).all() and len(
        members
    ) == len(people)
    complete_cases = members[members.complete]
    features = complete_cases[list(RISK_FACTORS)]
    z_scores = (features - features.mean()) / features.std(ddof=0)
    centroids = z_scores.groupby(complete_cases.cluster_no).mean().to_numpy()
    squared_distances = ((z_scores.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    cluster_indices = complete_cases.cluster_no.to_numpy(int) - 1
    assert np.allclose(
        complete_cases.squared_distance, np.choose(cluster_indices, squared_distances.T)
    )
    assert (squared_distances.argmin(axis=1) == cluster_indices).mean() >= 0.95
    assert complete_cases.squared_distance.mean() <= 3.7

    profiles_df = spark.read.parquet(
        f"{resolve_current_path(spark, output)}/profiles.parquet"
    )
    mean_burnout = complete_cases.groupby("cluster_no").burnout_score.mean()
    assert (
        mean_burnout.index.tolist() == [1, 2, 3, 4, 5]
        and mean_burnout.is_monotonic_increasing
    )
    assert collect_by_key(
        profiles_df, "cluster_no", "burnout_score_avg"
    ) == pytest.approx(mean_burnout.to_dict())


def test_clustering_with_constant_features_or_too_few_rows(spark):
    respondent_rows = [
        rows.make_respondent(n, score=n % 5, stress_level=n % 5) for n in range(20)
    ]
    members_df = cluster_working_conditions(
        rows.table(spark, "respondents", respondent_rows)
    ).members
    assert collect_by_key(
        members_df, "respondent_id", "cluster_no", "squared_distance"
    ) == {f"RSP-{n}": (n % 5 + 1, 0) for n in range(20)}
    three_members_df = cluster_working_conditions(
        rows.table(spark, "respondents", respondent_rows[:3])
    ).members
    assert sorted(values(three_members_df, "cluster_no")) == [1, 2, 3]
    all_null_result = cluster_working_conditions(
        rows.table(spark, "respondents", EDGE_CASE_RESPONDENTS[:1])
    )
    assert values(all_null_result.members) == [("blank", False, None, None)]


def test_forecast_beats_previous_value_baseline(spark, sample_dir, output):
    predictions = learning.operations_forecast(spark, sample_dir, output).toPandas()
    monthly = (
        create_duckdb_connection(sample_dir)
        .sql(MONTHLY_PRESSURE)
        .df()
        .sort_values("period_month")
    )
    for kind, target_month in {"backtest": "2026-06", "forecast": "2026-07"}.items():
        result = predictions[predictions.kind == kind].set_index("company_id")
        previous = (
            monthly[monthly.period_month < target_month]
            .groupby("company_id")
            .pressure.last()
        )
        actual = (
            monthly[monthly.period_month == target_month]
            .set_index("company_id")
            .pressure
        )
        assert set(result.period_month) == {target_month}
        assert result.previous_value.to_dict() == pytest.approx(previous.to_dict())
        assert np.allclose(result.actual, actual.reindex(result.index), equal_nan=True)
    assert predictions.predicted.between(20, 96).all()

    errors = predictions[["predicted", "previous_value"]].sub(
        predictions.actual, axis=0
    )
    mae = errors.abs().mean()
    metrics = read_document(spark, resolve_current_path(spark, output), "backtest")
    assert mae.predicted < mae.previous_value
    assert [metrics["model_error"], metrics["previous_value_error"]] == pytest.approx(
        [*mae]
    )


def test_backtest_does_not_leak_target_month(spark, tiny_dir):
    operations_df = DataFolder(spark, tiny_dir).monthly_operations
    perturbed_pressure = expr(
        "if(period_month = '2026-06', 20, deadline_pressure_index)"
    )
    backtests = (
        forecast.forecast_pressure(df).where("kind = 'backtest'").drop("actual")
        for df in (
            operations_df,
            operations_df.withColumn("deadline_pressure_index", perturbed_pressure),
        )
    )
    assert_same_table(*backtests)


def test_single_month_history_is_carried_forward_and_clamped(spark):
    history = [
        rows.operations("A", "2025-12", 50),
        rows.operations("B", "2025-12", 200),
    ]
    history += [rows.operations("C", "2026-1"), rows.operations("D", "2026-03", None)]
    predictions_df = forecast.forecast_pressure(
        rows.table(spark, "monthly_operations", history)
    )
    result = collect_by_key(predictions_df, "company_id", "period_month", "predicted")
    assert result == {"A": ("2026-01", 50), "B": ("2026-01", 96)}


def test_imputation_beats_mean_baseline_and_preserves_observed_values(
    spark, sample_dir, people, output
):
    estimates = learning.missing_answer_imputation(spark, sample_dir, output).toPandas()
    imputed = pd.read_parquet(
        f"{resolve_current_path(spark, output)}/respondents.parquet"
    )
    imputed = imputed.set_index("respondent_id").loc[people.respondent_id].reset_index()
    for target in imputation.PLANNING_ANSWERS:
        target_estimates = estimates[estimates.column_name == target]
        observed = people[target]
        expected_ids = people.respondent_id[people.held_out | observed.isna()]
        assert sorted(target_estimates.respondent_id) == sorted(expected_ids)
        assert target_estimates.estimate.between(observed.min(), observed.max()).all()
        baseline_mae = (
            (target_estimates.given_value - observed[~people.held_out].mean())
            .abs()
            .mean()
        )
        assert (
            target_estimates.given_value - target_estimates.estimate
        ).abs().mean() <= 0.97 * baseline_mae
        assert imputed[f"{target}_is_estimated"].equals(observed.isna())
        assert imputed[target].notna().all()
        assert imputed[target][observed.notna()].equals(observed.dropna())


def test_imputation_does_not_leak_held_out_target_values(spark, messy_dir):
    respondents_df = DataFolder(spark, messy_dir).respondents
    masked_df = respondents_df.withColumn(
        "sleep_hours", when(~is_held_out(), col("sleep_hours"))
    )
    estimates = (
        imputation.add_estimates(df).select("respondent_id", "sleep_hours_estimate")
        for df in (respondents_df, masked_df)
    )
    assert_same_table(*estimates)
