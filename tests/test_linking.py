"""Tests for risk flags, respondent IDs, input validation, company assignment and enrichment."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from emberline.errors import DataQualityError
from emberline.operators import assignment, identifiers, quality, risk, validation
from emberline.operators.context import INTERVENTION_MEASURES
from emberline.plans.linked import LinkedTables
from emberline.queries import linking, linking_sql
from emberline.queries.quality import survey_validation_gate
from emberline.sources.tables import DataFolder
from emberline.storage.releases import resolve_current_path
from tests import rows
from tests.compare import assert_same_table, create_duckdb_connection
from tests.rows import collect_by_key, make_df, values


@pytest.mark.parametrize(
    ("scores", "threshold", "flags"),
    [
        ([1, 2, 3, 4], 3.25, [0, 0, 0, 1]),
        ([1, 2, 2, 2], 2, [0, 1, 1, 1]),
        ([7], 7, [1]),
    ],
)
def test_flags_scores_at_or_above_interpolated_percentile(
    spark, scores, threshold, flags
):
    scores_df = make_df(spark, "burnout_score DOUBLE", [(score,) for score in scores])
    assert risk.compute_risk_baseline(scores_df) == (threshold, np.mean(flags))
    assert values(risk.flag_high_risk(scores_df), "high_burnout_risk") == flags


def test_respondent_ids_are_consecutive_in_row_key_order(spark):
    answers_df = make_df(spark, "file INT, line INT", [(2, 1), (1, 30), (1, 4)])
    numbered_df = identifiers.add_respondent_id(answers_df, ["file", "line"])
    expected = [("RSP-000001", 1, 4), ("RSP-000002", 1, 30), ("RSP-000003", 2, 1)]
    assert sorted(values(numbered_df)) == expected


def test_strict_validation_reports_only_first_failing_stage(spark, tmp_path):
    survey_rows = [
        rows.answers(job_role=None),
        rows.answers(company_size="large"),
        rows.answers(),
    ]
    for start, error_text in enumerate(["job_role", "large"]):
        data_dir = rows.write_dataset(tmp_path / error_text, survey=survey_rows[start:])
        with pytest.raises(
            DataQualityError, match=rf"\[\([^()]*{error_text}[^()]*\)\]"
        ):
            survey_validation_gate(spark, data_dir, strict=True)
    clean_dir = rows.write_dataset(tmp_path / "clean", survey=survey_rows[2:])
    assert survey_validation_gate(spark, clean_dir, strict=True).isEmpty()


def test_every_company_size_must_cover_every_role(spark):
    companies = [rows.company(size, company_size=size) for size in ("Large", "MNC")]
    answers_df = rows.table(spark, "survey", [rows.answers()])
    with pytest.raises(DataQualityError, match="Mid-size.*DevOps.*Startup.*DevOps"):
        validation.require_valid_companies(
            rows.table(spark, "companies", companies), answers_df
        )


def test_key_audit_distinguishes_exact_duplicates_from_conflicts(spark):
    records = [("A", 1), ("A", 1), ("A", 1), ("B", 1), (None, 1), (None, None)]
    assert quality.audit_key_uniqueness(
        make_df(spark, "key STRING, x INT", records), ["key"]
    ) == (6, 3, 3, 2, 1)


def test_candidate_weights_decrease_across_eligible_companies_only(spark):
    companies = [rows.company(name, company_size="Startup") for name in "ACD"] + [
        rows.company("B", company_size="Startup", supported_roles="DevOps Lead"),
        rows.company("E", company_size="MNC", supported_roles="DevOps|DevOps"),
    ]
    answers = [rows.answers(company_size=size) for size in ("Startup", "MNC")]
    weights_df = assignment.compute_candidate_weights(
        rows.table(spark, "survey", answers), rows.table(spark, "companies", companies)
    )
    expected = {"A": 4 / 9, "C": 3 / 9, "D": 2 / 9, "E": 1}
    assert collect_by_key(weights_df, "company_id", "probability") == pytest.approx(
        expected
    )


@pytest.mark.parametrize(("size", "ends"), [("Startup", (1.4, 0.7)), ("Large", (1, 1))])
def test_assignment_frequencies_match_weights(spark, size, ends):
    companies = [rows.company(name, company_size=size) for name in "ABCDEFG"]
    pool_columns = {"company_size": lit(size), "job_role": lit("DevOps")}
    assigner = assignment.CompanyAssigner(rows.table(spark, "companies", companies))
    assigned_df = assigner.assign(
        spark.range(400_000).withColumns(pool_columns), ["id"]
    )
    counts = np.array(
        values(assigned_df.groupBy("company_id").count().orderBy("company_id"), "count")
    )
    weights = np.linspace(*ends, len(companies))
    assert counts / counts.sum() == pytest.approx(weights / weights.sum(), abs=0.002)


def test_every_row_is_assigned_an_eligible_company_or_null(spark, messy_dir, output):
    assigned_rows = linking.company_assignment(spark, messy_dir, output).collect()
    candidates_by_pool = {}
    weight_rows = (
        create_duckdb_connection(messy_dir)
        .sql(linking_sql.CANDIDATE_WEIGHTS)
        .fetchall()
    )
    for size, role, company_id, *_ in weight_rows:
        candidates_by_pool.setdefault((size, role), []).append(company_id)
    assert len({row.source_row for row in assigned_rows}) == len(assigned_rows) == 400
    for row in assigned_rows:
        candidates = candidates_by_pool.get((row.company_size, row.job_role), [])
        assert row.candidate_count == len(candidates)
        assert row.company_id in (candidates or [None])
    uncovered_df = spark.read.parquet(
        f"{resolve_current_path(spark, output)}/uncovered_pools.parquet"
    )
    assert sum(values(uncovered_df, "survey_rows")) == sum(
        row.company_id is None for row in assigned_rows
    )


def test_assignment_depends_on_seed_but_not_on_partitioning_or_plan(
    spark, messy_dir, request
):
    def assign_companies(answers_df, companies_df, seed):
        assigned_df = assignment.CompanyAssigner(companies_df).assign(
            answers_df, ["source_row"], seed
        )
        return collect_by_key(assigned_df, "source_row", "company_id")

    data = DataFolder(spark, messy_dir)
    baseline = assign_companies(data.survey, data.companies, 1)
    assert assign_companies(data.survey, data.companies, 2) != baseline
    request.getfixturevalue("as_if_large")
    assert (
        assign_companies(data.survey.repartition(7), data.companies.repartition(3), 1)
        == baseline
    )


def test_enrichment_adds_intervention_measures_and_gap_flag(spark):
    interventions = [
        rows.intervention("1", status="Active", monthly_cost=100, coverage_percent=40),
        rows.intervention("2", status="Planned", monthly_cost=50, coverage_percent=60),
        rows.intervention("3", status="Paused", monthly_cost=999, expected_impact=0.2),
    ]
    tables = LinkedTables(
        rows.table(
            spark,
            "respondents",
            [rows.make_respondent(*pair) for pair in enumerate("ABC")],
        ),
        rows.table(spark, "companies", [rows.company("A"), rows.company("C")]),
        rows.table(spark, "interventions", interventions),
        rows.table(spark, "monthly_operations", [rows.operations("B")]),
    )
    enriched_df = tables.enriched(threshold=5.0)
    assert len(enriched_df.columns) == 52
    assert collect_by_key(
        enriched_df, "company_id", *INTERVENTION_MEASURES, "intervention_gap"
    ) == {
        "A": (3, 2, 150, 50, 0.2, 0),
        "B": (0, 0, 0, 0, 0, 1),
        "C": (None, None, None, None, None, 0),
    }


def test_public_catalogue_omits_identifying_columns(spark, messy_dir, output):
    mapping_df = linking.pseudonymise_organisations(spark, messy_dir, output)
    public_df = spark.read.parquet(
        f"{resolve_current_path(spark, f'{output}/public')}/catalogue.parquet"
    )
    excluded_df = spark.read.parquet(
        f"{resolve_current_path(spark, f'{output}/internal')}/left_out.parquet"
    )
    assert_same_table(public_df, mapping_df.drop("org_id"))
    assert "legal_name" not in public_df.columns + excluded_df.columns
    assert (
        mapping_df.count() + excluded_df.count()
        == DataFolder(spark, messy_dir).organisations.count()
    )
