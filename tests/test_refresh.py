"""Tests for the update job and the company service against published releases."""

import json
from pathlib import Path

import pytest
from emberline.plans import service
from emberline.plans.linked import LinkedTables
from emberline.queries import catalogue
from emberline.storage.releases import publish, read_document, list_published_versions
from tests import rows
from tests.rows import collect_by_key, values


@pytest.fixture(scope="module")
def release(spark, tmp_path_factory) -> str:
    """Publish a CSV release containing only the company catalogue and metrics.

    All respondents at company `b` are flagged as high risk; none at company `A` are.
    """
    companies = [
        rows.company("A", country="Großvenn"),
        rows.company("B", timezone=None),
    ]
    tables = LinkedTables(
        rows.table(
            spark,
            "respondents",
            [rows.make_respondent(1, "A", 1), rows.make_respondent(2, "b", 9)],
        ),
        rows.table(spark, "companies", [*companies, rows.company("b")]),
        rows.table(spark, "interventions", []),
        rows.table(spark, "monthly_operations", []),
    )
    release_dir = str(tmp_path_factory.mktemp("release"))
    output_tables = {"companies": tables.companies, "company_metrics": tables.metrics()}
    publish(spark, release_dir, output_tables, "csv")
    return release_dir


def test_responses_are_published_as_json_records(spark, release, output):
    requests = {
        "everyone": service.Risk(),
        "folded": service.Risk(country="GROSSVENN", min_risk_rate=0),
        "none": service.Risk(company_size=" large"),
        "least": service.Detail("b"),
        "unknown": service.Detail("C"),
        "health": service.Health(),
    }
    responses = service.publish_responses(spark, release, requests, output)

    def read_records(name: str) -> list[dict]:
        part_files = sorted(Path(responses.path_of(name)).glob("part-*"))
        return [
            json.loads(line)
            for part in part_files
            for line in part.read_bytes().splitlines()
        ]

    company_ids = [
        [record["company_id"] for record in read_records(name)]
        for name in list(requests)[:5]
    ]
    assert company_ids == [["b", "A"], ["A"], [], ["B"], []]
    assert read_records("least") == [rows.company("B", timezone=None)]
    assert [*read_records("health")[0].values()] == ["ok", 3, 2, 2]
    statuses = read_document(spark, responses.path, service.STATUS_TABLE)
    assert statuses == dict.fromkeys(requests, "ok") | {"unknown": "not_found"}


def test_invalid_min_risk_rate_or_missing_table_publishes_nothing(
    spark, release, tmp_path, output
):
    with pytest.raises(ValueError, match="between 0 and 1"):
        service.publish_responses(
            spark, release, {"bad": service.Risk(min_risk_rate=1.5)}, output
        )
    companies_only_dir = rows.write_dataset(tmp_path, companies=[rows.company("A")])
    with pytest.raises(FileNotFoundError, match="company_metrics"):
        service.publish_responses(
            spark, companies_only_dir, {"health": service.Health()}, output
        )
    assert list_published_versions(spark, output) == []


def test_catalogue_queries_use_published_metrics_without_respondents(spark, release):
    assert values(catalogue.company_risk_context(spark, release), "company_id") == ["b"]
    assert values(catalogue.catalog_health(spark, release), "company_metrics") == [2]
    details_df = catalogue.company_detail_lookup(spark, release, ids=["a", "x"])
    assert collect_by_key(details_df, "requested_id", "company_id") == {
        "a": "A",
        "x": None,
    }
