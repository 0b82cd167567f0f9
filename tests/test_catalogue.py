"""Tests for the company service's filters, lookups and sort orders."""

import pytest

from emberline.operators import catalogue
from emberline.queries.catalogue import catalog_health
from tests import rows
from tests.rows import collect_by_key, make_df, values


@pytest.fixture
def companies(spark):
    records = [
        rows.company("org-a", company_size="Startup", country="Großvenn"),
        rows.company("ORG-A", company_size="Mid-size", supported_roles="devops|DEVOPS"),
        rows.company("ORG-B", company_size="MNC", supported_roles=" DevOps"),
        rows.company("ORG-C", company_size="Large", supported_roles=None),
    ]
    return rows.table(spark, "companies", records)


@pytest.mark.parametrize(
    ("filters", "expected"),
    [
        ({}, ["ORG-C", "ORG-B", "ORG-A", "org-a"]),
        ({"company_size": "", "role": "", "country": "GROSSVENN"}, ["org-a"]),
        ({"company_size": "mnc"}, ["ORG-B"]),
        ({"company_size": "mnc "}, []),
        ({"role": "DevOPS"}, ["ORG-A", "org-a"]),
        ({"role": "Dev"}, []),
    ],
)
def test_search_is_case_insensitive_whitespace_sensitive_and_sorted(
    companies, filters, expected
):
    assert (
        values(catalogue.search_companies(companies, **filters), "company_id")
        == expected
    )


def test_lookup_returns_smallest_id_among_case_variants(spark, companies):
    assert values(catalogue.get_company_detail(companies, "org-a"), "company_id") == [
        "ORG-A"
    ]
    requests_df = make_df(
        spark, "company_id STRING", [("org-a",), ("org-a",), ("ORG-B ",), (None,)]
    )
    details_df = catalogue.get_company_details(companies, requests_df)
    assert collect_by_key(details_df, "requested_id", "found", "company_id") == {
        "org-a": (True, "ORG-A"),
        "ORG-B ": (False, None),
    }


def test_unknown_id_raises_only_when_required(companies):
    assert catalogue.get_company_detail(companies, "nobody").isEmpty()
    with pytest.raises(LookupError):
        catalogue.get_company_detail(companies, "nobody", required=True)


def test_locations_are_sorted_and_list_sizes_by_code_point(companies):
    assert values(
        catalogue.list_locations(companies), "country", "companies", "company_sizes"
    ) == [
        ("Großvenn", 1, "Startup"),
        ("Valdoria", 3, "Large|MNC|Mid-size"),
    ]
    assert values(catalogue.list_locations(companies, "valdoria"), "companies") == [3]


def test_min_risk_rate_is_inclusive_and_validated(spark):
    rates = [("A", 0.0), ("B", 0.5), ("C", None)]
    metrics_df = make_df(
        spark, "company_id STRING, high_burnout_risk_rate DOUBLE", rates
    )
    for min_rate, expected in [(None, "BAC"), (0, "BA"), (0.5, "B")]:
        result_df = catalogue.search_company_metrics(metrics_df, min_risk_rate=min_rate)
        assert values(result_df, "company_id") == list(expected)
    with pytest.raises(ValueError):
        catalogue.search_company_metrics(metrics_df, min_risk_rate=1.1)


def test_health_check_raises_on_missing_inputs(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        catalog_health(
            spark, rows.write_dataset(tmp_path, companies=[rows.company("A")])
        )
