"""Company service queries. Default filter values are examples; pass None to disable a filter.

If the data folder contains published `company_metrics`, they are used instead of respondent data.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from emberline import schemas
from emberline.operators import catalogue
from emberline.operators.enrichment import filter_complete_companies
from emberline.operators.groups import add_row_number
from emberline.operators.joins import lookup
from emberline.operators.risk import flag_high_risk
from emberline.plans import service
from emberline.plans.linked import LinkedTables
from emberline.session import create_literal_df, run_concurrently
from emberline.sources.tables import DataFolder
from emberline.storage.releases import publish
from emberline.storage.scratch import resolve_output_path, stage

EXAMPLE_REQUESTS = {
    "risk_all": service.Risk(),
    "risk_segment": service.Risk("mnc", "VALDORIA", 0.25),
    "risk_country": service.Risk(country="GROSSVENN", min_risk_rate=0),
    "detail_1": service.Detail("org-mnc-1000"),
    "detail_2": service.Detail("ORG-NONE-0"),
    "catalog_health": service.Health(),
    "company_search": service.Search("large", "VALDORIA", "devops"),
    "company_locations": service.Locations(),
}


def catalog_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count companies, distinct countries and companies with metrics."""
    data = DataFolder(spark, data_dir)
    if data.find("company_metrics"):
        return service.Health().answer(data)
    employer_ids_df = data.respondents.select("company_id").distinct()
    with_metrics_df = filter_complete_companies(data.companies).join(
        employer_ids_df, "company_id", "left_semi"
    )
    return catalogue.get_health_counts(data.companies, with_metrics_df)


def company_search(
    spark: SparkSession,
    data_dir: str,
    company_size: str | None = "large",
    country: str | None = "VALDORIA",
    role: str | None = "devops",
) -> DataFrame:
    """Filter companies by size, country and supported role (case-insensitive)."""
    companies_df = DataFolder(spark, data_dir).companies
    return catalogue.search_companies(companies_df, company_size, country, role)


def company_detail_lookup(
    spark: SparkSession, data_dir: str, ids: Sequence[str] | str | None = None
) -> DataFrame:
    """Look up companies by ID (case-insensitive), flagging IDs that are not found.

    If `ids` is None, look up every company ID in the response feed.
    """
    data = DataFolder(spark, data_dir)
    companies_df = service.get_company_lookup_table(data)
    if ids is None:
        return catalogue.get_company_details(companies_df, data.response_feed)
    ids = [ids] if isinstance(ids, str) else ids
    requests_df = create_literal_df(
        spark, zip(ids), schemas.record(company_id=schemas.STRING)
    )
    return catalogue.get_company_details(
        catalogue.filter_by_ids(companies_df, ids), requests_df
    )


def company_locations(
    spark: SparkSession, data_dir: str, country: str | None = None
) -> DataFrame:
    """List catalogue locations with the company count and distinct company sizes at each."""
    return catalogue.list_locations(DataFolder(spark, data_dir).companies, country)


def company_risk_context(
    spark: SparkSession,
    data_dir: str,
    company_size: str | None = "large",
    country: str | None = "valdoria",
    min_risk_rate: float | None = 0.25,
) -> DataFrame:
    """Return company metrics and context, filtered by size, country and minimum risk rate."""
    data = DataFolder(spark, data_dir)
    if data.find("company_metrics"):
        return service.Risk(company_size, country, min_risk_rate).answer(data)
    tables = LinkedTables.of(data)
    matching_df = catalogue.filter_by_values(
        tables.companies, company_size=company_size, country=country
    )
    flagged_df, staged_companies_df = run_concurrently(
        spark, lambda: flag_high_risk(tables.respondents), lambda: stage(matching_df)
    )
    if company_size or country:
        flagged_df = lookup(
            flagged_df,
            staged_companies_df.select("company_id"),
            "company_id",
            "left_semi",
        )
    metrics_df = replace(tables, companies=staged_companies_df).metrics(flagged_df)
    return catalogue.search_company_metrics(metrics_df, min_risk_rate=min_risk_rate)


def company_service_from_release(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run example requests against a release; return risk and detail rows, numbered per request."""
    data = DataFolder(spark, data_dir)
    output = resolve_output_path(spark, output)
    release_path = data_dir
    if not data.find("company_metrics"):
        tables = LinkedTables.of(data)
        release_path = f"{output}/release"
        release_tables = {
            "companies": tables.companies,
            "company_metrics": tables.metrics(),
        }
        publish(spark, release_path, release_tables)
    responses = service.publish_responses(
        spark, release_path, EXAMPLE_REQUESTS, f"{output}/answers"
    )
    response_dfs = (
        responses.read(name).select(lit(name).alias("request"), "*")
        for name, request in EXAMPLE_REQUESTS.items()
        if isinstance(request, service.Risk | service.Detail)
    )
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        response_dfs,
    )
    order_by = [desc("high_burnout_risk_rate"), "company_id"]
    numbered_df = add_row_number(combined_df, "position", order_by, ["request"])
    return numbered_df.select("request", "position", *combined_df.columns[1:])
