"""Company catalogue queries. Filters are case-insensitive, and empty filters are ignored."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    isnotnull,
    lit,
    min_by,
    struct,
)

from emberline.functions.text import (
    casefold,
    equals_ignoring_case,
    join_sorted_distinct,
    unpack_list,
)
from emberline.operators.enrichment import sort_by_risk_desc

LOCATION_COLUMNS = ["country", "city", "region", "latitude", "longitude", "timezone"]


def filter_by_values(df: DataFrame, **filters: str | None) -> DataFrame:
    """Return the rows that match every non-empty column filter, ignoring case."""
    for column, value in filters.items():
        if value:
            df = df.filter(equals_ignoring_case(col(column), value))
    return df


def search_companies(
    companies: DataFrame,
    company_size: str | None = None,
    country: str | None = None,
    role: str | None = None,
) -> DataFrame:
    """Filter companies by size, country and supported role, and sort by size and id."""
    matches = filter_by_values(companies, company_size=company_size, country=country)
    if role:
        roles = unpack_list(casefold(col("supported_roles")))
        matches = matches.filter(array_contains(roles, casefold(lit(role))))
    return matches.orderBy("company_size", "company_id")


def company_index(companies: DataFrame) -> DataFrame:
    """Add `company_key`, the case-folded id, and range-partition by it for sorted storage.

    Case-folding at read time prevents Parquet predicate pushdown. A stored key is compared
    directly, so a lookup in this table skips all but one row group.
    """
    return _keyed(companies).repartitionByRange("company_key")


def _keyed(companies: DataFrame) -> DataFrame:
    if "company_key" in companies.columns:
        return companies
    return companies.withColumn("company_key", casefold(col("company_id")))


def filter_by_ids(companies: DataFrame, ids: Iterable[str | None]) -> DataFrame:
    """Filter a catalogue, or the output of `company_index`, to the given `ids`."""
    keys = [company_id.casefold() for company_id in ids if company_id is not None]
    return _keyed(companies).filter(col("company_key").isin(keys)).drop("company_key")


def get_company_detail(
    companies: DataFrame, company_id: str, required: bool = False
) -> DataFrame:
    """Look up a company by id. If several ids differ only in case, return the one that sorts first.

    An unknown id returns an empty DataFrame, or raises `LookupError` if `required` is true.
    """
    matches = filter_by_ids(companies, [company_id])
    if required and matches.isEmpty():
        raise LookupError(f"no company has the id {company_id!r}")
    return matches.orderBy("company_id").limit(1)


def get_company_details(companies: DataFrame, requests: DataFrame) -> DataFrame:
    """Look up each distinct `company_id` in `requests`, matching ids as `get_company_detail` does.

    Unknown ids are returned with `found` set to false.
    """
    company = struct(*companies.drop("company_key").columns)
    by_key = _keyed(companies).groupBy("company_key")
    deduplicated = by_key.agg(min_by(company, "company_id").alias("company"))
    return (
        _keyed(requests.select("company_id").dropna().distinct())
        .withColumnRenamed("company_id", "requested_id")
        .join(deduplicated, "company_key", "left")
        .select("requested_id", isnotnull("company").alias("found"), "company.*")
    )


def list_locations(companies: DataFrame, country: str | None = None) -> DataFrame:
    """Return the company count and sizes per location, excluding locations with null fields."""
    return (
        filter_by_values(companies, country=country)
        .dropna(subset=LOCATION_COLUMNS)
        .groupBy(LOCATION_COLUMNS)
        .agg(
            count("*").alias("companies"),
            join_sorted_distinct(collect_set("company_size")).alias("company_sizes"),
        )
        .orderBy(LOCATION_COLUMNS)
    )


def search_company_metrics(
    metrics: DataFrame,
    company_size: str | None = None,
    country: str | None = None,
    min_risk_rate: float | None = None,
) -> DataFrame:
    """Filter company metrics by size, country and minimum risk rate, and sort by descending risk."""
    matches = filter_by_values(metrics, company_size=company_size, country=country)
    if min_risk_rate is not None:
        if not 0 <= min_risk_rate <= 1:
            raise ValueError(
                f"min_risk_rate must lie between 0 and 1, not {min_risk_rate}"
            )
        matches = matches.filter(col("high_burnout_risk_rate") >= min_risk_rate)
    return sort_by_risk_desc(matches)


def get_health_counts(companies: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return a single health check row with counts of companies, countries and metrics rows."""
    counts = companies.selectExpr(
        "'ok' AS status",
        "count(*) AS companies",
        "count(DISTINCT country) AS countries",
    )
    return counts.withColumn("company_metrics", metrics.agg(count("*")).scalar())
