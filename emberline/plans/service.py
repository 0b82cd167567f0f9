"""Company service: serves requests using only a release's catalogue and metrics."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from emberline.operators import catalogue
from emberline.session import run_concurrently
from emberline.sources.tables import DataFolder
from emberline.storage.releases import Release, new_release, validate_label

STATUS_TABLE = "requests/status"


def get_company_lookup_table(data_folder: DataFolder) -> DataFrame:
    """Return the release's company index for id lookups, falling back to the catalogue."""
    return (
        data_folder.read("company_index")
        if data_folder.find("company_index")
        else data_folder.companies
    )


@dataclass(frozen=True)
class Health:
    """Request for the counts of companies, countries and metrics rows."""

    def answer(self, data_folder: DataFolder) -> DataFrame:
        return catalogue.get_health_counts(
            data_folder.companies, data_folder.company_metrics
        )


@dataclass(frozen=True)
class Search:
    """Request for companies filtered by size, country and supported role."""

    company_size: str | None = None
    country: str | None = None
    role: str | None = None

    def answer(self, data_folder: DataFolder) -> DataFrame:
        return catalogue.search_companies(data_folder.companies, **vars(self))


@dataclass(frozen=True)
class Detail:
    """Request for a single company's catalogue row."""

    company_id: str

    def answer(self, data_folder: DataFolder) -> DataFrame:
        return catalogue.get_company_detail(
            get_company_lookup_table(data_folder), self.company_id
        )


@dataclass(frozen=True)
class Locations:
    """Request for company locations, optionally filtered by country."""

    country: str | None = None

    def answer(self, data_folder: DataFolder) -> DataFrame:
        return catalogue.list_locations(data_folder.companies, self.country)


@dataclass(frozen=True)
class Risk:
    """Request for company metrics filtered by size, country and minimum risk rate."""

    company_size: str | None = None
    country: str | None = None
    min_risk_rate: float | None = None

    def answer(self, data_folder: DataFolder) -> DataFrame:
        return catalogue.search_company_metrics(
            data_folder.company_metrics, **vars(self)
        )


Request = Health | Search | Detail | Locations | Risk


def parse_request(payload: Mapping[str, Any]) -> Request:
    """Parse a JSON request payload, such as `{"kind": "detail", "company_id": "ORG-MNC-001"}`."""
    request_types = {
        request_type.__name__.lower(): request_type for request_type in Request.__args__
    }
    parameters = dict(payload)
    if (kind := parameters.pop("kind", None)) not in request_types:
        raise ValueError(f"a request's kind must be one of: {', '.join(request_types)}")
    return request_types[kind](**parameters)


def publish_responses(
    spark: SparkSession,
    release_dir: str,
    requests: Mapping[str, Request],
    output_dir: str,
) -> Release:
    """Publish each response to `output_dir` as JSON Lines, under its request's name.

    The `STATUS_TABLE` document records `ok` per request, or `not_found` for an unknown company id.
    Raises without publishing if the release lacks a catalogue or metrics, or a request is invalid.
    """
    data_folder = DataFolder(spark, release_dir)
    for table_name in ("companies", "company_metrics"):
        data_folder.path(table_name)
    for name in requests:
        validate_label(name)
    responses = {
        name: request.answer(data_folder) for name, request in requests.items()
    }

    with new_release(spark, output_dir) as output_release:

        def write_response(name: str) -> str:
            output_release.write(name, responses[name], "jsonl")
            is_not_found = (
                isinstance(requests[name], Detail)
                and output_release.read(name).isEmpty()
            )
            return "not_found" if is_not_found else "ok"

        statuses = run_concurrently(
            spark, *(partial(write_response, name) for name in requests)
        )
        output_release.write_document(
            STATUS_TABLE, dict(zip(requests, statuses, strict=True))
        )
    return output_release
