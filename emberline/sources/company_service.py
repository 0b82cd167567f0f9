"""Spark data source for the company service, with one partition per URL.

    spark.dataSource.register(CompanyServiceDataSource)
    spark.read.format("company_service").option("urls", json.dumps(urls)).load()

Each URL produces one company feed row, which `company_pages` parses and validates.
"""

import json
import sys
from collections.abc import Iterator, Mapping, Sequence
from datetime import UTC, datetime
from http.client import HTTPException, IncompleteRead
from time import sleep
from urllib.error import HTTPError, URLError
from urllib.request import urlopen

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from emberline.schemas import COMPANY_FEED

# Spark plans and reads in separate Python workers, which may not be able to import this module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Retryable HTTP status codes.
_BUSY = {408, 429, 500, 502, 503, 504}


class CompanyServiceDataSource(DataSource):
    """Data source that fetches company pages over HTTP.

    Options are `urls` (JSON array), `timeout` (seconds), `fetched_at` (ISO timestamp) and
    `attempts` (maximum tries per URL). Retryable HTTP statuses, timeouts and connection errors are
    retried with exponential backoff starting at one second. Other failures are not retried.
    """

    @classmethod
    def name(cls) -> str:
        return "company_service"

    def schema(self) -> StructType:
        return COMPANY_FEED

    def reader(self, schema: StructType) -> DataSourceReader:
        return _PageReader(self.options)


class _PageReader(DataSourceReader):
    def __init__(self, options: Mapping[str, str]):
        self._urls = json.loads(options["urls"])
        self._timeout = float(options.get("timeout", "20"))
        self._attempts = int(options.get("attempts", "3"))
        # All pages share one timestamp, so URL order breaks ties between conflicting pages.
        fetched_at = options.get("fetched_at")
        self._fetched_at = (
            datetime.fromisoformat(fetched_at) if fetched_at else datetime.now(UTC)
        )

    def partitions(self) -> list[InputPartition]:
        return [InputPartition(page) for page in enumerate(self._urls, 1)]

    def read(self, partition: InputPartition | None) -> Iterator[tuple]:
        if partition is not None:
            page_id, url = partition.value
            yield page_id, url, self._fetched_at, self._download(url)

    def _download(self, url: str) -> str | None:
        for attempt in range(1, self._attempts + 1):
            try:
                with urlopen(url, timeout=self._timeout) as response:
                    return response.read().decode()
            except (OSError, HTTPException, UnicodeDecodeError) as error:
                if attempt == self._attempts or not _is_transient_error(error):
                    break
            sleep(2 ** (attempt - 1))
        return None


def _is_transient_error(error: Exception) -> bool:
    if isinstance(error, HTTPError):
        return error.code in _BUSY
    cause = error.reason if isinstance(error, URLError) else error
    return isinstance(cause, ConnectionError | TimeoutError | IncompleteRead)


def read_pages(
    spark: SparkSession, urls: Sequence[str], timeout: float = 20, attempts: int = 3
) -> DataFrame:
    """Read the pages at `urls`, numbered from 1. Pages that fail to download have a null body.

    Fetching is lazy and repeats on every action, so materialize any derived DataFrame before
    reusing it.
    """
    spark.dataSource.register(CompanyServiceDataSource)
    reader = spark.read.format(CompanyServiceDataSource.name())
    return reader.options(
        urls=json.dumps(list(urls)), timeout=timeout, attempts=attempts
    ).load()
