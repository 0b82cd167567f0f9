"""Atomic, versioned publishing to an output folder.

Each run writes a new numbered subfolder and commits it by creating a marker of the same name under
`_published`. Readers resolve versions through these markers, so they never see an interrupted or
failed run, and all tables from a run become visible together. Older versions are left in place;
`retention.find_expired_paths` lists those that are no longer needed.
"""

import json
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from emberline.errors import ConcurrentWriteError
from emberline.session import run_concurrently
from emberline.storage import files
from emberline.storage.formats import TableManifest, write_table
from emberline.storage.layouts import TableLayout

# Checkpoint subfolder of a streaming output, managed by Spark.
STREAM_CHECKPOINT = "checkpoint"

_MARKERS_FOLDER = "_published"
_LABEL_PATTERN = r"[\w.-]+"
_VERSION_NAME_PATTERN = re.compile(rf"v(\d+)-[0-9a-f]{{8}}(?:-({_LABEL_PATTERN}))?")


class Version(NamedTuple):
    """A numbered subfolder: an increment if it has a `label`, otherwise a full snapshot."""

    number: int
    path: str
    label: str | None

    @property
    def marker(self) -> str:
        """The path of the commit marker that publishes this version."""
        folder, _, name = self.path.rpartition("/")
        return f"{folder}/{_MARKERS_FOLDER}/{name}"


def list_published_versions(spark: SparkSession, folder: str) -> list[Version]:
    """List the published versions of `folder`, oldest first."""
    return _parse_versions(
        folder, files.list_names(spark, f"{folder}/{_MARKERS_FOLDER}")
    )


def list_unpublished_versions(spark: SparkSession, folder: str) -> list[Version]:
    """List the versions from failed or in-progress runs, oldest first."""
    all_versions = _parse_versions(folder, files.list_names(spark, folder))
    published = set(list_published_versions(spark, folder))
    return [version for version in all_versions if version not in published]


def _parse_versions(folder: str, names: list[str]) -> list[Version]:
    matches = map(_VERSION_NAME_PATTERN.fullmatch, names)
    return sorted(
        Version(int(match[1]), f"{folder}/{match[0]}", match[2])
        for match in matches
        if match
    )


def next_version(spark: SparkSession, folder: str, label: str | None = None) -> Version:
    """Return a uniquely named version, numbered after the latest published one."""
    if label is not None:
        validate_label(label)
    number = (
        max(
            (version.number for version in list_published_versions(spark, folder)),
            default=0,
        )
        + 1
    )
    name = f"v{number:06d}-{uuid4().hex[:8]}" + (f"-{label}" if label else "")
    return Version(number, f"{folder}/{name}", label)


def resolve_current_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest published version, or `folder` itself if there is none."""
    published = list_published_versions(spark, folder)
    return published[-1].path if published else folder


def require_unchanged(spark: SparkSession, folder: str, expected_path: str) -> None:
    """Raise if `expected_path` is no longer the current version. Call this just before publishing.

    Without this optimistic concurrency check, one of two overlapping runs would be silently lost,
    and the SQL tables might point to the lost version. It is not a lock: two runs that finish at
    the same time can both pass.
    """
    if (latest_path := resolve_current_path(spark, folder)) != expected_path:
        raise ConcurrentWriteError(
            f"{latest_path} was published while this job ran, so run it again"
        )


def require_separate_output(spark: SparkSession, release: str, output: str) -> None:
    """Raise if publishing to `output` would replace the input `release`."""
    if files.qualify_path(spark, release) == files.qualify_path(spark, output):
        raise ValueError(
            f"the output must be another folder than the release {release}"
        )


def validate_label(label: str) -> None:
    """Raise if `label` is not safe to use in a file name."""
    if not re.fullmatch(_LABEL_PATTERN, label):
        raise ValueError(f"{label!r} may hold only letters, digits, '_', '.' and '-'")


@contextmanager
def new_version(
    spark: SparkSession, folder: str, label: str | None = None
) -> Iterator[str]:
    """Yield the path of the next version, and publish it if the block succeeds."""
    version = next_version(spark, folder, label)
    yield version.path
    files.write_text(spark, version.marker)


def read_document(spark: SparkSession, version_path: str, name: str) -> dict[str, Any]:
    """Read a JSON document from one version of an output folder."""
    return json.loads(files.read_text(spark, f"{version_path}/{name}.json"))


class Release:
    """The named tables and documents that a run writes to a single version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._written: dict[str, TableManifest] = {}

    def write(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        layout: TableLayout = TableLayout(),
    ) -> None:
        """Write a table to the release."""
        self._written[name] = write_table(
            df, f"{self.path}/{name}.{file_format}", layout
        )

    def write_all(
        self, tables: Mapping[str, DataFrame], file_format: str = "parquet"
    ) -> None:
        """Write several tables to the release concurrently."""
        writes = (
            partial(self.write, name, df, file_format) for name, df in tables.items()
        )
        run_concurrently(self.spark, *writes)

    def write_document(
        self, name: str, content: Mapping[str, Any], schema: StructType | None = None
    ) -> None:
        """Write one record, such as a report, as a JSON file. `read` loads it using `schema`."""
        path = f"{self.path}/{name}.json"
        self._write_text(path, json.dumps(content, indent=2) + "\n")
        self._written[name] = TableManifest(path, schema or StructType(), rows=1)

    @property
    def names(self) -> list[str]:
        """The sorted names of all tables and documents written so far."""
        return sorted(self._written)

    def path_of(self, name: str) -> str:
        """Return the output path of `name`."""
        return self._written[name].path

    def rows_of(self, name: str) -> int:
        """Return the row count recorded when `name` was written, without scanning the data."""
        return self._written[name].rows

    def read(self, name: str) -> DataFrame:
        """Read back the table or document written as `name`."""
        return self._written[name].read(self.spark)

    def _write_text(self, path: str, text: str) -> None:
        files.write_text(self.spark, path, text)


@contextmanager
def new_release(spark: SparkSession, folder: str) -> Iterator[Release]:
    """Yield a release that becomes the current version of `folder` if the block succeeds."""
    with new_version(spark, folder) as path:
        yield Release(spark, path)


def publish(
    spark: SparkSession,
    folder: str,
    tables: Mapping[str, DataFrame],
    file_format: str = "parquet",
) -> Release:
    """Publish `tables` as the new current version of `folder`."""
    with new_release(spark, folder) as release:
        release.write_all(tables, file_format)
    return release


def publish_table(folder: str, name: str, df: DataFrame) -> DataFrame:
    """Publish a single table as the new current version of `folder`, and read it back."""
    return publish(df.sparkSession, folder, {name: df}).read(name)
