"""Releases that a rerun can resume after an interrupted run.

The unpublished version contains a `_steps` manifest directory with one small file per completed
step. One of these records the run's inputs and options. A rerun with the same inputs and options
resumes that version and skips the completed steps; any other run starts a new version.

All output is written to a per-attempt directory and moved to its final path once complete, so an
interrupted run leaves no partial output to block a rerun.
"""

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import replace
from functools import cache
from typing import Any
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from emberline.storage import files
from emberline.storage.formats import read_table_manifest, write_table
from emberline.storage.layouts import TableLayout
from emberline.storage.releases import (
    Release,
    resolve_current_path,
    next_version,
    require_unchanged,
    list_unpublished_versions,
)

_STEPS = "_steps"
_INPUTS = "inputs"


def read_completed_steps(spark: SparkSession, version_path: str) -> dict[str, Any]:
    """Read a version's manifest as a mapping from completed step name to result."""
    folder = f"{version_path}/{_STEPS}"
    names = files.list_names(spark, folder)
    return {
        unquote(name): json.loads(files.read_text(spark, f"{folder}/{name}"))
        for name in names
    }


class ResumableRelease(Release):
    """A release that completes each table and intermediate step at most once across attempts.

    `skipped` holds the names of the steps that this attempt reused from earlier attempts.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.skipped: set[str] = set()
        self.attempt = files.ManagedFolder(spark, f"{path}/_attempts")
        self._finished = read_completed_steps(spark, path)

    @property
    def is_resumed(self) -> bool:
        """Whether this release was started by an earlier attempt."""
        return _INPUTS in self._finished

    def record_inputs(self, description: Any) -> None:
        """Record the run's inputs. The run cannot be resumed until they are recorded."""
        self.step(_INPUTS, lambda: description)

    def step(self, name: str, compute_fn: Callable[[], Any]) -> Any:
        """Reuse an earlier attempt's result, or run `compute_fn` and record what it returns.

        The result must be JSON-serializable.
        """
        if name in self._finished:
            self.skipped.add(name)
            return self._finished[name]
        result = compute_fn()
        self._write_text(
            f"{self.path}/{_STEPS}/{quote(name, safe='')}", json.dumps(result)
        )
        return result

    def stage(self, name: str, compute_fn: Callable[[], DataFrame]) -> DataFrame:
        """Materialize an intermediate table that is retained until the release is published."""
        reader = self.spark.read

        def materialize() -> str:
            df, path = compute_fn(), self._draft("parquet")
            df.write.parquet(path)
            reader.schema(df.schema)
            return path.removeprefix(self.path)

        return reader.parquet(self.path + self.step(name, materialize))

    def write(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        layout: TableLayout = TableLayout(),
    ) -> None:
        """Write a table to the release, unless an earlier attempt already wrote it."""
        path = f"{self.path}/{name}.{file_format}"

        def write_and_commit() -> str:
            if self._is_in_place(path):
                self._written[name] = read_table_manifest(self.spark, path)
            else:
                temp_table = write_table(df, self._draft(file_format), layout)
                files.rename(self.spark, temp_table.path, path)
                self._written[name] = replace(temp_table, path=path)
            return file_format

        if not self.takes_over(name):
            self.step(name, write_and_commit)

    def takes_over(self, name: str) -> bool:
        """Return whether an earlier attempt wrote this table and, if so, register it for reading."""
        if name not in self._finished:
            return False
        self._written[name] = read_table_manifest(
            self.spark, f"{self.path}/{name}.{self._finished[name]}"
        )
        self.skipped.add(name)
        return True

    def _is_in_place(self, path: str) -> bool:
        """Return whether an interrupted attempt already moved a table to `path`.

        Renames on object stores are not atomic, so this raises if the table is incomplete.
        """
        if not files.exists(self.spark, path):
            return False
        manifest = read_table_manifest(self.spark, path)
        if manifest is None or manifest.read(self.spark).count() != manifest.rows:
            raise FileExistsError(
                f"{path} is incomplete, so this run must start afresh"
            )
        return True

    def _draft(self, extension: str) -> str:
        return f"{self.attempt.path}/{uuid4().hex}.{extension}"

    def _write_text(self, path: str, text: str) -> None:
        if not files.exists(self.spark, path):
            files.write_text(self.spark, temp_path := self._draft("txt"), text)
            files.rename(self.spark, temp_path, path)


@contextmanager
def resumable_release(
    spark: SparkSession, folder: str, describe_inputs: Callable[[], Any] | None
) -> Iterator[ResumableRelease]:
    """Like `new_release`, but resume an interrupted run that recorded the same inputs.

    `describe_inputs` is called only if there is a run to compare against. If it is not given, or
    another version has since been published in `folder`, the release starts from scratch. Raises
    an error if another version is published while the block is running.
    """
    previous_path = resolve_current_path(spark, folder)
    version = next_version(spark, folder)
    if describe_inputs:
        get_inputs = cache(describe_inputs)
        for candidate in list_unpublished_versions(spark, folder):
            steps = (
                read_completed_steps(spark, candidate.path)
                if candidate.number == version.number
                else {}
            )
            if _INPUTS in steps and steps[_INPUTS] == get_inputs():
                version = candidate
                break
    release = ResumableRelease(spark, version.path)
    yield release
    require_unchanged(spark, folder, previous_path)
    files.write_text(spark, version.marker)
    release.attempt.remove()
