"""Splittable reader for multiline CSV, so that even a single large file is read in parallel.

Spark splits files at line endings, and a split cannot tell whether it starts inside a quoted field.
The first pass therefore scans each split under both assumptions, recording the final quote state
and the number of records started. Chaining these summaries from the start of a file gives each
split its actual quote state and first record number. The second pass then assembles lines into
numbered records within each partition. Only records that cross a split boundary are shuffled.

A quote only opens a quoted field at the start of that field, so the one in `27" screen` is literal.
Line endings (LF, CRLF or CR) are detected per file.
"""

import csv
import re
import sys
from collections.abc import Iterator, Mapping, Sequence
from functools import partial, reduce
from io import StringIO
from itertools import groupby, pairwise
from operator import attrgetter, itemgetter
from threading import Lock
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    call_function,
    col,
    collect_list,
    concat,
    from_csv,
    inline,
    isnotnull,
    lit,
    rtrim,
    sort_array,
    struct,
    when,
)

from emberline.errors import DataQualityError
from emberline.operators.joins import lookup
from emberline.session import temporary_settings
from emberline.sizing import sortable_splits
from emberline.storage import files
from emberline.storage.formats import CSV_PARSE_OPTIONS
from emberline.storage.scratch import stage

# Pickle this module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Match lines that end inside quotes: one pattern for starting outside quotes, one for inside.
_QUOTED_PATTERN = r'(?:[^"]|"")*'
_UNQUOTED_PATTERN = r'(?:[^",][^,]*)?'
_FIELDS_PATTERN = rf'(?:(?:"{_QUOTED_PATTERN}")?{_UNQUOTED_PATTERN},)*'
_OPEN_QUOTE_PATTERNS = (
    rf'^{_FIELDS_PATTERN}"{_QUOTED_PATTERN}$',
    rf'^(?:{_QUOTED_PATTERN}"{_UNQUOTED_PATTERN},{_FIELDS_PATTERN}")?{_QUOTED_PATTERN}$',
)

_LINE_END_PATTERN = re.compile(rb"\n|\r(?=[^\r\n])")
# Limits on the sample taken from the start of a file to detect its line ending.
_START_BYTES, _START_LINES = 2**16, 64

_SPLIT_SUMMARY_SCHEMA = """
    path string, offset long, ends_open array<boolean>, records array<long>, line_end string"""
_RECORD_FRAGMENT_SCHEMA = """
    file long, record long, position long, offset long, batch long, whole boolean, text binary"""

_MIN_SPLITS_CONF = "spark.sql.files.minPartitionNum"
_min_splits_lock = Lock()


class _SplitStartState(NamedTuple):
    """A split's initial quote state and the preceding record counts, in its file and earlier ones."""

    file: int
    is_open: bool
    in_file: int
    in_earlier_files: int


def read_csv(
    spark: SparkSession,
    path: str,
    required_columns: Sequence[str] = (),
    position: str | None = None,
    malformed_column: str | None = None,
) -> DataFrame:
    """Read a CSV file, or a folder of CSV files, as string columns.

    Column names come from each file's own header. A column missing from a file is null for its
    rows, or raises if it is in `required_columns`. Blank lines are skipped, and an unclosed quote
    raises. If the files have no column named `position`, it is added as a 1-based row number in
    file name order, excluding headers.

    A record with the wrong field count also raises, unless `malformed_column` names a column to
    hold its raw text. That column is null for well-formed records.
    """
    records, paths = _read_records(spark, path)
    headers = records.filter(col("record") == 0).select("file", "text")
    # Safe to collect: there is at most one header per file, and the driver already lists the files.
    distinct_headers = sorted(
        headers.groupBy("text").agg(F.min("file")).collect(), key=itemgetter(1)
    )
    layouts = {
        text: _parse_column_names(text, paths[file_index])
        for text, file_index in distinct_headers
    }
    for text, file_index in distinct_headers:
        if missing := sorted(set(required_columns) - set(layouts[text])):
            raise DataQualityError(
                f"{paths[file_index]} lacks required columns: {', '.join(missing)}"
            )
    if not layouts:
        raise DataQualityError(f"{path} has no header")

    rows = records.filter(col("record") > 0)
    layout = lit(0)
    if len(layouts) > 1:
        layout_index = array_position(lit(list(layouts)), col("text")).cast("int") - 1
        rows = lookup(
            rows, stage(headers.select("file", layout_index.alias("layout"))), "file"
        )
        layout = col("layout")
    return _select_columns_by_name(
        rows, layout, list(layouts.values()), position, malformed_column
    )


def _read_records(spark: SparkSession, path: str) -> tuple[DataFrame, list[str]]:
    """Return the raw `text` per `file` and `record` (0 is the header), and the file paths."""
    with _min_splits_lock:
        # Both passes need identical splits, but the default split size depends on available cores.
        # Use small splits throughout, since a write in another thread could shrink them midway.
        min_splits = spark.conf.get(
            _MIN_SPLITS_CONF, str(spark.sparkContext.defaultParallelism)
        )
        with temporary_settings(spark, {_MIN_SPLITS_CONF: min_splits}), sortable_splits(
            spark
        ):
            scans, summaries = _scan_and_summarise_splits(spark, path)
            starts = _resolve_split_start_states(summaries)
            fragment_dfs = (
                _pieces(lines, starts, line_end) for line_end, lines in scans.items()
            )
            fragments = stage(reduce(DataFrame.union, fragment_dfs))

    record_key = ["file", "record", "position"]
    text = col("text").cast("string").alias("text")
    sorted_fragments = sort_array(collect_list(struct("offset", "batch", text)))
    joined_text = call_function(
        "array_join", sorted_fragments["text"], F.max("line_end")
    )
    reassembled = (
        fragments.filter("NOT whole").groupBy(record_key).agg(joined_text.alias("text"))
    )
    records = (
        fragments.filter("whole").select(*record_key, text).union(stage(reassembled))
    )
    paths = sorted({path for path, _ in starts})
    return records.withColumn("text", rtrim("text", lit("\r"))), paths


def _scan_and_summarise_splits(
    spark: SparkSession, path: str
) -> tuple[dict[str, DataFrame], list[Row]]:
    """Return the line DataFrames keyed by line ending, and a summary of each split.

    All files are initially assumed to use the first file's line ending. If the summaries show
    otherwise, the pass is repeated with one scan per line ending.
    """

    def collect_summaries(scans: Mapping[str, DataFrame]) -> list[Row]:
        summary_dfs = (
            lines.mapInArrow(
                partial(_summarise_splits, line_end=line_end.encode()),
                _SPLIT_SUMMARY_SCHEMA,
            )
            for line_end, lines in scans.items()
        )
        return reduce(DataFrame.union, summary_dfs).collect()

    first_file = min(spark.read.text(path).inputFiles(), default="")
    sample = (
        files.read_first_bytes(spark, first_file, _START_BYTES)
        if first_file.endswith(".csv")
        else b""
    )
    default_sep, other_sep = "\r\n" if _detect_line_end(sample) == "\r" else "\n\r"
    scans = {default_sep: _read_lines(spark, path, default_sep)}
    summaries = collect_summaries(scans)
    if other_sep_paths := [
        split.path for split in summaries if split.line_end == other_sep
    ]:
        uses_other_sep = col("path").isin(other_sep_paths)
        scans[default_sep] = scans[default_sep].filter(~uses_other_sep)
        scans[other_sep] = _read_lines(spark, path, other_sep).filter(uses_other_sep)
        summaries = collect_summaries(scans)
    return scans, summaries


def _read_lines(spark: SparkSession, path: str, line_end: str) -> DataFrame:
    return spark.read.text(path, lineSep=line_end).select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("offset"),
        col("value").cast("binary").alias("line"),
    )


def _pieces(
    lines: DataFrame, starts: Mapping[tuple[str, int], _SplitStartState], line_end: str
) -> DataFrame:
    extract_fragments = partial(
        _extract_record_fragments, starts=starts, line_end=line_end.encode()
    )
    return lines.mapInArrow(extract_fragments, _RECORD_FRAGMENT_SCHEMA).withColumn(
        "line_end", lit(line_end)
    )


def _detect_line_end(sample: bytes) -> str | None:
    """Return the first unquoted line ending in `sample`: LF (also for CRLF), CR or None."""
    match = _LINE_END_PATTERN.search(b"_".join(sample.split(b'"')[::2]))
    return match and match[0].decode()


def _resolve_split_start_states(
    summaries: list[Row],
) -> dict[tuple[str, int], _SplitStartState]:
    """Compute each split's start state by chaining the per-split summaries in file order."""
    starts, earlier_file_records = {}, 0
    for file_index, (_, splits) in enumerate(
        groupby(sorted(summaries), attrgetter("path"))
    ):
        in_quotes, file_records = False, 0
        for split in splits:
            starts[split.path, split.offset] = _SplitStartState(
                file_index, in_quotes, file_records, earlier_file_records
            )
            in_quotes, file_records = (
                split.ends_open[in_quotes],
                file_records + split.records[in_quotes],
            )
        if in_quotes:
            raise DataQualityError(
                f"{split.path} never closes a quote of record {file_records - 1}"
            )
        earlier_file_records += max(file_records - 1, 0)
    return starts


def _parse_column_names(header: str, path: str) -> list[str]:
    """Parse a header into column names, suffixing empty or duplicate names with their index."""
    records = csv.reader(StringIO(header, newline=""))
    fields, names = next(records), {}
    if any(records):
        raise DataQualityError(
            f"{path} mixes line ends, so its header can't be told from its rows"
        )
    for i, name in enumerate(fields):
        while not name or name.lower() in names:
            name = f"{name}_c{i}"
        names[name.lower()] = name
    return list(names.values())


def _select_columns_by_name(
    df: DataFrame,
    layout: Column,
    layouts: list[list[str]],
    position: str | None,
    malformed_column: str | None,
) -> DataFrame:
    """Parse each record and map its fields to named columns using the row's header layout."""
    max_fields = max(map(len, layouts))
    padded = concat(
        "text", lit(["," * (max_fields - len(names)) for names in layouts])[layout]
    )
    ddl_fields = [f"_{i} string" for i in range(max_fields)]
    options = CSV_PARSE_OPTIONS
    if malformed_column:
        ddl_fields.append("misfit string")
        options = options | {
            "mode": "PERMISSIVE",
            "columnNameOfCorruptRecord": "misfit",
        }
    fields = from_csv(padded, ", ".join(ddl_fields), options)
    # The generator blocks predicate pushdown, so each record is parsed only once.
    parsed_df = df.select(
        "position", "text", layout.alias("layout"), inline(array(fields))
    )

    column_maps = [
        {name.lower(): col(f"_{i}") for i, name in enumerate(names)}
        for names in layouts
    ]
    columns: dict[str, Column] = {}
    for name in (name for names in layouts for name in names):
        candidates = [
            column_map.get(name.lower(), lit(None)) for column_map in column_maps
        ]
        value = (
            array(*candidates)[col("layout")] if len(column_maps) > 1 else candidates[0]
        )
        columns.setdefault(name.lower(), value.alias(name))
    if position:
        columns.setdefault(position.lower(), col("position").alias(position))
    if malformed_column:
        columns[malformed_column.lower()] = when(
            isnotnull("misfit"), col("text")
        ).alias(malformed_column)
    return parsed_df.select(*columns.values())


class _LineBatch:
    """Consecutive lines from one split, with each line's precomputed quote state transition."""

    def __init__(self, lines: pa.Array):
        self.lines = lines
        self._has_text = pc.match_substring_regex(lines, r"\S").to_numpy(False)
        quoted_indices = np.flatnonzero(pc.match_substring(lines, '"'))
        self._opens = np.zeros(len(lines), bool)
        stays_open = np.ones(len(lines), bool)
        for mask, pattern in zip(
            (self._opens, stays_open), _OPEN_QUOTE_PATTERNS, strict=True
        ):
            mask[quoted_indices] = pc.match_substring_regex(
                lines.take(quoted_indices), pattern
            )
        self._flips = np.cumsum(self._opens & ~stays_open)
        # Quote parity resets after any line whose end state is independent of its start state.
        reset_indices = np.where(self._opens == stays_open, np.arange(len(lines)), -1)
        self._settled_at = np.maximum.accumulate(reset_indices)

    def follow(self, in_quotes: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return masks of the lines that start a record, continue one, and end inside quotes."""
        last_reset = self._settled_at
        base_parity = np.where(
            last_reset < 0, in_quotes, self._opens[last_reset] + self._flips[last_reset]
        )
        ends_in_quotes = (base_parity + self._flips) % 2 == 1
        is_continuation = np.append(in_quotes, ends_in_quotes[:-1])
        return self._has_text & ~is_continuation, is_continuation, ends_in_quotes


def _group_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, Iterator[_LineBatch]]]:
    """Group lines by split, relying on a task reading its splits sequentially and in line order."""

    def slice_by_split(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[tuple[str, int], _LineBatch]]:
        paths, offsets = batch["path"], batch["offset"]
        is_boundary = pc.or_(
            *(pc.not_equal(column[1:], column[:-1]) for column in (paths, offsets))
        )
        for start, end in pairwise([0, *(np.flatnonzero(is_boundary) + 1), len(batch)]):
            yield (paths[start].as_py(), offsets[start].as_py()), _LineBatch(
                batch["line"][start:end]
            )

    for split_key, group in groupby(
        (item for batch in batches for item in slice_by_split(batch)), itemgetter(0)
    ):
        yield split_key, map(itemgetter(1), group)


def _summarise_splits(
    batches: Iterator[pa.RecordBatch], line_end: bytes
) -> Iterator[pa.RecordBatch]:
    for (path, offset), line_batches in _group_by_split(batches):
        in_quotes = [False, True]
        record_counts = [0, 0]
        sample_lines = []
        for line_batch in line_batches:
            if offset == 0:
                first_lines = line_batch.lines[: _START_LINES - len(sample_lines)]
                sample_lines += pc.binary_slice(
                    first_lines, 0, _START_BYTES
                ).to_pylist()
            for start_state in (False, True):
                is_record_start, _, ends_in_quotes = line_batch.follow(
                    in_quotes[start_state]
                )
                in_quotes[start_state], record_counts[start_state] = (
                    ends_in_quotes[-1],
                    record_counts[start_state] + is_record_start.sum(),
                )
        summary = {
            "path": path,
            "offset": offset,
            "ends_open": in_quotes,
            "records": record_counts,
        }
        detected_line_end = _detect_line_end(line_end.join(sample_lines)[:_START_BYTES])
        yield pa.RecordBatch.from_pylist(
            [summary | {"line_end": detected_line_end or ""}]
        )


def _extract_record_fragments(
    batches: Iterator[pa.RecordBatch],
    starts: Mapping[tuple[str, int], _SplitStartState],
    line_end: bytes,
) -> Iterator[pa.RecordBatch]:
    """Join each record's lines within a batch into a fragment; `whole` flags complete records."""
    for split_key, line_batches in _group_by_split(batches):
        file_index, in_quotes, file_records, earlier_file_records = starts[split_key]
        for batch_index, line_batch in enumerate(line_batches):
            is_record_start, is_continuation, ends_in_quotes = line_batch.follow(
                in_quotes
            )
            line_indices = np.flatnonzero(is_record_start | is_continuation)
            record_ids, first_indices = np.unique(
                file_records - 1 + np.cumsum(is_record_start)[line_indices],
                return_index=True,
            )
            bounds = np.append(first_indices, len(line_indices))
            record_lines = pa.ListArray.from_arrays(
                bounds, line_batch.lines.take(line_indices)
            )
            yield pa.record_batch(
                {
                    "file": np.full(len(record_ids), file_index),
                    "record": record_ids,
                    "position": earlier_file_records + record_ids,
                    "offset": np.full(len(record_ids), split_key[1]),
                    "batch": np.full(len(record_ids), batch_index),
                    "whole": is_record_start[line_indices[first_indices]]
                    & ~ends_in_quotes[line_indices[bounds[1:] - 1]],
                    "text": pc.binary_join(
                        record_lines, pa.scalar(line_end, line_batch.lines.type)
                    ),
                }
            )
            in_quotes = ends_in_quotes[-1]
            file_records = file_records + is_record_start.sum()
