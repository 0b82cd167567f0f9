"""Partition a corpus's suffixes into shards, co-locating suffixes with a long common prefix.

A window is a substring of the minimum repeat length. Its anchor is its minimum-hash substring
(winnowing, Schleimer et al., 2003), so equal windows have equal anchors and adjacent windows usually
share one. Only anchors are shuffled at first. A window with a unique anchor can't repeat and needs no
sorting. The rest are grouped into fragments of consecutive windows and assigned to the shard of the
first document containing their anchor. This keeps a copied passage intact and with its source.

An oversized shard is repartitioned the same way with progressively longer anchors. Text common to
its fragments stays together and is sorted once; where they differ, each anchor gets its own shard.
In the final round the anchor is the whole window.
"""

from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    floor,
    greatest,
    inline,
    lag,
    least,
    lit,
    min_by,
    sha2,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from emberline.llm.array_columns import let
from emberline.llm.arrays import mark_run_starts, splitmix64
from emberline.llm.blocks import make_text_udf
from emberline.llm.components import connected_components
from emberline.llm.documents import DOC_KEY, document_key
from emberline.operators.joins import lookup
from emberline.storage.scratch import stage

# Small enough for one block's arrays to fit in the CPU cache.
_BLOCK_BYTES = 2**16
_LONGEST_FRAGMENT = 2**20
_SECTION_BYTES = 2**16
_RUNS = "array<struct<anchor: long, start: int, end: int, recurs: boolean, is_cut: boolean>>"
_PERIODS_PER_PIECE = 32
_PLACE_BITS = np.uint64(2**32 - 1)

# Key of the text being split: a document, or a fragment at offset `base` in its document.
_ORIGIN = [*DOC_KEY, "base"]


class Shards(NamedTuple):
    """The `fragments` to sort, and the later `copies` dropped when deduplicating them.

    Both have the `shard`, the `bytes` with their `length` and `digest`, the document key and the
    `start` offset. `is_piece` is true if the row's shard had to be repartitioned.
    """

    fragments: DataFrame
    copies: DataFrame


def partition_into_shards(
    docs: DataFrame, min_bytes: int, shard_bytes: int, for_listing: bool
) -> Shards:
    """Partition the windows that may repeat so that all occurrences of a window share a shard.

    A shard is repartitioned if its distinct fragments, excluding the longest, exceed `shard_bytes`,
    or if the longest is too large to sort in memory. Its fragments are deduplicated beforehand,
    keeping the first occurrence.

    `for_listing` allows repeats to be listed in full: it skips that deduplication and merges the
    shards that a single repeat could span.
    """
    choices = max(1, min_bytes * 2 // 3)
    text_bytes = col("text").cast("binary").alias("bytes")
    texts = docs.select(*document_key(), lit(0).alias("base"), text_bytes)
    runs = _shard_by_first_doc(texts, min_bytes, choices)
    if for_listing:
        runs = _with_merged_shards(runs, min_bytes)
    fragments = _build_fragments(texts, runs, min_bytes).withColumn(
        "is_piece", lit(False)
    )
    finalized, copies = [], fragments.limit(0)
    while choices:
        distinct_fragments = fragments.select("shard", "digest", "length").distinct()
        max_length = F.max("length")
        is_large = (F.sum("length") - max_length > shard_bytes) | (
            max_length > _LONGEST_FRAGMENT
        )
        size_flags = distinct_fragments.groupBy("shard").agg(is_large.alias("is_large"))
        oversized_shards = stage(size_flags.filter("is_large").select("shard"))
        if oversized_shards.isEmpty():
            break
        finalized.append(lookup(fragments, oversized_shards, "shard", "left_anti"))
        to_repartition = stage(
            lookup(fragments, oversized_shards, "shard", "left_semi")
        )
        if not for_listing:
            to_repartition, duplicates = _split_duplicate_fragments(to_repartition)
            copies = copies.unionByName(duplicates)
        texts = to_repartition.select(*DOC_KEY, col("start").alias("base"), "bytes")
        fragments = _build_fragments(
            texts, _shard_by_anchor(texts, min_bytes, choices), min_bytes
        )
        fragments = fragments.withColumn("is_piece", lit(True))
        choices = -(-choices // 9) if choices > 1 else 0
    return Shards(reduce(DataFrame.unionByName, finalized, fragments), copies)


def _split_duplicate_fragments(fragments: DataFrame) -> tuple[DataFrame, DataFrame]:
    position = struct(*DOC_KEY, "start")
    deduplicated = fragments.groupBy("digest").agg(
        min_by(struct("*"), position).alias("row")
    )
    deduplicated = stage(deduplicated.select("row.*"))
    return deduplicated, fragments.join(deduplicated, [*DOC_KEY, "start"], "left_anti")


def _shard_by_first_doc(texts: DataFrame, min_bytes: int, choices: int) -> DataFrame:
    runs = _anchor_runs("bytes", min_bytes, choices, cut_periods=False)
    return _repeated_runs(texts.withColumn("runs", runs), F.min("doc"))


def _shard_by_anchor(texts: DataFrame, min_bytes: int, choices: int) -> DataFrame:
    """Shard runs by anchor, or by passage section if all of the anchor's runs are identical."""
    anchored = texts.withColumn(
        "runs", _anchor_runs("bytes", min_bytes, choices, cut_periods=True)
    )
    hashed_runs = _transform_span_bytes(
        "runs", lambda run, run_bytes: run.withField("wording", xxhash64(run_bytes))
    )
    all_identical = F.min("wording") == F.max("wording")
    section = floor(F.min(col("base") + col("start")) / _SECTION_BYTES)
    passage_key = xxhash64(F.min("doc"), count("*"), section)
    shard = when(all_identical, passage_key).otherwise(col("anchor"))
    return _repeated_runs(anchored.withColumn("runs", hashed_runs), shard)


def _repeated_runs(anchored: DataFrame, shard: Column) -> DataFrame:
    """Return the runs whose anchor repeats, with the `shard` expression aggregated per anchor."""
    runs = stage(anchored.select(*_ORIGIN, inline("runs")))
    is_repeated = F.sum(col("recurs").cast("int") + 1) > 1
    shards = runs.groupBy("anchor").agg(
        shard.alias("shard"), is_repeated.alias("repeats")
    )
    return lookup(
        runs, stage(shards.filter("repeats").drop("repeats")), "anchor", "inner"
    )


def _lag_by_start(column: str) -> Column:
    return lag(column).over(Window.partitionBy(*_ORIGIN).orderBy("start"))


def _is_adjacent_to_previous(min_bytes: int) -> Column:
    return col("start") + min_bytes - 1 == _lag_by_start("end")


def _with_merged_shards(runs: DataFrame, min_bytes: int) -> DataFrame:
    adjacent_shard = when(_is_adjacent_to_previous(min_bytes), _lag_by_start("shard"))
    edges = runs.select(
        greatest("shard", adjacent_shard).alias("node"),
        least("shard", adjacent_shard).alias("root"),
    )
    roots = connected_components(edges.filter("node != root")).withColumnRenamed(
        "node", "shard"
    )
    return lookup(runs, roots, "shard").withColumn("shard", coalesce("root", "shard"))


def _build_fragments(texts: DataFrame, runs: DataFrame, min_bytes: int) -> DataFrame:
    """Merge consecutive runs assigned to the same shard into fragments."""
    can_merge = (col("shard") == _lag_by_start("shard")) & ~col("is_cut")
    is_duplicate_row = col("start") == _lag_by_start("start")
    is_continuation = _is_adjacent_to_previous(min_bytes) & can_merge | is_duplicate_row
    window = Window.partitionBy(*_ORIGIN).orderBy("start")
    fragment_spans = (
        runs.withColumn("is_new", ~is_continuation.eqNullSafe(True))
        .withColumn("stretch", count_if("is_new").over(window))
        .groupBy(*_ORIGIN, "stretch", "shard")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*_ORIGIN)
        .agg(collect_list(struct("shard", "start", "end")).alias("cuts"))
    )

    def to_fragment(span: Column, span_bytes: Column) -> Column:
        return struct(
            span["shard"].alias("shard"),
            (col("base") + span["start"]).alias("start"),
            (span["end"] - span["start"]).alias("length"),
            span_bytes.alias("bytes"),
        )

    texts_with_spans = texts.join(stage(fragment_spans), _ORIGIN)
    fragments = texts_with_spans.select(
        *DOC_KEY, inline(_transform_span_bytes("cuts", to_fragment))
    )
    return stage(fragments.withColumn("digest", unhex(sha2("bytes", 256))))


def _transform_span_bytes(
    spans_col: str, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply `func` to each span in `spans_col` and the corresponding slice of the row's `bytes`."""

    def apply(text: Column, span: Column) -> Column:
        return func(
            span, substring(text, span["start"] + 1, span["end"] - span["start"])
        )

    return let(
        col("bytes"), lambda text: transform(spans_col, lambda span: apply(text, span))
    )


def _anchor_runs(text: str, min_bytes: int, choices: int, cut_periods: bool) -> Column:
    """Return the byte ranges covered by consecutive windows with the same anchor.

    Each window has `choices` candidate anchors. `recurs` is true if the run's anchor occurs at more
    than one position in it, as in periodic text, so its windows may duplicate each other.
    With `cut_periods`, such a run is split into a head, a tail and equal pieces between them.
    """
    find_runs = partial(
        _find_runs, min_bytes=min_bytes, choices=choices, cut_periods=cut_periods
    )
    return make_text_udf("anchor_runs", find_runs, _RUNS, _BLOCK_BYTES, once=True)(text)


def _find_runs(
    texts: list[bytes], min_bytes: int, choices: int, cut_periods: bool
) -> pa.Array:
    sizes = np.fromiter(map(len, texts), np.int64)
    text_starts = np.cumsum(sizes) - sizes
    window_ends = text_starts + np.maximum(sizes - min_bytes + 1, 0)
    hashes = _substring_hashes(
        b"".join(texts) + bytes(min_bytes), min_bytes - choices + 1
    )

    minimizers = (hashes & ~_PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < choices:
        step = min(covered, choices - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step

    is_new_minimizer = mark_run_starts(minimizers)
    is_new_minimizer[text_starts] = True
    windows = np.flatnonzero(is_new_minimizer)
    text_idx = np.searchsorted(text_starts, windows, side="right") - 1
    in_bounds = windows < window_ends[text_idx]
    windows = windows[in_bounds]
    text_idx = text_idx[in_bounds]
    anchors = hashes[minimizers[windows] & _PLACE_BITS].view(np.int64)

    is_run_start = is_new_anchor = mark_run_starts(anchors) | mark_run_starts(text_idx)
    if cut_periods:
        period_idx = np.arange(len(is_new_anchor)) - np.maximum.accumulate(
            np.arange(len(is_new_anchor)) * is_new_anchor
        )
        is_run_start = (
            is_new_anchor
            | (period_idx % _PERIODS_PER_PIECE == 1)
            | np.roll(is_new_anchor, -1)
        )
    recurs = ~np.roll(is_run_start, -1)[is_run_start]
    windows = windows[is_run_start]
    text_idx = text_idx[is_run_start]
    ends = np.where(
        np.roll(mark_run_starts(text_idx), -1),
        window_ends[text_idx],
        np.roll(windows, -1),
    )
    start = (windows - text_starts[text_idx]).astype(np.int32)
    end = (ends - text_starts[text_idx] + min_bytes - 1).astype(np.int32)
    runs = pa.StructArray.from_arrays(
        [anchors[is_run_start], start, end, recurs, ~is_new_anchor[is_run_start]],
        ["anchor", "start", "end", "recurs", "is_cut"],
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(text_idx, np.arange(len(texts) + 1)), runs
    )


def _substring_hashes(data: bytes, length: int) -> np.ndarray:
    """Hash the `length` bytes at each offset by combining hashes of 8-byte words."""
    width = min(length, 8)
    words = np.ndarray(len(data), "<u8", data + bytes(7), strides=1)
    word_hashes = splitmix64(words << np.uint64(64 - 8 * width))
    n_substrings = len(data) - length + 1
    hashes = word_hashes[length - width :][:n_substrings].copy()
    for offset in range(0, length - width, width):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += word_hashes[offset : offset + n_substrings]
    return hashes
