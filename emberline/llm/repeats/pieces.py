"""Reassemble complete repeats from the pieces found in different shards.

A shard's interval tree only sees the part of a repeat within its own fragments. However, every
occurrence of a maximal repeat has one piece that shares its start and one that shares its end. Each
candidate span between these boundaries is therefore keyed by a hash of its bytes, and equal spans
are tested for left and right diversity against their neighbouring bytes in the full document. Each
round tests longer spans, keeping a boundary only if its longest span is still diverse on that side.

A periodic run has a start and an end in every period, so pairing the boundaries of two runs would
be a Cartesian product. To avoid that, the first round also checks which boundaries remain diverse
when their span extends past the run. Only those are paired with boundaries far outside the run.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    expr,
    flatten,
    greatest,
    isnotnull,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from emberline.llm.arrays import expand_ranges
from emberline.llm.blocks import block_bounds
from emberline.llm.documents import DOC_KEY, document_key, run_staged_job
from emberline.llm.repeats.periods import Periods
from emberline.operators.joins import lookup
from emberline.storage.scratch import stage

_GROWTH = 4
_SPANS_AT_ONCE = 2**16
# Sentinel neighbour that never matches: a text boundary, or bytes that differ within a series.
_UNLIKE = -1
_SPAN = """doc long, variant int, start long, length long, period long, count long,
    name binary, before short, after short"""


def occurrence_starts() -> Column:
    """Return the start offsets of all occurrences in the row's series."""
    last_start = col("start") + col("period") * (col("count") - 1)
    return sequence("start", last_start, greatest("period", lit(1)))


def assemble_repeats(
    docs: DataFrame, pieces: DataFrame, min_bytes: int
) -> Iterator[DataFrame]:
    """Assemble the series in `pieces` into series of complete repeats, one DataFrame per round.

    A series has the document key, `start`, `length`, `period` and `count`. Output rows also have
    the repeat's `first` position and `n_occurrences`.
    """
    boundaries = _collect_boundaries(
        pieces.withColumns({"opens": lit(True), "closes": lit(True)})
    )
    texts = docs.select(*document_key(), col("text").cast("binary").alias("bytes"))
    shortest = limit = min_bytes
    while not boundaries.isEmpty():
        texts = stage(
            lookup(
                texts.drop("starts", "ends"), boundaries, DOC_KEY, "inner"
            ).dropDuplicates(DOC_KEY)
        )
        hash_spans = partial(
            _hash_candidate_spans, min_bytes=min_bytes, shortest=shortest, limit=limit
        )
        diverse = run_staged_job(
            docs.sparkSession,
            partial(_filter_diverse_spans, texts.mapInArrow(hash_spans, _SPAN)),
        )
        yield diverse.filter(f"opens AND closes AND length < {limit}")
        if limit == min_bytes:
            exit_boundaries = _collect_boundaries(diverse.filter(col("length") > limit))
            texts = lookup(
                texts,
                exit_boundaries.toDF(*DOC_KEY, "leaving_starts", "leaving_ends"),
                DOC_KEY,
            )
        longest_spans = diverse.filter(col("length") == limit)
        boundaries = _collect_boundaries(longest_spans)
        shortest = limit
        limit = limit * _GROWTH


def _filter_diverse_spans(spans: DataFrame) -> DataFrame:
    """Keep the spans whose substring is left-diverse (`opens`) or right-diverse (`closes`)."""
    spans = stage(spans)
    groups = spans.groupBy("name").agg(
        F.min(struct(*DOC_KEY, "start")).alias("first"),
        F.sum("count").alias("n_occurrences"),
        _has_distinct_neighbours("before").alias("opens"),
        _has_distinct_neighbours("after").alias("closes"),
    )
    return lookup(spans, stage(groups.filter("opens OR closes")), "name", "inner").drop(
        "name"
    )


def _collect_boundaries(series: DataFrame) -> DataFrame:
    """Collect the `starts` of left-diverse spans and `ends` of right-diverse spans per document.

    All series of a periodic run start in its first period and end in its last. Among series that
    share such a position, only the largest is expanded, since its boundaries include all the others.
    """
    last_end = col("start") + col("period") * (col("count") - 1) + col("length")
    endpoints = array(when(col("opens"), col("start")), when(col("closes"), last_end))
    largest_series = (
        series.select(
            *DOC_KEY, "period", "count", posexplode(endpoints).alias("side", "place")
        )
        .filter(isnotnull("place"))
        .groupBy(*DOC_KEY, "side", "place", "period")
        .agg(F.max("count").alias("count"))
        .withColumn("start", expr("place - side * period * (count - 1)"))
    )

    def collect_offsets(side: int) -> Column:
        offset_lists = collect_list(when(col("side") == side, occurrence_starts()))
        return sort_array(array_distinct(flatten(offset_lists)))

    return stage(
        largest_series.groupBy(*DOC_KEY).agg(
            collect_offsets(0).alias("starts"), collect_offsets(1).alias("ends")
        )
    )


def _has_distinct_neighbours(neighbour_col: str) -> Column:
    min_neighbour = F.min(neighbour_col)
    return (F.sum("count") > 1) & (
        (min_neighbour == _UNLIKE) | (min_neighbour != F.max(neighbour_col))
    )


def _hash_candidate_spans(
    batches: Iterator[pa.RecordBatch], min_bytes: int, shortest: int, limit: int
) -> Iterator[pa.RecordBatch]:
    """Hash spans between boundaries with length in [`shortest`, `limit`), plus those of exactly `limit`."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        starts = np.array(row["starts"], np.int64)
        ends = np.array(row["ends"], np.int64)
        periods = Periods.of(row["bytes"], starts, min_bytes)
        reverse_periods = Periods.of(
            row["bytes"][::-1], len(row["bytes"]) - ends, min_bytes
        )
        forward_exit = _run_exit_lengths(periods, min_bytes)
        backward_exit = _run_exit_lengths(reverse_periods, min_bytes)
        if limit == min_bytes:
            yield _hash_single_spans(
                row,
                np.append(starts, ends - backward_exit),
                np.append(forward_exit, backward_exit),
            )

        start_limits = _length_limits(
            starts, forward_exit, row.get("leaving_starts"), limit
        )
        end_limits = _length_limits(ends, backward_exit, row.get("leaving_ends"), limit)
        low = np.searchsorted(
            ends, starts + np.clip(periods.behind + 1, shortest, limit)
        )
        high = np.maximum(np.searchsorted(ends, starts + start_limits), low)
        for block_start, block_end in block_bounds(high - low, _SPANS_AT_ONCE):
            start_idx, end_idx = expand_ranges(
                low[block_start:block_end], high[block_start:block_end]
            )
            length = ends[end_idx] - starts[start_idx + block_start]
            within_limit = length < end_limits[end_idx]
            yield _hash_span_series(
                row,
                starts,
                periods,
                start_idx[within_limit] + block_start,
                length[within_limit],
            )

        starts = np.union1d(starts, ends - limit)
        starts = starts[(starts >= 0) & (starts + limit <= len(row["bytes"]))]
        periods = Periods.of(row["bytes"], starts, min_bytes)
        start_idx = np.flatnonzero(periods.behind < limit)
        yield _hash_span_series(
            row, starts, periods, start_idx, np.full(len(start_idx), limit)
        )


def _run_exit_lengths(periods: Periods, min_bytes: int) -> np.ndarray:
    """Return each boundary's distance to one maximum period past its run, or 0 if not in a run."""
    return (periods.period > 0) * (periods.period + periods.ahead + min_bytes // 2)


def _length_limits(
    boundaries: np.ndarray,
    exit_lengths: np.ndarray,
    exit_boundaries: list[int] | None,
    limit: int,
) -> np.ndarray:
    """Return the exclusive upper bound on candidate span length for each boundary."""
    is_unrestricted = (exit_lengths == 0) | np.isin(boundaries, exit_boundaries or [])
    return np.where(is_unrestricted, limit, np.minimum(exit_lengths, limit))


def _hash_single_spans(
    row: dict, starts: np.ndarray, length: np.ndarray
) -> pa.RecordBatch:
    """Hash the non-empty spans that lie within the text, each as a single-occurrence series."""
    valid_idx = np.flatnonzero(
        (length > 0) & (starts >= 0) & (starts + length <= len(row["bytes"]))
    )
    return _hash_span_series(
        row,
        starts,
        Periods(*np.zeros((3, len(starts)), np.int64)),
        valid_idx,
        length[valid_idx],
    )


def _hash_span_series(
    row: dict, starts: np.ndarray, periods: Periods, at: np.ndarray, length: np.ndarray
) -> pa.RecordBatch:
    start = starts[at]
    period = periods.period[at]
    count = periods.counts(at, length)
    text = memoryview(row["bytes"])
    padded = np.append(np.frombuffer(text, np.uint8), np.int16(_UNLIKE))

    def get_neighbour(offset: np.ndarray) -> np.ndarray:
        last_neighbour = padded[offset + period * (count - 1)]
        return np.where(
            padded[offset] == last_neighbour, last_neighbour, np.int16(_UNLIKE)
        )

    bounds = zip(start.tolist(), (start + length).tolist(), strict=True)
    digests = pa.array(
        (xxhash.xxh3_128_digest(text[low:high]) for low, high in bounds), pa.binary()
    )
    doc_key = {"doc": np.int64(row["doc"]), "variant": np.int32(row["variant"])}
    return pa.record_batch(
        {name: np.full(len(start), value) for name, value in doc_key.items()}
        | {
            "start": start,
            "length": length,
            "period": period,
            "count": count,
            "name": digests,
        }
        | {"before": get_neighbour(start - 1), "after": get_neighbour(start + length)}
    )
