"""Find long repeated substrings in a corpus and deduplicate them, keeping the first occurrence.

Texts are UTF-8 bytes, and a repeat never crosses a document boundary. Positions are ordered by
`doc_id`, then by start offset within the document.

Null texts are treated as empty and null ids sort last. Rows with the same id and text count as one
document, not as repeats of each other; other rows that share an id are ordered by text hash. Texts
are never truncated, and empty input produces an empty result.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    explode,
    lit,
    sort_array,
    struct,
    substring,
    when,
    zip_with,
)

from emberline.llm.array_columns import let
from emberline.llm.arrays import expand_ranges, merge_spans, mark_run_starts
from emberline.llm.blocks import block_bounds
from emberline.llm.documents import (
    DOC_KEY,
    join_results,
    from_sortable_id,
    run_staged_job,
)
from emberline.llm.repeats.intervals import IntervalTree
from emberline.llm.repeats.periods import Periods
from emberline.llm.repeats.pieces import occurrence_starts, assemble_repeats
from emberline.llm.repeats.shards import partition_into_shards
from emberline.operators.joins import lookup
from emberline.storage.scratch import stage

MIN_BYTES = 100
SHARD_BYTES = 2**17

# Small shards are batched into a single suffix array of about this size.
_SUFFIX_ARRAY_BYTES = 2**17
_OCCURRENCE_BATCH_SIZE = 2**18
_POSITION_SCHEMA = "struct<doc: long, variant: int, start: int>"
_SPANS_SCHEMA = "array<struct<start: long, end: long>>"

_TreeReader = Callable[[pa.StructArray, IntervalTree], Iterator[pa.RecordBatch]]


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove all but the first occurrence of every maximal repeat of at least `min_bytes`.

    A byte is removed if and only if it lies in a `min_bytes` substring that also starts earlier.
    Adds or replaces two columns: `removed`, the merged removed spans as [`start`, `end`), and
    `kept`, the remaining bytes. `kept` is binary because a span can split a multibyte character.
    `shard_bytes` limits the size of a suffix array shard and does not affect the result.
    """

    def compute() -> DataFrame:
        fragments, copies = partition_into_shards(
            docs, min_bytes, shard_bytes, for_listing=False
        )
        schema = f"digest binary, first {_POSITION_SCHEMA}, in_first {_SPANS_SCHEMA}, in_copies {_SPANS_SCHEMA}"
        removals = stage(_read_shards(fragments, min_bytes, _later_occurrences, schema))
        is_first = struct(*DOC_KEY, "start") == col("first")
        span = explode(when(is_first, col("in_first")).otherwise(col("in_copies")))
        joined = lookup(
            fragments.select("digest", *DOC_KEY, "start"), removals, "digest", "inner"
        )
        spans = joined.select(
            *DOC_KEY, col("start").alias("base"), span.alias("span")
        ).select(
            *DOC_KEY,
            *(
                (col("base") + col("span")[field]).alias(field)
                for field in ("start", "end")
            ),
        )
        spans = spans.union(
            copies.select(*DOC_KEY, "start", col("start") + col("length"))
        )
        sorted_spans = sort_array(collect_list(struct("start", "end")))
        return (
            _merge_spans_by_key(spans, DOC_KEY)
            .groupBy(*DOC_KEY)
            .agg(sorted_spans.alias("removed"))
        )

    annotated = join_results(docs, run_staged_job(docs.sparkSession, compute))
    annotated = annotated.withColumn(
        "removed", coalesce("removed", array().cast(_SPANS_SCHEMA))
    )
    text_bytes = coalesce(col("text").cast("binary"), lit(b""))
    return annotated.withColumn(
        "kept", let(text_bytes, lambda text: _remove_spans(text, col("removed")))
    )


def repeat_groups(
    docs: DataFrame, min_bytes: int = MIN_BYTES, shard_bytes: int = 16 * SHARD_BYTES
) -> DataFrame:
    """Explode `repeat_series` to one row per occurrence. Periodic text produces very many rows."""
    series = repeat_series(docs, min_bytes, shard_bytes)
    return series.withColumn("start", explode(occurrence_starts())).drop(
        "period", "count"
    )


def repeat_series(
    docs: DataFrame, min_bytes: int = MIN_BYTES, shard_bytes: int = 16 * SHARD_BYTES
) -> DataFrame:
    """Return all occurrences of the maximal repeats of at least `min_bytes`, encoded as series.

    A repeat group is keyed by `first_doc_id`, `first_start` and `length`, and has `n_occurrences`.
    Each row represents `count` occurrences in `doc_id`, beginning at `start` and `period` bytes
    apart. `count` is 1 and `period` is 0 unless the text has a period of at most half `min_bytes`.

    Overlapping passages are sorted in the same shard. If their distinct text exceeds `shard_bytes`,
    their repeats are found in pieces and reassembled, which gives the same result.
    A large cluster of near-duplicates can have far more occurrences than bytes.
    """

    def find_in_shards() -> DataFrame:
        fragments = partition_into_shards(
            docs, min_bytes, shard_bytes, for_listing=True
        ).fragments
        schema = f"""first {_POSITION_SCHEMA}, first_offset long, length long, digest binary, offset long,
            period long, count long"""
        read = partial(_all_occurrences, min_bytes=min_bytes)
        matches = _read_shards(fragments, min_bytes, read, schema)
        positions = fragments.select("digest", *DOC_KEY, "start", "is_piece").distinct()
        first = col("first").withField(
            "start", col("first.start") + col("first_offset")
        )
        start = col("start") + col("offset")
        joined = matches.join(positions, "digest").withColumns(
            {"first": first, "start": start}
        )
        return joined.drop("digest", "first_offset", "offset")

    def compute() -> DataFrame:
        occurrences = run_staged_job(docs.sparkSession, find_in_shards)
        complete = occurrences.filter("NOT is_piece")
        group_key = ["first", "length"]
        counts = stage(
            complete.groupBy(group_key).agg(F.sum("count").alias("n_occurrences"))
        )
        assembled = assemble_repeats(docs, occurrences.filter("is_piece"), min_bytes)
        return reduce(
            DataFrame.union,
            map(
                _select_output_columns,
                [lookup(complete, counts, group_key), *assembled],
            ),
        )

    return run_staged_job(docs.sparkSession, compute)


def _select_output_columns(occurrences: DataFrame) -> DataFrame:
    return occurrences.select(
        from_sortable_id(col("first.doc")).alias("first_doc_id"),
        col("first.start").alias("first_start"),
        "length",
        "n_occurrences",
        from_sortable_id(col("doc")).alias("doc_id"),
        "start",
        when(col("count") > 1, col("period")).otherwise(0).alias("period"),
        "count",
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Return the bytes of `text` outside `spans`, which must be sorted in ascending order."""
    gaps = zip_with(
        array_prepend(spans["end"], lit(0).cast("long")),
        array_append(spans["start"], F.length(text).cast("long")),
        lambda start, end: substring(text, start + 1, end - start).cast("string"),
    )
    return concat_ws("", gaps).cast("binary")


def _merge_spans_by_key(spans: DataFrame, key_cols: list[str]) -> DataFrame:
    """Merge overlapping or adjacent spans per key. A key's spans must belong to a single text."""
    window = Window.partitionBy(*key_cols).orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("opens", col("start") > prev_max_end)
        .withColumn("run", count_if("opens").over(window))
        .groupBy(*key_cols, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )


def _read_shards(
    fragments: DataFrame, min_bytes: int, read: _TreeReader, schema: str
) -> DataFrame:
    """Deduplicate each shard's fragments, build their interval tree and apply `read` to it."""
    position = struct(*DOC_KEY, "start")
    distinct_fragments = fragments.groupBy("shard", "digest").agg(
        F.first("bytes").alias("bytes"),
        F.min(position).alias("first"),
        (F.min(position) != F.max(position)).alias("is_copied"),
    )
    # Range partitioning balances by fragment count, so large shards don't collide in one partition.
    shards = (
        distinct_fragments.repartitionByRange("shard")
        .groupBy("shard")
        .agg(
            collect_list(struct("digest", "bytes", "first", "is_copied")).alias(
                "fragments"
            ),
            F.sum(F.length("bytes")).alias("size"),
        )
    )
    return shards.mapInArrow(
        partial(_read_batches, min_bytes=min_bytes, read=read), schema
    )


def _read_batches(
    batches: Iterator[pa.RecordBatch], min_bytes: int, read: _TreeReader
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high in block_bounds(batch["size"].to_numpy(), _SUFFIX_ARRAY_BYTES):
            fragments = batch["fragments"][low:high].flatten()
            yield from read(fragments, IntervalTree(fragments, min_bytes))


def _later_occurrences(
    fragments: pa.StructArray, tree: IntervalTree
) -> Iterator[pa.RecordBatch]:
    """Yield each fragment's duplicate spans, separately for its first occurrence and its copies."""
    dup_lengths = np.zeros(len(tree.position), np.int64)
    for repeat in tree.maximal_repeats():
        dup_lengths[[leaf for leaf in repeat.branches if leaf != repeat.earliest]] = (
            repeat.length
        )

    def build_spans(leaf_mask: np.ndarray) -> pa.Array:
        starts, ends = merge_spans(
            tree.position[leaf_mask], (tree.position + dup_lengths)[leaf_mask]
        )
        base = tree.starts[np.searchsorted(tree.starts, starts, side="right") - 1]
        values = pa.StructArray.from_arrays(
            [starts - base, ends - base], ["start", "end"]
        )
        offsets = np.append(np.searchsorted(starts, tree.starts), len(starts))
        return pa.ListArray.from_arrays(offsets, values)

    batch = pa.record_batch(
        {
            "digest": fragments.field("digest"),
            "first": fragments.field("first"),
            "in_first": build_spans((dup_lengths > 0) & ~tree.is_copy),
            "in_copies": build_spans((dup_lengths > 0) & tree.is_copy),
        }
    )
    yield batch.take(np.unique(tree.fragment[dup_lengths > 0]))


def _all_occurrences(
    fragments: pa.StructArray, tree: IntervalTree, min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per occurrence series in a fragment, with the repeat's first position and length."""
    by_fragment = np.argsort(tree.fragment)
    period_fields = np.zeros((3, len(tree.fragment)), np.int64)
    for leaves in np.split(
        by_fragment, np.flatnonzero(mark_run_starts(tree.fragment[by_fragment]))
    )[1:]:
        text = fragments.field("bytes")[tree.fragment[leaves[0]]].as_py()
        period_fields[:, leaves] = Periods.of(text, tree.offset[leaves], min_bytes)
    periods = Periods(*period_fields)

    repeats = [
        (r.length, r.earliest, r.leaves.start, r.leaves.stop)
        for r in tree.maximal_repeats()
    ]
    length, earliest, low, high = np.array(repeats, np.int64).reshape(-1, 4).T
    for block_start, block_end in block_bounds(high - low, _OCCURRENCE_BATCH_SIZE):
        repeat, leaf = expand_ranges(
            low[block_start:block_end], high[block_start:block_end]
        )
        is_series_start = (
            periods.behind[leaf] < length[block_start:block_end][repeat]
        ) & ~tree.is_copy[leaf]
        repeat = repeat[is_series_start] + block_start
        leaf = leaf[is_series_start]
        yield pa.record_batch(
            {
                "first": fragments.field("first").take(tree.fragment[earliest[repeat]]),
                "first_offset": tree.offset[earliest[repeat]],
                "length": length[repeat],
                "digest": fragments.field("digest").take(tree.fragment[leaf]),
                "offset": tree.offset[leaf],
                "period": periods.period[leaf],
                "count": periods.counts(leaf, length[repeat]),
            }
        )
