"""SimHash near-duplicate detection using a grid range join on segment popcounts.

Each fingerprint is split into 32 two-bit segments, whose popcounts are its coordinates. Flipping a
bit changes one coordinate by one, so the Manhattan distance between two points is a lower bound on
their Hamming distance. Candidate pairs are generated on a few grids by comparing each point with
those in the same and adjacent cells. Pairs within the bound are then verified by exact Hamming
distance, so there are no false negatives.

Identical fingerprints are deduplicated to one point. Skewed cells are split into tiles, and each
task emits only a spanning forest of its edges, so duplicate groups are never collected in one place
or expanded into all pairs.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    xxhash64,
)

from emberline.llm.arrays import expand_ranges
from emberline.llm.blocks import make_text_udf
from emberline.llm.components import UnionFind, connected_components
from emberline.llm.documents import (
    DOC_KEY,
    from_sortable_id,
    document_key,
    run_staged_job,
)
from emberline.operators.joins import lookup
from emberline.storage.scratch import stage

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15
_NUM_AXES = 32
_LOW_BITS_MASK = 0x5555555555555555

# Point counts above which using more, finer grids is cheaper than comparing within larger cells.
_GRID_REFINEMENT_THRESHOLDS = (10**7, 5 * 10**8, 10**10)


@dataclass(frozen=True)
class SimHashConfig:
    """Shingle size in words, maximum Hamming distance for a match, and tile size in points."""

    shingle_words: int = 4
    max_distance: int = 4
    tile_points: int = 4096


def simhash(
    text: Column | str, shingle_words: int = SimHashConfig.shingle_words
) -> Column:
    """Compute the 64-bit SimHash fingerprint of `text` as a signed long.

    A bit is set if it is set in more than half of the XXH64 hashes of the word shingles, including
    duplicates. Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than
    `shingle_words` forms a single shingle. Null or blank text has a fingerprint of zero.
    """

    def compute_fingerprints(texts: list[bytes]) -> list[int]:
        return [_compute_simhash(text, shingle_words) for text in texts]

    return make_text_udf("simhash", compute_fingerprints, "long")(text)


def near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (its component's minimum id).

    Null and empty texts are grouped together because their fingerprint is zero. Texts are never
    truncated, and duplicate rows are preserved. `component_id` is null only if all ids in the group
    are null. Extra columns are ignored, and empty input gives empty output.
    """
    return _with_group_representative(docs, config).select(
        from_sortable_id(col("doc")).alias("doc_id"),
        "fingerprint",
        from_sortable_id(col("leader.doc")).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep the row with the minimum id, unchanged, from each of the `near_duplicate_groups`.

    Texts are joined only against the duplicate keys, so they aren't shuffled when there are few.
    """
    is_representative = F.max(struct(*DOC_KEY) == col("leader")).alias("leads")
    key_stats_df = (
        _with_group_representative(docs, config)
        .groupBy(*DOC_KEY)
        .agg(is_representative, F.count("*").alias("rows"))
    )
    duplicate_keys_df = stage(
        key_stats_df.filter(~col("leads") | (col("rows") > 1)).drop("rows")
    )
    keyed_df = docs.select(struct("*").alias("row"), *document_key())
    deduped_df = lookup(keyed_df, duplicate_keys_df, DOC_KEY, "left_anti")
    if not (representative_keys_df := duplicate_keys_df.filter("leads")).isEmpty():
        deduped_df = deduped_df.union(
            lookup(
                keyed_df, representative_keys_df, DOC_KEY, "left_semi"
            ).dropDuplicates(DOC_KEY)
        )
    return deduped_df.select("row.*")


def fingerprint_links(
    points_df: DataFrame, config: SimHashConfig, refinements: int = 0
) -> DataFrame:
    """Return edges from `node` to a smaller `root` with the same connectivity as all near pairs.

    `points_df` must be unique on `fingerprint`. Increasing `refinements` replicates each point more
    in exchange for smaller cells; it doesn't change the connected components.
    """
    entries_df = _cell_entries(
        points_df, _build_grids(range(_NUM_AXES), config.max_distance, refinements)
    )
    num_buckets = ceil(F.count("*") / config.tile_points).alias("parts")
    skewed_cells_df = stage(
        entries_df.groupBy("cell").agg(num_buckets).filter(col("parts") > 1)
    )

    # Salt each skewed cell into buckets and create one tile for every pair of buckets.
    num_buckets = coalesce("parts", lit(1))
    salted_df = lookup(entries_df, skewed_cells_df, "cell").select(
        "*",
        pmod(xxhash64("fingerprint"), num_buckets).alias("own"),
        explode(sequence(lit(0), num_buckets - 1)).alias("other"),
    )
    tile_id = xxhash64("cell", least("own", "other"), greatest("own", "other"))
    point = struct("is_visitor", "counts", "fingerprint")
    tiles_df = (
        salted_df.select(tile_id.alias("tile"), "is_visitor", "counts", "fingerprint")
        .repartition("tile")
        .groupBy("tile")
        .agg(
            sort_array(collect_list(point)).alias("points"),
            count_if(~col("is_visitor")).alias("residents"),
        )
        .filter((col("residents") > 0) & (size("points") > 1))
    )
    find_edges = partial(_link_tiles, max_distance=config.max_distance)
    return tiles_df.drop("tile").mapInArrow(find_edges, "node long, root long")


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while (batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")).size:
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += batch.size
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles), "little", signed=True
    )


def _with_group_representative(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return each row's key and `fingerprint`, with its group's minimum key as `leader`."""

    def compute_groups() -> DataFrame:
        fingerprint = simhash("text", config.shingle_words).alias("fingerprint")
        fingerprints_df = stage(docs.select(*document_key(), fingerprint))
        points_df = stage(fingerprints_df.select("fingerprint").distinct())
        num_points = points_df.count()
        edges_df = fingerprint_links(
            points_df,
            config,
            sum(num_points > threshold for threshold in _GRID_REFINEMENT_THRESHOLDS),
        )
        components_df = connected_components(edges_df).withColumnRenamed(
            "node", "fingerprint"
        )
        labeled_df = lookup(fingerprints_df, components_df, "fingerprint")
        labeled_df = stage(
            labeled_df.withColumn("root", coalesce("root", "fingerprint"))
        )
        representatives_df = labeled_df.groupBy("root").agg(
            F.min(struct(*DOC_KEY)).alias("leader")
        )
        return lookup(labeled_df, stage(representatives_df), "root").drop("root")

    return run_staged_job(docs.sparkSession, compute_groups)


def _segment_counts(fingerprint: Column) -> Column:
    """Replace each two-bit segment with its popcount in unary: 00, 01 or 11.

    In this encoding, the Manhattan distance between two points is the popcount of their XOR.
    """
    low = fingerprint.bitwiseAND(_LOW_BITS_MASK)
    high = shiftrightunsigned(fingerprint, 1).bitwiseAND(_LOW_BITS_MASK)
    return low.bitwiseOR(high).bitwiseOR(shiftleft(low.bitwiseAND(high), 1))


def _build_grids(
    axes: Sequence[int], distance: int, refinements: int
) -> list[tuple[list, list]]:
    """Build grids so that points within `distance` are in equal or adjacent cells on at least one.

    Each grid is a pair: the axes it spans, and the subset along which adjacent cells are probed. To
    be missed, two points must differ by at least 2 on every grid that probes adjacent cells and by
    at least 1 on any other. Since the axes are disjoint, the total would exceed `distance`.

    A refinement first partitions the axes into `distance` + 1 groups. By the pigeonhole principle,
    the points match exactly on one group, so its axes can be added to all grids over the rest.
    """
    if refinements:
        return [
            ([*exact_axes, *grid_axes], probe_axes)
            for exact_axes in (axes[i :: distance + 1] for i in range(distance + 1))
            for grid_axes, probe_axes in _build_grids(
                [axis for axis in axes if axis not in exact_axes],
                distance,
                refinements - 1,
            )
        ]
    num_probe_grids, num_exact_grids = divmod(distance + 1, 2)
    # A grid that probes adjacent cells produces more candidates, so it gets 1.5x as many axes.
    grid_cycle = [*range(num_probe_grids)] * 3 + [num_probe_grids] * (
        2 * num_exact_grids
    )
    axis_groups = [
        [axis for i, axis in enumerate(axes) if grid_cycle[i % len(grid_cycle)] == grid]
        for grid in range(num_probe_grids + num_exact_grids)
    ]
    return [
        (group, group if i < num_probe_grids else [])
        for i, group in enumerate(axis_groups)
    ]


def _cell_entries(points_df: DataFrame, grids: list[tuple[list, list]]) -> DataFrame:
    """Assign each point to its home cell in every grid, and replicate it to adjacent cells.

    Replicas go to the cells one step higher on each probed axis and are flagged `is_visitor`.
    """

    def to_long_literal(bits: int) -> str:
        return f"{bits - 2**64 if bits >> 63 else bits}L"

    def to_mask_literal(axes: list[int]) -> str:
        return to_long_literal(sum(0b11 << 2 * axis for axis in axes))

    masks_sql = ", ".join(
        f"struct({to_mask_literal(grid_axes)}, {to_mask_literal(probe_axes)})"
        for grid_axes, probe_axes in grids
    )
    grid_points_df = points_df.select(
        "fingerprint", _segment_counts(col("fingerprint")).alias("counts")
    )
    grid_points_df = grid_points_df.selectExpr(
        "*", f"inline(array({masks_sql})) AS (spanned, searched)"
    )

    # Incrementing a count sets the lowest unset bit of its segment.
    counts = col("counts")
    settable_bits = shiftleft(counts.bitwiseAND(_LOW_BITS_MASK), 1).bitwiseOR(
        _LOW_BITS_MASK
    )
    increment_bits = settable_bits.bitwiseAND(bitwise_not(counts)).bitwiseAND(
        col("searched")
    )
    steps_sql = ", ".join(
        map(to_long_literal, [0, *(1 << bit for bit in range(2 * _NUM_AXES))])
    )
    exploded_df = grid_points_df.withColumn("raises", increment_bits).selectExpr(
        "*", f"explode(array({steps_sql})) step"
    )
    step = col("step")
    cell_id = xxhash64(
        "spanned", "searched", counts.bitwiseAND(col("spanned")).bitwiseOR(step)
    )
    return exploded_df.filter(step.bitwiseAND(col("raises")) == step).select(
        cell_id.alias("cell"), (step != 0).alias("is_visitor"), "counts", "fingerprint"
    )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of the near pairs in each batch of tiles.

    A tile's home points (`residents`) sort first, and each is compared with all subsequent points.
    """
    for batch in batches:
        points = batch["points"].flatten()
        counts = points.field("counts").to_numpy().view(np.uint64)
        fingerprints = points.field("fingerprint").to_numpy()
        bits = fingerprints.view(np.uint64)
        unique_fingerprints, node_ids = np.unique(fingerprints, return_inverse=True)
        union_find = UnionFind(len(unique_fingerprints))

        sizes = batch["points"].value_lengths().to_numpy()
        ends = np.cumsum(sizes)
        tile_indices, home_indices = expand_ranges(
            ends - sizes, ends - sizes + batch["residents"].to_numpy()
        )
        num_candidates = ends[tile_indices] - home_indices - 1
        sort_order = np.argsort(num_candidates, kind="stable")
        home_indices = home_indices[sort_order]
        num_candidates = num_candidates[sort_order]
        for offset in count(1):
            left = home_indices[np.searchsorted(num_candidates, offset) :]
            if not left.size:
                break
            left = left[
                np.bitwise_count(counts[left] ^ counts[left + offset]) <= max_distance
            ]
            left = left[
                np.bitwise_count(bits[left] ^ bits[left + offset]) <= max_distance
            ]
            union_find.join(node_ids[left], node_ids[left + offset])

        roots = unique_fingerprints[
            union_find.roots(np.arange(len(unique_fingerprints)))
        ]
        yield pa.record_batch(
            {
                "node": unique_fingerprints[roots != unique_fingerprints],
                "root": roots[roots != unique_fingerprints],
            }
        )
