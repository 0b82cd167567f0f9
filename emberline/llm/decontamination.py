"""Detect benchmark contamination in a training corpus using suffix arrays.

Each task splits its documents into shards, builds a word-level suffix array per shard and
binary-searches it for every suffix of every benchmark item. A benchmark that fits in one block is
sent to the executors, so the corpus is scanned once without a shuffle. A larger benchmark is first
joined to the corpus on window hashes, and each block is searched only against its candidate
documents. This takes three passes over the corpus, regardless of benchmark size.

Words are runs of alphanumeric or non-ASCII characters, with A-Z lowercased. They are compared
exactly rather than by hash, and word offsets are 0-based.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    inline,
    lit,
    pmod,
    regexp_count,
    sequence,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from emberline.llm.array_columns import joined_spans
from emberline.llm.arrays import expand_ranges, merge_spans, mark_run_starts
from emberline.llm.blocks import (
    WORD_PATTERN,
    Tokens,
    block_bounds,
    make_text_udf,
    tokenize,
)
from emberline.llm.documents import (
    DOC_KEY,
    add_struct_fields,
    join_results,
    from_sortable_id,
    document_key,
    run_staged_job,
    temp_column_name,
)
from emberline.llm.suffix_arrays import STOP, SuffixArray, common_prefix_lengths
from emberline.llm.windows import find_candidate_blocks
from emberline.operators.joins import lookup
from emberline.storage.scratch import stage

_SHARD_BYTES = 4 * 2**20
_TILE_KEY = ["block", "part"]
_SEARCH_RESULT_SCHEMA = """struct<
    n_words: long,
    spans: array<struct<start: long, end: long>>,
    matches: array<struct<item_id: string, item_start: long, start: long, length: long>>
>"""


@dataclass(frozen=True)
class ContaminationConfig:
    """Contamination thresholds and the size of the benchmark block a task searches at a time.

    A window is an n-gram of `window_words` words from a benchmark item; a shorter item is a single
    window. A document word is a hit if it falls within any occurrence of a window. A document is
    contaminated if at least 1 / `one_in` of its words are hits.
    """

    window_words: int = 13
    one_in: int = 20
    benchmark_block_bytes: int = 4 * 2**20


class _EncodedTexts:
    """Texts as one array of token ids. `STOP` ends each text and replaces unknown words."""

    def __init__(self, tokens: Tokens, vocabulary: pa.Array):
        token_ids = (
            pc.index_in(tokens.values, vocabulary).fill_null(STOP - 1).to_numpy() + 1
        )
        self.symbols = np.insert(token_ids, tokens.offsets[1:], STOP)
        self.sizes = np.diff(tokens.offsets)
        self.firsts = tokens.offsets[:-1] + np.arange(len(self.sizes))

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map positions in `symbols` to text indices and word offsets within those texts."""
        text_idx = np.searchsorted(self.firsts, positions, side="right") - 1
        return text_idx, positions - self.firsts[text_idx]


class _BenchmarkBlock:
    """An encoded block of benchmark items, with the position and length of every suffix."""

    def __init__(self, block: pa.Table):
        tokens = tokenize(block["text"].to_pylist())
        self.ids = block["item_id"].to_pylist()
        self.vocabulary = tokens.values.unique()
        encoded = _EncodedTexts(tokens, self.vocabulary)
        self.symbols = encoded.symbols
        self.sizes = encoded.sizes
        self.starts = np.flatnonzero(self.symbols != STOP)
        self.item, self.word = encoded.locate(self.starts)
        self.lengths = self.sizes[self.item] - self.word


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Add columns describing each document's overlap with `benchmark` (`item_id`, `text`).

    - `n_words`, `n_hit`, `contaminated`: see `ContaminationConfig`
    - `hit_spans`: the maximal runs of hit words, as half-open [`start`, `end`) spans
    - `matches`: the longest exact match for each item with a window in the document, as `item_id`
      (cast to string), `item_start`, `start` and `length`; ties go to the earliest match

    Null and empty texts have no words and are never contaminated. An empty benchmark flags nothing.
    Texts are searched in full regardless of length. Duplicate documents get identical results, and
    duplicate items count once. Ids may be null. Existing columns with these names are replaced.
    """
    items, num_blocks = _assign_blocks(benchmark, rule.benchmark_block_bytes)
    result_col = temp_column_name()
    if num_blocks == 1:
        search_fn = partial(
            _search_shard,
            items=_collect_block(items, 0),
            window_words=rule.window_words,
        )
        search_udf = make_text_udf(
            "search_benchmark",
            search_fn,
            _SEARCH_RESULT_SCHEMA,
            _SHARD_BYTES,
            once=True,
        )
        searched_df = docs.withColumn(result_col, search_udf("text"))
    else:
        results_df = run_staged_job(
            docs.sparkSession, partial(_search_candidates, docs, items, rule)
        )
        searched_df = join_results(
            docs, results_df.withColumnRenamed("found", result_col)
        )

    spans, matches = (
        coalesce(col(result_col)[field], array()) for field in ("spans", "matches")
    )
    n_words = coalesce(
        col(result_col)["n_words"], regexp_count("text", lit(WORD_PATTERN)), lit(0)
    )
    n_hit = aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    summary = struct(
        n_words.alias("n_words"),
        n_hit.alias("n_hit"),
        ((n_hit > 0) & (n_hit * rule.one_in >= n_words)).alias("contaminated"),
        spans.alias("hit_spans"),
        sort_array(matches).alias("matches"),
    )
    return add_struct_fields(searched_df, summary).drop(result_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows of `docs` flagged by `measure_contamination`, leaving the rest unchanged."""
    packed_df = docs.select("doc_id", "text", struct("*").alias("row"))
    measured_df = measure_contamination(packed_df, benchmark, rule)
    return measured_df.where(~col("contaminated")).select("row.*")


def longest_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """For each suffix of each benchmark item, find its longest prefix that occurs in the corpus.

    Each row has `item_id`, `item_start`, the match `length` in words, and the first occurrence by
    `doc_id` and `start`. Suffixes whose first word never occurs are omitted. A match can be a
    single word, so documents cannot be pruned and each benchmark block needs a full corpus scan.
    """
    corpus = docs.select(document_key()[0], col("text").cast("binary")).dropna(
        subset="text"
    )
    output_schema = "item_id string, item_start long, length long, doc long, start long"
    sort_key = struct((-col("length")).alias("shortness"), "doc", "start")

    def select_best_matches(matches: DataFrame) -> DataFrame:
        return matches.groupBy("item_id", "item_start").agg(F.min("best").alias("best"))

    block_results = []
    items, num_blocks = _assign_blocks(benchmark, rule.benchmark_block_bytes)
    for block in range(num_blocks):
        search_fn = partial(
            _longest_matches_by_shard, items=_collect_block(items, block)
        )
        shard_matches = corpus.mapInArrow(search_fn, output_schema)
        block_results.append(
            stage(select_best_matches(shard_matches.withColumn("best", sort_key)))
        )
    return select_best_matches(reduce(DataFrame.union, block_results)).select(
        "item_id",
        "item_start",
        (-col("best.shortness")).alias("length"),
        from_sortable_id(col("best.doc")).alias("doc_id"),
        "best.start",
    )


def _assign_blocks(benchmark: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Hash each item to a `block` of about `block_bytes`. Return the items and the block count."""
    items = benchmark.select(col("item_id").cast("string"), col("text").cast("binary"))
    items = items.where(F.length("text") > 0)
    num_blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_bytes + 1
    return (
        items.withColumn("block", pmod(xxhash64("item_id", "text"), num_blocks)),
        num_blocks,
    )


def _collect_block(items: DataFrame, block: int) -> _BenchmarkBlock:
    return _BenchmarkBlock(items.where(col("block") == block).distinct().toArrow())


def _search_candidates(
    docs: DataFrame, items: DataFrame, rule: ContaminationConfig
) -> DataFrame:
    """Search candidate documents by tile and return one `found` struct per document key.

    A tile pairs a benchmark block with one shard of its candidate documents.
    """
    items = stage(items.distinct())
    candidates = stage(find_candidate_blocks(docs, items, rule.window_words))
    num_parts = ceil(F.sum("size") / _SHARD_BYTES).alias("parts")
    part_counts = stage(candidates.groupBy("block").agg(num_parts))
    tile = struct("block", pmod(xxhash64(*DOC_KEY), "parts").alias("part"))
    tiles = (
        lookup(candidates, part_counts, "block")
        .groupBy(*DOC_KEY)
        .agg(collect_list(tile).alias("tiles"))
    )

    texts = docs.select(*document_key(), col("text").cast("binary")).join(
        stage(tiles), DOC_KEY
    )
    shards = texts.select(*DOC_KEY, "text", inline("tiles")).distinct()
    part_ids = explode(sequence(lit(0).cast("long"), col("parts") - 1)).alias("part")
    replicated_items = lookup(items, part_counts, "block", "inner").select(
        "item_id", "text", "block", part_ids
    )
    arrow_type = to_arrow_type(DataType.fromDDL(_SEARCH_RESULT_SCHEMA))
    window_words = rule.window_words

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        results = _search_shard(
            shard["text"].to_pylist(), _BenchmarkBlock(block), window_words
        )
        return shard.select(DOC_KEY).append_column(
            "found", pa.array(results, arrow_type)
        )

    cogrouped = shards.groupBy(_TILE_KEY).cogroup(replicated_items.groupBy(_TILE_KEY))
    tile_results = cogrouped.applyInArrow(
        search, f"doc long, variant int, found {_SEARCH_RESULT_SCHEMA}"
    )
    doc_results = collect_list("found")
    merged = struct(
        doc_results[0]["n_words"].alias("n_words"),
        joined_spans(flatten(doc_results["spans"])).alias("spans"),
        flatten(doc_results["matches"]).alias("matches"),
    )
    return tile_results.groupBy(*DOC_KEY).agg(merged.alias("found"))


def _search_shard(
    texts: list[bytes], items: _BenchmarkBlock, window_words: int
) -> list[tuple]:
    shard = _EncodedTexts(tokenize(texts), items.vocabulary)
    index = SuffixArray(shard.symbols)
    window_sizes = np.minimum(items.sizes[items.item], window_words)
    match_lengths = index.longest_matches(items.symbols, items.starts, items.lengths)
    suffixes = np.flatnonzero(match_lengths >= window_sizes)
    low, high = index.ranges(
        items.symbols, items.starts[suffixes], window_sizes[suffixes]
    )

    results = [(size, [], []) for size in shard.sizes.tolist()]
    hit_starts = hit_ends = np.zeros(0, np.int64)
    best_matches: dict[tuple[int, int], tuple[int, int, int]] = {}
    for start, end in block_bounds(high - low, len(shard.symbols) + 1):
        range_idx, ranks = expand_ranges(low[start:end], high[start:end])
        suffix_idx = suffixes[start:end][range_idx]
        positions = index.order[ranks]
        # Keep only left-maximal matches; the others are covered by an earlier suffix's match.
        prev_symbols = shard.symbols[positions - 1]
        is_left_maximal = (prev_symbols == STOP) | (
            prev_symbols != items.symbols[items.starts[suffix_idx] - 1]
        )
        suffix_idx = suffix_idx[is_left_maximal]
        positions = positions[is_left_maximal]
        lengths = common_prefix_lengths(
            shard.symbols, positions, items.symbols, items.starts[suffix_idx]
        )
        hit_starts, hit_ends = merge_spans(
            np.r_[hit_starts, positions], np.r_[hit_ends, positions + lengths]
        )

        doc_idx, offset = shard.locate(positions)
        matches = np.stack(
            [doc_idx, items.item[suffix_idx], -lengths, offset, items.word[suffix_idx]]
        )
        matches = matches[:, np.lexsort(matches[::-1])]
        for row in matches[
            :, mark_run_starts(matches[0]) | mark_run_starts(matches[1])
        ].T.tolist():
            key, match = tuple(row[:2]), tuple(row[2:])
            best_matches[key] = min(match, best_matches.get(key, match))

    for doc_idx, offset, length in zip(
        *shard.locate(hit_starts), hit_ends - hit_starts, strict=True
    ):
        results[doc_idx][1].append((offset, offset + length))
    for (doc_idx, item_idx), (neg_length, offset, item_offset) in best_matches.items():
        results[doc_idx][2].append(
            (items.ids[item_idx], item_offset, offset, -neg_length)
        )
    return results


def _longest_matches_by_shard(
    batches: Iterator[pa.RecordBatch], items: _BenchmarkBlock
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in block_bounds(
            pc.binary_length(batch["text"]).to_numpy(), _SHARD_BYTES
        ):
            docs = batch[start:end].sort_by("doc")
            shard = _EncodedTexts(tokenize(docs["text"].to_pylist()), items.vocabulary)
            index = SuffixArray(shard.symbols)
            match_lengths = index.longest_matches(
                items.symbols, items.starts, items.lengths
            )
            matched_idx = np.flatnonzero(match_lengths)
            low, high = index.ranges(
                items.symbols, items.starts[matched_idx], match_lengths[matched_idx]
            )
            ranges = list(zip(low.tolist(), high.tolist(), strict=True))
            first_positions = {
                bounds: index.order[slice(*bounds)].min() for bounds in set(ranges)
            }
            doc_idx, offset = shard.locate(
                np.fromiter(map(first_positions.get, ranges), np.int64)
            )
            yield pa.record_batch(
                {
                    "item_id": pa.array(items.ids, pa.string()).take(
                        items.item[matched_idx]
                    ),
                    "item_start": items.word[matched_idx],
                    "length": match_lengths[matched_idx],
                    "doc": docs["doc"].take(doc_idx),
                    "start": offset,
                }
            )
