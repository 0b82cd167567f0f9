"""BM25 lexical search that scores each equivalence class of documents only once.

A BM25 score depends only on a document's length factor and its frequencies of the query terms. The
corpus is therefore scanned once and reduced to bags of words over the vocabulary of the queries
(`items`). Identical bags with the same length factor form a class, grouped by hash and verified by
full comparison. Duplicates share a class, as do texts that differ only in words that no query
contains. Classes are scored against the queries, and only the top ones are expanded to documents.

Terms are sequences of digits, letters and non-ASCII characters, with A-Z lowercased. Scores are
integers, so they don't depend on summation order.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    octet_length,
    pmod,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    translate,
    xxhash64,
)

from emberline.llm.arrays import mark_run_starts
from emberline.llm.blocks import WORD_PATTERN, make_text_udf, tokenize
from emberline.llm.documents import (
    from_sortable_id,
    document_key,
    top_n_per_key,
    run_staged_job,
)
from emberline.operators.groups import add_row_number
from emberline.operators.joins import lookup
from emberline.storage.scratch import stage

_BAG_SCHEMA = "struct<length: long, terms: array<int>, counts: array<int>>"
# Memory overhead per Python dict entry, excluding the term's own bytes.
_VOCABULARY_ENTRY_BYTES = 100


@dataclass(frozen=True)
class RankingConfig:
    """Number of results per item, the BM25 parameters k1 and b, and broadcast size limits.

    A vocabulary larger than `vocabulary_bytes` is joined to the corpus instead of being broadcast.
    Items are scored in blocks of about `block_terms` terms. Neither setting affects the result.
    """

    top: int = 10
    k1_tenths: int = 8
    b_percent: int = 75
    vocabulary_bytes: int = 64 * 2**20
    block_terms: int = 2**20

    def __post_init__(self):
        if self.top < 1 or self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "top must be positive, k1 at least 0 and b from 0 to 100 percent"
            )


def rank_documents(
    docs: DataFrame, items: DataFrame, ranking: RankingConfig = RankingConfig()
) -> DataFrame:
    """Return the top documents for each query in `items`, a DataFrame of `item_id` and `text`.

    Each row has `item_id`, a 1-based `rank`, `doc_id` and a positive `score`; ties are broken by
    ascending id. Given N documents with L terms in total, a term with document frequency df has
    weight w = floor(1000 ln((2N + 2) / (2 df + 1))). A document with n terms has length factor
    m = 100 - b + b n N div L. Each query term, including repeats, with frequency tf in the document
    adds w (10^9 tf div (1000 tf + k1 m)) to its score.

    Null and empty texts have no terms: such documents aren't counted, and such items return no rows.
    Texts are never truncated. Every row of `docs` counts as a document, including duplicates, and
    null ids sort last. Items are deduplicated, but those that only share an id are ranked separately.
    Extra columns are ignored, and the result is empty if either input is empty.
    """

    def compute() -> DataFrame:
        distinct_items = items.select(
            "item_id", _terms("text").alias("words")
        ).distinct()
        indexed_items = stage(
            distinct_items.withColumn("item", monotonically_increasing_id())
        )
        item_terms = _term_counts(indexed_items, "item")
        vocabulary = stage(
            add_row_number(item_terms.select("word").distinct(), "term", ["word"])
        )
        bags = stage(
            _build_bags_of_words(docs, vocabulary, ranking.vocabulary_bytes).filter(
                col("length") > 0
            )
        )
        n_docs, n_terms = bags.agg(
            count("*"), coalesce(F.sum("length"), lit(1))
        ).first()
        classes = stage(
            group_identical_bags(
                _with_length_factor(bags, n_docs, n_terms, ranking), ranking
            )
        )

        idf_weights = stage(vocabulary.join(_term_weights(bags, n_docs), "term"))
        weighted_terms = lookup(item_terms, idf_weights, "word", "inner").select(
            "item", "term", (col("weight") * col("count")).alias("weight")
        )
        blocks = _item_blocks(stage(weighted_terms), ranking.block_terms)
        ranked = reduce(
            DataFrame.union,
            (_rank_item_block(classes, block, ranking) for block in blocks),
        )
        return ranked.join(indexed_items.select("item", "item_id"), "item").select(
            "item_id", "rank", from_sortable_id(col("doc")).alias("doc_id"), "score"
        )

    return run_staged_job(docs.sparkSession, compute)


def group_identical_bags(bags: DataFrame, ranking: RankingConfig) -> DataFrame:
    """Group by `terms`, `counts` and `factor`, collecting the lowest `doc` ids as `members`.

    The hash comes first in the key, so bags are compared only when hashes match. Members beyond the
    first `top` can't be ranked and are dropped before the shuffle, so a class may be of any size.
    """
    bag_cols = ["factor", "terms", "counts"]
    hashed = bags.filter(size("terms") > 0).select(
        xxhash64(*bag_cols).alias("hash"), *bag_cols, "doc"
    )
    top_members = top_n_per_key(hashed, ["hash", *bag_cols], ["doc"], ranking.top)
    members = sort_array(collect_list("doc")).alias("members")
    return top_members.groupBy("hash", *bag_cols).agg(members).drop("hash")


def _terms(text_col: str) -> Column:
    lowercased = translate(text_col, ascii_uppercase, ascii_lowercase)
    return regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)


def _term_counts(texts: DataFrame, key_col: str) -> DataFrame:
    return (
        texts.select(key_col, explode("words").alias("word"))
        .groupBy(key_col, "word")
        .count()
    )


def _build_bags_of_words(
    docs: DataFrame, vocabulary: DataFrame, vocabulary_bytes: int
) -> DataFrame:
    """Return each document's `length` in terms and its sorted in-vocabulary `terms` and `counts`."""
    doc = document_key()[0]
    (estimated_bytes,) = vocabulary.agg(
        F.sum(octet_length("word") + _VOCABULARY_ENTRY_BYTES)
    ).first()
    if (estimated_bytes or 0) <= vocabulary_bytes:
        term_ids = {word.encode(): term for word, term in vocabulary.collect()}
        count_terms = partial(
            _count_vocabulary_terms,
            numbers=docs.sparkSession.sparkContext.broadcast(term_ids),
        )
        bag = make_text_udf("bag_of_terms", count_terms, _BAG_SCHEMA)("text")
        return docs.select(doc, inline(array(bag)))

    row_id = monotonically_increasing_id().alias("row")
    tokenized = stage(docs.select(doc, _terms("text").alias("words"), row_id))
    matched_terms = lookup(_term_counts(tokenized, "row"), vocabulary, "word", "inner")
    entry = struct(*(col(name).cast("int").alias(name) for name in ("term", "count")))
    bags = matched_terms.groupBy("row").agg(
        sort_array(collect_list(entry)).alias("bag")
    )
    lengths = tokenized.select(
        "row", "doc", array_size("words").cast("long").alias("length")
    )
    return lengths.join(bags, "row", "left").selectExpr(
        "doc", "length", "bag.term AS terms", "bag.count AS counts"
    )


def _count_vocabulary_terms(texts: list[bytes], numbers: Broadcast) -> pa.StructArray:
    tokens, term_ids = tokenize(texts), numbers.value
    words = tokens.values.dictionary_encode()
    terms = np.fromiter(
        (term_ids.get(word, 0) for word in words.dictionary.to_pylist()), np.int64
    )
    terms = terms[words.indices.to_numpy()]
    lengths = np.diff(tokens.offsets)
    doc_term_keys = np.repeat(np.arange(len(texts)) << 32, lengths) | terms
    doc_term_keys, counts = np.unique(doc_term_keys[terms > 0], return_counts=True)
    offsets = np.searchsorted(doc_term_keys >> 32, np.arange(len(texts) + 1))
    list_arrays = (
        pa.ListArray.from_arrays(offsets, values.astype(np.int32))
        for values in (doc_term_keys, counts)
    )
    return pa.StructArray.from_arrays(
        [lengths, *list_arrays], ["length", "terms", "counts"]
    )


def _with_length_factor(
    bags: DataFrame, n_docs: int, n_terms: int, ranking: RankingConfig
) -> DataFrame:
    # Use DECIMAL because the product can overflow 64 bits on a large corpus.
    scaled_length = (
        f"CAST({ranking.b_percent} * length AS DECIMAL(18)) * {n_docs}L DIV {n_terms}L"
    )
    return bags.withColumn("factor", 100 - ranking.b_percent + expr(scaled_length))


def _term_weights(bags: DataFrame, n_docs: int) -> DataFrame:
    doc_frequencies = (
        bags.select(explode("terms").alias("term")).groupBy("term").count()
    )
    idf = floor(1000 * log(lit(2 * n_docs + 2) / (2 * col("count") + 1)))
    return doc_frequencies.select("term", idf.alias("weight")).filter(col("weight") > 0)


def _item_blocks(weighted_terms: DataFrame, block_terms: int) -> Iterator[pa.Table]:
    n_blocks = weighted_terms.count() // block_terms + 1
    for block_id in range(n_blocks):
        yield weighted_terms.filter(
            pmod(xxhash64("item"), n_blocks) == block_id
        ).toArrow().sort_by("item")


def _rank_item_block(
    classes: DataFrame, block: pa.Table, ranking: RankingConfig
) -> DataFrame:
    """Score all classes against a block of items and rank the members of the top classes."""
    items_broadcast = classes.sparkSession.sparkContext.broadcast(block)
    score_classes = partial(_top_k_classes, items=items_broadcast, ranking=ranking)
    top_classes = classes.mapInArrow(
        score_classes, "item long, score long, members array<long>"
    )
    candidates = top_classes.select("item", "score", explode("members").alias("doc"))
    ranked = stage(
        top_n_per_key(candidates, ["item"], [desc("score"), "doc"], ranking.top)
    )
    items_broadcast.destroy()
    return ranked


def _top_k_classes(
    batches: Iterator[pa.RecordBatch], items: Broadcast, ranking: RankingConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the `top` classes per batch and item by score, then lowest member; they contain its top documents."""
    item, term, weight = (column.to_numpy() for column in items.value.columns)
    item_starts = np.flatnonzero(mark_run_starts(item))
    score_thresholds = np.ones(len(item_starts), np.int64)
    for batch in batches:
        batch = batch.take(pc.sort_indices(pc.list_element(batch["members"], 0)))
        index = _InvertedIndex(batch, ranking.k1_tenths)
        hits = []
        for item_idx, (low, high) in enumerate(
            pairwise([*item_starts.tolist(), len(item)])
        ):
            scores = index.scores(term[low:high], weight[low:high])
            rows = np.flatnonzero(scores >= score_thresholds[item_idx])
            rows = rows[np.argsort(-scores[rows], kind="stable")[: ranking.top]]
            if len(rows) == ranking.top:
                score_thresholds[item_idx] = scores[rows[-1]]
            hits.append(np.stack([np.full(len(rows), item[low]), scores[rows], rows]))
        if hits:
            hit_items, scores, rows = np.concatenate(hits, axis=1)
            members = batch["members"].take(rows)
            yield pa.record_batch(
                {"item": hit_items, "score": scores, "members": members}
            )


class _InvertedIndex:
    """Inverted index over a batch of classes, with each posting's saturated term frequency."""

    def __init__(self, classes: pa.RecordBatch, k1_tenths: int):
        terms = classes["terms"].flatten().to_numpy()
        term_order = np.argsort(terms, kind="stable")
        self._size = len(classes)
        self._terms = terms[term_order].astype(np.int64)
        self._rows = pc.list_parent_indices(classes["terms"]).to_numpy()[term_order]
        counts = classes["counts"].flatten().to_numpy()[term_order].astype(np.int64)
        length_factors = classes["factor"].to_numpy()[self._rows]
        self._gains = 10**9 * counts // (1000 * counts + k1_tenths * length_factors)

    def scores(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the BM25 score of every class for one item's distinct terms."""
        scores = np.zeros(self._size, np.int64)
        lows, highs = np.searchsorted(self._terms, [terms, terms + 1]).tolist()
        for low, high, weight in zip(lows, highs, weights.tolist(), strict=True):
            if low < high:
                scores[self._rows[low:high]] += weight * self._gains[low:high]
        return scores
