"""Find documents that may share a word window (n-gram) with items, in one pass over the corpus."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    collect_set,
    count,
    explode,
    expr,
    inline,
    octet_length,
    pmod,
)

from emberline.llm.arrays import splitmix64
from emberline.llm.blocks import make_text_udf, tokenize
from emberline.llm.documents import DOC_KEY, document_key
from emberline.operators.joins import lookup
from emberline.storage.scratch import stage

# Maximum Bloom filter size, at one 64-bit word per window. Overfilling only adds false positives.
_BLOOM_FILTER_WORDS = 2**22
# Offsets of the 6-bit hash fields that select the three bits to set in a filter word.
_BLOOM_BIT_SHIFTS = (46, 52, 58)


def find_candidate_blocks(
    docs: DataFrame, items: DataFrame, window_words: int
) -> DataFrame:
    """Return each document's key and `size` in bytes, with every `block` of `items` it may match.

    A window is `window_words` consecutive words of an item's `text`, or the whole text if shorter.
    Document windows are hashed, prefiltered with a Bloom filter, and joined to the item windows.
    """
    spark = docs.sparkSession
    item_windows = items.select(
        "block",
        _explode_window_hashes(partial(_hash_item_windows, window_words=window_words)),
    )
    window_index = stage(
        item_windows.groupBy("hash", "width").agg(collect_set("block").alias("blocks"))
    )
    n_windows, widths = window_index.agg(count("*"), collect_set("width")).first()

    bloom_words = np.zeros(
        min(1 << n_windows.bit_length(), _BLOOM_FILTER_WORDS), np.int64
    )
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
        for shift in _BLOOM_BIT_SHIFTS
    )
    word_masks = (
        window_index.groupBy(pmod("hash", len(bloom_words)))
        .agg(bit_or(expr(bitmask_sql)))
        .toArrow()
    )
    bloom_words[word_masks[0].to_numpy()] = word_masks[1].to_numpy()
    bloom = spark.sparkContext.broadcast(bloom_words.view(np.uint64))

    doc_hashes = _explode_window_hashes(
        partial(_hash_document_windows, widths=set(widths), bloom=bloom)
    )
    doc_windows = docs.select(
        *document_key(), octet_length("text").alias("size"), doc_hashes
    )
    matched = lookup(stage(doc_windows), window_index, ["hash", "width"], "inner")
    return matched.select(*DOC_KEY, "size", explode("blocks").alias("block")).distinct()


def _explode_window_hashes(hash_fn: Callable[[list[bytes]], pa.Array]) -> Column:
    return_type = "array<struct<hash: long, width: long>>"
    return inline(
        make_text_udf("window_hashes", hash_fn, return_type, once=True)("text")
    )


def _hash_item_windows(texts: list[bytes], window_words: int) -> pa.Array:
    return _collect_window_hashes(
        texts,
        window_words,
        lambda width, n_words, _: width == n_words.clip(max=window_words),
    )


def _hash_document_windows(
    texts: list[bytes], widths: set[int], bloom: Broadcast
) -> pa.Array:
    def might_contain(
        width: int, _: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray | bool:
        if width not in widths:
            return False
        bloom_words = bloom.value[hashes & (len(bloom.value) - 1)]
        return np.all(
            [bloom_words >> (hashes >> shift & 63) & 1 for shift in _BLOOM_BIT_SHIFTS],
            axis=0,
        )

    return _collect_window_hashes(texts, max(widths, default=1), might_contain)


def _collect_window_hashes(
    texts: list[bytes], max_width: int, predicate: Callable
) -> pa.Array:
    """Return each text's windows that satisfy `predicate(width, text word count, hash)`."""
    text_idx, hashes, widths = np.concatenate(
        [*_iter_windows_by_width(texts, max_width, predicate)], axis=1
    )
    order = np.argsort(text_idx, kind="stable")
    windows = pa.StructArray.from_arrays(
        [hashes[order], widths[order]], ["hash", "width"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(text_idx[order], range(len(texts) + 1)), windows
    )


def _iter_windows_by_width(
    texts: list[bytes], max_width: int, predicate: Callable
) -> Iterator[np.ndarray]:
    tokens, offsets = tokenize(texts)
    words = tokens.dictionary_encode()
    word_counts = np.diff(offsets)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_pylist()), np.uint64
    )
    word_hashes = word_hashes[words.indices.to_numpy()]
    text_idx = np.repeat(np.arange(len(texts)), word_counts)
    words_left = offsets[text_idx + 1] - np.arange(len(text_idx))
    hashes = np.zeros_like(word_hashes)
    for width in range(1, max_width + 1):
        hashes = splitmix64(hashes ^ np.roll(word_hashes, 1 - width))
        match_idx = np.flatnonzero(
            (words_left >= width) & predicate(width, word_counts[text_idx], hashes)
        )
        yield np.stack(
            [
                text_idx[match_idx],
                hashes[match_idx].view(np.int64),
                np.full(len(match_idx), width),
            ]
        )
