"""Classify a page's text blocks as main text or boilerplate, following Leonhardt et al. (2020).

Each leaf is encoded as a vector of tag path, hashed word and structural features. A bidirectional
LSTM processes a page's leaves in order, so every prediction has the whole page as context.
"""

from collections.abc import Sequence
from functools import partial
from itertools import compress
from random import Random
from string import ascii_lowercase
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.draws import uniform
from emberline.llm.blocks import make_text_udf, tokenize
from emberline.llm.extraction.layouts import generate_synthetic_page
from emberline.llm.extraction.leaves import (
    BLOCK_TAGS,
    ROLE_BITS,
    ROLE_SET_BITS,
    Leaf,
    TagRoleCache,
    find_leaves,
)
from emberline.llm.extraction.network import BiLstm, train
from emberline.operators.samples import sample_by_random_key

_WORD_BUCKETS = 64
_TAG_INDEX = {tag: i for i, tag in enumerate(BLOCK_TAGS)}


def fit_labeller(
    pages_df: DataFrame,
    sample_size: int = 300,
    max_page_chars: int = 50_000,
    num_synthetic_pages: int = 4000,
    seed: int = 0,
) -> BiLstm:
    """Train the block classifier on the `html` column of a crawl. No labels are required.

    Up to `sample_size` distinct pages of at most `max_page_chars` characters are sampled by hash.
    Pages with unambiguous article markup are labelled from that markup. The sampled paragraphs also
    fill `num_synthetic_pages` random layouts, so that the model learns to handle missing markup and
    misleading class names or ids. If the crawl is empty, the layouts are filled with random words.
    """
    short_pages_df = pages_df.select("html").filter(F.length("html") <= max_page_chars)
    sample_df = sample_by_random_key(
        short_pages_df, uniform(seed, "pages", "html"), sample_size
    )
    sample = [find_leaves(row.html) for row in sample_df.collect()]
    unambiguous = (
        leaves for leaves in sample if not any(map(_has_role_hint_in_article, leaves))
    )
    labelled = [(leaves, [*map(_is_marked_as_main, leaves)]) for leaves in unambiguous]
    labelled = [(leaves, labels) for leaves, labels in labelled if any(labels)]

    rng = Random(seed)
    paragraphs = [
        leaf.text for leaves in sample for leaf in leaves if len(leaf.text) > 80
    ]
    paragraphs += [_random_paragraph(rng) for _ in range(100)]
    labelled += [
        generate_synthetic_page(paragraphs, rng) for _ in range(num_synthetic_pages)
    ]
    examples = [
        (_leaf_features([leaves]), np.array(labels))
        for leaves, labels in labelled
        if leaves
    ]
    return train(examples, seed)


def extract_main_text(html: Column | str, labeller: BiLstm) -> Column:
    """Return the blocks that `labeller` classifies as main text, in page order, one per line.

    Character references are decoded and whitespace within a block is collapsed to single spaces.
    Pages are parsed in full, regardless of length or malformed markup. Null pages, empty pages and
    pages without main text yield an empty string. Rows are processed independently, so duplicate
    rows, other columns and empty DataFrames need no special handling.
    """
    return make_text_udf(
        "main_text", partial(_extract_main_texts, labeller=labeller), "string"
    )(html)


def _extract_main_texts(htmls: list[bytes], labeller: BiLstm) -> list[str]:
    role_cache = TagRoleCache()
    pages = [find_leaves(html.decode(errors="replace"), role_cache) for html in htmls]
    lengths = np.fromiter(map(len, pages), np.int64)
    is_main = np.split(
        labeller.logits(_leaf_features(pages), lengths) > 0, np.cumsum(lengths)[:-1]
    )
    return [
        "\n".join(leaf.text for leaf in compress(leaves, mask))
        for leaves, mask in zip(pages, is_main, strict=True)
    ]


def _has_role_hint_in_article(leaf: Leaf) -> bool:
    roles = leaf.element.roles
    return bool(roles & ROLE_BITS["article"] and roles >> len(ROLE_BITS))


def _is_marked_as_main(leaf: Leaf) -> bool:
    """Return whether the leaf is in an article with no boilerplate role. `h1` may be in a header."""
    allowed_roles = ROLE_BITS["main"] | (
        ROLE_BITS["header"] if leaf.element.tag == "h1" else 0
    )
    return leaf.element.roles & ~allowed_roles == ROLE_BITS["article"]


def _random_paragraph(rng: Random) -> str:
    lengths = [rng.randint(1, 10) for _ in range(rng.randint(15, 120))]
    return (
        " ".join("".join(rng.choices(ascii_lowercase, k=length)) for length in lengths)
        + "."
    )


def _leaf_features(pages: Sequence[list[Leaf]]) -> np.ndarray:
    """Build one feature row per leaf: path tags and roles, structural features and hashed words."""
    path_masks = []
    structural_features = []
    texts = []
    for leaves in pages:
        page_chars = 1 + sum(len(leaf.text) - leaf.link_chars for leaf in leaves)
        prev_depth = 0
        for leaf in leaves:
            element = leaf.element
            tag_bit = 1 << _TAG_INDEX.get(element.tag, _TAG_INDEX["div"])
            path_masks.append(
                (element.tags, tag_bit, element.roles, element.nearest_roles)
            )
            structural_features.append(
                (
                    min(len(leaf.text), 1000) ** 0.5 / 16,
                    leaf.link_chars / len(leaf.text),
                    leaf.text[-1] in ".!?",
                    (element.parent or element).chars / page_chars,
                    min(leaf.ended, 4) / 2,
                    min(element.depth - prev_depth + leaf.ended, 4) / 2,
                    1,
                )
            )
            texts.append(leaf.text.encode())
            prev_depth = element.depth

    widths = [len(BLOCK_TAGS), len(BLOCK_TAGS), ROLE_SET_BITS, ROLE_SET_BITS]
    mask_columns = zip(
        np.array(path_masks, np.int64).reshape(-1, 4).T, widths, strict=True
    )
    bits = [
        (masks[:, None] >> np.arange(width)).astype(np.uint8) & 1
        for masks, width in mask_columns
    ]
    features = [
        *bits,
        np.array(structural_features).reshape(-1, 7),
        _hashed_word_features(texts),
    ]
    return np.concatenate(features, axis=1, dtype=np.float32)


def _hashed_word_features(texts: list[bytes]) -> np.ndarray:
    """Return each text's term frequency per hash bucket, smoothed to downweight short texts."""
    tokens, offsets = tokenize(texts)
    words = tokens.dictionary_encode()
    word_counts = np.diff(offsets)
    hashes = np.fromiter(map(crc32, words.dictionary.to_numpy(False)), np.int64)
    flat_indices = np.repeat(np.arange(len(texts)) * _WORD_BUCKETS, word_counts)
    flat_indices += (hashes % _WORD_BUCKETS)[words.indices.to_numpy()]
    bucket_counts = np.bincount(flat_indices, minlength=len(texts) * _WORD_BUCKETS)
    return bucket_counts.reshape(-1, _WORD_BUCKETS) / (word_counts[:, None] + 4)
