"""Tests for the suffix array and tokenizer against brute-force references."""

from itertools import takewhile

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from emberline.llm.blocks import tokenize
from emberline.llm.suffix_arrays import STOP, SuffixArray
from tests.llm.corpus import words_of

hypothesis_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=150
)


def shared(left, right) -> int:
    return len(
        list(takewhile(lambda pair: pair[0] == pair[1], zip(left, right, strict=False)))
    )


@hypothesis_settings
@given(
    st.lists(st.integers(0, 3), max_size=60), st.lists(st.integers(1, 3), min_size=1)
)
def test_suffix_order_lcp_and_search_match_brute_force(symbols, pattern):
    symbols = symbols + pattern[1:] * 9 + symbols
    index = SuffixArray(np.array([*symbols, STOP]))
    suffixes = [list(takewhile(bool, symbols[start:])) for start in index.order]
    assert sorted(index.order) == [i for i, symbol in enumerate(symbols) if symbol]
    assert suffixes == sorted(suffixes)
    assert list(index.neighbour_prefixes()) == list(
        map(shared, suffixes, [[], *suffixes])
    )

    query = np.array([*pattern, STOP]), np.array([0]), np.array([len(pattern)])
    match_lengths = [shared(suffix, pattern) for suffix in suffixes]
    (low,), (high,) = index.ranges(*query)
    assert index.longest_matches(*query) == max(match_lengths, default=0)
    assert list(range(low, high)) == [
        i for i, n in enumerate(match_lengths) if n == len(pattern)
    ]


@hypothesis_settings
@given(st.lists(st.text("aZ9 _\0\né😀", max_size=12), max_size=5))
def test_tokenize_matches_reference_implementation(texts):
    values, offsets = tokenize([text.encode() for text in texts])
    actual = [
        values[low:high].to_pylist()
        for low, high in zip(offsets, offsets[1:], strict=False)
    ]
    assert actual == [words_of(text) for text in texts]


def test_tokenize_emits_given_punctuation_as_separate_tokens():
    assert tokenize([b"Hi!!a-b."], b"!.").values.to_pylist() == b"hi ! ! a b .".split()
