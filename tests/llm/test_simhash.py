"""Tests for SimHash, its grid join and connected components against brute-force references."""

import re
from random import Random

import numpy as np
import pytest
import xxhash

from emberline.llm.components import connected_components
from emberline.llm.queries import simhash_groups
from emberline.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    fingerprint_links,
    near_duplicate_groups,
    simhash,
)
from tests.llm.corpus import (
    make_documents_df,
    apply_to_texts,
    random_text,
    read_sample_rows,
    table,
)


def plain_simhash(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def min_reachable_ids(
    fingerprints: list[int], ids: list[int], max_distance: int
) -> list[int]:
    bits = np.array([value % 2**64 for value in fingerprints], np.uint64)
    min_ids = np.array(ids)
    left, right = np.nonzero(np.bitwise_count(bits[:, None] ^ bits) <= max_distance)
    while (min_ids[right] < min_ids[left]).any():
        np.minimum.at(min_ids, left, min_ids[right])
    return min_ids.tolist()


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        None,
        "",
        " \t",
        "One",
        "a b c d",
        "A  b\vc\nd e",
        "É\0 a b c\x1cd e f",
        "a " * 70_000,
    ]
    actual = [value % 2**64 for value in apply_to_texts(spark, texts, simhash)]
    assert actual == list(map(plain_simhash, texts))


@pytest.mark.parametrize(
    "distance, tile, refinements",
    [(4, 4096, 0), (4, 16, 1), (3, 16, 0), (4, 64, 2), (4, 4096, 3)],
)
def test_grid_join_components_match_brute_force(spark, distance, tile, refinements):
    rng = Random(tile)

    def flip_random_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centres = [rng.getrandbits(64) for _ in range(900)] + [0, 2**64 - 1]
    fingerprints = {
        *centres,
        *(flip_random_bits(centre, rng.choice([3, 4, 4, 5])) for centre in centres),
    }
    fingerprints |= {flip_random_bits(centres[0], rng.randrange(7)) for _ in range(200)}
    fingerprints = [value - 2**64 * (value >> 63) for value in fingerprints]

    fingerprints_df = table(spark, zip(fingerprints), "fingerprint long")
    edges_df = fingerprint_links(
        fingerprints_df, SimHashConfig(4, distance, tile), refinements
    )
    roots = dict(connected_components(edges_df).collect())
    assert list(map(roots.get, fingerprints, fingerprints)) == min_reachable_ids(
        fingerprints, fingerprints, distance
    )


def test_connected_components_of_path_and_star_graphs(spark, as_if_large):
    path_nodes = Random(1).sample(range(40), 40)
    edges = [
        (max(pair), min(pair)) for pair in zip(path_nodes, path_nodes[1:], strict=False)
    ]
    edges += [(200, leaf) for leaf in range(100, 150)]
    roots = dict(
        connected_components(table(spark, edges, "node long, root long")).collect()
    )
    assert roots == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 150), 200], 100
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rng = Random(2)
    text = random_text(rng, 3000)
    duplicate_text = random_text(rng, 50)
    unique_text = random_text(rng, 50)
    rows = [
        (9, text),
        (4, text + " more"),
        (None, text),
        (5, duplicate_text),
        (5, duplicate_text),
        (None, unique_text),
    ]
    rows += [(7, None), (6, ""), (5, "same id")]
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [
        (4, text + " more"),
        (5, duplicate_text),
        (None, unique_text),
        (6, ""),
        (5, "same id"),
    ]
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=str) == sorted(
        expected, key=str
    )


def test_empty_input(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_sample_matches_brute_force(spark, sample_dir):
    ids, texts = zip(
        *read_sample_rows(sample_dir, "documents", "doc_id", "text"), strict=True
    )
    hashes = list(map(plain_simhash, texts))
    expected = zip(
        ids,
        map("{:016x}".format, hashes),
        min_reachable_ids(hashes, ids, 4),
        strict=True,
    )
    assert sorted(simhash_groups(spark, sample_dir).collect()) == sorted(expected)
