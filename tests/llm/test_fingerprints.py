"""Test fingerprint sketch decoding against the exact multiset difference of paragraphs."""

from collections import Counter
from itertools import pairwise
from random import Random

import pytest
import xxhash
from pyspark.sql.functions import col

from emberline.llm.fingerprints import (
    DEFAULT_CELLS,
    compare_fingerprints,
    compare_versions,
    fingerprint,
)
from emberline.llm.neighbours import with_next_text
from emberline.llm.queries import version_similarity
from tests.compare import assert_same_rows
from tests.llm.corpus import make_documents_df, apply_to_texts, random_text


def lines(numbers) -> str:
    return "\n".join(f"paragraph {number}" for number in numbers)


def random_sentences(rng: Random, count: int) -> str:
    return " ".join(
        random_text(rng, rng.randint(1, 40)) + rng.choice(".!?,") for _ in range(count)
    )


def reference_digests(text: str | None) -> set[str]:
    paragraphs = [b""]
    for byte in (text or "").encode():
        current = paragraphs[-1] = paragraphs[-1] + bytes([byte]).strip(b"\n")
        if (
            byte == ord("\n")
            or len(current) >= 130
            and current.endswith((b". ", b"! ", b"? "))
        ):
            paragraphs.append(b"")
    counts = Counter(paragraph for paragraph in paragraphs if paragraph.strip())
    return {
        xxhash.xxh64_hexdigest(p, occurrence)
        for p, n in counts.items()
        for occurrence in range(n)
    }


def compare_text_pairs(spark, pairs, compare_fn=compare_versions) -> list[dict]:
    docs_df = make_documents_df(
        spark, [(i, *pair) for i, pair in enumerate(pairs)], ", new string"
    )
    result_df = docs_df.select("doc_id", compare_fn("text", "new").alias("value"))
    return result_df.toArrow().sort_by("doc_id")["value"].to_pylist()


def test_recovers_exact_difference(spark):
    rng = Random(1)
    texts = [lines(rng.choices(range(40), k=rng.randrange(60))) for _ in range(400)]
    texts += [random_sentences(Random(2), count) for count in range(30)]
    pairs = [*pairwise(texts), (lines(range(20_000)), lines(range(9000, 25_000)))]
    pairs += [
        (None, None),
        (None, "é"),
        ("", " \n"),
        ("a\na\na", "a"),
        ("a\nb", "b\na"),
    ] * 2
    for (old, new), diff in zip(pairs, compare_text_pairs(spark, pairs), strict=True):
        old_digests = reference_digests(old)
        new_digests = reference_digests(new)
        assert diff["removed"] == sorted(old_digests - new_digests)
        assert diff["added"] == sorted(new_digests - old_digests)
        union = old_digests | new_digests
        assert diff["likeness"] == (
            len(old_digests & new_digests) / len(union) if union else 1
        )
        assert (diff["old_fingerprint"] == diff["new_fingerprint"]) == (
            old_digests == new_digests
        )


def test_sketch_grows_only_for_large_differences(spark):
    long_text = lines(range(5000))
    small_diff, large_diff = compare_text_pairs(
        spark,
        [(long_text, lines(range(1, 5001))), (long_text, lines(range(100, 5000)))],
    )
    assert small_diff["cells"] == DEFAULT_CELLS and 100 < large_diff["cells"] <= 800
    assert apply_to_texts(spark, [long_text], fingerprint) == [
        large_diff["old_fingerprint"]
    ]


def test_edit_in_text_without_line_breaks_changes_few_paragraphs(spark):
    prefix = random_sentences(Random(3), 500)
    suffix = random_sentences(Random(4), 500)
    (diff,) = compare_text_pairs(
        spark, [(f"{prefix} {suffix}", f"{prefix} One more sentence. {suffix}")]
    )
    assert 0 < len(diff["removed"]) + len(diff["added"]) < 10
    assert diff["likeness"] > 0.98


def test_stored_fingerprints_recover_small_edits(spark):
    def compare_sketches(old, new):
        return compare_fingerprints(fingerprint(old), fingerprint(new))

    pairs = [(lines(range(999)), lines(range(1000))), (lines(range(999)), "")]
    small_diff, large_diff = compare_text_pairs(spark, pairs, compare_sketches)
    assert small_diff == {
        "removed": [],
        "added": [*reference_digests(lines([999]))],
        "likeness": 0.999,
    }
    assert large_diff is None
    assert (
        compare_text_pairs(spark, [(None, None)], compare_fingerprints)[0]["likeness"]
        == 1
    )


def test_empty_input_and_invalid_cell_count(spark):
    assert compare_text_pairs(spark, []) == []
    with pytest.raises(ValueError):
        fingerprint("text", cells=10)


def test_compares_each_document_with_next(spark):
    rows = [(7 * i - 900, lines(range(i, i + 3 + i % 4))) for i in range(1000)]
    rows += [
        rows[0],
        (rows[500][0], "another"),
        (None, "last"),
        (8000, None),
        (8001, ""),
    ]
    rows += [(8002, lines(range(20_000)))]
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is None, row[0] or 0, row[1] or "")
    )
    expected = []
    for (doc_id, text), (_, next_text) in pairwise([*sorted_rows, sorted_rows[0]]):
        doc_lines, next_lines = (
            set((content or "").splitlines()) for content in (text, next_text)
        )
        jaccard = (
            len(doc_lines & next_lines) / len(doc_lines | next_lines)
            if doc_lines or next_lines
            else 1.0
        )
        expected.append((doc_id, len(text or ""), 1.0, jaccard))

    versions_df = with_next_text(make_documents_df(spark, rows)).withColumn(
        "edited", col("text")
    )
    similarity_df = version_similarity(versions_df).select(
        "doc_id", "n_chars", "near_edited", "near_next"
    )
    assert_same_rows(similarity_df.collect(), expected)
    assert with_next_text(make_documents_df(spark, [])).isEmpty()
