"""Test license detection against a reference regex scan without the keyword prefilter."""

import re
from random import Random

from hypothesis import Phase, find, settings
from hypothesis import strategies as st

from emberline.llm.license_rules import RULES, Rule
from emberline.llm.licenses import scan_licenses
from emberline.llm.queries import license_scan
from tests.compare import get_physical_plan
from tests.llm.corpus import apply_to_texts, read_sample_rows, words_of

LICENSE_NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "the GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "GNU General Public License as published by the Free Software Foundation; either version 2 "
    "of the License, or (at your option) any later version.": ["gpl-2.0-or-later"],
    "// SPDX-License-Identifier: BSD-3-Clause": ["bsd-3-clause"],
    "CC BY-NC-SA 4.0. All rights reserved.": ["cc-by-nc-sa", "proprietary"],
    "https://creativecommons.org/licenses/by-nd/4.0/": ["cc-by-nd"],
    "Permission is hereby granted, free of charge,\n * to any person obtaining a copy of this "
    "software": ["mit"],
    "Submit licenses mit Vorsicht; émit license": [],
}


def reference_matches(text: str | None) -> list[tuple]:
    normalized = f" {b' '.join(words_of(text)).decode()} "
    return sorted(
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            rank,
        )
        for rank, rule in enumerate(RULES)
        for match in re.finditer(f" (?:{rule.pattern})(?= )", normalized)
    )


def reference_detections(matches: list[tuple]) -> list[tuple]:
    def is_subsumed(match: tuple, other: tuple) -> bool:
        is_covered = other[0] <= match[0] and match[1] <= other[1]
        return is_covered and (other[:2] != match[:2] or other[2] < match[2])

    detections = []
    for match in sorted(
        m for m in matches if not any(is_subsumed(m, other) for other in matches)
    ):
        if not detections or detections[-1][1] <= match[0]:
            detections.append(match)
        elif match[2] <= detections[-1][2]:
            detections[-1] = match
    return detections


def test_labels_license_notices(spark):
    labels = apply_to_texts(
        spark, [*LICENSE_NOTICES], lambda text: scan_licenses(text)["labels"]
    )
    assert labels == [*LICENSE_NOTICES.values()]


def test_every_rule_passes_its_keyword_prefilter(spark):
    fast_settings = settings(database=None, derandomize=True, phases=[Phase.generate])
    alphabet = "abcdefghijklmnopqrstuvwxyz0123456789 éêó"
    rule_strategies = [
        st.from_regex(rule.pattern, fullmatch=True, alphabet=alphabet) for rule in RULES
    ]
    texts = [
        find(strategy, bool, settings=fast_settings) for strategy in rule_strategies
    ]
    texts += [", ".join(texts[i::9]) for i in range(9)]
    results = apply_to_texts(spark, texts, lambda text: scan_licenses(text)["matches"])
    for rank, (text, matches) in enumerate(zip(texts, results, strict=True)):
        assert sorted(
            (m["start"], m["end"], m["rank"]) for m in matches
        ) == reference_matches(text)
        assert rank >= len(RULES) or rank in [match["rank"] for match in matches], text


def test_resolves_overlaps_by_containment_then_priority(spark):
    rules = [
        Rule(pattern, (), pattern, 0.5)
        for pattern in ["b", "c d", "a b c", "d e", "(d) e"]
    ]
    texts = ["a b c", "a b c d", "c d e", "b d e"]
    labels = apply_to_texts(
        spark, texts, lambda text: scan_licenses(text, rules)["labels"]
    )
    assert labels == [["a b c"], ["c d"], ["c d"], ["b", "d e"]]


def test_overlap_resolution_matches_reference(spark):
    rng = Random(1)
    patterns = [" ".join(rng.choices("abc", k=rng.randint(2, 4))) for _ in range(25)]
    rules = [Rule(pattern, (), pattern, 0.5) for pattern in [*patterns, "a"]]
    texts = [" ".join(rng.choices("abc", k=size)) for size in range(150)]
    for result in apply_to_texts(spark, texts, lambda text: scan_licenses(text, rules)):
        matches, detections = (
            [(m["start"], m["end"], m["rank"]) for m in result[field]]
            for field in ("matches", "detections")
        )
        assert detections == reference_detections(matches)


def test_resolves_long_chain_of_overlaps(spark):
    rules = [Rule(pattern, (), pattern, 0.5) for pattern in ["a b", "b a"]]
    (result,) = apply_to_texts(
        spark, ["a b " * 50_000], lambda text: scan_licenses(text, rules)
    )
    assert len(result["matches"]) == 99_999
    assert [match["start"] for match in result["detections"]] == [*range(0, 100_000, 2)]


def test_handles_null_empty_and_long_texts(spark):
    long_text = "word " * 200_000 + "MIT license " * 500
    *blank_results, long_result, duplicate_result = apply_to_texts(
        spark, [None, "", "?!", long_text, long_text], scan_licenses
    )
    empty_result = {
        "n_words": 0,
        "matches": [],
        "detections": [],
        "labels": [],
        "score": 0,
    }
    assert blank_results == [empty_result] * 3 and long_result == duplicate_result
    assert [detection["start"] for detection in long_result["detections"]] == list(
        range(200_000, 201_000, 2)
    )
    assert apply_to_texts(spark, [], scan_licenses) == []


def test_sample_data_matches_reference(spark, sample_dir):
    phrases = {
        "mit": b"mit license",
        "apache": b"apache license",
        "gpl": b"general public license",
    }
    texts = dict(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    result_df = license_scan(spark, sample_dir)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))
    for row in result_df.collect():
        words = words_of(texts.pop(row.doc_id))
        labels_by_offset = {
            offset: label
            for label, phrase in (
                (label, phrase.split()) for label, phrase in phrases.items()
            )
            for offset in range(len(words))
            if words[offset : offset + len(phrase)] == phrase
        }
        offset_bounds = min(labels_by_offset, default=None), max(
            labels_by_offset, default=None
        )
        assert row[1:6] == (
            len(words),
            len(labels_by_offset),
            *offset_bounds,
            ",".join(sorted({*labels_by_offset.values()})),
        )
        assert {*labels_by_offset.values()} <= {*row.labels.split(",")}
    assert not texts
