"""Rule-based license detection using only DataFrame expressions.

Text is tokenized into words: runs of digits, letters and non-ASCII characters, with A-Z lowercased.
A rule is evaluated only if all its keywords are present. A match nested inside a longer one is
suppressed, and other overlaps are resolved in favor of the earlier rule.
"""

import json
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_sort,
    coalesce,
    concat_ws,
    flatten,
    forall,
    from_json,
    get,
    lit,
    regexp_like,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from emberline.llm.array_columns import follow, let, running_max
from emberline.llm.license_rules import RULES, Rule

_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULE_SCHEMA = "label: string, keywords: array<string>, pattern: string, confidence: double, rank: int"
_MATCH_SCHEMA = "start: int, end: int, rank: int, label: string, confidence: double"


def scan_licenses(text: Column | str, rules: Sequence[Rule] = RULES) -> Column:
    """Scan the full text for licenses and return a struct with these fields.

    - `n_words`: the word count
    - `matches`: all rule matches, sorted by position. Each has 0-based word offsets `start`
      (inclusive) and `end` (exclusive), and its rule's `rank`, `label` and `confidence`
    - `detections`: the non-overlapping matches that remain after suppression
    - `labels`: the distinct labels of the detections, sorted
    - `score`: the highest detection confidence, or 0 if there are no detections

    Null and empty texts have no words and no matches. Rows are scanned independently, so duplicate
    rows, extra columns and empty input need no special handling.
    """
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    normalized = regexp_replace(
        concat_ws("", lit(" "), lowercased, lit(" ")), _SEPARATOR_PATTERN, " "
    )

    def scan(normalized: Column, words: Column) -> Column:
        candidates = let(
            _find_keywords(words, rules),
            lambda keywords: _candidate_rules(keywords, rules),
        )
        matched_rules = F.filter(
            candidates, lambda rule: regexp_like(normalized, rule["pattern"])
        )
        matches = flatten(
            transform(matched_rules, lambda rule: _find_matches(normalized, rule))
        )
        return let(
            array_sort(matches, _compare_matches),
            lambda ordered: _build_report(words, ordered),
        )

    return let(
        normalized, lambda text: let(split(text, " "), lambda words: scan(text, words))
    )


def _typed_literal(value: list, data_type: str) -> Column:
    return from_json(lit(json.dumps(value)), data_type)


def _find_keywords(words: Column, rules: Sequence[Rule]) -> Column:
    keywords = sorted({keyword for rule in rules for keyword in rule.keywords})
    return array_intersect(words, _typed_literal(keywords, "array<string>"))


def _candidate_rules(keywords: Column, rules: Sequence[Rule]) -> Column:
    rule_records = [
        rule._asdict() | {"pattern": f" ({rule.pattern})(?= )", "rank": rank}
        for rank, rule in enumerate(rules)
    ]
    return F.filter(
        _typed_literal(rule_records, f"array<struct<{_RULE_SCHEMA}>>"),
        lambda rule: forall(
            rule["keywords"], lambda word: array_contains(keywords, word)
        ),
    )


def _find_matches(normalized: Column, rule: Column) -> Column:
    """Find a rule's match spans by wrapping each match in `<>` and locating the marked words."""

    def find_marker_indices(words: Column, marker: str) -> Column:
        return array_compact(transform(words, lambda w, i: when(w.contains(marker), i)))

    def build_match(first: Column, last: Column) -> Column:
        # The text starts with a space, so its first word is at index 1.
        return struct(first - 1, last, rule["rank"], rule["label"], rule["confidence"])

    return let(
        split(regexp_replace(normalized, rule["pattern"], lit(" <$1>")), " "),
        lambda words: zip_with(
            find_marker_indices(words, "<"),
            find_marker_indices(words, ">"),
            build_match,
        ),
    ).cast(f"array<struct<{_MATCH_SCHEMA}>>")


def _compare_matches(left: Column, right: Column) -> Column:
    """Order matches by start offset, then by descending length, then by rank."""
    return coalesce(
        when(left["start"] != right["start"], left["start"] - right["start"]),
        when(left["end"] != right["end"], right["end"] - left["end"]),
        left["rank"] - right["rank"],
    )


def _drop_nested_matches(matches: Column) -> Column:
    """Drop matches contained in another match, leaving strictly increasing starts and ends."""
    return let(
        running_max(matches["end"]),
        lambda max_ends: F.filter(
            matches, lambda match, i: (i == 0) | (match["end"] > get(max_ends, i - 1))
        ),
    )


def _resolve_overlaps(matches: Column) -> Column:
    """Resolve partial overlaps greedily from left to right.

    A candidate's successor is the first later match that doesn't overlap it or has equal or higher
    priority (lower `rank`). The candidate is kept unless its successor overlaps it.
    """

    def overlaps(match: Column, later: Column) -> Column:
        return (later["start"] < match["end"]).eqNullSafe(True)

    def find_successor(match: Column, i: Column) -> Column:
        def is_unsuppressed(j: Column) -> Column:
            later = get(matches, j)
            return ~overlaps(match, later) | (later["rank"] <= match["rank"])

        # Start offsets are unique, so this match's length in words bounds the lookahead.
        return F.filter(
            sequence(i + 1, i + match["end"] - match["start"]), is_unsuppressed
        )[0]

    return let(
        transform(
            follow(transform(matches, find_successor)), lambda i: get(matches, i)
        ),
        lambda candidates: F.filter(
            candidates, lambda match, i: ~overlaps(match, get(candidates, i + 1))
        ),
    )


def _build_report(words: Column, matches: Column) -> Column:
    return let(
        let(_drop_nested_matches(matches), _resolve_overlaps),
        lambda detections: struct(
            (size(words) - 2).cast("long").alias("n_words"),
            matches.alias("matches"),
            detections.alias("detections"),
            sort_array(array_distinct(detections["label"])).alias("labels"),
            coalesce(array_max(detections["confidence"]), lit(0.0)).alias("score"),
        ),
    )
