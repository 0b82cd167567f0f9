"""Test detection and redaction of plain and obfuscated PII. All identifiers are synthetic."""

import re
from hashlib import sha256
from random import Random

from emberline.llm import personal_data
from emberline.llm.personal_data import KINDS, find_personal_data, redact_personal_data
from emberline.llm.queries import personal_data_spans
from tests.llm.corpus import apply_to_texts, read_sample_rows

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
OBFUSCATED_PII = {
    "jo [at] example [dot] com": "jo@example.com",
    "jo(AT)mail(dot)example.org": "jo@mail.example.org",
    "jo at example dot com": "jo@example.com",
    "jo dot li at example dot com": "jo.li@example.com",
    "jo @ example . com": "jo@example.com",
    "jo @example.com": "jo@example.com",
    "jo@ example.org": "jo@example.org",
    "jo  at  example  dot  com": "jo@example.com",
    "jo\tat example\r\ndot com": "jo@example.com",
    "jo at example . net": "jo@example.net",
    "jo.li at example.com": "jo.li@example.com",
    "jo42 at example.com": "jo42@example.com",
    "jo-at-my-example-dot-com": "jo@my-example.com",
    "jo arobase example point com": "jo@example.com",
    "jo arroba example punto com": "jo@example.com",
    "jo (at) example (Punkt) com": "jo@example.com",
    "jo&#64;example&#x2e;com": "jo@example.com",
    "jo%40example.com": "jo@example.com",
    "j o @ e x a m p l e . c o m": "jo@example.com",
    "192 . 0 . 2 . 7": "192.0.2.7",
    "eins neun zwei Punkt null Punkt zwei Punkt fünf": "192.0.2.5",
    "+1 202 triple five 01 double nine": "+1 2025550199",
    "jо＠ехample．com": "jo@example.com",
    "j\N{ZERO WIDTH SPACE}o@exam\N{SOFT HYPHEN}ple.com": "jo@example.com",
    "192[.]0[.]2[.]7": "192.0.2.7",
    "one nine two dot zero dot two dot seven": "192.0.2.7",
    "192 dot 0 dot 2 dot 7": "192.0.2.7",
    "plus one two oh two five five five 0 1 nine nine": "+12025550 199",
    "+1 2O2 555 Ol99": "+1 202 555 0199",
    "𝟒𝟏𝟏𝟏 １１１１ 1111 one one one one": "4111 1111 11111111",
}


def reference_spans(text: str | None) -> list[tuple]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(c) for c in reversed(value) if c.isdigit()]
        luhn_sum = sum(
            sum(map(int, str(digit * (1 + i % 2)))) for i, digit in enumerate(digits)
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    spans = [
        (kind, *match.span())
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_plain_spans_match_reference_patterns(spark):
    rng = Random(1)
    fragments = [
        *"@@..+- _(aé😀10",
        "255",
        "256",
        "007",
        "a.b",
        "1.2.",
        "4111 1111 ",
        "+1 2025550199",
    ]
    texts = [None, "", *("".join(rng.choices(fragments, k=25)) for _ in range(4000))]
    assert {span[0] for text in texts for span in reference_spans(text)} == set(KINDS)
    for text, spans in zip(
        texts, apply_to_texts(spark, texts, find_personal_data), strict=True
    ):
        plain_spans = [
            (span["kind"], span["start"], span["end"])
            for span in spans
            if not span["disguised"]
        ]
        assert plain_spans == reference_spans(text), text


def test_obfuscated_spans_map_to_original_offsets(spark):
    for prefix in ("", "😀 a\N{ZERO WIDTH SPACE} one two three, see "):
        texts = [f"{prefix}{obfuscated} today" for obfuscated in OBFUSCATED_PII]
        results = apply_to_texts(spark, texts, find_personal_data)
        pairs = zip(texts, results, strict=True)
        actual = {
            text[span["start"] : span["end"]]: span["value"]
            for text, spans in pairs
            for span in spans
        }
        assert actual == OBFUSCATED_PII


def test_obfuscation_prefilter_has_no_false_negatives(monkeypatch):
    rng = Random(2)
    fragments = "jo|jo.li|example|.com|@| at |-at-| arroba |[at]| dot |_dot_| . | - |%40|, | |.|-|+"
    fragments += "|1|4111|1111|202|555|.2.7|O|l|one|TWO|fünf|double five|plus | dash |о|\n|at|dot"
    texts = [
        "".join(rng.choices(fragments.split("|"), k=9)).encode() for _ in range(30_000)
    ]
    finder = personal_data._IdentifierFinder()
    prefiltered_results = list(finder.search(texts))
    assert (
        sum(span.disguised for _, spans in prefiltered_results for span in spans) > 1000
    )

    monkeypatch.setattr(personal_data, "_DISGUISE_CUES", [""])
    assert prefiltered_results == list(finder.search(texts))


def test_does_not_redact_ordinary_prose(spark):
    texts = [
        "Look at example.com",
        "one or two at the dot",
        "thanks @jo.li",
        "one, two, three, go",
    ]
    texts += [
        "Look at this dot com boom",
        "We met at some point in May",
        "Held at gun point by",
    ]
    texts += [
        "I arrived at home . then slept",
        "Meet at noon . Bring food",
        "Look at\nexample.com",
    ]
    assert apply_to_texts(spark, texts, redact_personal_data) == texts
    assert apply_to_texts(spark, ["+1 202 555 0199 Un mot"], redact_personal_data) == [
        "[PHONE] Un mot"
    ]


def test_redaction_handles_long_unicode_and_null_texts(spark):
    long_prefix = "a" * 400_000 + " " + "7" * 400_000 + ".1.1.1 "
    texts = [
        long_prefix + "jo at example dot com",
        "jо.li@example.com, 192.0.2.7",
        None,
    ]
    expected = [long_prefix + "[EMAIL]", "[EMAIL], [IP]", ""]
    assert apply_to_texts(spark, texts * 2, redact_personal_data) == expected * 2
    assert apply_to_texts(spark, [], redact_personal_data) == []


def test_long_runs_of_obfuscation_tokens_yield_no_matches(spark):
    tokens = ["a-dot-", "a-at-", "a dot ", "a at ", "@ ", "one ", "&#64;", "( "]
    texts = [f"@{token * 30_000}" for token in tokens]
    assert apply_to_texts(spark, texts, find_personal_data) == [[]] * len(texts)


def test_sample_data_matches_reference(spark, sample_dir):
    texts = dict(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    result = personal_data_spans(spark, sample_dir).collect()
    assert len(result) == len(texts)
    for row in result:
        spans = reference_spans(texts[row.doc_id])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in KINDS]
        assert list(row[1:]) == [
            *counts,
            sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
            0,
        ]
