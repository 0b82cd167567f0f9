"""Detect and redact personal identifiers (PII) in text, including obfuscated ones.

Four detectors match email addresses, IPv4 addresses, card numbers and international phone numbers.
They run on the raw text, and again after a cascade of transducers has normalized homoglyphs,
escaped and spaced-out characters, extra whitespace, and spelled-out digits, "at" and "dot". Each
transducer records its edits, so that a span in the normalized text can be mapped back to offsets
in the source.

Offsets are 0-based code point indices, and a span's `end` is exclusive.
"""

import re
import string
import unicodedata
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from html import unescape
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from emberline.llm.blocks import make_text_udf

KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Homoglyphs (Cyrillic and Greek letters, dashes and dots), followed by their ASCII equivalents.
_LOOK_ALIKES = (
    "аеорсухіјѕԁАВЕКМНОРСТХІЈЅαονιρΑΒΕΖΗΙΚΜΝΟΡΤΥΧ‐‑‒–—−。",
    "aeopcyxijsdABEKMHOPCTXIJSaovipABEZHIKMNOPTYX------.",
)
# The soft hyphen and zero-width characters.
_INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"

# Spelled-out digits and address symbols in English, French, German and Spanish.
_DIGIT_NAMES = {"oh": "0"} | {
    name: str(digit)
    for names in (
        "zero one two three four five six seven eight nine",
        "zéro un deux trois quatre cinq six sept huit neuf",
        "null eins zwei drei vier fünf sechs sieben acht neun",
        "cero uno dos tres cuatro cinco seis siete ocho nueve",
    )
    for digit, name in enumerate(names.split())
}
_AT = "at|arobase|arroba"
_DOT = "dot|point|punkt|punto"
_SPOKEN = {
    **_DIGIT_NAMES,
    **dict.fromkeys(_AT.split("|"), "@"),
    **dict.fromkeys(_DOT.split("|"), "."),
    "plus": "+",
    "dash": "-",
}
# After "at", these words indicate prose rather than a domain: "look at this dot com boom".
_DETERMINERS = "a|an|any|each|every|one|some|that|the|this|what|which"
_TIMES = {"double": 2, "triple": 3}

_FLAGS = re.ASCII | re.IGNORECASE
_ESCAPE = re.compile(
    r"&(?:#[0-9]{2,3}|#x[0-9a-f]{2}|commat|period|plus);|%(?:40|2b|2e)", _FLAGS
)
_SPACED_OUT = re.compile(r"(?<!\S)(?:\S ){5,}\S(?!\w)")
_GAP = " {0,3}"
_BRACKETED = re.compile(
    rf"{_GAP}[\[({{<]{_GAP}({_AT}|{_DOT}|[@.]){_GAP}[\])}}>]{_GAP}", _FLAGS
)
_LOOSE_SIGN = re.compile(rf"(?<!\s)(\s++)(?:{_AT}|{_DOT}|@)(?=(\s++))", _FLAGS)
_ADDRESS = re.compile(
    rf"(?: (?:{_DOT}) [a-z0-9-]++){{0,3}}( (?:{_AT}|@) |_at_|-at-| @|@ ?)(?!(?:{_DETERMINERS}) )"
    rf"(?:(?:[a-z0-9]++|-(?!at-|dot-))++(?: (?:{_DOT}|\.) |_dot_|-dot-|\.))+[a-z]{{2,}}+\b",
    _FLAGS,
)
_ADDRESS_SIGN = re.compile(rf"[ _-]({_AT}|{_DOT}|[@.])[ _-]| (@)|(@) ", _FLAGS)
# Top-level domains that are not ordinary words, so are unlikely to start a sentence or end a handle.
_DOMAIN_END = re.compile(
    r"[ ._-](?:com|org|net|edu|gov|info|io|co|uk|eu|fr|ca|au)\Z", _FLAGS
)
# Endings that distinguish a mailbox name from an ordinary word: "jo.li", "jo42".
_MAILBOX = re.compile(r"[a-z](?:[._][a-z]++|[0-9]++)\Z", _FLAGS)
_LONGEST_MAILBOX = 64

_DIGITS = rf"(?:(?:double |triple )?(?:{'|'.join(_DIGIT_NAMES)})\b|[0-9]++)"
_NUMBER = re.compile(
    rf"\b(?:plus )?{_DIGITS}(?:(?: (?:{_DOT}|dash|[.-]) |, |[ .-]){_DIGITS}){{2,}}+",
    _FLAGS,
)
_NUMBER_WORD = re.compile(
    r"(?:,? )?(?:(double|triple) )?([a-zéü]+|(?<= )[.-])(?:,? )?", _FLAGS
)
_LETTERS_FOR_DIGITS = re.compile(r"(?<=[0-9])[OolI]++|(?<![A-Za-z])[OolI]++(?=[0-9])")

# Prefilter, run in one linear pass: no transducer changes a text that matches none of these cues.
_NAME = rf"\b(?:{'|'.join(_DIGIT_NAMES)}|double|triple|plus|dash)\b"
_DISGUISE_CUES = (
    r"(?-i:[^\x00-\x7f\xc0-\xff]|[0-9][OolI]|[OolI][0-9])",
    _ESCAPE.pattern,
    _BRACKETED.pattern,
    rf"[\s\v_-](?:{_DOT}|[@.])[\s\v_-]| @|@ ",
    rf"[\s\v_-](?:{_AT})(?:[\s\v]+|[_-])[a-z0-9-]*(?:\.[a-z0-9-]|@)",
    rf"{_NAME}[ ,.-]+(?:{_NAME}|[0-9])|[0-9][ ,.-]+{_NAME}|[0-9] - [0-9]",
)
# Every unobfuscated identifier contains one of these characters.
_PLAIN_CUE = "[0-9@]"


class Identifier(NamedTuple):
    """A detected identifier: its source span, normalized value and whether it was obfuscated."""

    kind: str
    start: int
    end: int
    value: str
    disguised: bool


def find_personal_data(text: Column | str) -> Column:
    """Return the text's identifiers as an array of `Identifier` structs, sorted by start and kind.

    Each kind is matched left to right without overlap. Matches that fail validation are dropped:
    IP address octets must be at most 255, card numbers need 12 to 19 digits and a valid Luhn
    checksum, and phone numbers need 9 to 15 digits. Deobfuscation only adds spans; a plain match
    is retained even inside a longer one. Null and empty texts give an empty array. Each row is
    scanned in full and independently, so duplicate rows, extra columns and empty input need no
    special handling.
    """
    fields = "kind: string, start: long, end: long, value: string, disguised: boolean"
    finder = _IdentifierFinder()

    def find_batch(texts: list[bytes]) -> list[list[Identifier]]:
        return [identifiers for _, identifiers in finder.search(texts)]

    return make_text_udf("find_personal_data", find_batch, f"array<struct<{fields}>>")(
        text
    )


def redact_personal_data(text: Column | str) -> Column:
    """Replace each identifier with a tag such as `[EMAIL]`. A null text becomes an empty string.

    Overlapping identifiers are merged and use the tag of the first.
    """
    finder = _IdentifierFinder()

    def redact(source: str, identifiers: list[Identifier]) -> str:
        parts, cursor = [], 0
        for identifier in identifiers:
            if identifier.start >= cursor:
                parts += [
                    source[cursor : identifier.start],
                    f"[{identifier.kind.upper()}]",
                ]
            cursor = max(cursor, identifier.end)
        return "".join(parts) + source[cursor:]

    def redact_batch(texts: list[bytes]) -> list[str]:
        return [
            redact(source, identifiers) for source, identifiers in finder.search(texts)
        ]

    return make_text_udf("redact_personal_data", redact_batch, "string")(text)


# A transducer edit: (start, end, replacement), with offsets into the transducer's input.
_Edit = tuple[int, int, str]


class _AlignedText:
    """A transducer's output text, with an offset mapping back to its input."""

    def __init__(self, source: str, edits: Iterable[_Edit]):
        parts, self._edits, cursor, shift = [], [], 0, 0
        for start, end, replacement in edits:
            parts += [source[cursor:start], replacement]
            self._edits.append(
                (start + shift, start + shift + len(replacement), start, end)
            )
            cursor = end
            shift = shift + len(replacement) - (end - start)
        self.text = "".join(parts) + source[cursor:]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map the output span from `start` to `end` back to the corresponding input span."""
        return self._source_of(start)[0], self._source_of(end - 1)[1]

    def _source_of(self, position: int) -> tuple[int, int]:
        num_prior_edits = bisect_right(self._edits, position, key=lambda edit: edit[0])
        _, output_end, source_start, source_end = (
            self._edits[num_prior_edits - 1] if num_prior_edits else (0, 0, 0, 0)
        )
        if position < output_end:
            return source_start, source_end
        source_position = source_end + position - output_end
        return source_position, source_position + 1


class _IdentifierFinder:
    """Runs the detectors and the transducer cascade, and holds the homoglyph map."""

    def __init__(self):
        self._plain = _build_homoglyph_map()
        self._beyond_ascii = re.compile(r"[^\x00-\x7f]")

    def search(self, texts: list[bytes]) -> Iterator[tuple[str, list[Identifier]]]:
        """Yield each decoded text with its identifiers."""
        decoded = [text.decode(errors="replace") for text in texts]
        column = pa.array(decoded, pa.large_string())
        plain_mask = pc.match_substring_regex(column, _PLAIN_CUE).to_pylist()
        obfuscation_mask = pc.match_substring_regex(
            column, f"(?i){'|'.join(_DISGUISE_CUES)}"
        ).to_pylist()
        for text, has_plain_cue, has_obfuscation_cue in zip(
            decoded, plain_mask, obfuscation_mask, strict=True
        ):
            identifiers = (
                {identifier[:3]: identifier for identifier in self._uncovered(text)}
                if has_obfuscation_cue
                else {}
            )
            for kind, start, end in _detect_identifiers(text) if has_plain_cue else ():
                identifiers[kind, start, end] = Identifier(
                    kind, start, end, text[start:end], False
                )
            yield text, sorted(identifiers.values(), key=_identifier_sort_key)

    def _uncovered(self, source: str) -> Iterator[Identifier]:
        char_transducers = (
            self._glyphs,
            _decode_escapes,
            _join_spaced_characters,
            _collapse_whitespace,
        )
        word_transducers = (
            _decode_bracketed_symbols,
            _decode_spelled_out_addresses,
            _decode_spelled_out_numbers,
            _decode_digit_lookalikes,
        )
        alignments, normalized = [], source
        for transducer in (*char_transducers, *word_transducers):
            alignments.append(_AlignedText(normalized, transducer(normalized)))
            normalized = alignments[-1].text
        for kind, start, end in (
            _detect_identifiers(normalized) if normalized != source else ()
        ):
            value = normalized[start:end]
            for alignment in reversed(alignments):
                start, end = alignment.source_span(start, end)
            yield Identifier(kind, start, end, value, True)

    def _glyphs(self, text: str) -> Iterator[_Edit]:
        for match in self._beyond_ascii.finditer(text):
            if match[0] in self._plain:
                yield *match.span(), self._plain[match[0]]


def _identifier_sort_key(identifier: Identifier) -> tuple[int, int, int]:
    return identifier.start, KINDS.index(identifier.kind), identifier.end


def _build_homoglyph_map() -> dict[str, str]:
    """Map homoglyphs, Unicode digits, and full-width, circled or mathematical forms to ASCII."""
    to_ascii = dict(zip(*_LOOK_ALIKES, strict=True)) | dict.fromkeys(_INVISIBLE, "")
    for glyph in map(chr, range(0x80, 0x20000)):
        normalized = str(
            unicodedata.decimal(glyph, unicodedata.normalize("NFKC", glyph))
        )
        is_super_or_subscript = unicodedata.decomposition(glyph).startswith(
            ("<super>", "<sub>")
        )
        if len(normalized) == 1 and normalized.isascii() and not is_super_or_subscript:
            to_ascii[glyph] = normalized
    return to_ascii


def _spelled_out_edit(match: re.Match) -> _Edit:
    word = match[match.lastindex]
    return *match.span(), _SPOKEN.get(word.lower(), word)


def _decode_escapes(text: str) -> Iterator[_Edit]:
    """Decode HTML entities and URL escapes, such as `&#64;` and `%40`, used to hide addresses."""
    for match in _ESCAPE.finditer(text):
        yield *match.span(), unquote(unescape(match[0]))


def _join_spaced_characters(text: str) -> Iterator[_Edit]:
    """Remove the spaces from runs of space-separated characters that contain an @."""
    for run in _SPACED_OUT.finditer(text) if " @ " in text else ():
        if "@" in run[0]:
            yield from (
                (offset, offset + 1, "")
                for offset in range(run.start() + 1, run.end(), 2)
            )


def _collapse_whitespace(text: str) -> Iterator[_Edit]:
    """Collapse each whitespace run around an @ or a spelled-out symbol to a single space."""
    gaps = {
        symbol.span(group) for symbol in _LOOSE_SIGN.finditer(text) for group in (1, 2)
    }
    return ((start, end, " ") for start, end in sorted(gaps) if text[start:end] != " ")


def _decode_bracketed_symbols(text: str) -> Iterator[_Edit]:
    """Replace `[at]`, `(dot)` and similar forms with their symbols, regardless of context."""
    return map(_spelled_out_edit, _BRACKETED.finditer(text))


def _decode_spelled_out_addresses(text: str) -> Iterator[_Edit]:
    """Decode bare "at" and "dot" in email addresses, but not in prose like "look at example.com"."""
    for address in _ADDRESS.finditer(text):
        # Treat "point" as a dot only in French addresses.
        is_french = address[1] == " arobase "
        candidates = _ADDRESS_SIGN.finditer(text, *address.span())
        symbols = [
            symbol
            for symbol in candidates
            if is_french or symbol[0].lower() != " point "
        ]
        spellings = {symbol[0] for symbol in symbols}
        # Forms like "at home . Then" and "thanks @jo.li" also occur in prose, so need more evidence.
        is_unambiguous = address[1] not in (" at ", " @", "@ ") or spellings - {
            address[1],
            " . ",
        }
        has_domain_suffix = spellings != {" at "} and _DOMAIN_END.search(address[0])
        has_mailbox = _MAILBOX.search(
            text, address.start() - _LONGEST_MAILBOX, address.start()
        )
        if is_unambiguous or has_domain_suffix or has_mailbox:
            yield from map(_spelled_out_edit, symbols)


def _decode_spelled_out_numbers(text: str) -> Iterator[_Edit]:
    """Decode spelled-out digits in runs of three or more. A lone "un" is treated as an article."""
    for number in _NUMBER.finditer(text):
        words = [*_NUMBER_WORD.finditer(text, *number.span())]
        if [word[2].lower() for word in words] == ["un"]:
            continue
        for word in words:
            multiplier, name = (part.lower() for part in word.groups(""))
            yield *word.span(), _SPOKEN.get(name, name) * _TIMES.get(multiplier, 1)


def _decode_digit_lookalikes(text: str) -> Iterator[_Edit]:
    """Replace O or o with 0, and l or I with 1, when next to a digit and not part of a word."""
    for match in _LETTERS_FOR_DIGITS.finditer(text):
        if not text[match.end() : match.end() + 1].isalpha():
            for offset, letter in enumerate(match[0], match.start()):
                yield offset, offset + 1, "0" if letter in "Oo" else "1"


def _detect_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    # Match the domain first to avoid repeatedly rescanning long words that contain no @.
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(text[min_start : domain.start()].rstrip(_LOCAL_PART))
        has_local_part = start < domain.start()
        min_start = domain.end() if has_local_part else domain.start()
        if has_local_part:
            yield "email", start, domain.end()
    for match in _IP.finditer(text):
        octets = [octet.lstrip("0") for octet in match[0].split(".")]
        if all((len(octet), octet) <= (3, "255") for octet in octets):
            yield "ip", *match.span()
    for match in _CARD.finditer(text):
        if 12 <= len(digits := _extract_digits(match[0])) <= 19 and _passes_luhn(
            digits
        ):
            yield "card", *match.span()
    for match in _PHONE.finditer(text):
        if 9 <= len(_extract_digits(match[0])) <= 15:
            yield "phone", *match.span()


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _passes_luhn(digits: list[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0
