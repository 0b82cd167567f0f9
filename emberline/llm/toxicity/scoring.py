"""Run the grammar over documents and compute toxicity scores from the matched clauses."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from emberline.llm.blocks import Tokens, make_text_udf, tokenize
from emberline.llm.toxicity import grammar

DEFAULT_THRESHOLD = 0.3
KNOWN_SLUR_WEIGHT = 0.9

# A lexicon entry such as `idio*` matches any longer word with that prefix.
STEM_LENGTHS = range(4, 9)

# A text is scored on its most toxic sliding window of this many tokens, so long texts neither
# accumulate incidental matches nor dilute an abusive passage.
_PASSAGE_TOKENS = 200

# Maps leetspeak digits to the letters they represent.
_LEETSPEAK_TABLE = str.maketrans(
    "013457",
    "oieast",
)
# Possibly obfuscated slurs: letters mixed with leetspeak digits, or a letter three times in a row.
_OBFUSCATED_WORD_PATTERN = "|".join(
    ["[a-z][013457]|[013457][a-z]", *(3 * letter for letter in ascii_lowercase)]
)
_REPEATED_LETTER_PATTERN = re.compile(r"([a-z])\1{2,}")

# Matches a character from a script that is written without spaces.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
# Regex replacements, applied in order to texts that match the trigger pattern. Opening quotes are
# replaced with a marker, and an unspaced run "ABC" is split into overlapping bigrams "A AB BC C".
_REWRITES = {
    '["«]': {r'(^|[\s(\[:])"([^\s,.!?;])|«': rf"\1{grammar.OPEN_QUOTE_MARKER}\2"},
    _UNSPACED_SCRIPT_PATTERN: {
        "[。！？]": ".",
        "[，、]": ",",
        f"{_UNSPACED_SCRIPT_PATTERN}+": r" \0 ",
        _UNSPACED_SCRIPT_PATTERN: r"\0 \0",
    },
}

_RESULT_SCHEMA = """struct<
    score: double,
    evidence: double,
    n_tokens: long,
    clauses: array<struct<text: string, kinds: array<string>, weight: double>>
>"""


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon weights for slurs and stems, and logistic coefficients for `score_features`.

    The default model covers common English abuse and requires no training.
    """

    slurs: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(grammar.KNOWN_SLURS, KNOWN_SLUR_WEIGHT)
    )
    coefficients: tuple[float, float, float] = (-6.0, 6.0, 0.0)


def toxicity(text: Column | str, model: ToxicityModel = ToxicityModel()) -> Column:
    """Score the full text for toxicity and return a struct column.

    - `score`: the probability that the text is toxic, from 0 to 1
    - `evidence`: the total match weight in the most toxic passage
    - `n_tokens`: the number of word and punctuation tokens
    - `clauses`: each matched clause's tokens as `text`, its match `kinds` and its `weight`

    Null and empty texts score the same as a text with no matches. The score depends only on the
    text, so duplicate rows get identical scores.
    """
    backward, forward = map(grammar.Automaton, (grammar.LOOKAHEAD, grammar.CASCADE))
    score_batch = partial(_score_texts, model=model, backward=backward, forward=forward)
    return make_text_udf("toxicity", score_batch, _RESULT_SCHEMA)(text)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Filter `docs` to the rows whose `text` scores below `threshold`.

    The schema is unchanged, so there are no column name collisions. Empty input gives empty output.
    """
    return docs.filter(toxicity("text", model)["score"] < threshold)


def score_features(evidence: np.ndarray, n_tokens: np.ndarray) -> np.ndarray:
    """Build the features: intercept, log evidence, and a density boost for sub-passage texts."""
    density = evidence * _PASSAGE_TOKENS / np.clip(n_tokens, 1, _PASSAGE_TOKENS)
    log_evidence = np.log1p(evidence)
    return np.stack(
        [np.ones(len(evidence)), log_evidence, np.log1p(density) - log_evidence], axis=1
    )


def tokenize_with_punctuation(texts: list[bytes]) -> Tokens:
    """Return lowercase, dictionary-encoded words and punctuation. Each text ends with a newline."""
    decoded = pa.array(
        [text.decode(errors="replace") + "\n" for text in texts], pa.large_string()
    )
    normalized = pc.replace_substring_regex(decoded, "[“”„»]", '"')
    for trigger_pattern, rewrites in _REWRITES.items():
        needs_rewrite = pc.match_substring_regex(normalized, trigger_pattern)
        rewritten = normalized.filter(needs_rewrite)
        for pattern, replacement in rewrites.items():
            rewritten = pc.replace_substring_regex(rewritten, pattern, replacement)
        normalized = pc.replace_with_mask(normalized, needs_rewrite, rewritten)
    # Non-ASCII punctuation, symbols and emoji are also word separators.
    separator_pattern = r"[\x80-\xbf\x{2000}-\x{2bff}\x{3000}-\x{303f}\x{fe00}-\x{fe0f}\x{1f000}-\x{1faff}]"
    normalized = pc.replace_substring_regex(normalized, separator_pattern, " ")
    values, offsets = tokenize(
        normalized.cast(pa.large_binary()).to_pylist(), grammar.PUNCTUATION
    )
    encoded = values.dictionary_encode()
    lowercased = pc.utf8_lower(encoded.dictionary.cast(pa.string()))
    return Tokens(pa.DictionaryArray.from_arrays(encoded.indices, lowercased), offsets)


def lexicon_entries(words: pa.Array) -> list[pa.Array]:
    """Return each word's lexicon keys: the word, then its stem per length (null if too short)."""
    lengths = pc.utf8_length(words)
    stems = (
        pc.if_else(
            pc.greater(lengths, length),
            pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(words, 0, length), "*", ""
            ),
            None,
        )
        for length in STEM_LENGTHS
    )
    return [words, *stems]


def _lookup_words(
    words: pa.Array, table: Mapping[str, float], default: float
) -> np.ndarray:
    indices = pc.index_in(words, pa.array(list(table), pa.string())).fill_null(
        len(table)
    )
    return np.array([*table.values(), default])[indices.to_numpy()]


def _slur_weights(words: pa.Array, slurs: Mapping[str, float]) -> np.ndarray:
    """Return each word's lexicon weight, matching variants like "1d10t" and "idiooot" to "idiot"."""

    def lookup_weights(spellings: pa.Array) -> np.ndarray:
        return np.max(
            [_lookup_words(entry, slurs, 0.0) for entry in lexicon_entries(spellings)],
            axis=0,
        )

    weights = lookup_weights(words)
    obfuscated_indices = np.flatnonzero(
        pc.match_substring_regex(words, _OBFUSCATED_WORD_PATTERN)
    )
    decoded_words = [
        word.translate(_LEETSPEAK_TABLE)
        for word in words.take(obfuscated_indices).to_pylist()
    ]
    for replacement in (r"\1", r"\1\1"):
        normalized = pa.array(
            [_REPEATED_LETTER_PATTERN.sub(replacement, word) for word in decoded_words],
            pa.string(),
        )
        weights[obfuscated_indices] = np.maximum(
            weights[obfuscated_indices], lookup_weights(normalized)
        )
    return weights


def _score_texts(
    texts: list[bytes],
    model: ToxicityModel,
    backward: grammar.Automaton,
    forward: grammar.Automaton,
) -> list[tuple]:
    tokens = tokenize_with_punctuation(texts)
    vocabulary = tokens.values.dictionary
    token_ids = tokens.values.indices.to_numpy()
    slur_weights = _slur_weights(vocabulary, model.slurs)
    word_classes = _lookup_words(vocabulary, grammar.WORD_CLASSES, grammar.WORD).astype(
        np.int8
    )
    is_slur = (word_classes == grammar.WORD) & (slur_weights > 0)
    word_classes[is_slur] = grammar.SLUR
    symbols = word_classes[token_ids]

    # The grammar resets on every line, so skip lines with no harm or abuse terms: they can't match.
    is_line_end = symbols == grammar.LINE_END
    line_ids = np.cumsum(is_line_end) - is_line_end
    trigger_symbols = [
        grammar.SLUR,
        grammar.VIOLENCE,
        grammar.VIOLENCE_OR_FAVOUR,
        grammar.DOOM,
    ]
    is_trigger = np.isin(word_classes, trigger_symbols)[token_ids]
    candidate_positions = np.flatnonzero(
        np.isin(line_ids, line_ids[is_trigger], kind="table")
    )
    outputs, weights = forward.run(
        backward.run(symbols[candidate_positions][::-1])[0][::-1]
    )

    clause_ends = np.flatnonzero(np.isin(outputs, grammar.END_SYMBOLS))
    matches = np.flatnonzero(np.isin(outputs, list(grammar.MATCH_NAMES)))
    clause_ids = np.searchsorted(clause_ends, matches)
    match_positions = candidate_positions[matches]
    lexicon_weights = np.where(is_slur, slur_weights, 1.0)[token_ids[match_positions]]
    # Round to integer millionths so the sums are exact and independent of other texts in the batch.
    scaled_weights = np.rint(
        1e6 * lexicon_weights * weights[matches] * weights[clause_ends[clause_ids]]
    )

    text_indices = tokens.text_of(match_positions)
    passage_starts = np.maximum(
        match_positions - _PASSAGE_TOKENS + 1, tokens.offsets[text_indices]
    )
    prefix_sums = np.cumulative_sum(scaled_weights, include_initial=True)
    evidence = np.zeros(len(texts))
    passage_sums = (
        prefix_sums[1:] - prefix_sums[np.searchsorted(match_positions, passage_starts)]
    )
    np.maximum.at(evidence, text_indices, passage_sums / 1e6)
    n_tokens = np.diff(tokens.offsets) - 1
    logits = (score_features(evidence, n_tokens) * model.coefficients).sum(axis=1)
    scores = (1 + np.tanh(logits / 2)) / 2

    clauses = [[] for _ in texts]
    matched_clause_ids, first_matches, match_counts = np.unique(
        clause_ids, return_index=True, return_counts=True
    )
    for clause_id, first, count in zip(
        matched_clause_ids, first_matches, match_counts, strict=True
    ):
        span = candidate_positions[
            clause_ends[clause_id - 1] + 1 if clause_id else 0 : clause_ends[clause_id]
        ]
        kinds = {
            grammar.MATCH_NAMES[output]
            for output in outputs[matches[first : first + count]]
        }
        weight = (prefix_sums[first + count] - prefix_sums[first]) / 1e6
        clause_text = " ".join(vocabulary.take(token_ids[span]).to_pylist())
        clauses[text_indices[first]].append((clause_text, sorted(kinds), weight))
    return list(zip(scores, evidence, n_tokens, clauses, strict=True))
