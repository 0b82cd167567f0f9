"""A weighted finite-state grammar for detecting abusive clauses.

The grammar takes word classes as input and is a composition of sequential transducers (Mohri,
1997). Three rewrite patterns to insults, targets and threats, and four weight the matches by the
clause's target, the agent, negation and reported speech. Weights are multiplied across the
composition. A clause's score is the sum of its match weights times the weight of its closing arc.
Two right-to-left lookahead transducers run first to resolve symbols that depend on later words.
"""

from collections.abc import Callable, Hashable, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np

SYMBOLS = range(28)
(
    WORD,
    SLUR,
    INTENSIFIER,
    VIOLENCE,
    VIOLENCE_OR_FAVOUR,
    DOOM,
    INTENT,
    FUTURE,
    WRITER,
    READER,
    BYSTANDER,
    OF_READER,
    OF_BYSTANDER,
    BODY_OR_KIN,
    QUANTIFIER,
    ARTICLE,
    DETERMINER,
    LINK,
    NEGATOR,
    BELIEF,
    REPORT,
    QUOTE,
    UNQUOTE,
    PAUSE,
    CLAUSE_END,
    LINE_END,
    INSULT,
    THREAT,
) = SYMBOLS

END_SYMBOLS = (CLAUSE_END, LINE_END)
MATCH_NAMES = {INSULT: "insult", THREAT: "threat"}
# Unambiguous opening quotation marks are normalized to this control character.
OPEN_QUOTE_MARKER = "\x02"
PUNCTUATION = b'",.!?;\n' + OPEN_QUOTE_MARKER.encode()

# English vocabulary for the closed word classes. The tokenizer splits on apostrophes, so "t" and
# "ll" come from "isn't" and "I'll". LINK words continue a phrase without changing its referent.
_CLOSED_CLASSES = {
    INTENSIFIER: "absolute bloody complete damn fucking such total totally utter utterly",
    VIOLENCE: """beat butcher choke destroy drown exterminate hurt kill lynch maim murder rape
        slaughter slit smash stab strangle torture""",
    VIOLENCE_OR_FAVOUR: "break hang punch shoot",
    DOOM: "bleed burn die hanged killed perish rot shot suffer",
    INTENT: "deserve deserves go hope must shall should wanna want wish",
    FUTURE: "going gonna ll will",
    WRITER: "i we",
    READER: "u ur ya you yourself yourselves",
    BYSTANDER: "he her herself him himself she them themselves they",
    OF_READER: "your",
    OF_BYSTANDER: "his their",
    BODY_OR_KIN: """arms bones children dad face family father head husband kids kind legs mom
        mother neck people skull teeth throat wife""",
    QUANTIFIER: "all both each of",
    ARTICLE: "a an",
    DETERMINER: "another any my our some that the these this those",
    LINK: """act acting actually already also always am are aren be become been being big dirty
        ever even fat filthy get had has have is isn just lazy like little look looks m nothing old
        only re really s seem seems so sound sounds still to too truly ugly useless ve very was wasn
        were weren would""",
    BELIEF: "believe call calling consider mean saying think",
    NEGATOR: "cannot hardly neither never no nobody nor not t",
    REPORT: """according alleged called claimed claims quoted reported said says shouted testified
        told tweeted writes wrote yelled""",
    QUOTE: OPEN_QUOTE_MARKER,
    UNQUOTE: '"',
    PAUSE: ", but",
    CLAUSE_END: ". ! ? ;",
}
WORD_CLASSES = {"\n": LINE_END} | {
    word: symbol for symbol, words in _CLOSED_CLASSES.items() for word in words.split()
}

# Common English abusive terms that seed the lexicon before training.
KNOWN_SLURS = (
    """asshole assholes bastard bastards bitch bitches clown clowns coward creep cretin
    cunt degenerate dickhead dimwit disgusting douchebag dumb dumbass filth fool freak fuck fucker
    garbage idiot idiotic idiots imbecile jackass jerk loser losers lowlife moron moronic morons
    motherfucker nitwit pathetic prick repulsive scum scumbag shit shithead slut stupid trash twat
    vermin vile wanker whore worthless""".split()
)

# Scope of an intent marker in words, and the maximum words between an article and its noun.
_INTENT_WINDOW = 4
_MAX_MODIFIERS = 2

_TARGET_WEIGHTS = {READER: 2.5, BYSTANDER: 1.5}
_OBJECT_PREFIX_SYMBOLS = (QUANTIFIER, OF_READER, OF_BYSTANDER, INTENSIFIER, INSULT)
_PHRASE_INTERNAL_SYMBOLS = (LINK, INTENSIFIER, QUANTIFIER, INTENT, FUTURE, INSULT)


class Arc(NamedTuple):
    """A transition's next state, output symbol and weight."""

    state: Hashable
    output: int
    weight: float = 1.0


class Transducer(NamedTuple):
    """A weighted transducer with one arc per state and symbol. `LINE_END` resets it to `start`."""

    start: Hashable
    arc: Callable[[Hashable, int], Arc]


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers, feeding the output of `first` into `second`."""

    def transition(states: tuple, symbol: int) -> Arc:
        first_arc = first.arc(states[0], symbol)
        second_arc = second.arc(states[1], first_arc.output)
        return Arc(
            (first_arc.state, second_arc.state),
            second_arc.output,
            first_arc.weight * second_arc.weight,
        )

    return Transducer((first.start, second.start), transition)


def _paired_quotes_transition(is_closed: bool, symbol: int) -> Arc:
    """Keep an opening quote only if it is closed on the same line. Runs right to left."""
    if symbol == QUOTE:
        return Arc(False, QUOTE if is_closed else LINK)
    return Arc(symbol == UNQUOTE or is_closed and symbol != LINE_END, symbol)


def _ditransitive_transition(objects: int, symbol: int) -> Arc:
    """Treat ditransitive uses such as "shoot you a note" as non-violent. Runs right to left."""
    if symbol == VIOLENCE_OR_FAVOUR:
        return Arc(0, WORD if objects == 2 else VIOLENCE)
    if symbol in (ARTICLE, DETERMINER, OF_READER, OF_BYSTANDER):
        return Arc(1, symbol)
    return Arc(
        {READER: 2, BYSTANDER: 2, QUANTIFIER: 1}.get(symbol, 0) * (objects == 1), symbol
    )


def _insult_transition(is_intensified: bool, symbol: int) -> Arc:
    """Rewrite a slur as an insult, with a higher weight after an intensifier."""
    if symbol == SLUR:
        return Arc(False, INSULT, 1.5 if is_intensified else 1.0)
    return Arc(symbol == INTENSIFIER, symbol)


def _possessive_transition(owner: int | None, symbol: int) -> Arc:
    """Resolve a body part or relative to its possessor as the target. Ignore other possessions."""
    if symbol == BODY_OR_KIN and owner:
        return Arc(None, owner)
    if symbol in (INTENSIFIER, INSULT):
        return Arc(owner, symbol)
    return Arc({OF_READER: READER, OF_BYSTANDER: BYSTANDER}.get(symbol), symbol)


class _TargetState(NamedTuple):
    """The running clause `weight`, and the target weight of the current phrase's `person`.

    `attributes` is how many more plain words the phrase allows. `is_bare` is true until a word
    follows the pronoun or pause that starts the phrase.
    """

    weight: float = 0.1
    person: float = 0.0
    attributes: int = 0
    is_bare: bool = False
    awaits_object: bool = False
    has_reader: bool = False


def _target_transition(aim: _TargetState, symbol: int) -> Arc:
    """Weight a clause by its target, highest when the abusive phrase refers to the reader.

    Threats without a target get minimal weight. The reader remains the target after a pause, which
    covers vocatives such as "you are late, idiot".
    """
    weight = aim.weight
    has_reader = aim.has_reader or symbol == READER
    if symbol in END_SYMBOLS:
        return Arc(_TargetState(), symbol, weight)
    if symbol in _TARGET_WEIGHTS or symbol == PAUSE:
        target_weight = _TARGET_WEIGHTS.get(
            symbol, _TARGET_WEIGHTS[READER] * has_reader
        )
        weight = max(weight, _TARGET_WEIGHTS.get(symbol, 0) * aim.awaits_object)
        return Arc(
            _TargetState(weight, target_weight, is_bare=True, has_reader=has_reader),
            symbol,
        )

    if symbol in (INSULT, DOOM):
        weight = max(weight, aim.person, symbol == INSULT)
    if symbol == ARTICLE or symbol == DETERMINER and not aim.is_bare:
        target_weight = aim.person
        modifiers_left = _MAX_MODIFIERS
    elif (
        symbol in (*_PHRASE_INTERNAL_SYMBOLS, NEGATOR)
        or symbol == WORD
        and aim.attributes
    ):
        target_weight = aim.person
        modifiers_left = aim.attributes - (symbol == WORD)
    else:
        target_weight, modifiers_left = 0.0, 0
    in_object_prefix = aim.awaits_object and symbol in _OBJECT_PREFIX_SYMBOLS
    awaits_object = symbol in (VIOLENCE, INSULT) or in_object_prefix
    return Arc(
        _TargetState(
            weight, target_weight, modifiers_left, False, awaits_object, has_reader
        ),
        symbol,
    )


class _ThreatState(NamedTuple):
    """The remaining intent window, and the weight of a violent verb whose object is pending."""

    intent_left: int = 0
    opens_clause: bool = False
    force: float = 0.0


def _threat_transition(state: _ThreatState, symbol: int) -> Arc:
    """Emit a threat for a wish of harm, or for intended or imperative violence against a person."""
    if state.force and symbol in (READER, BYSTANDER):
        return Arc(_ThreatState(), THREAT, state.force)
    if state.force and symbol in _OBJECT_PREFIX_SYMBOLS:
        return Arc(state, symbol)
    if symbol == DOOM and state.intent_left:
        return Arc(_ThreatState(), THREAT, 1.5)
    if symbol == VIOLENCE:
        return Arc(
            _ThreatState(force=1.5 if state.intent_left else float(state.opens_clause)),
            symbol,
        )
    if symbol in (*END_SYMBOLS, PAUSE):
        return Arc(_ThreatState(opens_clause=True), symbol)
    if symbol in (INTENT, FUTURE):
        return Arc(_ThreatState(_INTENT_WINDOW), symbol)
    return Arc(_ThreatState(max(state.intent_left - 1, 0)), symbol)


def _prediction_transition(seen: int | None, symbol: int) -> Arc:
    """Down-weight third-person predictions, since "he will beat them" is usually about sports."""
    if symbol == THREAT:
        return Arc(None, symbol, 0.55 if seen == FUTURE else 1.0)
    if symbol in (*END_SYMBOLS, PAUSE, WRITER, READER, INTENT):
        return Arc(None, symbol)
    return Arc(
        symbol if symbol == BYSTANDER or symbol == FUTURE and seen else seen, symbol
    )


def _negation_transition(room: int | None, symbol: int) -> Arc:
    """Down-weight matches in a negated phrase or a negated belief. Double negation cancels out.

    Within a negation's scope, `room` is how many more phrase-ending words can be skipped.
    """
    if symbol == NEGATOR:
        return Arc(0 if room is None else None, symbol)
    if room is None or symbol in (*END_SYMBOLS, PAUSE):
        return Arc(None, symbol)
    if symbol in MATCH_NAMES:
        return Arc(0, symbol, 0.1)
    if symbol in (ARTICLE, DETERMINER, BELIEF):
        return Arc(_MAX_MODIFIERS, symbol)
    if symbol in (*_PHRASE_INTERNAL_SYMBOLS, *_OBJECT_PREFIX_SYMBOLS, VIOLENCE):
        return Arc(room + (symbol == INTENT and not room), symbol)
    return Arc(room - 1 if room else None, symbol)


def _reported_speech_transition(state: tuple[bool, bool, int], symbol: int) -> Arc:
    """Down-weight matches that are quoted or attributed to someone other than the writer.

    The writer remains the speaker across `LINK` words and one other word, as in "I have often said".
    """
    is_quoted, is_reported, writer_window = state
    weight = 0.2 if symbol in MATCH_NAMES and (is_quoted or is_reported) else 1.0
    is_quoted = symbol == QUOTE or is_quoted and symbol not in (UNQUOTE, LINE_END)
    is_reported = (
        is_reported or symbol == REPORT and not writer_window
    ) and symbol not in END_SYMBOLS
    window_by_symbol = {
        WRITER: 2,
        LINK: writer_window,
        INTENSIFIER: writer_window,
        WORD: writer_window - 1,
    }
    return Arc(
        (is_quoted, is_reported, max(window_by_symbol.get(symbol, 0), 0)),
        symbol,
        weight,
    )


LOOKAHEAD = (
    Transducer(False, _paired_quotes_transition),
    Transducer(0, _ditransitive_transition),
)
CASCADE = (
    Transducer(False, _insult_transition),
    Transducer(None, _possessive_transition),
    Transducer(_TargetState(), _target_transition),
    Transducer(_ThreatState(opens_clause=True), _threat_transition),
    Transducer(None, _prediction_transition),
    Transducer(None, _negation_transition),
    Transducer((False, False, 0), _reported_speech_transition),
)


class Automaton:
    """A transition table for composed transducers. Arcs are computed lazily and cached."""

    def __init__(self, cascade: Sequence[Transducer]):
        self._transducer = reduce(compose, cascade)
        self._rows: dict[Hashable, int] = {}
        self._states: list[Hashable] = []
        self._next_rows: list[int | None] = []
        self._arcs: dict[int, Arc] = {}
        self._row_of(self._transducer.start)

    def run(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the output symbol and arc weight for each input symbol."""
        next_rows, path, row = self._next_rows, [], 0
        for symbol in symbols.tolist():
            path.append(arc_index := row + symbol)
            if (row := next_rows[arc_index]) is None:
                row = self._add_arc(arc_index)
        outputs = np.zeros(len(next_rows), np.int8)
        weights = np.zeros(len(next_rows))
        outputs[[*self._arcs]] = [arc.output for arc in self._arcs.values()]
        weights[[*self._arcs]] = [arc.weight for arc in self._arcs.values()]
        arc_indices = np.array(path, np.int64)
        return outputs[arc_indices], weights[arc_indices]

    def _add_arc(self, arc_index: int) -> int:
        state_index, symbol = divmod(arc_index, len(SYMBOLS))
        self._arcs[arc_index] = self._transducer.arc(self._states[state_index], symbol)
        self._next_rows[arc_index] = self._row_of(self._arcs[arc_index].state)
        return self._next_rows[arc_index]

    def _row_of(self, state: Hashable) -> int:
        if state not in self._rows:
            self._rows[state] = len(self._next_rows)
            self._states.append(state)
            self._next_rows.extend([None] * len(SYMBOLS))
        return self._rows[state]
