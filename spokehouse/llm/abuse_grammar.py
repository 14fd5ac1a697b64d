"""Weighted finite-state grammar for scoring abusive clauses.

Five small transducers each rewrite a clause's symbols and contribute to its score. They are composed into a single
deterministic transducer, and the score of a clause is its total path weight:

    what an idiot                    1.0   insult
    you are an idiot                 2.5   targeted insult
    i will hurt you                  2.0   targeted threat
    you are not an idiot             0.1   negated insult
    she said you are an idiot        0.25  reported speech
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from enum import IntEnum, auto
from functools import reduce


class Symbol(IntEnum):
    """Token classes, plus ``ABUSE`` and ``MILD_ABUSE``, which are only emitted by transducers."""

    OTHER = 0
    END = auto()
    PAUSE = auto()
    LINK = auto()
    SPEAKER = auto()
    TARGET = auto()
    NEGATION = auto()
    REPORT = auto()
    INTENT = auto()
    VIOLENCE = auto()
    RUDE = auto()
    INSULT = auto()
    ABUSE = auto()
    MILD_ABUSE = auto()


# English lexicon by token class. RUDE words are insults only in some contexts. Insults can be learned for any language.
WORDS_BY_SYMBOL = {
    Symbol.END: ". ! ? ; but",
    Symbol.PAUSE: ", :",
    Symbol.LINK: "a an the am is are was were be been being to such so very really just all bunch of piece what "
    'complete total utter absolute little big ever "',
    Symbol.SPEAKER: "i we i'm we're i've",
    Symbol.TARGET: "you you're your yourself yourselves u he she they he's she's they're him her them",
    Symbol.NEGATION: "not no never isn't aren't wasn't weren't ain't won't wouldn't don't didn't hardly",
    Symbol.REPORT: "said says wrote writes told tells called calls claimed claims quoted reported alleged",
    Symbol.INTENT: "will shall i'll we'll gonna going should would want wanna go",
    Symbol.VIOLENCE: "kill murder hurt shoot stab strangle punch beat hang burn destroy",
    Symbol.RUDE: "stupid dumb pathetic worthless disgusting useless ugly trash garbage clown fool creep pig liar",
    Symbol.INSULT: "idiot idiots moron morons imbecile cretin halfwit dimwit loser losers scum scumbag bastard jerk",
}
# A clause scores zero unless it contains one of these symbols.
TRIGGER_SYMBOLS = (Symbol.VIOLENCE, Symbol.RUDE, Symbol.INSULT)

POINTS = {Symbol.ABUSE: 1.0, Symbol.MILD_ABUSE: 0.5}
TARGET_POINTS = 1.5
# Score multipliers for abuse that is negated or appears in reported speech.
NEGATION_FACTOR = 0.1
REPORTED_SPEECH_FACTOR = 0.25

Arc = tuple[Hashable, Symbol, float]


@dataclass(frozen=True)
class Transducer:
    """Deterministic weighted transducer. ``step`` maps (state, symbol) to (next state, output symbol, weight)."""

    start: Hashable
    step: Callable[[Hashable, Symbol], Arc]

    def then(self, other: Transducer) -> Transducer:
        """Compose two transducers, feeding this one's output to ``other`` and summing their weights."""

        def step(state: tuple, symbol: Symbol) -> Arc:
            first_state, intermediate_symbol, first_weight = self.step(state[0], symbol)
            second_state, output, second_weight = other.step(
                state[1], intermediate_symbol
            )
            return (first_state, second_state), output, first_weight + second_weight

        return Transducer((self.start, other.start), step)

    def compile(self) -> Grammar:
        """Build the transition table for all reachable states."""
        states, arcs = [self.start], []
        for state in states:
            transitions = [self.step(state, symbol) for symbol in Symbol]
            states += [
                dest
                for dest in dict.fromkeys(dest for dest, _, _ in transitions)
                if dest not in states
            ]
            arcs.append(
                [(states.index(dest), weight) for dest, _, weight in transitions]
            )
        return Grammar(arcs)


@dataclass(frozen=True)
class Grammar:
    """Transition table of (next state, weight), indexed by state and symbol. The start state is 0."""

    arcs: list[list[tuple[int, float]]]

    def weigh(self, clause: Iterable[int]) -> float:
        """Return the clause's score, the sum of its transition weights."""
        state, score = 0, 0.0
        for symbol in clause:
            state, weight = self.arcs[state][symbol]
            score += weight
        return score


def _insult_transition(state: None, symbol: Symbol) -> Arc:
    output = {Symbol.INSULT: Symbol.ABUSE, Symbol.RUDE: Symbol.MILD_ABUSE}.get(
        symbol, symbol
    )
    return state, output, POINTS.get(output, 0.0)


def _threat_transition(intended: bool, symbol: Symbol) -> Arc:
    """Score a violent verb as a threat when it follows an intent word or starts the clause as an imperative."""
    if symbol == Symbol.VIOLENCE and intended:
        return False, Symbol.MILD_ABUSE, POINTS[Symbol.MILD_ABUSE]
    return (
        symbol == Symbol.INTENT
        or (intended and symbol in (Symbol.LINK, Symbol.NEGATION)),
        symbol,
        0.0,
    )


def _negation_transition(denied: bool, symbol: Symbol) -> Arc:
    """Discount negated abuse. The negation scope extends across linking words to the next content word."""
    if denied and symbol in POINTS:
        return True, Symbol.OTHER, (NEGATION_FACTOR - 1) * POINTS[symbol]
    return (
        symbol == Symbol.NEGATION
        or (denied and symbol in (Symbol.LINK, Symbol.INTENT)),
        symbol,
        0.0,
    )


def _reported_speech_transition(voice: str, symbol: Symbol) -> Arc:
    """Discount abuse that follows a reporting verb, unless the speaker is quoting themselves."""
    if voice == "reported" and symbol in POINTS:
        return voice, Symbol.OTHER, (REPORTED_SPEECH_FACTOR - 1) * POINTS[symbol]
    if voice == "reported" or (symbol == Symbol.REPORT and voice != "speaker"):
        return "reported", symbol, 0.0
    return ("speaker" if symbol == Symbol.SPEAKER else "direct"), symbol, 0.0


def _target_transition(seen: str, symbol: Symbol) -> Arc:
    """Add ``TARGET_POINTS`` when abuse and a target are adjacent in either order, ignoring linking words and pauses."""
    if symbol in (Symbol.LINK, Symbol.PAUSE):
        return seen, symbol, 0.0
    current = (
        "person"
        if symbol == Symbol.TARGET
        else "abuse" if symbol in POINTS else "nothing"
    )
    return (
        ("nothing", symbol, TARGET_POINTS)
        if {seen, current} == {"person", "abuse"}
        else (current, symbol, 0.0)
    )


CASCADE = (
    Transducer(None, _insult_transition),
    Transducer(True, _threat_transition),
    Transducer(False, _negation_transition),
    Transducer("direct", _reported_speech_transition),
    Transducer("nothing", _target_transition),
)
GRAMMAR = reduce(Transducer.then, CASCADE).compile()
