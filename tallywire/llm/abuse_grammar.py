"""Grammar for detecting abusive clauses, composed of five weighted finite-state transducers over word classes.

Each accepting path matches exactly one insult or threat in a clause. The path weight depends on context: it is
higher if the match targets someone, and lower if it is negated or appears in reported speech.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from enum import IntEnum
from functools import reduce

from tallywire.llm.transducers import Arc, Automaton, Transducer, compose

Symbol = IntEnum(
    "Symbol",
    "OTHER INSULT HARM INTENT TARGET NEGATION REPORT QUOTE CONTRAST ABUSE MENACE",
    start=0,
)

# English lexicon for each word class. Training adds insults in any language.
ENGLISH = {
    Symbol.INSULT: "idiot idiots moron morons imbecile cretin scum scumbag loser losers jerk bastard stupid "
    "pathetic worthless disgusting",
    Symbol.HARM: "kill murder hurt stab shoot strangle beat destroy die suffer",
    Symbol.INTENT: "will i'll we'll you'll gonna going shall should must deserve deserves hope",
    Symbol.TARGET: "you you're your yourself yourselves he he's him she she's her they they're them",
    Symbol.NEGATION: "not never nobody hardly isn't aren't wasn't weren't ain't don't doesn't won't wouldn't",
    Symbol.REPORT: "said says wrote writes called calls told claimed shouted quoted alleged according",
    Symbol.QUOTE: '"',
    Symbol.CONTRAST: "but however yet",
}


@dataclass(frozen=True)
class Grammar:
    """Grammar configuration: the lexicon (``words``), cue scope in words (``reach``) and cue weight multipliers."""

    words: Mapping[int, str] = field(default_factory=ENGLISH.copy)
    reach: int = 4
    targeted: float = 2.0
    negated: float = 0.1
    reported: float = 0.2

    def compile(self) -> Automaton:
        """Compose the five transducers and compile them into a table-driven automaton."""
        cascade = (
            _build_insult_transducer(),
            self._threats(),
            self._negation(),
            self._reported_speech(),
            self._targets(),
        )
        return Automaton.of(reduce(compose, cascade), Symbol.ABUSE)

    def _threats(self) -> Transducer:
        """Build a transducer that rewrites HARM to MENACE within the scope of an intent cue and rejects it elsewhere."""

        def transition(remaining: int, symbol: int) -> Arc | None:
            if symbol == Symbol.HARM:
                return (0, Symbol.MENACE, 1.0) if remaining else None
            return self._count_down(remaining, symbol, Symbol.INTENT), symbol, 1.0

        return Transducer(0, transition)

    def _negation(self) -> Transducer:
        """Build a transducer that downweights matches within the scope of a negation."""

        def transition(remaining: int, symbol: int) -> Arc:
            weight = self.negated if remaining and _is_match(symbol) else 1.0
            return self._count_down(remaining, symbol, Symbol.NEGATION), symbol, weight

        return Transducer(0, transition)

    def _reported_speech(self) -> Transducer:
        """Build a transducer that downweights matches in quotes or between a reporting verb and a contrast word."""

        def transition(state: tuple[bool, bool], symbol: int) -> Arc:
            in_quotes, in_report = state
            weight = (
                self.reported if (in_quotes or in_report) and _is_match(symbol) else 1.0
            )
            ends_report = symbol == Symbol.CONTRAST or (
                in_quotes and symbol == Symbol.QUOTE
            )
            in_report = symbol == Symbol.REPORT or (in_report and not ends_report)
            return (in_quotes != (symbol == Symbol.QUOTE), in_report), symbol, weight

        return Transducer((False, False), transition)

    def _targets(self) -> Transducer:
        """Build a transducer that accepts one match and upweights it if a target is in scope on either side.

        A threat requires a target. The state holds the remaining scope in words and the final weight of the
        match if no target follows.
        """

        def transition(state: tuple[int, float | None], symbol: int) -> Arc | None:
            remaining, final_weight = state
            if final_weight is None and not _is_match(symbol):
                return (
                    (self._count_down(remaining, symbol, Symbol.TARGET), None),
                    symbol,
                    1.0,
                )
            if final_weight is None:
                return (
                    (
                        (0, self.targeted)
                        if remaining
                        else (self.reach, float(symbol == Symbol.ABUSE))
                    ),
                    symbol,
                    1.0,
                )
            if _is_match(symbol):
                return None
            return (
                (
                    (0, self.targeted)
                    if remaining and symbol == Symbol.TARGET
                    else (max(remaining - 1, 0), final_weight)
                ),
                symbol,
                1.0,
            )

        return Transducer((0, None), transition, lambda state: state[1] or 0.0)

    def _count_down(self, remaining: int, symbol: int, cue: int) -> int:
        """Return how many words remain in the scope of ``cue`` after ``symbol``. A contrast word ends the scope."""
        return (
            self.reach
            if symbol == cue
            else 0 if symbol == Symbol.CONTRAST else max(remaining - 1, 0)
        )


def _build_insult_transducer() -> Transducer:
    """Build a transducer that rewrites INSULT to ABUSE regardless of context."""
    return Transducer(
        0,
        lambda state, symbol: (
            state,
            Symbol.ABUSE if symbol == Symbol.INSULT else symbol,
            1.0,
        ),
    )


def _is_match(symbol: int) -> bool:
    return symbol in (Symbol.ABUSE, Symbol.MENACE)
