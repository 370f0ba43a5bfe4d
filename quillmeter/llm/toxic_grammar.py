"""An insult and threat grammar: a cascade of weighted finite-state transducers over word classes.

Each transducer reads the word classes of a clause, rewrites some of them and applies a
multiplicative weight. They compose into one transducer that scores a clause in a single pass:

    "you are an idiot"         insult with a target      3
    "what an idiot"            insult                    1
    "you are not an idiot"     negated                   0
    "she said you are idiots"  reported                  0.3
    "I will hurt you"          threat with a target      3
    "it will hurt"             threat without a target   0
"""

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from enum import IntEnum
from functools import reduce


class WordClass(IntEnum):
    """Lexicon word classes, plus `THREAT` and `ATTACK`, which only transducers emit."""

    OTHER = 0
    INSULT = 1
    VIOLENCE = 2
    INTENT = 3
    TARGET = 4
    NEGATION = 5
    REPORT = 6
    THREAT = 7
    ATTACK = 8


# Number of following words in scope of a negation, an intent marker, or a target or attack.
NEGATION_SCOPE = 3
INTENT_SCOPE = 3
TARGET_SCOPE = 4

TARGETED_WEIGHT = 3.0
REPORTED_WEIGHT = 0.1

# (next state, output class, weight)
Arc = tuple[Hashable, WordClass, float]


@dataclass(frozen=True)
class Transducer:
    """A deterministic transducer with one arc per state and word class. The start state is 0."""

    arcs: tuple[tuple[Arc, ...], ...]

    @classmethod
    def from_rule(
        cls, start: Hashable, rule: Callable[[Hashable, WordClass], Arc]
    ) -> "Transducer":
        """Build a transducer from all states reachable from `start` under `rule`."""
        states, arcs = [start], []
        for state in states:
            outgoing = [rule(state, word) for word in WordClass]
            states += dict.fromkeys(arc[0] for arc in outgoing if arc[0] not in states)
            arcs.append(
                tuple(
                    (states.index(next_state), *rest) for next_state, *rest in outgoing
                )
            )
        return cls(tuple(arcs))

    def compose(self, other: "Transducer") -> "Transducer":
        """Return a transducer that feeds this one's output to `other` and multiplies weights."""

        def composed_rule(states: tuple[int, int], word: WordClass) -> Arc:
            self_state, intermediate, self_weight = self.arcs[states[0]][word]
            other_state, output, other_weight = other.arcs[states[1]][intermediate]
            return (self_state, other_state), output, self_weight * other_weight

        return Transducer.from_rule((0, 0), composed_rule)

    def score(self, clause: Iterable[tuple[WordClass, float]]) -> float:
        """Return the clause's path weight times the total strength of words emitted as `ATTACK`."""
        state, path_weight, total_strength = 0, 1.0, 0.0
        for word, strength in clause:
            state, output, weight = self.arcs[state][word]
            path_weight *= weight
            if output == WordClass.ATTACK:
                total_strength += strength
        return path_weight * total_strength


def _negation_rule(scope: int, word: WordClass) -> Arc:
    """Rewrite an insult or violent verb to `OTHER` when it is in the scope of a negation."""
    if word == WordClass.NEGATION:
        return NEGATION_SCOPE, word, 1.0
    if scope and word in (WordClass.INSULT, WordClass.VIOLENCE):
        return 1, WordClass.OTHER, 1.0
    return (0 if word == WordClass.TARGET else max(scope - 1, 0)), word, 1.0


def _threat_rule(scope: int, word: WordClass) -> Arc:
    """Rewrite a violent verb to `THREAT` when it is in the scope of an intent marker."""
    if word == WordClass.INTENT:
        return INTENT_SCOPE, word, 1.0
    return (
        max(scope - 1, 0),
        (WordClass.THREAT if scope and word == WordClass.VIOLENCE else word),
        1.0,
    )


def _target_rule(state: tuple[WordClass, int], word: WordClass) -> Arc:
    """Upweight targeted insults and threats, and rewrite a target after a threat to `ATTACK`."""
    pending, scope = state
    if (pending, word) == (WordClass.THREAT, WordClass.TARGET):
        return (WordClass.OTHER, 0), WordClass.ATTACK, TARGETED_WEIGHT
    if {pending, word} == {WordClass.INSULT, WordClass.TARGET}:
        return (WordClass.OTHER, 0), word, TARGETED_WEIGHT
    if word in (WordClass.TARGET, WordClass.INSULT, WordClass.THREAT):
        return (word, TARGET_SCOPE), word, 1.0
    return ((pending, scope - 1) if scope > 1 else (WordClass.OTHER, 0)), word, 1.0


def _insult_rule(state: None, word: WordClass) -> Arc:
    """Rewrite any remaining insult to `ATTACK`."""
    return state, (WordClass.ATTACK if word == WordClass.INSULT else word), 1.0


def _reported_speech_rule(is_reported: bool, word: WordClass) -> Arc:
    """Downweight an attack that follows a reporting verb, as it is attributed to someone else."""
    weight = REPORTED_WEIGHT if is_reported and word == WordClass.ATTACK else 1.0
    return is_reported or word == WordClass.REPORT, word, weight


def _build_single_weight_transducer(
    start: Hashable, rule: Callable[[Hashable, WordClass], Arc]
) -> Transducer:
    """Compile `rule`, applying only its first non-unit weight per clause to avoid compounding."""

    def single_weight_rule(state: tuple[Hashable, bool], word: WordClass) -> Arc:
        rule_state, is_weighted = state
        rule_state, output, weight = rule(rule_state, word)
        return (
            (rule_state, is_weighted or weight != 1.0),
            output,
            (1.0 if is_weighted else weight),
        )

    return Transducer.from_rule((start, False), single_weight_rule)


def build_cascade() -> list[Transducer]:
    """Return the five transducers in the order they are applied to a clause."""
    return [
        Transducer.from_rule(0, _negation_rule),
        Transducer.from_rule(0, _threat_rule),
        _build_single_weight_transducer((WordClass.OTHER, 0), _target_rule),
        Transducer.from_rule(None, _insult_rule),
        _build_single_weight_transducer(False, _reported_speech_rule),
    ]


def build_attack_grammar() -> Transducer:
    """Compose the cascade into a single transducer."""
    return reduce(Transducer.compose, build_cascade())
