"""A weighted finite-state grammar of abusive clauses, composed of five small transducers.

The input is the sequence of word roles in a clause. Each accepting path tags one word as abuse or a threat, and its
weight measures how strongly the context supports that match. A clause's score is the sum over its paths, so "you are
an idiot" scores above "an idiot", which scores above "she said you are an idiot" and "you are not an idiot".
"""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator
from enum import IntEnum
from functools import cache, reduce
from typing import NamedTuple


class Role(IntEnum):
    OTHER = 0
    INSULT = 1
    INTENSIFIER = 2
    INTENT = 3
    VIOLENCE = 4
    PERSON = 5
    REFLEXIVE = 6
    NEGATOR = 7
    REPORT = 8
    QUOTE = 9
    PAUSE = 10
    CLAUSE_END = 11
    # Output labels that the transducers assign to the matched word on a path.
    ABUSE = 12
    MENACE = 13


# Closed word classes in English, German, French and Spanish. An apostrophe is a word boundary, as in "don't".
ROLE_WORDS = {
    Role.INTENSIFIER: "absolute bloody complete damn fucking total utter verdammter putain maldito",
    Role.INTENT: "will ll shall gonna going should deserve deserves werde werden vais allons voy vamos",
    Role.VIOLENCE: "kill murder shoot stab strangle lynch rape torture töten umbringen erschießen tuer égorger matar",
    Role.PERSON: "you your he him she her they them du dich dir euch tu te toi vous tú eres usted",
    Role.REFLEXIVE: "yourself yourselves",
    Role.NEGATOR: "not t no never nobody neither nor nicht kein keine nie pas jamais nunca",
    Role.REPORT: "said says wrote writes called told claimed quoted reported sagte schrieb nannte dit écrit dijo llamó",
    Role.QUOTE: '" “ ” „ « »',
    Role.PAUSE: ", : but aber mais pero",
}
CLAUSE_ENDS = ".!?;\n"
PUNCTUATION_PATTERN = r'[.!?;\n,:"“”„«»]'

# Seed lexicon of common insults in the same languages, usable without labelled data.
SEED_INSULTS = (
    "idiot idiots moron morons imbecile stupid loser losers scumbag bastard bitch asshole dumbass "
    "arschloch dummkopf vollidiot connard salope abruti imbécile idiota imbécil gilipollas estúpido"
).split()

# Window size in words for an intent, person or negator, and the weight multiplier for each kind of context.
CONTEXT_WINDOW = 4
INTENSIFIED = 1.25
TARGETED = 2.0
NEGATED = 0.1
REPORTED = 0.2

_MATCH_ROLES = (Role.ABUSE, Role.MENACE)

type Arc = tuple[Hashable, Role, float]


class Transducer(NamedTuple):
    """Weighted transducer. ``arcs`` yields (next state, output, weight) for a state and role. Final weight 0 rejects."""

    start: Hashable
    arcs: Callable[[Hashable, Role], Iterable[Arc]]
    final: Callable[[Hashable], float] = lambda state: 1.0


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers, feeding the output of ``first`` into ``second`` and multiplying their weights."""

    def arcs(state: tuple, role: Role) -> Iterator[Arc]:
        for first_state, intermediate_role, first_weight in first.arcs(state[0], role):
            for second_state, output, second_weight in second.arcs(
                state[1], intermediate_role
            ):
                yield (first_state, second_state), output, first_weight * second_weight

    return Transducer(
        (first.start, second.start),
        arcs,
        lambda state: first.final(state[0]) * second.final(state[1]),
    )


def _insult_arcs(after_intensifier: bool, role: Role) -> Iterator[Arc]:
    """Optionally match an insult, with a higher weight after an intensifier."""
    yield role == Role.INTENSIFIER, role, 1.0
    if role == Role.INSULT:
        yield False, Role.ABUSE, INTENSIFIED if after_intensifier else 1.0


def _threat_arcs(state: int | str, role: Role) -> Iterator[Arc]:
    """Optionally match a violent verb soon after an intent ("will ... kill") or just before a reflexive ("kill yourself")."""
    if state == "command":
        if role == Role.REFLEXIVE:
            yield 0, role, 1.0
        return
    yield CONTEXT_WINDOW if role == Role.INTENT else max(state - 1, 0), role, 1.0
    if role == Role.VIOLENCE:
        yield 0 if state else "command", Role.MENACE, 1.0


def _target_arcs(state: tuple[str, int], role: Role) -> Iterator[Arc]:
    """Require exactly one match. Upweight abuse near a person; a threat requires a person soon after or just before it."""
    phase, window = state
    if role in _MATCH_ROLES:
        if phase == "before" and window >= (
            1 if role == Role.ABUSE else CONTEXT_WINDOW
        ):
            yield ("aimed", 0), role, TARGETED
        elif phase == "before":
            yield (role.name, CONTEXT_WINDOW), role, 1.0
    elif role not in (Role.PERSON, Role.REFLEXIVE):
        yield (phase, max(window - 1, 0)), role, 1.0
    elif phase == "before":
        yield (phase, CONTEXT_WINDOW), role, 1.0
    else:
        yield (("aimed", 0), role, TARGETED) if window else (state, role, 1.0)


def _negation_arcs(window: int, role: Role) -> Iterator[Arc]:
    """Downweight a match soon after a negator, unless a comma or "but" separates them."""
    next_state = {Role.NEGATOR: CONTEXT_WINDOW, Role.PAUSE: 0}.get(
        role, max(window - 1, 0)
    )
    yield next_state, role, NEGATED if window and role in _MATCH_ROLES else 1.0


def _reported_speech_arcs(state: tuple[bool, bool], role: Role) -> Iterator[Arc]:
    """Downweight a match after a reporting verb or inside quotation marks."""
    is_reported, is_quoted = state
    next_state = is_reported or role == Role.REPORT, is_quoted != (role == Role.QUOTE)
    yield next_state, role, (
        REPORTED if (is_reported or is_quoted) and role in _MATCH_ROLES else 1.0
    )


CASCADE = (
    Transducer(False, _insult_arcs),
    Transducer(0, _threat_arcs, lambda state: float(state != "command")),
    Transducer(
        ("before", 0),
        _target_arcs,
        lambda state: float(state[0] in ("aimed", Role.ABUSE.name)),
    ),
    Transducer(0, _negation_arcs),
    Transducer((False, False), _reported_speech_arcs),
)


class Grammar:
    """A transducer compiled into a transition table over its reachable states."""

    def __init__(self, transducer: Transducer):
        states = [transducer.start]
        state_ids = {transducer.start: 0}

        def get_id(state: Hashable) -> int:
            if state_ids.setdefault(state, len(states)) == len(states):
                states.append(state)
            return state_ids[state]

        def compile_arcs(state: Hashable, role: Role) -> list[tuple[int, bool, float]]:
            return [
                (get_id(target), output in _MATCH_ROLES, weight)
                for target, output, weight in transducer.arcs(state, role)
            ]

        self._arcs = [[compile_arcs(state, role) for role in Role] for state in states]
        self._finals = [transducer.final(state) for state in states]

    def score(self, roles: Iterable[int], strengths: Iterable[float]) -> float:
        """Sum the weights of all accepting paths, each multiplied by the strength of its matched word."""
        forward = {0: 1.0}
        for role, strength in zip(roles, strengths, strict=True):
            next_forward = defaultdict(float)
            for state, weight in forward.items():
                for target, is_match, arc_weight in self._arcs[state][role]:
                    next_forward[target] += (
                        weight * arc_weight * (strength if is_match else 1.0)
                    )
            forward = next_forward
        return sum(weight * self._finals[state] for state, weight in forward.items())


@cache
def abuse_grammar() -> Grammar:
    return Grammar(reduce(compose, CASCADE))
