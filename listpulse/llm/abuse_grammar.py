"""A weighted grammar for scoring abusive clauses, composed of five finite-state transducers over word classes.

The reported speech and negation transducers run first and rewrite the words in their scope. The target
transducer then tags words directed at a person, and the threat and insult transducers assign weights. As a
result, "you idiot" scores higher than "idiot", "she called him an idiot" scores low, and "you are no idiot"
scores zero.
"""

from __future__ import annotations

from enum import IntEnum
from functools import reduce

from listpulse.llm.transducers import Transducer


class Symbol(IntEnum):
    """Word classes. Those before MENTION come from the lexicon; the rest are emitted by the transducers."""

    OTHER = 0
    INSULT = 1
    RUDE = 2
    VIOLENCE = 3
    INTENT = 4
    TARGET = 5
    NEGATION = 6
    REPORT = 7
    QUOTE = 8
    PAUSE = 9
    MENTION = 10
    AIMED_INSULT = 11
    ADDRESSEE = 12
    VICTIM = 13


# Seed lexicon available before training, in English, German, French and Spanish. RUDE words also have
# benign meanings, so they get full weight only when directed at a person.
SEED_WORDS = {
    Symbol.INSULT: "asshole bastard bitch cretin dumbass idiot idiots imbecile moron morons scumbag "
    "arschloch vollidiot abruti connard imbécile gilipollas idiota imbécil",
    Symbol.RUDE: "dumb filthy fool garbage loser pathetic pig scum stupid ugly useless worthless "
    "dumm trottel stupide débile estúpido inútil",
    Symbol.VIOLENCE: "beat destroy hurt kill murder punch shoot stab strangle töten umbringen tuer matar",
    Symbol.INTENT: "i'll we'll will gonna going should deserve deserves werde vais voy",
    Symbol.TARGET: "you you're your yourself yourselves him her them du dich dir tu toi te vous tú eres usted",
    Symbol.NEGATION: "no not never nobody isn't aren't wasn't don't won't wouldn't nicht kein keine pas jamais nunca",
    Symbol.REPORT: "said says called wrote told shouted claimed quoted sagte nannte dit traité dijo llamó",
    Symbol.QUOTE: '"',
    Symbol.PAUSE: ", but aber mais pero",
}

# Scope of each word class, as the number of following words it affects.
_REPORT_SCOPE = 6
_NEGATION_SCOPE = 3
_TARGET_SCOPE = 4
_OBJECT_SCOPE = 2
_INTENT_SCOPE = 3

_INSULT_WEIGHTS = {
    Symbol.AIMED_INSULT: 2.5,
    Symbol.ADDRESSEE: 1.0,
    Symbol.INSULT: 1.0,
    Symbol.RUDE: 0.1,
    Symbol.MENTION: 0.05,
}
_DECLARED_THREAT, _BARE_THREAT = 3.0, 0.4

ABUSIVE_SYMBOLS = (Symbol.INSULT, Symbol.RUDE, Symbol.VIOLENCE)


def abuse_grammar() -> Transducer:
    """Build the composed transducer. A clause scores zero unless it contains one of :data:`ABUSIVE_SYMBOLS`."""
    stages = [
        (_reported_speech_step, (False, 0)),
        (_negation_step, 0),
        (_target_step, (None, 0)),
        (_threat_step, (0, False)),
        (_insult_step, 0),
    ]
    return reduce(
        Transducer.then,
        [
            Transducer.build(step_fn, initial_state, len(Symbol))
            for step_fn, initial_state in stages
        ],
    )


def _reported_speech_step(
    state: tuple[bool, int], symbol: int
) -> tuple[tuple[bool, int], int, float]:
    """Rewrite abusive words to MENTION inside quotes or within the scope of a reporting verb."""
    in_quotes, scope = state
    output = (
        Symbol.MENTION if (in_quotes or scope) and symbol in ABUSIVE_SYMBOLS else symbol
    )
    if symbol == Symbol.QUOTE:
        return (not in_quotes, 0), output, 0
    return (
        (
            in_quotes,
            (
                _REPORT_SCOPE
                if symbol == Symbol.REPORT and not in_quotes
                else max(scope - 1, 0)
            ),
        ),
        output,
        0,
    )


def _negation_step(scope: int, symbol: int) -> tuple[int, int, float]:
    """Rewrite abusive words to OTHER within the scope of a negation. A PAUSE ends the scope early."""
    output = Symbol.OTHER if scope and symbol in ABUSIVE_SYMBOLS else symbol
    next_scope = {Symbol.NEGATION: _NEGATION_SCOPE, Symbol.PAUSE: 0}.get(
        symbol, max(scope - 1, 0)
    )
    return next_scope, output, 0


def _target_step(
    state: tuple[int | None, int], symbol: int
) -> tuple[tuple[int | None, int], int, float]:
    """Tag an insult that follows its target, and a target that follows an insult or a violent verb."""
    active_symbol, scope = state
    if symbol == Symbol.TARGET:
        role = {Symbol.INSULT: Symbol.ADDRESSEE, Symbol.VIOLENCE: Symbol.VICTIM}.get(
            active_symbol, symbol
        )
        return (Symbol.TARGET, _TARGET_SCOPE), role, 0
    if symbol in (Symbol.INSULT, Symbol.RUDE) and active_symbol == Symbol.TARGET:
        return state, Symbol.AIMED_INSULT, 0
    if symbol in (Symbol.INSULT, Symbol.VIOLENCE):
        return (symbol, _OBJECT_SCOPE), symbol, 0
    return (active_symbol, scope - 1) if scope > 1 else (None, 0), symbol, 0


def _threat_step(
    state: tuple[int, bool], symbol: int
) -> tuple[tuple[int, bool], int, float]:
    """Score violence against a person, weighted higher after an INTENT word. The object may also precede the verb."""
    scope, has_target = state
    if symbol == Symbol.VICTIM or (symbol == Symbol.VIOLENCE and has_target):
        return (0, False), symbol, _DECLARED_THREAT if scope else _BARE_THREAT
    if symbol == Symbol.INTENT or (
        scope and symbol in (Symbol.VIOLENCE, Symbol.TARGET)
    ):
        return (_INTENT_SCOPE, symbol == Symbol.TARGET), symbol, 0
    return (scope - 1, has_target) if scope > 1 else (0, False), symbol, 0


def _insult_step(piled: int, symbol: int) -> tuple[int, int, float]:
    """Score insults by class. An insult that directly follows another gets at least the INSULT weight."""
    weight = _INSULT_WEIGHTS.get(symbol, 0)
    is_insult = symbol in (Symbol.INSULT, Symbol.RUDE, Symbol.AIMED_INSULT)
    return (
        int(is_insult),
        symbol,
        max(weight, _INSULT_WEIGHTS[Symbol.INSULT]) if piled and is_insult else weight,
    )
