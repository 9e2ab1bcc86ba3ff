"""Detect abusive clauses with a grammar composed of five weighted finite-state transducers.

Each word and pause mark in a clause is mapped to a symbol. The negation, threat and insult
transducers rewrite the symbols, and the target and reported speech transducers weight the result.
A clause is rejected if its output contains neither an insult nor a threat.
"""

import re
from collections.abc import Iterator, Mapping
from functools import reduce

import ahocorasick
import regex

from reelfeed.llm.transducers import Transducer

ALPHABET = (
    OTHER := "other",
    FILLER := "filler",
    INTENSIFIER := "intensifier",
    NEGATOR := "negator",
    SPEAKER := "speaker",
    TARGET := "target",
    INTENT := "intent",
    HARM := "harm",
    SAYING := "saying",
    CONTRAST := "contrast",
    PAUSE := "pause",
    SLUR := "slur",
    # Output-only symbols, emitted for a word that acts as an insult or completes a threat.
    INSULT := "insult",
    THREAT := "threat",
)
ATTACKS = (INSULT, THREAT)

# English cue words for each symbol.
ENGLISH_CUES = {
    FILLER: "a all am an are be been is just like look of sound that the to was were",
    INTENSIFIER: "absolute bloody complete completely damn really so such total totally utter very",
    NEGATOR: "ain't aren't can't cannot didn't doesn't don't hardly isn't neither never no nobody"
    " nor not wasn't weren't won't wouldn't",
    SPEAKER: "i i'm i've we we're we've",
    TARGET: "he he's her him she she's them they they're u you you're your yourself yourselves",
    INTENT: "go going gonna i'd i'll let's must shall should wanna want we'll will",
    HARM: "beat burn choke destroy hang hurt kill murder punch shoot stab strangle",
    SAYING: "according alleged called claimed claims quoted reported said says told wrote",
    CONTRAST: "although but however whereas",
    SLUR: "bastard cretin dumb fool idiot idiots imbecile jerk loser losers moron morons stupid",
}

# Punctuation that marks a pause within a clause, regardless of language.
PAUSE_MARKS = ",:–—，、："

INTENSIFIED_WEIGHT = 1.25
TARGETED_WEIGHT = 3.0
THREAT_WEIGHT = 2.0
REPORTED_WEIGHT = 0.05

# A cue goes out of scope after this many non-cue words.
CUE_SCOPE_WORDS = 2

# Both patterns behave identically in Java and Python.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+(?:'\p{L}+)?"
_WORD_OR_PAUSE = regex.compile(f"{WORD_PATTERN}|[{PAUSE_MARKS}]")
_CLAUSE = re.compile(r"[^.!?;\n。！？；]+")


def build_negation_transducer() -> Transducer:
    """Build a transducer that suppresses negated slurs and harm verbs ("not a complete idiot").

    A pause ends the negation scope ("no, idiot") unless it separates list items
    ("not stupid, dumb or a fool").
    """

    def transition(
        state: tuple[int, bool], symbol: str
    ) -> tuple[tuple[int, bool], str, float]:
        scope, in_list = state
        if scope and symbol in (SLUR, HARM):
            return (scope, True), OTHER, 1.0
        if symbol == NEGATOR:
            return (CUE_SCOPE_WORDS, False), symbol, 1.0
        if symbol in (
            (CONTRAST, SPEAKER, TARGET, INTENT) if in_list else (CONTRAST, PAUSE)
        ):
            return (0, False), symbol, 1.0
        return (
            (_decrement_scope(scope, symbol), in_list and symbol != OTHER),
            symbol,
            1.0,
        )

    return Transducer.build(ALPHABET, (0, False), transition)


def threat() -> Transducer:
    """Finds an intent or a command, then harm, then its victim: "I will hurt you"."""

    def transition(
        state: tuple[str, int, bool], symbol: str
    ) -> tuple[tuple, str, float]:
        expected, scope, has_threat = state
        if scope and symbol == expected == TARGET:
            return (HARM, 0, True), THREAT, 1.0 if has_threat else THREAT_WEIGHT
        if scope and symbol == HARM:
            return (TARGET, 1, has_threat), symbol, 1.0
        if symbol == INTENT:
            return (HARM, CUE_SCOPE_WORDS + 1, has_threat), symbol, 1.0
        ends_scope = symbol in (SPEAKER, CONTRAST) or (symbol, expected) == (
            PAUSE,
            TARGET,
        )
        scope = 0 if ends_scope else _decrement_scope(scope, symbol)
        return (expected, scope, has_threat), symbol, 1.0

    return Transducer.build(ALPHABET, (HARM, 1, False), transition)


def insult() -> Transducer:
    """Build a transducer that tags the remaining slurs as insults.

    An intensifier before a slur increases the weight, at most once per clause.
    """

    def transition(state: str, symbol: str) -> tuple[str, str, float]:
        output = INSULT if symbol == SLUR else symbol
        if state == "primed" and symbol == SLUR:
            return "intensified", output, INTENSIFIED_WEIGHT
        if state == "intensified" or symbol == FILLER:
            return state, output, 1.0
        return "primed" if symbol == INTENSIFIER else "plain", output, 1.0

    return Transducer.build(ALPHABET, "plain", transition)


def target() -> Transducer:
    """Build a transducer that upweights targeted attacks ("you are an idiot", "stupid you").

    The weight applies at most once per clause.
    """

    def transition(state: str, symbol: str) -> tuple[str, str, float]:
        if state == "aimed" or symbol in (FILLER, INTENSIFIER, PAUSE):
            return state, symbol, 1.0
        if symbol == THREAT or {state, symbol} == {TARGET, INSULT}:
            return "aimed", symbol, TARGETED_WEIGHT
        return symbol if symbol in (TARGET, INSULT) else OTHER, symbol, 1.0

    return Transducer.build(ALPHABET, OTHER, transition)


def build_reported_speech_transducer() -> Transducer:
    """Build a transducer that accepts only attacks and downweights those in reported speech.

    The attribution may precede or follow the attack ("she said...", "..., he said"). A contrast
    word ends the reported speech ("she said hello, but you are an idiot").
    """
    final_weights = {"own": 1.0} | dict.fromkeys(
        ("introduced", "resumed", "attributed"), REPORTED_WEIGHT
    )

    def transition(
        state: tuple[str, int], symbol: str
    ) -> tuple[tuple[str, int], str, float]:
        phase, speaker_scope = state
        is_attribution = symbol == SAYING and not speaker_scope
        if symbol == PAUSE:
            return (phase, 0), symbol, 1.0
        if phase in ("own", "attributed"):
            phase = "attributed" if is_attribution else "own"
        elif symbol in ATTACKS:
            phase = "own" if phase in ("open", "resumed") else "introduced"
        elif symbol == CONTRAST:
            phase = {"reporting": "open", "introduced": "resumed"}.get(phase, phase)
        elif is_attribution:
            phase = {"open": "reporting", "resumed": "introduced"}.get(phase, phase)
        scope = {SPEAKER: CUE_SCOPE_WORDS, TARGET: 0}.get(
            symbol, _decrement_scope(speaker_scope, symbol)
        )
        return (phase, scope), symbol, 1.0

    return Transducer.build(
        ALPHABET, ("open", 0), transition, lambda state: final_weights.get(state[0], 0)
    )


class ClauseGrammar:
    """The composed transducer and the lexicon that maps words to its input symbols.

    ``slurs`` maps additional terms to a severity from 0 to 1. A term ending in ``*`` matches any
    word with that prefix. Words in ``cues`` have severity 1.
    """

    def __init__(
        self, slurs: Mapping[str, float], cues: Mapping[str, str] = ENGLISH_CUES
    ):
        stages = (
            build_negation_transducer(),
            threat(),
            insult(),
            target(),
            build_reported_speech_transducer(),
        )
        self._transducer = reduce(Transducer.then, stages)
        self._entries = {term: (SLUR, severity) for term, severity in slurs.items()}
        self._entries |= {
            word: (symbol, 1.0) for symbol in cues for word in cues[symbol].split()
        }
        self._entries |= dict.fromkeys(PAUSE_MARKS, (PAUSE, 1.0))
        self._stem_lengths = sorted(
            {len(term) - 1 for term in slurs if term[-1] == "*"}
        )[::-1]
        self._triggers = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for term, (symbol, _) in self._entries.items():
            if symbol in (SLUR, HARM):
                self._triggers.add_word(term.removesuffix("*"))
        self._triggers.make_automaton()

    def clauses(self, text: str) -> Iterator[tuple[int, int, str, float]]:
        """Yield ``(start, end, kind, weight)`` for each accepted clause.

        The weight is the path weight times the total severity of the words tagged as attacks.
        """
        if not self._may_attack(text):
            return
        for clause in _CLAUSE.finditer(text):
            if self._may_attack(clause[0]):
                entries = list(
                    map(self._entry, _WORD_OR_PAUSE.findall(_normalize_text(clause[0])))
                )
                output, weight = self._transducer.run(symbol for symbol, _ in entries)
                if weight:
                    pairs = zip(entries, output, strict=True)
                    severity = sum(
                        entry[1] for entry, symbol in pairs if symbol in ATTACKS
                    )
                    yield *clause.span(), (
                        THREAT if THREAT in output else INSULT
                    ), weight * severity

    def _may_attack(self, text: str) -> bool:
        """Prefilter on slurs and harm verbs. Text with neither is rejected, so needs no lookups."""
        return len(self._triggers) > 0 and any(
            self._triggers.iter(_normalize_text(text))
        )

    def _entry(self, word: str) -> tuple[str, float]:
        if entry := self._entries.get(word):
            return entry
        for length in self._stem_lengths:
            if entry := self._entries.get(f"{word[:length]}*"):
                return entry
        return OTHER, 0.0


def _normalize_text(text: str) -> str:
    return text.lower().replace("’", "'")


def _decrement_scope(scope: int, symbol: str) -> int:
    return max(scope - (symbol == OTHER), 0)
