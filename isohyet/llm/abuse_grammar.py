"""A weighted grammar for detecting abusive clauses, composed of five transducers over word classes.

The insult and threat transducers emit ``ABUSE`` on a match. The target, negation and reported-speech
transducers then weight each ``ABUSE`` symbol according to its context.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator, Mapping
from functools import cached_property, reduce

import ahocorasick

from isohyet.llm.transducers import Arc, Transducer, Weights

WORD = "word"
PAUSE = "pause"
QUOTE = "quote"
ABUSE = "abuse"
INSULT = "insult"
BOOSTER = "booster"
VIOLENCE = "violence"
INTENT = "intent"
TARGET = "target"
NEGATION = "negation"
REPORT = "report"
AUTHOR = "author"
ALPHABET = (
    WORD,
    PAUSE,
    QUOTE,
    ABUSE,
    INSULT,
    BOOSTER,
    VIOLENCE,
    INTENT,
    TARGET,
    NEGATION,
    REPORT,
    AUTHOR,
)

# Seed vocabulary for each word class: mostly English, plus some German, French and Spanish.
# A trailing * makes an entry a prefix match.
_WORD_CLASSES = {
    INSULT: """asshole* bastard* bitch* clown clowns cretin* disgusting dumb dumbass* filth fool fools idiot idiotic
        idiots imbecile* jerk jerks loser losers moron* pathetic scum scumbag* stupid trash ugly vermin worthless
        arschloch* dummkopf* abruti* connard* crétin* imbécil* estúpid* gilipollas idiota*""",
    BOOSTER: "absolute absolutely bloody complete completely damn fucking such total totally utter utterly",
    VIOLENCE: "choke drown hurt kill lynch murder punch rape shoot slaughter stab strangle torture",
    INTENT: "going gonna i'll must shall should wanna want we'll will",
    TARGET: "you you're your yours yourself yourselves him her them he's she's they're dich euch toi vous eres usted",
    NEGATION: """ain't aren't can't cannot didn't doesn't don't hardly isn't neither never no nobody nor not shouldn't
        wasn't weren't won't wouldn't kein keine nicht niemals jamais pas nunca""",
    REPORT: "according alleged called claimed claims quoted reported said says shouted told wrote sagte disait dijo",
    AUTHOR: "i we ich wir je nous yo",
    PAUSE: ", : but however",
    QUOTE: '" “ ” „ « »',
}
LEXICON = {
    entry: word_class
    for word_class, entries in _WORD_CLASSES.items()
    for entry in entries.split()
}

# Initial log-odds weights, before training. An untargeted insult scores a probability below 0.5.
WEIGHTS = {
    "clause": -3.0,
    "insult": 2.5,
    "boosted": 1.0,
    "threat": 1.0,
    "intended": 2.5,
    "targeted": 2.0,
    "negated": -5.0,
    "reported": -4.0,
}

_INTENT_REACH = 4
_VICTIM_REACH = 2
_NEGATION_REACH = 5
# A quotation mark right after a full stop closes that clause's quotation, and must not open one in the next.
_CLAUSE_END = re.compile(r"[.!?。！？]+[\"“”«»]?|[;\n\r]")
_TOKEN = re.compile(r"[^\W_]+(?:'(?:t|re|ll|s)\b)?|[,:\"“”„«»]")


def _insult_transition(boosted: bool, symbol: str) -> Arc:
    """Match an insult, with extra weight if it directly follows a booster."""
    if symbol == INSULT:
        return Arc(False, (ABUSE,), ("insult", "boosted") if boosted else ("insult",))
    return Arc(symbol == BOOSTER, (symbol,))


def _threat_transition(state: tuple[int, int, bool], symbol: str) -> Arc:
    """Match a violent verb closely followed by a target, with extra weight shortly after an intent word."""
    intent_remaining, victim_remaining, has_intent = state
    if symbol == INTENT:
        return Arc((_INTENT_REACH, 0, False), (WORD,))
    if symbol == VIOLENCE:
        return Arc((0, _VICTIM_REACH, intent_remaining > 0), (WORD,))
    if symbol == TARGET and victim_remaining:
        return Arc(
            (0, 0, False),
            (ABUSE, TARGET),
            ("threat", "intended") if has_intent else ("threat",),
        )
    if symbol == PAUSE:
        return Arc((0, 0, False), (PAUSE,))
    return Arc(
        (
            max(intent_remaining - 1, 0),
            max(victim_remaining - 1, 0),
            has_intent and victim_remaining > 1,
        ),
        (symbol,),
    )


def _target_transition(state: tuple[bool, bool], symbol: str) -> Arc:
    """Track whether the clause contains abuse and a personal target, in either order."""
    has_abuse, has_target = state
    return Arc(
        (has_abuse or symbol == ABUSE, has_target or symbol == TARGET), (symbol,)
    )


def _accept_abuse(state: tuple[bool, bool]) -> Weights | None:
    has_abuse, has_target = state
    if not has_abuse:
        return None
    return ("clause", "targeted") if has_target else ("clause",)


def _negation_transition(reach: int, symbol: str) -> Arc:
    """Down-weight abuse shortly after a negation. A pause ends its scope, and a second negation cancels it."""
    if symbol == NEGATION:
        return Arc(0 if reach else _NEGATION_REACH, (WORD,))
    weights = ("negated",) if symbol == ABUSE and reach else ()
    return Arc(0 if symbol == PAUSE else max(reach - 1, 0), (symbol,), weights)


def _reported_speech_transition(state: tuple[bool, bool, bool], symbol: str) -> Arc:
    """Down-weight abuse inside quotation marks, or after a reporting verb whose subject is not the author."""
    attributed, quoted, after_author = state
    weights = ("reported",) if symbol == ABUSE and (attributed or quoted) else ()
    attributed = attributed or (symbol == REPORT and not after_author)
    return Arc(
        (attributed, quoted != (symbol == QUOTE), symbol == AUTHOR and not attributed),
        (symbol,),
        weights,
    )


def build_grammar() -> Transducer:
    """Compose the five transducers into one that accepts clauses containing an insult or a threat."""
    cascade = (
        Transducer.from_rules(ALPHABET, False, _insult_transition),
        Transducer.from_rules(ALPHABET, (0, 0, False), _threat_transition),
        Transducer.from_rules(
            ALPHABET, (False, False), _target_transition, _accept_abuse
        ),
        Transducer.from_rules(ALPHABET, 0, _negation_transition),
        Transducer.from_rules(
            ALPHABET, (False, False, False), _reported_speech_transition
        ),
    )
    return reduce(Transducer.compose, cascade)


def normalize_text(text: str) -> str:
    """Lowercase the text and normalize apostrophes to match the lexicon."""
    return text.lower().replace("’", "'")


def tokenize(normalized_text: str) -> list[str]:
    """Split normalized text into words, pause punctuation and quotation marks."""
    return _TOKEN.findall(normalized_text)


class ClauseMatcher:
    """Runs the grammar over the clauses of a text, with a lexicon that maps entries to word classes."""

    def __init__(self, lexicon: Mapping[str, str]):
        self._lexicon = dict(lexicon)
        self._grammar = build_grammar()
        self._stem_lengths = sorted(
            {len(entry) - 1 for entry in lexicon if entry.endswith("*")}, reverse=True
        )

    def matches(self, text: str) -> Iterator[tuple[str, Weights]]:
        """Yield each accepted clause with the weights along its path.

        Each insult also adds lexical weights named ``=word`` and ``=stem*``, so that a harmless word can be
        down-weighted even if it matches an insult prefix.
        """
        for clause in self._suspect_clauses(normalize_text(text)):
            words = tokenize(clause)
            symbols = [self._lexicon.get(self._entry(word), WORD) for word in words]
            if weights := self._grammar.weigh(symbols):
                insults = [
                    word for word, symbol in zip(words, symbols) if symbol == INSULT
                ]
                lexical_weights = (
                    f"={name}"
                    for word in insults
                    for name in sorted({word, self._entry(word)})
                )
                yield clause.strip(), (*weights, *lexical_weights)

    def _entry(self, token: str) -> str:
        """Return the token's exact lexicon entry or longest matching stem, falling back to the token itself."""
        if token not in self._lexicon:
            for length in self._stem_lengths:
                if (
                    length <= len(token)
                    and (stem := token[:length] + "*") in self._lexicon
                ):
                    return stem
        return token

    def _suspect_clauses(self, text: str) -> list[str]:
        """Prefilter to clauses with a prefix match on an insult or violent verb. The grammar rejects all others."""
        starts = (
            (last + 1 - length for last, length in self._openers.iter(text))
            if len(self._openers)
            else ()
        )
        starts = [start for start in starts if not text[start - 1 : start].isalnum()]
        if not starts:
            return []
        bounds = [0, *(match.end() for match in _CLAUSE_END.finditer(text)), len(text)]
        return [
            text[bounds[i - 1] : bounds[i]]
            for i in sorted({bisect_right(bounds, start) for start in starts})
        ]

    @cached_property
    def _openers(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for entry, word_class in self._lexicon.items():
            if word_class in (INSULT, VIOLENCE):
                automaton.add_word(entry.removesuffix("*"))
        automaton.make_automaton()
        return automaton
