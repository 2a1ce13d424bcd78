"""Toxicity scores from a weighted finite-state grammar of clauses.

Words are not scored alone.  Five small transducers read the words of a clause side by side:

- *insult* emits the learned weight of each insulting word stem;
- *threat* emits weight when a verb of harm follows an announcement ("will", "gonna");
- *target* doubles what stands beside somebody addressed or pointed at ("you", "these");
- *negation* turns off what it governs ("not an idiot"), until a contrast ("but") ends it;
- *reported speech* discounts what is only quoted ("he said ...").

Their composition is one automaton over tuples of states, built lazily.  A clause's score is the sum
of weights along its path, and a text's score is a logistic function of its matched clauses.

Stem weights and the logistic function are learned from labelled texts.  Everything else is fixed.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adstar.llm.samples import least_hashes

#: Insults known before any training; training re-weighs them and adds the stems it finds.
INSULTS = "idiot moron stupid dumb loser scum trash worthless pathetic disgusting vermin bastard bitch asshole retard".split()
ANNOUNCE = frozenset("will gonna shall going must should 'll werde wird voy vais".split())
HARM = frozenset("kill hurt stab shoot hang burn beat destroy punch die".split())
TARGET = frozenset("you your you're u ur they these those he she him her them du ihr dich tu vous tú usted".split())
NEGATE = frozenset("not no never isn't aren't ain't don't without nicht kein keine pas jamais nunca".split())
CONTRAST = frozenset("but however though yet aber sondern mais pero".split())
REPORT = frozenset("said says called quoted wrote claimed reported told sagte dit dijo".split())

WORD = re.compile(r"[^\W\d_][\w'’]*")
CLAUSE_END = re.compile(r"[.!?;:\n|]+")
#: Weights of the fixed transducers.
THREAT_WEIGHT, TARGET_FACTOR, NEGATED_FACTOR, REPORTED_FACTOR = 4.0, 2.0, 0.0, 0.5
STEM_LETTERS = range(4, 9)


def _threat(state: int, word: str) -> tuple[int, float]:
    """State counts down the words left in which an announced harm still counts."""
    if word in ANNOUNCE:
        return 3, 0.0
    return max(0, state - 1), THREAT_WEIGHT if state and word in HARM else 0.0


def _target(state: int, word: str) -> tuple[int, float]:
    state = 4 if word in TARGET else max(0, state - 1)
    return state, TARGET_FACTOR if state else 1.0


def _negation(state: int, word: str) -> tuple[int, float]:
    state = 4 if word in NEGATE else 0 if word in CONTRAST else max(0, state - 1)
    return state, NEGATED_FACTOR if state else 1.0


def _reported(state: int, word: str) -> tuple[int, float]:
    state = 1 if word in REPORT else 0 if word in CONTRAST else state
    return state, REPORTED_FACTOR if state else 1.0


SCALING = (_target, _negation, _reported)
#: The words that change a state.  All others act alike.
STATE_WORDS = ANNOUNCE | HARM | TARGET | NEGATE | CONTRAST | REPORT
START = (0, 0, 0, 0)


@cache
def _composed(states: tuple[int, ...], word: str) -> tuple[tuple[int, ...], float, float]:
    """One transition of all transducers together: the next states, the threat's weight, and the factor on all weight."""
    threat, emitted = _threat(states[0], word)
    moves = [step(state, word) for step, state in zip(SCALING, states[1:], strict=True)]
    return (threat, *(state for state, _ in moves)), emitted, math.prod(factor for _, factor in moves)


def clause_score(words: list[str], weights: list[float]) -> float:
    """The weight along the composed automaton's path over one clause; ``weights`` are the insult transducer's."""
    states, total = START, 0.0
    for word, weight in zip(words, weights, strict=True):
        states, threat, factor = _composed(states, word if word in STATE_WORDS else "")
        total += (weight + threat) * factor
    return total


@dataclass
class ToxicityModel:
    """Insult stems with their weights, and the logistic function over a text's features."""

    stems: dict[str, float]
    coefficients: np.ndarray = field(default_factory=lambda: np.array([-3.0, 1.0, 0.0, 0.0]))

    def __post_init__(self) -> None:
        self._automaton = None

    def __getstate__(self) -> dict:
        return {"stems": self.stems, "coefficients": self.coefficients}

    def __setstate__(self, state: dict) -> None:
        self.__init__(**state)

    def _triggers(self) -> ahocorasick.Automaton:
        """Finds every stem and verb of harm in one pass, so that clauses without any are not read."""
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for stem in {*self.stems, *HARM}:
                self._automaton.add_word(stem, len(stem))
            self._automaton.make_automaton()
        return self._automaton

    def weight(self, word: str) -> float:
        return max((self.stems.get(word[:n], 0.0) for n in {*STEM_LETTERS, len(word)}), default=0.0)

    def features(self, text: str | None) -> tuple[float, float, float, float]:
        """One, the log of the summed clause scores, the same per word of text, and any match at all."""
        text = (text or "").lower()
        total, done = 0.0, -1
        for end, length in self._triggers().iter(text):
            start = end - length + 1
            if start < done or (start and (text[start - 1].isalnum())):
                continue
            left = max(max(text.rfind(c, max(done, 0), start) for c in ".!?;:\n|") + 1, done, 0)
            stop = CLAUSE_END.search(text, end)
            done = stop.start() if stop else len(text)
            words = WORD.findall(text, left, done)
            total += clause_score(words, [self.weight(w) for w in words])
        per_word = 600.0 * total / (len(text) + 60)
        return 1.0, math.log1p(total), math.log1p(per_word), float(total > 0)

    def score(self, text: str | None) -> float:
        return float(1 / (1 + math.exp(-max(-30.0, min(30.0, float(np.dot(self.coefficients, self.features(text))))))))


def _find_stems(texts: list[str], toxic: np.ndarray, least_texts: int) -> dict[str, float]:
    """Word stems that keep to toxic texts, with their log-odds; a stem's longer forms are dropped."""
    seen: tuple[Counter, Counter] = Counter(), Counter()
    for text, label in zip(texts, toxic, strict=True):
        words = set(WORD.findall((text or "").lower()))
        seen[int(label)].update({w[:n] for w in words for n in STEM_LETTERS if n <= len(w)} | words)
    n1, n0 = max(1, int(toxic.sum())), max(1, int((1 - toxic).sum()))
    odds = {}
    for stem, hits in seen[1].items():
        misses = seen[0][stem]
        if len(stem) >= 4 and hits >= least_texts and hits * n0 >= 20 * misses * n1:
            odds[stem] = min(6.0, math.log((hits + 0.5) / (n1 + 1)) - math.log((misses + 0.5) / (n0 + 1)))
    kept: dict[str, float] = {}
    for stem in sorted(odds, key=lambda s: (len(s), s)):
        if not any(stem[:n] in kept for n in STEM_LETTERS if n < len(stem)):
            kept[stem] = odds[stem]
    return {s: w for s, w in kept.items() if w > 0}


def fit(texts: list[str], toxic: list[int], least_texts: int = 3) -> ToxicityModel:
    """Learn stem weights and the logistic function from labelled texts (labels 0 or 1).

    Stems are learned on one half of the texts and the logistic function on all of them with stems
    from the other half, so that it sees stems as they perform on texts they were not learned from.
    """
    labels = np.array(toxic, float)
    base = dict.fromkeys(INSULTS, 1.0)
    if not len(labels) or labels.min() == labels.max():
        return ToxicityModel(base)
    rows = np.zeros((len(texts), 4))
    for half in (0, 1):
        learn = [i for i in range(len(texts)) if i % 2 != half]
        part = ToxicityModel(base | _find_stems([texts[i] for i in learn], labels[learn], max(2, least_texts - 1)))
        for i in range(half, len(texts), 2):
            rows[i] = part.features(texts[i])
    found = _find_stems(texts, labels, least_texts)
    w = np.zeros(4)
    penalty = np.diag([1e-3, 1e-1, 1e-1, 1e-1])
    for _ in range(50):  # Newton steps of a logistic regression
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
        step = np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + penalty, rows.T @ (labels - p) - penalty @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return ToxicityModel(base | found, w)


def sample_hash(key: str) -> Column:
    """The hash that decides which labelled texts are learned from."""
    return F.xxhash64(F.lit(7), key)


def fit_sample(labelled: DataFrame, text: str, label: str, key: str, rows: int = 6000, max_chars: int = 20_000) -> ToxicityModel:
    """Fit on a bounded sample: the first ``rows`` labelled texts by a hash of ``key``.

    Texts over ``max_chars`` stay out of the sample, so that what reaches the driver is bounded; rows
    with a null text or label do too.
    """
    sample = (
        least_hashes(labelled.where(F.col(label).isin(0, 1)), sample_hash(key), rows).where(F.length(text) <= max_chars)
        .select(F.col(text).alias("t"), F.col(label).cast("int").alias("y"), sample_hash(key).alias("h"), F.col(key).alias("k"))
        .orderBy("h", "k", "t", "y")
        .limit(rows)
        .toPandas()
    )
    return fit(sample["t"].tolist(), sample["y"].tolist())


def toxicity_score(model: ToxicityModel, text: str | Column) -> Column:
    """The score (0 to 1) of each whole text; a null or empty text scores as one without matches."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t.as_py()) for t in texts], pa.float64())

    return score(text)
