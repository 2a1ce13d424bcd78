"""Language identification with averaged hashed subword embeddings and a linear softmax.

Each word's letter groups (three and four bytes) are hashed into a table of embeddings.  A text is
the average of its groups' embeddings, and a linear layer with softmax turns it into languages.
Because both steps are linear, scoring folds them into one table of per-language scores.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adstar.llm.samples import least_hashes
from adstar.llm.text_arrays import flat_bytes, pieces

#: The label of texts without any letter.
UNDETERMINED = "und"
TABLE_BITS = 16

_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def subwords(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Table slots of all letter groups of each text, two per position, and the bounds of its positions.

    Slot 0 stands for groups that reach over a word's end; they carry no weight.
    """
    data, bounds = flat_bytes(pc.utf8_lower(pc.fill_null(column, "")))
    x = np.full(len(data) + 4, 32, np.uint32)
    x[: len(data)] = _LETTERS[data]
    a, b, c, d = x[:-4], x[1:-3], x[2:-2], x[3:-1]
    three = (a | b << np.uint32(8) | c << np.uint32(16)) * np.uint32(0x9E3779B1)
    four = (three ^ d) * np.uint32(0x85EBCA6B)
    shift = np.uint32(32 - TABLE_BITS)
    slots = np.empty((2, len(data)), np.uint32)
    slots[0] = np.where(b != 32, (three >> shift) | np.uint32(1), 0)
    slots[1] = np.where((b != 32) & (c != 32), (four >> shift) | np.uint32(1), 0)
    return slots, bounds


@dataclass
class LanguageModel:
    """Scores per table slot and language, a temperature, and the score below which a text is rejected."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    reject_below: float = 0.0

    def probabilities(self, column: pa.Array) -> np.ndarray:
        slots, bounds = subwords(column)
        sums = np.zeros((len(column), self.table.shape[1]))
        full = np.flatnonzero(np.diff(bounds))
        for row in slots:
            if len(full):
                sums[full] += np.add.reduceat(self.table[row], bounds[full], axis=0, dtype=np.float64)
        # The last column counts the groups that carry weight.
        logits = (sums[:, :-1] / np.maximum(1, sums[:, -1:]) + self.bias) / self.temperature
        p = np.exp(logits - logits.max(axis=1, keepdims=True))
        return p / p.sum(axis=1, keepdims=True)

    def predict(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The most likely language of each text and its probability; ``und`` and 0 without letters."""
        if not self.languages:
            return np.full(len(column), UNDETERMINED, object), np.zeros(len(column))
        p = self.probabilities(column)
        best = p.argmax(axis=1)
        known = pc.fill_null(pc.match_substring_regex(column, r"\pL"), False).to_numpy(zero_copy_only=False)
        names = np.array([*self.languages, UNDETERMINED], dtype=object)
        return names[np.where(known, best, len(self.languages))], np.where(known, p[np.arange(len(p)), best], 0.0)


def fit(texts: list[str], languages: list[str], width: int = 16, epochs: int = 6, rate: float = 0.5, seed: int = 1) -> LanguageModel:
    """Train by stochastic gradient descent; a fifth of the texts calibrates scores and rejection.

    Each text is also shown as a short cut of itself, so that short texts are learned too.  The
    rejection score is the lowest that all but one in five hundred correct calibration texts reach,
    and 0.5 at most, so clean texts stay.
    """
    names = sorted(set(languages))
    if not names:  # nothing to learn from: every text is undetermined
        return LanguageModel([], np.zeros((1 << TABLE_BITS, 1), np.float32), np.zeros(0, np.float32))
    rng = np.random.default_rng(seed)
    y = np.searchsorted(names, languages)
    held = np.arange(len(texts)) % 5 == 4 if len(texts) >= 50 else np.zeros(len(texts), bool)
    examples = []
    for i in np.flatnonzero(~held):
        at = int(rng.integers(0, max(1, len(texts[i]) - 30)))
        for text in (texts[i], texts[i][at : at + int(rng.integers(8, 60))]):
            slots = subwords(pa.array([text]))[0].ravel()
            slot, count = np.unique(slots[slots > 0], return_counts=True)
            if len(slot):
                examples.append((slot, (count / count.sum()).astype(np.float32), y[i]))
    embed = rng.normal(0, 1 / width, (1 << TABLE_BITS, width)).astype(np.float32)
    out, bias = np.zeros((width, len(names)), np.float32), np.zeros(len(names), np.float32)
    total, done = epochs * len(examples), 0
    for _ in range(epochs):
        for k in rng.permutation(len(examples)):
            slot, share, label = examples[k]
            hidden = share @ embed[slot]
            logits = hidden @ out + bias
            p = np.exp(logits - logits.max())
            p /= p.sum()
            p[label] -= 1
            step = rate * (1 - done / total)
            back = out @ p
            out -= step * np.outer(hidden, p)
            bias -= 0.01 * step * p
            embed[slot] -= step * len(slot) ** 0.5 * share[:, None] * back
            done += 1
    table = np.column_stack([embed @ out, np.ones(len(embed), np.float32)]).astype(np.float32)
    table[0] = 0
    model = LanguageModel(names, table, bias)
    if held.any():
        column, truth = pa.array([texts[i] for i in np.flatnonzero(held)]), y[held]
        losses = {}
        for t in (0.25, 0.35, 0.5, 0.7, 1.0, 1.4, 2.0, 2.8, 4.0):
            model.temperature = t
            losses[t] = -np.log(np.maximum(model.probabilities(column)[np.arange(len(truth)), truth], 1e-6)).mean()
        model.temperature = min(losses, key=losses.get)
        p = model.probabilities(column)
        right = p.max(axis=1)[p.argmax(axis=1) == truth]
        model.reject_below = float(min(0.5, np.quantile(right, 0.002))) if len(right) else 0.0
    return model


def fit_sample(labelled: DataFrame, text: str, language: str, key: str, rows: int = 3000, max_chars: int = 20_000) -> LanguageModel:
    """Fit on a bounded sample: the first ``rows`` labelled texts by a hash of ``key``.

    Texts over ``max_chars`` and rows with a null text or language stay out of the sample.
    """
    hashed = F.xxhash64(F.lit(11), key)
    sample = (
        least_hashes(labelled.where(F.col(language).isNotNull()), hashed, rows).where(F.length(text).between(1, max_chars))
        .select(F.col(text).alias("t"), F.col(language).alias("y"), hashed.alias("h"), F.col(key).alias("k"))
        .orderBy("h", "k", "t", "y")
        .limit(rows)
        .toPandas()
    )
    return fit(sample["t"].tolist(), sample["y"].tolist())


def language_of(model: LanguageModel, text: str | Column) -> Column:
    """A struct per text: ``lang`` (``und`` for a null text or one without letters), ``score``, ``rejected``.

    Whole texts are scored.  ``rejected`` is true for ``und`` and for scores under the model's limit.
    """

    @F.arrow_udf("lang string, score double, rejected boolean")
    def predict(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for _, part in pieces(texts):
            lang, score = model.predict(part)
            langs.append(lang)
            scores.append(score)
        lang = np.concatenate(langs) if langs else np.zeros(0, object)
        score = np.concatenate(scores) if scores else np.zeros(0)
        rejected = (lang == UNDETERMINED) | (score < model.reject_below)
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score), pa.array(rejected.astype(bool))], ["lang", "score", "rejected"])

    # Marked so that a filter on the result and its use don't each score the texts.
    return predict.asNondeterministic()(text)
