"""Text quality by a linear support vector machine on n-gram indicators scaled as in naive Bayes."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame

from landfall.llm.labelled import labelled_texts
from landfall.llm.texts import map_texts

#: Features are hashed to so many places.
PLACES = 1 << 18
#: Words of a text whose n-grams are formed at once.
PART = 1 << 18
#: A string without white space is a word; a longer one, as in texts without spaces, is several.
WORD = re.compile(r"\S{1,200}")
CLASSES = [(re.compile(r"[^\W\d_a-zß-öø-ÿ]+"), "A"), (re.compile(r"[^\W\d_A]+"), "a"), (re.compile(r"\d+"), "0"), (re.compile(r"(.)\1+"), r"\1")]


class Shapes(dict):
    """Hash of a word's shape: its runs of capitals, other letters, digits and each sign."""

    def __missing__(self, word: str) -> int:
        shape = word
        for pattern, to in CLASSES:
            shape = pattern.sub(to, shape)
        if len(self) > 500_000:
            self.clear()
        self[word] = value = xxhash.xxh32_intdigest(shape)
        return value


def features(text: str | None, shapes: Shapes) -> np.ndarray:
    """Places of the n-grams that a text has.

    The n-grams are of one to three word shapes, and of four marks that say whether a word repeats
    the word before it. They describe how a text is written, whatever its vocabulary.
    """
    words, found = WORD.findall(text or ""), [np.array([len(text or "") > 0], np.uint64)]
    for at in range(0, len(words), PART):
        part = words[at : at + PART]
        h = np.fromiter(map(shapes.__getitem__, part), np.uint64, len(part))
        same = np.fromiter(map(str.__eq__, part[1:], part), np.uint64, len(part) - 1)
        two = h[1:] * np.uint64(0x9E3779B97F4A7C15) + h[:-1]
        three = two[1:] * np.uint64(0xC2B2AE3D27D4EB4F) + h[:-2]
        runs = same[3:] * np.uint64(8) + same[2:-1] * np.uint64(4) + same[1:-2] * np.uint64(2) + same[:-3] if len(same) > 3 else same[:0]
        found += [np.unique(x) for x in (h + np.uint64(101), two, three, runs + np.uint64(7))]
    mixed = np.concatenate(found) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique(mixed >> np.uint64(64 - 18)).astype(np.int64)


class Model(NamedTuple):
    weights: np.ndarray  # per place, the naive Bayes scale included
    bias: float
    slope: float  # from margin to log-odds
    offset: float

    def score(self, places: np.ndarray) -> float:
        margin = self.weights[places].sum() / np.sqrt(len(places)) + self.bias
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30))))


def fit(rows: Sequence[np.ndarray], labels: np.ndarray, cost: float = 1.0, passes: int = 12, seed: int = 5) -> Model:
    """Fit on the places of each text. With one class only, every score leans to that class."""
    counts = [np.full(PLACES, 1.0), np.full(PLACES, 1.0)]
    for places, label in zip(rows, labels):
        counts[label][places] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    ratio[(counts[0] + counts[1]) < 4] = 0  # n-grams of a single text say nothing of others
    signs = np.where(labels == 1, 1.0, -1.0)
    values = [np.append(ratio[p] / np.sqrt(len(p)), 1.0) for p in rows]
    places = [np.append(p, PLACES) for p in rows]
    norms = [float(v @ v) for v in values]
    weights, dual, rng = np.zeros(PLACES + 1), np.zeros(len(rows)), np.random.default_rng(seed)
    for _ in range(passes):  # dual coordinate descent for the hinge loss
        for i in rng.permutation(len(rows)):
            gradient = signs[i] * (weights[places[i]] @ values[i]) - 1
            new = min(max(dual[i] - gradient / norms[i], 0.0), cost)
            if new != dual[i]:
                weights[places[i]] += (new - dual[i]) * signs[i] * values[i]
                dual[i] = new
    margins = np.array([weights[p] @ v for p, v in zip(places, values)])
    slope, offset = _calibrate(margins, labels)
    return Model((weights[:-1] * ratio).astype(np.float32), float(weights[-1]), slope, offset)


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through (margin, label), with the labels drawn in a little."""
    ones = labels.sum()
    target = np.where(labels == 1, (ones + 1) / (ones + 2), 1 / (len(labels) - ones + 2))
    x, beta = np.stack([margins, np.ones(len(margins))], axis=1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        beta = beta + np.clip(np.linalg.solve(hessian, x.T @ (target - p) - 1e-3 * beta), -2, 2)
    return float(max(beta[0], 0.0)), float(beta[1])


def _features() -> object:
    shapes = Shapes()
    return lambda texts: [[features(x, shapes) for x in texts]]


def train(docs: DataFrame, labels: DataFrame, label: str, usable: Column, rows: int = 8000) -> Model:
    """Fit on at most `rows` labelled documents for which `usable` holds; the fit runs on the driver."""
    sample = labelled_texts(docs, labels, label, usable, rows)
    found = map_texts(sample, ["label"], "text", "places array<long>", _features).toPandas()
    if found.empty:
        return Model(np.zeros(PLACES, np.float32), 0.0, 1.0, 0.0)
    return fit([np.asarray(x) for x in found["places"]], found["label"].to_numpy())


def _scores(model: Model) -> object:
    shapes = Shapes()
    return lambda texts: [[model.score(features(x, shapes)) for x in texts]]


def quality_scores(docs: DataFrame, model: Model, keep: Sequence[str] = ("doc_id",), text: str = "text", score: str = "score") -> DataFrame:
    """The columns `keep` and a score, 0 to 1, of every row; higher is better.

    Only the text is looked at, all of it. NULL and empty texts get the score of a text without
    words. Repeated rows get the same score, an empty table gives an empty one, and columns not in
    `keep` are not read.
    """
    return map_texts(docs, list(keep), text, f"`{score}` double", partial(_scores, model))
