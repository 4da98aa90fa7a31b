"""Toxic text: a recurrent network over all overlapping windows of a document.

Each word enters as two vectors: one of its own and the mean of those of its
character n-grams, so that inflected forms of a known slur are recognised. Only
words and n-grams that tell toxic from other documents in the training sample
have vectors, which are learnt along with the network; all others are zero. A
document scores as its worst window does, and training does the same: in each
pass every document is represented by the window that scores highest just then.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from dealloom.llm.near_duplicates import without_copies
from dealloom.llm.recurrent import Adam, forward, gradients, new_network, sigmoid
from dealloom.llm.shared import bound_batches
from dealloom.llm.shingles import mix

# Windows begin at every word, so each word has every place in one.
WINDOW = 12
# Documents that score this high count as toxic.
CUT = 0.7
WIDTH, HIDDEN = 4, 6
N_GRAMS = (3, 4, 5)
# How many standard errors apart a word's or n-gram's document shares must lie.
TELLING = 5.0
# They must also be this many times as common in one kind, and be in so many documents.
RATIO, SUPPORT = 4.0, 5
PASSES = 60
REMEMBERED_WORDS = 500_000
_WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> list[str]:
    return _WORD.findall(text.lower()) if text else []


def n_grams(word: str) -> list[str]:
    """Character n-grams of a word with its ends marked."""
    marked = f"<{word}>"
    return [marked[i:i + n] for n in N_GRAMS for i in range(len(marked) - n + 1)]


def telling_features(texts: list[list[str]], toxic: np.ndarray) -> dict[str, float]:
    """Words (prefixed by a blank) and n-grams with clearly unequal document shares, and their log ratio."""
    counts = (Counter(), Counter())
    for words, label in zip(texts, toxic):
        distinct = set(words)
        counts[int(label)].update({g for w in distinct for g in n_grams(w)} | {" " + w for w in distinct})
    totals = [max(1, int((toxic == k).sum())) for k in (0, 1)]
    found = {}
    for feature in counts[0].keys() | counts[1].keys():
        low, high = ((counts[k][feature] + 0.5) / (totals[k] + 1) for k in (0, 1))
        both = (counts[0][feature] + counts[1][feature]) / sum(totals)
        spread = np.sqrt(max(both * (1 - both), 1e-12) * (1 / totals[0] + 1 / totals[1]))
        if (abs(high - low) > TELLING * spread and max(high / low, low / high) >= RATIO
                and counts[0][feature] + counts[1][feature] >= SUPPORT):
            found[feature] = float(np.log(high / low))
    return found


class ToxicityModel:
    """Feature vectors and network; scores word sequences."""

    def __init__(self, features: dict[str, float], seed: int = 0) -> None:
        self.rows = {feature: i + 1 for i, feature in enumerate(features)}
        # Training starts from how telling a feature is.
        self.vectors = np.random.default_rng(seed).normal(0, 0.1, (len(features) + 1, WIDTH))
        self.vectors[0], self.vectors[1:, 0] = 0, list(features.values())
        self.net = new_network(2 * WIDTH, HIDDEN, seed)
        self.finder = ahocorasick.Automaton()
        for feature, row in self.rows.items():
            if feature[0] != " ":
                self.finder.add_word(feature, row)
        self.finder.make_automaton()
        self.forget()

    def forget(self) -> None:
        """Drop remembered words, after training or when there are many."""
        self.known: dict[str, int] = {}
        self.inputs = [np.zeros(2 * WIDTH)]
        self.features: list[tuple[int, list[int]]] = [(0, [])]

    def feature_rows(self, word: str) -> tuple[int, list[int]]:
        """The row of the word's own vector, and those of its known n-grams."""
        parts = [row for _, row in self.finder.iter(f"<{word}>")] if len(self.finder) else []
        return self.rows.get(" " + word, 0), parts

    def positions(self, words: list[str]) -> np.ndarray:
        """For each word, where its input vector stands; 0 for words without any known feature."""
        for word in set(words).difference(self.known):
            own, parts = self.feature_rows(word)
            self.known[word] = len(self.inputs) if own or parts else 0
            if own or parts:
                self.features.append((own, parts))
                self.inputs.append(np.r_[self.vectors[own], self.vectors[parts].mean(axis=0) if parts else np.zeros(WIDTH)])
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def scores(self, texts: list[list[str]]) -> np.ndarray:
        """The highest window logit of each text.

        Windows without any known feature all have the same input and share one evaluation.
        """
        if len(self.known) > REMEMBERED_WORDS:
            self.forget()
        neutral = forward(self.net, np.zeros((1, WINDOW, 2 * WIDTH)), np.ones((1, WINDOW), bool))[0]
        best = np.full(len(texts), neutral)
        found = [(i, w) for i, words in enumerate(texts) if (w := windows(self.positions(words))) is not None]
        if found:
            owner = np.repeat([i for i, _ in found], [len(w) for _, w in found])
            rows = np.concatenate([w for _, w in found])
            np.maximum.at(best, owner, self.window_scores(rows, np.array(self.inputs)))
        return best

    def window_scores(self, rows: np.ndarray, inputs: np.ndarray) -> np.ndarray:
        """The logit of each window; windows with the same inputs are evaluated once."""
        _, first, same = np.unique(mix(rows.astype(np.uint64) @ _ODD), return_index=True, return_inverse=True)
        distinct = rows[first]
        return np.concatenate([forward(self.net, inputs[part], np.ones(part.shape, bool))
                               for part in np.split(distinct, range(4096, len(distinct), 4096))])[same]


# Turns a window into one number that no other is likely to have.
_ODD = np.random.default_rng(7).integers(1, 1 << 63, WINDOW, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def windows(positions: np.ndarray) -> np.ndarray | None:
    """All overlapping windows that hold a known feature; they reach over both ends, with neutral words there."""
    hits = np.flatnonzero(positions)
    if not len(hits):
        return None
    around = np.zeros(WINDOW - 1, np.int64)
    padded = np.r_[around, positions, around]
    view = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)
    return view[view.any(axis=1)]


class _FeatureVectors:
    """The words' inputs as a function of the feature vectors, and the way back for gradients."""

    def __init__(self, model: ToxicityModel) -> None:
        self.vectors = model.vectors
        self.own = np.array([own for own, _ in model.features])
        self.word = np.array([i for i, (_, parts) in enumerate(model.features) for _ in parts], np.int64)
        self.part = np.array([p for _, parts in model.features for p in parts], np.int64)
        self.share = np.array([1 / len(parts) for _, parts in model.features for _ in parts])[:, None]

    def inputs(self) -> np.ndarray:
        return np.c_[self.vectors[self.own], _sums(self.word, self.vectors[self.part] * self.share, len(self.own))]

    def gradient(self, rows: np.ndarray, of_inputs: np.ndarray) -> np.ndarray:
        words = _sums(rows.ravel(), of_inputs.reshape(-1, 2 * WIDTH), len(self.own))
        found = (_sums(self.own, words[:, :WIDTH], len(self.vectors))
                 + _sums(self.part, words[self.word, WIDTH:] * self.share, len(self.vectors)))
        found[0] = 0
        return found


def _sums(index: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """The sum of the rows of ``values`` per index."""
    return np.stack([np.bincount(index, column, size) for column in values.T], axis=1)


def train(texts: list[str | None], toxic: np.ndarray, passes: int = PASSES) -> ToxicityModel:
    """Fit network and vectors on labelled texts, near-copies once; without both labels every text gets the same score."""
    kept = without_copies(texts)
    split = [words_of(texts[i]) for i in kept]
    toxic = np.asarray(toxic, float)[kept]
    model = ToxicityModel(telling_features(split, toxic))
    found = [windows(model.positions(words)) for words in split]
    found = [w if w is not None else np.zeros((1, WINDOW), np.int64) for w in found]
    owner = np.repeat(np.arange(len(found)), [len(w) for w in found])
    rows = np.concatenate(found) if found else np.zeros((0, WINDOW), np.int64)
    if not len(rows):
        return model
    features = _FeatureVectors(model)
    inputs = features.inputs()
    starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
    # Before the network has learnt anything, the strongest features pick the window.
    marks = (inputs[:, 0] + inputs[:, WIDTH])[rows].max(axis=1)
    weight = np.where(toxic > 0, 0.5 / max(toxic.sum(), 1), 0.5 / max((1 - toxic).sum(), 1))
    adam, rng = Adam(model.net | {"vectors": model.vectors}, 0.02), np.random.default_rng(1)
    for turn in range(passes):
        if turn >= passes // 6 and turn % 6 == 0:
            marks = model.window_scores(rows, inputs)
        top = np.lexsort((marks, owner))[np.r_[starts[1:], len(rows)] - 1]
        order = rng.permutation(len(top))
        for start in range(0, len(order), 256):
            pick = order[start:start + 256]
            chosen = rows[top[pick]]
            grads, of_inputs = gradients(model.net, inputs[chosen], np.ones(chosen.shape, bool), toxic[pick], weight[pick])
            adam.step(grads | {"vectors": features.gradient(chosen, of_inputs)})
            inputs = features.inputs()
    model.forget()
    return model


def toxicity_score(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """A text's toxicity from 0 to 1, over all overlapping windows of the whole text.

    Null, empty and wordless texts get the score of neutral words.
    """
    bound_batches(spark)
    shipped = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(sigmoid(shipped.value.scores([words_of(t) for t in batch])))

    return score(text.cast("string"))
