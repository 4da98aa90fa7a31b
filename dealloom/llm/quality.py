"""Text quality by pairwise ranking (Bradley-Terry).

A document's score is a weighted sum of simple measures of its text. The
weights are learnt from all pairs of a preferred and a rejected document: the
logistic loss of the difference of their scores, which depends on the measures'
differences alone. The pairs are never listed. Documents with nearly the same
score count together, so that sums over narrow ranges of scores give the loss of
all pairs and its derivatives, and each step reads the documents once.

The cut between good and poor is a quantile of the training scores, at the share
of poor documents, and scores are mapped to 0..1 around it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealloom.llm.recurrent import sigmoid
from dealloom.llm.shared import bound_batches, stored_table
from dealloom.llm.shingles import word_hashes

CUT = 0.3
# Ranges of scores for the sums over pairs, and for finding the quantile.
RANGES, FINE_RANGES = 512, 4096
STEPS = 60
PENALTY = 1e-4
MEASURES = ("letters", "capitals", "digits", "blanks", "stops", "bars", "symbols", "doubled_symbols",
            "word_length", "distinct_words", "same_as_last", "commonest_word", "repeated_lines", "length")

_CLASS = np.full(256, 6)
_CLASS[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = 0
_CLASS[range(ord("A"), ord("Z") + 1)] = 1
_CLASS[range(ord("0"), ord("9") + 1)] = 2
_CLASS[[*range(9, 14), 32]] = 3
_CLASS[[ord(c) for c in ".,;:?'\"-()"]] = 4
_CLASS[ord("|")] = 5


def measures(text: str | None) -> np.ndarray:
    """The measures of one text, all zero for a text without words."""
    words = word_hashes(text)
    out = np.zeros(len(MEASURES))
    if not len(words):
        return out
    codes = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    kind = _CLASS[codes]
    out[:7] = np.bincount(kind, minlength=7) / len(codes)
    out[7] = ((kind[1:] == 6) & (codes[1:] == codes[:-1])).mean() if len(codes) > 1 else 0
    counts = np.unique(words, return_counts=True)[1]
    lines = text.split("\n")
    out[8] = np.log(len(codes) / len(words))
    # Long texts repeat more words, so distinct words are measured against a power of the length.
    out[9] = np.log(len(counts)) / max(np.log(len(words)), 1)
    out[10] = (words[1:] == words[:-1]).mean() if len(words) > 1 else 0
    out[11] = counts.max() / len(words)
    out[12] = 1 - len(set(lines)) / len(lines)
    out[13] = np.log(len(words))
    return out


# Applies a function to the measures and labels of every block of documents and combines what it returns.
Gather = Callable[[Callable[[np.ndarray, np.ndarray], np.ndarray], np.ufunc], np.ndarray]
_UPPER = np.triu_indices(len(MEASURES))


class QualityModel:
    """Weights over standardised measures, and the mapping of scores to 0..1.

    ``gather`` reaches all training documents, labelled 1 if good and 0 if poor;
    ``poor_share`` is the share of poor documents to expect, by default that among them.
    """

    def __init__(self, gather: Gather, poor_share: float | None = None) -> None:
        sums = gather(lambda table, good: _sums(good, np.c_[np.ones(len(table)), table, table ** 2], 2), np.add)
        poor, liked = sums[:, 0]
        mean, square = np.split(sums[:, 1:].sum(axis=0) / max(poor + liked, 1), 2)
        # Rounded, as the last digits of these sums depend on the order of the documents.
        self.mean = mean.astype(np.float32).astype(float)
        self.spread = (np.sqrt(np.maximum(square - mean ** 2, 0)) + 1e-6).astype(np.float32).astype(float)
        self.weights, self.cut = np.zeros(len(MEASURES)), 0.0
        if poor and liked:
            self._rank(gather)
            share = poor / (poor + liked) if poor_share is None else poor_share
            self._place_cut(gather, np.array([share / poor, (1 - share) / liked]), share)

    def standard(self, table: np.ndarray) -> np.ndarray:
        """Measures in spreads from their mean, in steps so coarse that sums are exact in any order."""
        return np.round(np.clip((table - self.mean) / self.spread, -6, 6) * 1024) / 1024

    def scores(self, table: np.ndarray) -> np.ndarray:
        return sigmoid(self.standard(table) @ self.weights - self.cut + np.log(CUT / (1 - CUT)))

    def _rank(self, gather: Gather) -> None:
        """Newton's method on the mean loss of all pairs; a step that makes it worse is halved."""
        best, start, step, deviation = np.inf, self.weights, self.weights, 1.0
        for _ in range(STEPS):
            self.weights = start + step
            sums = gather(self._range_sums(self.weights, 6 * deviation), np.add)
            loss, slope, curve = _pair_loss(sums, self.weights)
            if loss > best:
                step = step / 2
            else:
                best, start, step = loss, self.weights, -np.linalg.solve(curve, slope)
            if np.abs(step).max() < 1e-3:
                break
            products = np.zeros((len(MEASURES),) * 2)
            products[_UPPER] = sums[:, 1 + len(MEASURES):].sum(axis=0) / sums[:, 0].sum()
            products = products + np.triu(products, 1).T
            deviation = np.sqrt(max((start + step) @ products @ (start + step), 1e-12))
        self.weights = start

    def _range_sums(self, weights: np.ndarray, reach: float) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Per label and range of scores: documents, their measures, and the products of these."""
        def sums(table: np.ndarray, good: np.ndarray) -> np.ndarray:
            x = self.standard(table)
            place = np.clip((x @ weights / reach + 1) / 2 * RANGES, 0, RANGES - 1).astype(np.int64)
            return _sums(place + RANGES * good, np.c_[np.ones(len(x)), x, x[:, _UPPER[0]] * x[:, _UPPER[1]]], 2 * RANGES)

        return sums

    def _place_cut(self, gather: Gather, weight: np.ndarray, share: float) -> None:
        """Narrow down the quantile of the scores; ``weight`` is that of a poor and of a good document."""
        high = 6 * np.abs(self.weights).sum() + 1
        low, before = -high, 0.0
        for _ in range(4):
            edges = np.linspace(low, high, FINE_RANGES + 1)

            def counts(table: np.ndarray, good: np.ndarray) -> np.ndarray:
                place = np.searchsorted(edges, self.standard(table) @ self.weights, "right") - 1
                inside = (place >= 0) & (place < FINE_RANGES)
                return _sums(place[inside], np.c_[good == 0, good == 1][inside], FINE_RANGES)

            shares = before + np.cumsum(gather(counts, np.add) @ weight)
            found = min(int(np.searchsorted(shares, share - 1e-9)), FINE_RANGES - 1)
            before = shares[found - 1] if found else before
            low, high = edges[found], edges[found + 1]

        def around(table: np.ndarray, good: np.ndarray) -> np.ndarray:
            scores = self.standard(table) @ self.weights
            return np.array([scores[scores < high].max(initial=-np.inf), -scores[scores >= high].min(initial=np.inf)])

        below, above = gather(around, np.maximum) * [1, -1]
        # Halfway to the next score, so that documents at the quantile itself are poor.
        self.cut = float((below + above) / 2 if np.isfinite(above) else below)


def _sums(index: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """The sum of the rows of ``values`` per index."""
    return np.stack([np.bincount(index, column, size) for column in values.T], axis=1)


def _pair_loss(sums: np.ndarray, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Mean loss over all pairs of a good and a poor document, with its first and second derivatives."""
    poor, good = (part[part[:, 0] > 0] for part in np.split(sums, 2))
    n, m = good[:, 0], poor[:, 0]
    x, y = good[:, 1:1 + len(MEASURES)], poor[:, 1:1 + len(MEASURES)]
    apart = (x @ weights / n)[:, None] - (y @ weights / m)[None, :]
    wrong, pairs = sigmoid(-apart), n.sum() * m.sum()
    bend = wrong * (1 - wrong)
    loss = n @ np.logaddexp(0, -apart) @ m / pairs + PENALTY / 2 * weights @ weights
    slope = (y.T @ (n @ wrong) - x.T @ (wrong @ m)) / pairs + PENALTY * weights
    own = np.zeros((len(MEASURES),) * 2)
    own[_UPPER] = (bend @ m) @ good[:, 1 + len(MEASURES):] + (n @ bend) @ poor[:, 1 + len(MEASURES):]
    across = x.T @ bend @ y
    curve = (own + np.triu(own, 1).T - across - across.T) / pairs + PENALTY * np.eye(len(MEASURES))
    return float(loss), slope, curve


def _table(rows: Iterable[np.ndarray]) -> np.ndarray:
    return np.array(list(rows), float).reshape(-1, len(MEASURES))


def train(texts: list[str | None], good: np.ndarray, poor_share: float) -> QualityModel:
    """Fit on labelled texts in memory; ``poor_share`` is the share of poor documents to expect."""
    table, good = _table(map(measures, texts)), np.asarray(good, np.int64)
    return QualityModel(lambda function, combine: function(table, good), poor_share)


def train_on_documents(measured: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on every document of ``measured`` that has a label in ``labels`` (``doc_id, label``: 1 good, 0 poor).

    Only sums over documents reach the driver, of a size that doesn't depend on their number.
    """
    known = labels.where("doc_id is not null and label in (0, 1)").select("doc_id", F.col("label").cast("long").alias("label"))
    learnt = stored_table(measured.join(known, "doc_id").select("measures", "label"), "quality-training")

    def gather(function: Callable[[np.ndarray, np.ndarray], np.ndarray], combine: np.ufunc) -> np.ndarray:
        def partial(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            found = reduce(combine, (function(_table(f["measures"]), f["label"].to_numpy()) for f in frames), nothing)
            yield pd.DataFrame({"sums": [found.tobytes()]})

        nothing = function(_table([]), np.zeros(0, np.int64))
        parts = learnt.mapInPandas(partial, "sums binary").rdd.map(lambda row: np.frombuffer(row.sums))
        return parts.treeReduce(combine).reshape(nothing.shape) if parts.getNumPartitions() else nothing

    return QualityModel(gather)


def measured_documents(docs: DataFrame) -> DataFrame:
    """The measures of every whole text of ``docs``: ``doc_id, measures``. Texts without words are measured as all zero."""
    bound_batches(docs.sparkSession)

    def rows(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"], "measures": [measures(t) for t in frame["text"]]})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInPandas(rows, "doc_id long, measures array<double>")


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Score every whole text of ``docs``, or its ``measures`` where they are known; returns ``doc_id, score`` with score from 0 to 1.

    Scores of at least ``CUT`` are good. Repeated rows and null ids come out as
    they went in; other columns are ignored.
    """
    def rows(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"], "score": model.scores(_table(frame["measures"]))})

    measured = docs if "measures" in docs.columns else measured_documents(docs)
    return measured.select("doc_id", "measures").mapInPandas(rows, "doc_id long, score double")
