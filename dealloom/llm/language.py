"""Language identification by unigram models over a public piece vocabulary.

Each language has its own piece probabilities. A word may be cut into pieces in
many ways, and a language's probability of the word is the sum over all of
them, computed by a forward pass. The probabilities are learnt by expectation
maximisation over the same sums. Words are looked at without case, digits and
marks, so layout noise does not sway the result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from dealloom.llm.lattice import LONGEST, PieceTable, equal_lengths
from dealloom.llm.shared import bound_batches

UNDETERMINED = "und"
ROUNDS = 4
# Pieces seen less often than this in a language count as seen this often.
FLOOR = 0.05
# Keeps sums over long words within the range of doubles; divided out again.
SCALE = 64.0
REMEMBERED_WORDS = 400_000
_WORD = re.compile(r"[^\W\d_]+")


def letters_of(text: str | None) -> list[str]:
    """The words of a text in small letters; numbers written as letters, such as fractions, are none."""
    words = _WORD.findall(text.lower()) if text else []
    return [w for w in words if w.isascii() or any(map(str.isalpha, w))]


def public_pieces(model_path: str) -> list[bytes]:
    """The pieces of a SentencePiece model as bytes, blanks as spaces, and every single byte.

    Pieces that no word in small letters can hold are left out, as they never match.
    """
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=model_path)
    names = (model.id_to_piece(i) for i in range(model.get_piece_size())
             if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    pieces = {name.replace("▁", " ") for name in names}
    fitting = {p.encode() for p in pieces if p == " " or _WORD.fullmatch(p.removeprefix(" ")) and p == p.lower()}
    return sorted(fitting | {bytes([b]) for b in range(256)})


class LanguageModel:
    """Piece probabilities per language over one vocabulary."""

    def __init__(self, pieces: list[bytes], words: dict[str, Counter]) -> None:
        self.table, self.languages = PieceTable(pieces), sorted(words)
        # The last row stands for spans that are no piece.
        self.weights = np.full((len(pieces) + 1, len(self.languages)), 1 / len(pieces))
        self.weights[-1] = 0
        self.known: dict[str, int] = {}
        self.found: list[np.ndarray] = []
        for _ in range(ROUNDS):
            counts = np.zeros_like(self.weights)
            for column, language in enumerate(self.languages):
                own = words[language]
                self._expect(list(own), np.array(list(own.values()), float), column, counts)
            counts[:-1] += FLOOR
            counts[-1] = 0
            self.weights = counts / counts.sum(axis=0)

    def _expect(self, words: list[str], times: np.ndarray, column: int, counts: np.ndarray) -> None:
        """Add how often each piece is expected in ``words`` to a language's counts."""
        strings = [b" " + word.encode() for word in words]
        weights = self.weights[:, column] * SCALE ** np.r_[[len(p) for p in self.table.pieces], 0]
        for own, codes in equal_lengths(strings):
            start, end, piece = self.table.spans(codes)
            chance = weights[piece]
            ahead, behind = np.zeros((2, len(own), codes.shape[1] + 1))
            ahead[:, 0] = behind[:, -1] = 1
            for k in range(len(start)):
                ahead[:, end[k]] += ahead[:, start[k]] * chance[:, k]
            for k in np.lexsort((end, start))[::-1]:
                behind[:, start[k]] += behind[:, end[k]] * chance[:, k]
            share = ahead[:, start] * chance * behind[:, end] / ahead[:, -1:] * times[own][:, None]
            counts[:, column] += np.bincount(piece.ravel() % len(counts), share.ravel(), len(counts))
        for string, n in zip(strings, times):
            if len(string) > LONGEST:
                start, end, piece, share = self.table.shares(string, np.log(self.weights[:-1, column]))
                reached = np.zeros(len(string) + 1)
                reached[0] = n
                for k in range(len(start)):
                    share[k] *= reached[start[k]]
                    reached[end[k]] += share[k]
                counts[:, column] += np.bincount(piece, share, len(counts))

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Each word's log probability in each language, over all segmentations."""
        strings = [b" " + word.encode() for word in words]
        weights = self.weights * SCALE ** np.r_[[len(p) for p in self.table.pieces], 0][:, None]
        out = np.zeros((len(words), len(self.languages)))
        for own, codes in equal_lengths(strings):
            start, end, piece = self.table.spans(codes)
            length = codes.shape[1]
            sums, scaled = np.zeros((length + 1, len(own), len(self.languages))), np.zeros((len(own), 1))
            sums[0] = 1
            for k in range(len(start)):
                hit = np.flatnonzero(piece[:, k] >= 0)
                sums[end[k], hit] += sums[start[k], hit] * weights[piece[hit, k]]
                if end[k] % 32 == 0 and start[k] == end[k] - 1:
                    top = sums[end[k]].max(axis=1, keepdims=True)
                    sums[max(0, end[k] - self.table.longest):end[k] + 1] /= top
                    scaled += np.log(top)
            out[own] = np.log(sums[length]) + scaled - length * np.log(SCALE)
        for i, string in enumerate(strings):
            if len(string) > LONGEST:
                out[i] = self.table.log_sums(string, np.log(self.weights[:-1]))
        return out

    def text_scores(self, texts: list[list[str]]) -> np.ndarray:
        """The log probability of each word sequence in each language."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known, self.found = {}, []
        new = list(set().union(*texts).difference(self.known))
        if new:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.found.append(self.word_scores(new))
            self.found = [np.concatenate(self.found)]
        scores = np.zeros((len(texts), len(self.languages)))
        for i, words in enumerate(texts):
            if words:
                scores[i] = self.found[0][np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))].sum(axis=0)
        return scores


def train(texts: list[str | None], languages: list[str], model_path: str) -> LanguageModel:
    """Fit one model per language that occurs in ``languages``."""
    words: dict[str, Counter] = {}
    for text, language in zip(texts, languages):
        words.setdefault(language, Counter()).update(letters_of(text))
    return LanguageModel(public_pieces(model_path), {k: v for k, v in words.items() if v})


def language_of(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """A whole text's language, as a struct of ``lang_pred`` and ``score``.

    The score is the language's share of the text's probability over all learnt
    languages. Texts that are null or hold no letter get ``und`` and score 0, as
    do all texts if no language was learnt.
    """
    bound_batches(spark)
    shipped = spark.sparkContext.broadcast(model)
    names = np.array([*model.languages, UNDETERMINED], object)

    @F.pandas_udf("lang_pred string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [letters_of(t) for t in batch]
            known = np.array([bool(t) for t in texts], bool) & (len(names) > 1)
            best, share = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            if known.any():
                scores = shipped.value.text_scores(texts)
                scores = np.exp(scores - scores.max(axis=1, keepdims=True))
                best = np.where(known, scores.argmax(axis=1), best)
                share = np.where(known, 1 / scores.sum(axis=1), 0)
            yield pd.DataFrame({"lang_pred": names[best], "score": share})

    return identify(text.cast("string"))
