"""Packing tokenized documents into sequences of a fixed length.

Pieces of equal length are interchangeable, so the packing is solved on the
histogram of lengths, which has no more entries than a sequence has tokens,
however many documents there are. From the longest length down, the gap that a
piece leaves is looked up among the sums of one, two and three available
lengths; a combination that fills it exactly is used up as often as the counts
allow. A gap that nothing fills exactly takes the longest piece that fits, and
what is still free after that is looked up again.

The pieces themselves stay where they are: each is numbered within its length
and finds its place from that number.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
import zlib
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealloom.llm.shared import bound_batches, stored_table

CAPACITY = 4096
END_ID = 1
# Word encodings that a worker remembers; most words of a text repeat.
REMEMBERED_WORDS = 500_000
# Texts that are encoded whole: with characters at which Python splits words but
# the tokenizer does not, marks whose joining depends on case, or special tokens ("<|").
_WHOLE = re.compile("[\x1c-\x1f\u0300-\u036f]")

PIECE_FIELDS = ("doc_id long, piece int, start long, length int, ids binary, ids_crc32 long, "
                "part int, spot long")
# A single stop or comma after a word is a token of its own, and is split off so
# that the word is found again without it.
_STOP = re.compile("([.,])(?<=[a-z].)(?=[ \\n]|$)")


class WordEncoder:
    """Encodes texts word by word, remembering words seen before.

    Equal to encoding the whole text for tokenizers that ignore case, drop white
    space and never join tokens across it.
    """

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        # Of each token, how long it is and whether a word ends with it.
        suffix = json.loads(tokenizer_json)["model"].get("end_of_word_suffix") or ""
        names = self.tokenizer.get_vocab()
        self.size, self.ends = np.zeros(max(names.values()) + 1, np.int64), np.zeros(max(names.values()) + 1, bool)
        for name, i in names.items():
            self.ends[i] = suffix and name.endswith(suffix)
            self.size[i] = len(name) - len(suffix) * self.ends[i]
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def _encode_joined(self, words: list[str]) -> list[bytes]:
        """Encode words as one text, which is faster, and part it by the words' lengths in bytes.

        If words don't end where their lengths say, each is encoded by itself.
        """
        text = " ".join(words)
        letters = np.frombuffer(unicodedata.normalize("NFC", text).lower().encode() + b" ", np.uint8)
        past = np.flatnonzero(letters == 32) - np.arange(len(words))
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        read = np.cumsum(self.size[ids])
        last = np.searchsorted(read, past)
        if not len(ids) or read[-1] != past[-1] or (read[last] != past).any() or not self.ends[ids[last]].all():
            return self._encode(words)
        data, cuts = ids.tobytes(), [0, *(4 * last + 4).tolist()]
        return [data[a:b] for a, b in zip(cuts, cuts[1:])]

    def _learn(self, words: set[str]) -> None:
        """Make sure that ``words`` are known; words unused for long are forgotten."""
        if len(self.known) > REMEMBERED_WORDS // 2:
            self.known, self.older = {}, self.known
        new = []
        for word in words.difference(self.known):
            if (ids := self.older.get(word)) is None:
                new.append(word)
            else:
                self.known[word] = ids
        whole = [text for text in new if " " in text]
        new = [word for word in new if " " not in word]
        for some, encode in ((new, self._encode_joined), (whole, self._encode)):
            for start in range(0, len(some), 1_000):
                part = some[start:start + 1_000]
                self.known.update(zip(part, encode(part)))

    def ids(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        # Bytes change case in A-Z alone.
        words = [[t] if "<|" in t or _WHOLE.search(t) else _STOP.sub(r" \1", t.encode().lower().decode()).split() for t in texts]
        self._learn(set().union(*words))
        return [b"".join(map(self.known.__getitem__, text)) for text in words]


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder per worker, so later tasks find the words of earlier ones."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(tokenizer_json)


def _pieces(tokenizer, capacity: int, end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    def rows(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(tokenizer.value)
        part, seen = TaskContext.get().partitionId(), Counter()
        for frame in frames:
            out = []
            texts = ["" if t is None else t for t in frame["text"]]
            for doc_id, ids in zip(frame["doc_id"], encoder.ids(texts)):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at:at + 4 * capacity]
                    length = len(own) // 4
                    out.append((doc_id, piece, at // 4, length, own, zlib.crc32(own), part, seen[length]))
                    seen[length] += 1
            yield pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids", "ids_crc32", "part", "spot"])

    return rows


def exact_filling(gap: int, left: np.ndarray) -> tuple[int, ...]:
    """One, two or three available lengths that sum to ``gap``, or nothing.

    Of several pairs, the one that can be used most often is taken.
    """
    if gap < len(left) and left[gap]:
        return (gap,)
    lengths = np.flatnonzero(left)
    if not len(lengths) or 3 * int(lengths[-1]) < gap:
        return ()

    def pair(total: int) -> tuple[int, ...]:
        a = lengths[(2 * lengths <= total) & (total - lengths < len(left))]
        uses = np.where(2 * a == total, left[a] // 2, np.minimum(left[a], left[total - a]))
        return (int(total - a[uses.argmax()]), int(a[uses.argmax()])) if len(a) and uses.max() > 0 else ()

    if found := pair(gap):
        return found
    for first in lengths[(lengths < gap - 1) & (3 * lengths >= gap)][::-1].tolist():
        left[first] -= 1
        found = pair(gap - first)
        left[first] += 1
        if found:
            return (first, *found)
    return ()


def fill_patterns(counts: np.ndarray, capacity: int) -> list[tuple[Counter, int]]:
    """Lengths that share a sequence, and how many sequences to fill that way.

    ``counts[n]`` is the number of pieces of length n; all of them are used.
    """
    left, patterns = counts.astype(np.int64), []
    while len(lengths := np.flatnonzero(left)):
        pattern, gap = Counter([int(lengths[-1])]), capacity - int(lengths[-1])
        rest = left.copy()
        rest[lengths[-1]] -= 1
        while gap:
            chosen = exact_filling(gap, rest)
            if not chosen:
                fitting = np.flatnonzero(rest[:gap + 1])
                if not len(fitting):
                    break
                chosen = (int(fitting[-1]),)
            for length in chosen:
                pattern[length] += 1
                rest[length] -= 1
                gap -= length
        times = min(int(left[length]) // uses for length, uses in pattern.items())
        for length, uses in pattern.items():
            left[length] -= times * uses
        patterns.append((pattern, times))
    return patterns


def _places(patterns: list[tuple[Counter, int]]) -> list[tuple[int, ...]]:
    """For runs of equally long pieces, by number: where the run's places begin."""
    used, sequence, rows = Counter(), 0, []
    for pattern, times in patterns:
        offset = 0
        for length, uses in pattern.items():
            rows.append((length, used[length], used[length] + times * uses, uses, sequence, offset))
            used[length] += times * uses
            offset += length * uses
        sequence += times
    return rows


def packed_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Tokenize documents and pack them into few sequences of ``capacity`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``tokenizer_path`` names a tokenizer file that ignores case and whose tokens
    never span white space; it is read by the driver. Each document is followed by ``end_id``;
    null, empty and blank texts are that id alone. Documents longer than a
    sequence are cut. Returns one row per piece: ``doc_id``, ``piece``,
    ``start`` (ids of the document before it), ``length``, ``ids`` (unsigned
    32-bit, little-endian), ``ids_crc32``, ``sequence_id`` and ``offset``.
    Repeated rows are packed as often as they come; a null doc_id is kept. An
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = spark.sparkContext.broadcast(file.read())
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = stored_table(texts.mapInPandas(_pieces(tokenizer, capacity, end_id), PIECE_FIELDS), "pieces")

    by_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    places = spark.createDataFrame(
        _places(fill_patterns(counts, capacity)) or [(0,) * 6],
        "length int, first long, past long, uses long, sequence long, from_offset long")

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = by_part.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    number = F.col("before") + F.col("spot")
    step = F.col("number") - F.col("first")
    return (pieces.join(begins, ["length", "part"]).withColumn("number", number)
            .join(F.broadcast(places), "length").where("number >= first and number < past")
            .select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids", "ids_crc32",
                    (F.col("sequence") + F.floor(step / F.col("uses"))).alias("sequence_id"),
                    (F.col("from_offset") + step % F.col("uses") * F.col("length")).alias("offset")))
