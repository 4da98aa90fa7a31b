"""Sampled segmentations of texts into SentencePiece pieces, without repeats.

A text's segmentations are the paths through a lattice of pieces. Adding
independent Gumbel noise to every path's log probability and taking the k
highest gives k distinct samples without replacement. The lattice is searched
best-first without listing paths: the paths that leave a known path at one
point form a region, the highest noisy value in a region can be drawn from the
region's total probability alone, and the next sample lies in the region whose
value is highest. Pieces never span a blank, so texts meet in their words:
each distinct word's lattice is built once per batch, and those of the words
met first are kept for later batches.

Draws depend on the document's id and the place in its text, not on partitions.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealloom.llm.lattice import LONGEST, PieceTable, equal_lengths
from dealloom.llm.shared import bound_batches
from dealloom.llm.shingles import mix

SAMPLES = 2
# Piece probabilities fall with the rank in the vocabulary, as word counts do.
RANK_OFFSET = 50.0
BYTE_WEIGHT = 1e-9
# Texts are searched together up to about this many bytes.
BATCH_BYTES = 3_000_000
# Words stay in the graph for later texts while it has at most this many edges of 28 bytes.
KEPT_EDGES = 4_000_000
# Noise never exceeds NOISE, so regions with a log mass below -REACH are valued only where too few others exceed NOISE - REACH.
REACH, NOISE = 45.0, 40.0
_OFFSETS = np.array([0x9E3779B97F4A7C15, 0xD1B54A32D192ED03, 0x8CB92BA72F3D8DD7], np.uint64)


def uniform(seed: np.ndarray, place: np.ndarray, step: int) -> np.ndarray:
    """Numbers in (0, 1) that depend on nothing but the arguments."""
    bits = mix(seed + place.astype(np.uint64) * _OFFSETS[0] + _OFFSETS[1:2] * np.uint64(step))
    return ((bits >> np.uint64(12)).astype(np.float64) + 0.5) / (1 << 52)


class Vocabulary:
    """Pieces of a SentencePiece model as bytes, with ids and weights; every byte is a piece."""

    def __init__(self, model_path: str) -> None:
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=model_path)
        ids: dict[bytes, int] = {}
        single = {}
        for i in range(model.get_piece_size()):
            name = model.id_to_piece(i)
            if model.is_byte(i):
                single[bytes([int(name[3:5], 16)])] = i
            elif not (model.is_control(i) or model.is_unknown(i)):
                ids[name.replace("▁", " ").encode()] = i
        weights = [1 / (rank + RANK_OFFSET) for rank in range(len(ids))]
        rest = {piece: i for piece, i in single.items() if piece not in ids}
        self.ids = np.array([*ids.values(), *rest.values()], np.int32)
        self.weights = np.r_[weights / np.sum(weights), np.full(len(rest), BYTE_WEIGHT), 0]
        self.table = PieceTable([*ids, *rest])
        self.by_id = np.full(int(self.ids.max()) + 1, b"", object)
        self.by_id[self.ids] = self.table.pieces

    def decode(self, ids: np.ndarray) -> bytes:
        """The text behind a sequence of piece ids, without the blank put before it."""
        return b"".join(self.by_id[ids].tolist())[1:]


def _behind(values: np.ndarray, kept: int, added: np.ndarray) -> np.ndarray:
    """The first ``kept`` values and the added ones behind them, in the same memory if there is room."""
    room = values if values.base is None else values.base
    if kept + len(added) > len(room):
        room = np.empty((kept + len(added)) * 5 // 4, values.dtype)
        room[:kept] = values[:kept]
    room[kept:kept + len(added)] = added
    return room[:kept + len(added)]


class WordLattices:
    """Lattices of distinct words as one graph; each edge has its share of the paths' probability.

    The words of the first batches stay in the graph. Once it is full, each
    batch's other words take the place of those of the batch before.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.kept, self.kept_begin = pa.array([], pa.large_binary()), np.zeros(0, np.int64)
        self.first, self.shares, self.upto = np.zeros(1, np.int64), np.zeros(0), np.zeros(0)
        self.follows, self.pieces = np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.kept_edges = self.kept_nodes = 0

    def begins(self, words: pa.Array) -> np.ndarray:
        """The node at which each of some distinct words begins, with the blank before it."""
        known = pc.index_in(words, self.kept).fill_null(-1).to_numpy()
        new = np.flatnonzero(known < 0)
        begin = np.zeros(len(words), np.int64)
        begin[known >= 0] = self.kept_begin[known[known >= 0]]
        if len(new):
            added = words.take(pa.array(new))
            begin[new] = self._add([b" " + word for word in added.to_pylist()])
            if len(self.shares) <= KEPT_EDGES:
                self.kept = pa.concat_arrays([self.kept, added])
                self.kept_begin = np.r_[self.kept_begin, begin[new]]
                self.kept_edges, self.kept_nodes = len(self.shares), len(self.first) - 1
        return begin

    def _add(self, words: list[bytes]) -> np.ndarray:
        """Put the lattices of some words behind the kept ones; returns their first nodes."""
        vocabulary = self.vocabulary
        sizes = np.array([len(w) for w in words], np.int64)
        begin = np.r_[0, np.cumsum(sizes + 1)][:-1]
        nodes, follows, pieces, shares = [], [], [], []
        for own, codes in equal_lengths(words):
            start, end, piece = vocabulary.table.spans(codes)
            order = np.lexsort((end, start))
            start, end, piece = start[order], end[order], piece.T[order]
            length = codes.shape[1]
            ahead, share = np.zeros((length + 1, len(own))), vocabulary.weights[piece]
            ahead[length] = 1
            cuts = np.searchsorted(start, np.arange(length + 1))
            for i in range(length - 1, -1, -1):
                part = slice(cuts[i], cuts[i + 1])
                share[part] *= ahead[end[part]]
                total = share[part].sum(axis=0)
                share[part] /= total
                ahead[i] = total
                if i % 16 == 0:
                    ahead[i:i + vocabulary.table.longest + 1] /= total
            some = np.flatnonzero(share)
            edge, word = np.divmod(some.astype(np.uint32), np.uint32(len(own)))
            base = begin[own][word]
            nodes.append(base + start[edge])
            follows.append(base + end[edge])
            pieces.append(piece.reshape(-1)[some])
            shares.append(share.reshape(-1)[some])
        for base, word in zip(begin[sizes > LONGEST], [w for w in words if len(w) > LONGEST]):
            start, end, piece, share = vocabulary.table.shares(word, np.log(vocabulary.weights[:-1]))
            some = share > 0
            nodes.append(base + start[some])
            follows.append(base + end[some])
            pieces.append(piece[some])
            shares.append(share[some])
        node, share = np.concatenate(nodes), np.concatenate(shares)
        follow = np.concatenate(follows)
        # A node's likeliest edges come first, so most draws end at once; of equals, the shorter.
        unlikely = ((1 - share) * (1 << 21)).astype(np.int64)
        order = np.argsort(node << 32 | unlikely << 10 | (follow - node))
        node, share = node[order], share[order]
        first = np.r_[0, np.cumsum(np.bincount(node, minlength=int((sizes + 1).sum())))]
        sums = np.cumsum(share)
        upto = sums - np.r_[0, sums][first[node]]
        upto[first[node + 1] - 1] = 2
        edges, nodes = self.kept_edges, self.kept_nodes
        self.shares = _behind(self.shares, edges, share)
        self.upto = _behind(self.upto, edges, upto)
        self.follows = _behind(self.follows, edges, follow[order] + nodes)
        self.pieces = _behind(self.pieces, edges, np.concatenate(pieces)[order])
        self.first = _behind(self.first, nodes, first + edges)
        return begin + nodes

    def walk(self, nodes: np.ndarray, seeds: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sample a path from each node to the end of its word: edges in order, and how many each."""
        counts, steps = np.zeros(len(nodes), np.int64), []
        going = np.flatnonzero(self.first[nodes + 1] > self.first[nodes])
        at = nodes[going]
        while len(going):
            draw, edge = uniform(seeds[going], places[going], len(steps)), self.first[at]
            past = np.flatnonzero(self.upto[edge] < draw)
            while len(past):
                edge[past] += 1
                past = past[self.upto[edge[past]] < draw[past]]
            steps.append((going, edge))
            counts[going] += 1
            at = self.follows[edge]
            more = self.first[at + 1] > self.first[at]
            going, at = going[more], at[more]
        offset, edges = np.r_[0, np.cumsum(counts)], np.zeros(counts.sum(), np.int64)
        for step, (own, edge) in enumerate(steps):
            edges[offset[own] + step] = edge
        return edges, counts


def noisy(mass: np.ndarray, bound: np.ndarray, seed: np.ndarray, place: np.ndarray) -> np.ndarray:
    """The highest noisy value in regions of the given log mass, all below their text's current bound."""
    noise = -np.log(-np.log(uniform(seed, place, 1)))
    return -np.logaddexp(-bound, -(mass + noise))


class TextSearch:
    """The samples of one text found so far, and the regions that are left."""

    def __init__(self, words: np.ndarray, seed: np.uint64, salted: np.ndarray, bound: float, samples: int) -> None:
        self.words, self.seed, self.salted, self.bound, self.samples = words, seed, salted, bound, samples
        self.paths: list[dict] = []
        self.branch: tuple | None = None

    def add(self, graph: WordLattices, edges: np.ndarray, owner: np.ndarray, logs: np.ndarray, before: np.ndarray,
            values: np.ndarray) -> None:
        """Take in a sampled path; ``owner`` names each edge's word in the text, ``values`` what each edge left."""
        self.paths.append({"edges": edges, "owner": owner, "before": before, "log": float(logs.sum()),
                           "values": values, "taken": {}})
        if self.branch:
            path, at = self.branch
            path["taken"].setdefault(at, [int(path["edges"][at])]).append(int(edges[at]))
            rest = self._others(graph, path, at)[1].sum()
            mass = path["before"][at] + np.log(rest) if rest > 1e-12 else -np.inf
            salt = 2 + 2 * len(self.paths)
            path["values"][at] = noisy(np.array([mass]), self.bound, self.salted[salt:salt + 1], np.zeros(1))[0]

    @staticmethod
    def _others(graph: WordLattices, path: dict, at: int) -> tuple[np.ndarray, np.ndarray]:
        edge = int(path["edges"][at])
        node = np.searchsorted(graph.first, edge, side="right") - 1
        start, end = graph.first[node], graph.first[node + 1]
        shares = graph.shares[start:end].copy()
        for taken in path["taken"].get(at, [edge]):
            shares[taken - start] = 0
        return np.arange(start, end), shares

    def best(self) -> float:
        """The highest value left; -inf once all segmentations are found."""
        return max((float(p["values"].max()) for p in self.paths if len(p["values"])), default=-np.inf)

    def leave(self, graph: WordLattices) -> tuple[np.ndarray, np.ndarray, int]:
        """Choose the next sample's way up to where it leaves a known path: edges, their words, next node."""
        self.bound = self.best()
        path = next(p for p in self.paths if len(p["values"]) and p["values"].max() == self.bound)
        at = int(path["values"].argmax())
        edges, shares = self._others(graph, path, at)
        draw = uniform(np.array([self.seed]), np.array([len(self.paths)]), 2)[0] * shares.sum()
        chosen = edges[min(np.searchsorted(np.cumsum(shares), draw, side="right"), np.flatnonzero(shares)[-1])]
        self.branch = (path, at)
        return np.r_[path["edges"][:at], chosen], path["owner"][:at + 1], int(graph.follows[chosen])


def left_values(graph: WordLattices, searches: list[TextSearch], edges: list[np.ndarray],
                before: list[np.ndarray]) -> list[np.ndarray]:
    """Values of what each text's new path left wherever it chose an edge; nothing where it had no choice."""
    sizes = np.array([len(e) for e in edges])
    ends = np.cumsum(sizes)
    left = 1 - graph.shares[np.concatenate(edges)]
    with np.errstate(divide="ignore"):
        mass = np.concatenate(before) + np.log(np.where(left > 1e-12, left, 0))
    for search, start, end in zip(searches, ends - sizes, ends):
        if search.branch:
            mass[start:min(start + search.branch[1] + 1, end)] = -np.inf
    seeds = np.array([s.salted[1 + 2 * len(s.paths)] for s in searches])
    bounds = np.array([s.bound for s in searches])
    place = np.arange(len(mass)) - np.repeat(ends - sizes, sizes)
    return np.split(noisy(mass, np.repeat(bounds, sizes), np.repeat(seeds, sizes), place), ends[:-1])


def add_paths(graph: WordLattices, searches: list[TextSearch], edges: list[np.ndarray], owners: list[np.ndarray]) -> None:
    """Take in a newly sampled path of each text."""
    logs = np.split(np.log(graph.shares[np.concatenate(edges)]), np.cumsum([len(e) for e in edges])[:-1])
    before = [np.cumsum(own) - own for own in logs]
    near = [int(np.searchsorted(-b, REACH)) for b in before]
    values = left_values(graph, searches, [e[:n] for e, n in zip(edges, near)], [b[:n] for b, n in zip(before, near)])
    unsure = [i for i, search in enumerate(searches)
              if near[i] < len(edges[i]) and np.count_nonzero(values[i] >= NOISE - REACH) <= search.samples]
    if unsure:
        whole = left_values(graph, *([each[i] for i in unsure] for each in (searches, edges, before)))
        for i, own in zip(unsure, whole):
            values[i] = own
    for search, *path in zip(searches, edges, owners, logs, before, values):
        search.add(graph, *path)


def distinct_words(texts: list[bytes]) -> tuple[pa.Array, list[np.ndarray]]:
    """The distinct words of some texts, without the blank before each, and each text as positions among them."""
    parts = pc.split_pattern(pa.array(texts, pa.large_binary()), " ")
    words = parts.flatten().dictionary_encode()
    own = np.split(words.indices.to_numpy().astype(np.int64), parts.offsets.to_numpy()[1:-1])
    return words.dictionary, [w if text else w[:0] for w, text in zip(own, texts)]


def sample_segmentations(texts: list[bytes], seeds: np.ndarray, vocabulary: Vocabulary,
                         samples: int, graph: WordLattices | None = None) -> list[list[tuple[np.ndarray, float, float]]]:
    """For each text up to ``samples`` distinct segmentations: ids, log probability, inclusion probability.

    Fewer come back only if a text has no more. An empty text has one, without pieces.
    A ``graph`` of the same vocabulary spares the lattices of words that earlier calls met.
    """
    if not texts:
        return []
    words, own = distinct_words(texts)
    graph = graph or WordLattices(vocabulary)
    begin = graph.begins(words)
    salted = mix(seeds[:, None] + np.arange(2 * samples + 3, dtype=np.uint64))
    bounds = -np.log(-np.log(uniform(seeds, np.zeros(len(seeds)), 0)))
    searches = [TextSearch(*each, samples) for each in zip(own, seeds, salted, bounds.tolist())]
    empty = (np.zeros(0, np.int32), 0.0, 1.0)
    for turn in range(samples):
        active, heads = [], []
        for search in searches:
            if len(search.words) and (turn == 0 or search.best() > -np.inf):
                active.append(search)
                heads.append(search.leave(graph) if turn else (np.zeros(0, np.int64), np.zeros(0, np.int64), -1))
        if not active:
            break
        # The rest of the word where a sample branched off, then all words after it.
        first = [int(owner[-1]) if len(owner) else 0 for _, owner, _ in heads]
        places = [np.arange(at, len(s.words)) for s, at in zip(active, first)]
        nodes = np.concatenate([np.r_[node, begin[s.words[at + 1:]]] if node >= 0 else begin[s.words]
                                for s, at, (_, _, node) in zip(active, first, heads)])
        sizes = np.array([len(p) for p in places])
        keys = mix(np.array([s.seed for s in active], np.uint64) + _OFFSETS[2:] * np.uint64(turn + 1))
        edges, counts = graph.walk(nodes, np.repeat(keys, sizes), np.concatenate(places))
        owner = np.repeat(np.concatenate(places), counts)
        ends = np.cumsum(np.add.reduceat(counts, np.r_[0, np.cumsum(sizes)[:-1]]))
        add_paths(graph, active,
                  [np.concatenate([head, own]) for (head, _, _), own in zip(heads, np.split(edges, ends[:-1]))],
                  [np.concatenate([head, own]) for (_, head, _), own in zip(heads, np.split(owner, ends[:-1]))])
    out = []
    for search in searches:
        left = search.best()
        out.append([(vocabulary.ids[graph.pieces[p["edges"]]], p["log"],
                     float(-np.expm1(-np.exp(min(p["log"] - left, 50.0))))) for p in search.paths] or [empty])
    return out


def segmented_documents(docs: DataFrame, model_path: str, samples: int = SAMPLES) -> DataFrame:
    """Sample ``samples`` distinct segmentations of every whole text, and decode them again.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns a
    row per document and sample: ``sample`` (from 1, in the order of their noisy
    values), ``ids``, ``n_pieces``, ``log_prob``, ``inclusion`` (the probability
    that the sample is among those drawn, given the first value not drawn) and
    ``text_crc32`` of the decoded text. Texts with fewer segmentations give all
    they have. Null and empty texts give one empty segmentation. Equal ids with
    equal texts give equal samples; a null id is treated as 0. An empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    shipped = spark.sparkContext.broadcast(Vocabulary(model_path))

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shipped.value
        graph = WordLattices(vocabulary)
        for batch in batches:
            if not batch.num_rows:
                continue
            doc_ids, texts = batch.column(0), batch.column(1).fill_null(b"").to_pylist()
            seeds = mix(doc_ids.fill_null(0).to_numpy().astype(np.uint64))
            group = np.cumsum([len(t) for t in texts]) // BATCH_BYTES
            for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(group)) + 1):
                found = sample_segmentations([texts[i] for i in part], seeds[part], vocabulary, samples, graph)
                own = np.repeat(part, [len(each) for each in found])
                ranks = [rank for each in found for rank in range(1, len(each) + 1)]
                ids, logs, inclusions = zip(*(sample for each in found for sample in each))
                sizes = np.array([len(i) for i in ids], np.int32)
                yield pa.RecordBatch.from_arrays([
                    doc_ids.take(pa.array(own)), pa.array(ranks, pa.int32()),
                    pa.ListArray.from_arrays(np.r_[0, np.cumsum(sizes)].astype(np.int32), np.concatenate(ids)),
                    pa.array(sizes), pa.array(logs, pa.float64()), pa.array(inclusions, pa.float64()),
                    pa.array([zlib.crc32(vocabulary.decode(i)) for i in ids], pa.int64())],
                    ["doc_id", "sample", "ids", "n_pieces", "log_prob", "inclusion", "text_crc32"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("string").cast("binary").alias("text")).mapInArrow(
        rows, "doc_id long, sample int, ids array<int>, n_pieces int, log_prob double, inclusion double, text_crc32 long")
