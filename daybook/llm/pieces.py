"""Encoding texts into the pieces of a SentencePiece vocabulary, with the N best segmentations.

A text is a lattice of pieces.  No piece crosses from one word into the next,
so the lattice falls apart into words, and each distinct word of a slice is
solved once: a forward Viterbi pass gives every node the best score of a path
that leads to it.  An A-star search backward from the end then uses these
scores as its heuristic.  They are exact, so segmentations come out in order.

Long words, as in languages written without spaces, are cut wherever no piece
crosses, and a very long text is solved in parts that meet at such places, so
memory stays bounded.  The result is the same.

A space before a word belongs to its piece.  Characters outside the vocabulary
are encoded byte by byte, so decoding gives back every text exactly.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.arrays import TextSlice, running_hash, span_hash, text_slices
from daybook.llm.tables import read_table, text_of

N_BEST = 3
#: Texts are encoded in slices of so many bytes; encoding one takes over a hundred times its size in memory.
SLICE_BYTES = 1 << 19
#: Longer texts are solved in parts of at most so many bytes, if no longer stretch is without a place to cut.
PART_BYTES = 1 << 20
#: Words longer than this are looked through for places to cut.
LONG_WORD = 64
_SPACE = 0x20
_CODES = np.random.default_rng(77).integers(1, 2**63, 256, dtype=np.uint64)
_SLOTS = 1 << 20


class Vocabulary:
    """Pieces as bytes with their scores, and hash tables to find them by.

    A byte on its own scores less than any piece.  Pieces with a space after
    another character are left out.
    """

    def __init__(self, pieces: list[bytes | None], scores: list[float], byte_ids: list[int]) -> None:
        self.pieces = pieces
        self.scores = np.array(scores, np.float64)
        self.byte_ids = np.array(byte_ids, np.int32)
        usable = [i for i, p in enumerate(pieces) if p and i not in set(byte_ids) and b" " not in p.lstrip(b" ")]
        # Some vocabularies put single characters out of the others' reach; here they rank just below them.
        merged = self.scores[[i for i in usable if len(pieces[i].decode()) > 1]]
        self.scores = np.maximum(self.scores, merged.min(initial=0.0) - 1)
        self.byte_score = float(self.scores[usable].min(initial=0.0)) - 10
        self.scores[self.byte_ids] = self.byte_score
        self.longest = max([len(pieces[i]) for i in usable], default=1)
        data = np.frombuffer(b"".join(pieces[i] for i in usable), np.uint8)
        ends = np.cumsum([len(pieces[i]) for i in usable], dtype=np.int64)
        starts = np.concatenate(([0], ends[:-1])) if usable else ends
        self.hashes = np.zeros(len(pieces), np.uint64)
        self.hashes[usable] = span_hash(running_hash(data, _CODES), starts, ends)
        # Pieces whose slot is taken go to a second table, and so on.
        self.tables, left = [], np.array(usable, np.int32)
        while len(left):
            table = np.full(_SLOTS, -1, np.int32)
            slots = (self.hashes[left] >> np.uint64(20 * (len(self.tables) % 3))) & np.uint64(_SLOTS - 1)
            table[slots] = left
            left = left[table[slots] != left]
            self.tables.append(table)

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = range(model.get_piece_size())
        byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        pieces = [None if model.is_control(i) or model.is_unknown(i) else model.id_to_piece(i).replace("▁", " ").encode() for i in size]
        for byte, i in enumerate(byte_ids):
            pieces[i] = bytes([byte])
        return cls(pieces, [model.get_score(i) for i in size], byte_ids)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Ids of the pieces with these hashes, or -1."""
        found = np.full(len(hashes), -1, np.int32)
        for k, table in enumerate(self.tables):
            at = table[(hashes >> np.uint64(20 * (k % 3))) & np.uint64(_SLOTS - 1)]
            found = np.where((at >= 0) & (self.hashes[at] == hashes), at, found)
        return found

    def spell(self, ids: np.ndarray) -> bytes:
        return b"".join([self.pieces[i] for i in ids.tolist()])

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` were encoded from."""
        return self.spell(ids)[1:].decode()

    def free_places(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Places within the spans of ``data`` that no piece inside the same span crosses."""
        if not len(starts):
            return starts
        lengths = ends - starts
        at = np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
        since = np.repeat(starts, lengths)
        inner, sums = at[at > since], running_hash(data, _CODES)
        crossed = np.zeros(len(data) + 1, np.int64)
        for back in range(1, self.longest):
            near = at - back >= since
            at, since = at[near], since[near]
            last = at[self.find(span_hash(sums, at - back, at + 1)) >= 0]
            crossed[: len(data)] += np.bincount(last - back + 1, minlength=len(data))
            crossed -= np.bincount(last + 1, minlength=len(data) + 1)
        return inner[np.cumsum(crossed)[inner] == 0]


@dataclass
class Lattice:
    """The pieces of distinct words.  Word ``w`` has nodes ``first[w]`` to ``first[w] + length[w]``.

    Edges are listed by the node that they enter: those of node ``i`` are
    ``entry[i]`` to ``entry[i + 1]``, each with the node before it, its piece
    and its score.
    """

    first: np.ndarray
    length: np.ndarray
    entry: np.ndarray
    before: np.ndarray
    piece: np.ndarray
    score: np.ndarray
    forward: np.ndarray

    def edges(self, node: int) -> list[tuple[int, int, float]]:
        here = slice(self.entry[node], self.entry[node + 1])
        return list(zip(self.before[here].tolist(), self.piece[here].tolist(), self.score[here].tolist(), strict=True))

    def n_best(self, words: list[int], n: int) -> list[tuple[float, list[tuple[int, int]]]]:
        """The best ``n`` ways to segment ``words`` one after another, as scores and (place, piece) paths."""
        ends = [int(self.first[w] + self.length[w]) for w in words]
        most = float(self.forward[ends].sum())
        # A path is ranked by what it has lost against the best way to each of its nodes: exactly
        # nothing on the best path.  Of equal ones the newest is followed, straight to its end.
        heap = [(0.0, 0, len(words) - 1, ends[-1], None)] if words else []
        found, tick = [], 0
        while heap and len(found) < n:
            lost, _, place, node, path = heapq.heappop(heap)
            start = int(self.first[words[place]])
            if node == start:
                if place == 0:
                    pieces = []
                    while path:
                        pieces.append(path[0])
                        path = path[1]
                    found.append((most - lost, pieces))
                    continue
                place, node = place - 1, ends[place - 1]
            here = float(self.forward[node])
            for back, piece, gain in self.edges(node):
                tick -= 1
                loss = here - (float(self.forward[back]) + gain)
                heapq.heappush(heap, (lost + loss, tick, place, back, ((place, piece), path)))
        return found


def _viterbi(place: np.ndarray, entry: np.ndarray, before: np.ndarray, score: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each node the best and second-best score of a path from its word's start, and the best one's edge.

    ``place`` is a node's distance from the start.  All words advance together,
    one byte at a time.
    """
    best, second = np.zeros(len(place)), np.full(len(place), -np.inf)
    edge = np.zeros(len(place), np.int64)
    kind = np.uint16 if place.max(initial=0) < 1 << 16 else np.int64
    by_place = np.argsort(place.astype(kind), kind="stable")
    cuts = np.searchsorted(place[by_place], np.arange(1, place.max(initial=0) + 2))
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
        nodes = by_place[a:b]
        sizes = entry[nodes + 1] - entry[nodes]
        starts = np.cumsum(sizes) - sizes
        edges = np.arange(starts[-1] + sizes[-1]) + np.repeat(entry[nodes] - starts, sizes)
        total = best[before[edges]] + score[edges]
        top = np.maximum.reduceat(total, starts)
        hits = np.flatnonzero(total == np.repeat(top, sizes))
        hits = hits[np.searchsorted(hits, starts)]
        total[hits] = second[before[edges[hits]]] + score[edges[hits]]
        best[nodes], edge[nodes], second[nodes] = top, edges[hits], np.maximum.reduceat(total, starts)
    return best, second, edge


@dataclass
class Encoded:
    """Best piece ids of a slice's documents end to end, and each document's N best segmentations.

    A segmentation is its score and its changes to the best ids, in order:
    (first id replaced, number of ids replaced, new ids).  ``exact`` tells
    whether a document's pieces spell it.
    """

    ids: np.ndarray
    bounds: np.ndarray
    n_best: list[list[Segmentation]]
    exact: list[bool]


Segmentation = tuple[float, list[tuple[int, int, list[int]]]]


def encode_slice(part: TextSlice, vocabulary: Vocabulary, n_best: int, opening: bool = True) -> Encoded:
    """Encode every document.  Without ``opening`` they continue texts, and no space is put before them."""
    sizes = np.diff(part.bounds)
    filled = (sizes > 0) & opening
    bounds = np.concatenate(([0], np.cumsum(sizes + filled)))
    data = np.full(bounds[-1], _SPACE, np.uint8)
    inside = np.ones(len(data), bool)
    inside[bounds[:-1][filled]] = False
    data[inside] = part.data
    starts = data == _SPACE
    starts[1:] &= data[:-1] != _SPACE
    starts[bounds[:-1][sizes > 0]] = True
    starts = np.flatnonzero(starts)
    ends = np.append(starts[1:], len(data)) if len(starts) else starts
    long = ends - starts > LONG_WORD
    if long.any():
        starts = np.sort(np.concatenate((starts, vocabulary.free_places(data, starts[long], ends[long]))))
        ends = np.append(starts[1:], len(data))
    _, first, word = np.unique(span_hash(running_hash(data, _CODES), starts, ends), return_index=True, return_inverse=True)

    # Every distinct word once, with a node before it and after each of its bytes.
    length = ends[first] - starts[first]
    node = np.concatenate(([0], np.cumsum(length + 1)))
    letters = np.zeros(node[-1], np.uint8)
    place = np.arange(node[-1]) - np.repeat(node[:-1], length + 1)
    real = place > 0
    letters[real] = data[(np.repeat(starts[first], length + 1) + place - 1)[real]]
    sums = running_hash(letters, _CODES)
    entered, pieces, spans = [], [], []
    at = np.flatnonzero(real)
    for k in range(vocabulary.longest):
        at = at[place[at] > k]
        found = vocabulary.find(span_hash(sums, at - k, at + 1))
        if k == 0:
            found = np.where(found < 0, vocabulary.byte_ids[letters[at]], found)
        known = found >= 0
        entered.append(at[known])
        pieces.append(found[known])
        spans.append(np.full(len(entered[-1]), k + 1))
    into = np.concatenate(entered)
    order = np.argsort(into, kind="stable")
    into, piece = into[order], np.concatenate(pieces)[order]
    before = into - np.concatenate(spans)[order]
    score = vocabulary.scores[piece]
    entry = np.concatenate(([0], np.cumsum(np.bincount(into, minlength=node[-1]))))
    forward, second, edge = _viterbi(place, entry, before, score)
    lattice = Lattice(node[:-1], length, entry, before, piece, score, forward)
    last = node[:-1] + length
    gap = forward[last] - second[last]

    on_path = np.zeros(node[-1], bool)
    now = last
    while len(now):
        on_path[now] = True
        now = before[edge[now]]
        now = now[place[now] > 0]
    path = np.flatnonzero(on_path)
    best = piece[edge[path]]
    cuts = np.searchsorted(path, node)
    counts = np.diff(cuts)[word]
    offsets = np.concatenate(([0], np.cumsum(counts)))
    ids = best[np.arange(offsets[-1]) + np.repeat(cuts[:-1][word] - offsets[:-1], counts)]
    word_bounds = np.searchsorted(starts, bounds)
    totals = np.concatenate(([0.0], np.cumsum(forward[last][word])))

    ranked, exact = [], []
    for doc, (a, b) in enumerate(zip(word_bounds[:-1].tolist(), word_bounds[1:].tolist(), strict=True)):
        # Only the words with the closest runners-up can change in the N best segmentations.
        gaps = gap[word[a:b]]
        some = np.argpartition(gaps, n_best - 2)[: n_best - 1] if len(gaps) >= n_best > 1 else np.arange(len(gaps))
        some = np.sort(some).tolist()
        chosen = [int(word[a + i]) for i in some]
        found = lattice.n_best(chosen, n_best)
        rest = float(totals[b] - totals[a]) - (found[0][0] if found else 0.0)
        segmentations = []
        for score, path in found:
            changes = []
            for k, i in enumerate(some):
                new = [p for at, p in path if at == k]
                old = ids[offsets[a + i] : offsets[a + i + 1]].tolist()
                if new != old:
                    changes.append((int(offsets[a + i] - offsets[a]), len(old), new))
            segmentations.append((rest + score, changes))
        ranked.append(segmentations)
        exact.append(vocabulary.spell(ids[offsets[a] : offsets[b]]) == data[bounds[doc] : bounds[doc + 1]].tobytes())
    return Encoded(ids, offsets[word_bounds], ranked, exact)


def _join_segmentations(left: list[Segmentation], right: list[Segmentation], shift: int, n_best: int) -> list[Segmentation]:
    """The N best ways to segment two parts, whose second has its ids from ``shift`` on."""
    both = [
        (a + b, first + [(at + shift, size, new) for at, size, new in second]) for a, first in left for b, second in right
    ]
    return sorted(both, key=lambda x: -x[0])[:n_best]


def encode_long(data: np.ndarray, vocabulary: Vocabulary, n_best: int) -> Encoded:
    """Encode one very long text in parts that end where no piece crosses."""
    ids, ranked, exact, at, count = [], [(0.0, [])], True, 0, 0
    while at < len(data):
        size, to = PART_BYTES, len(data)
        while at + size < len(data):
            window = data[at : at + size]
            cuts = np.flatnonzero((window[1:] == _SPACE) & (window[:-1] != _SPACE)) + 1
            if not len(cuts):
                # A piece may reach beyond the window, so its last places are not known to be free.
                cuts = vocabulary.free_places(window, np.array([0]), np.array([size]))
                cuts = cuts[cuts <= size - vocabulary.longest]
            if len(cuts):
                to = at + int(cuts[-1])
                break
            size *= 2
        part = encode_slice(TextSlice(0, data[at:to], np.array([0, to - at])), vocabulary, n_best, opening=at == 0)
        ids.append(part.ids)
        ranked = _join_segmentations(ranked, part.n_best[0], count, n_best)
        exact, at, count = exact and part.exact[0], to, count + len(part.ids)
    return Encoded(np.concatenate(ids), np.array([0, count]), [ranked], [exact])


_SEGMENTATIONS = "array<struct<score: double, changes: array<struct<start: int, length: int, piece_ids: array<int>>>>>"
_SEGMENTATIONS_ARROW = pa.list_(
    pa.struct([
        ("score", pa.float64()),
        ("changes", pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("piece_ids", pa.list_(pa.int32()))]))),
    ])
)


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, n_best: int = N_BEST, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``id_column``, the best ``piece_ids``, the N best ``segmentations`` with their ``scores``, and ``exact``.

    A segmentation lists only where it differs from the best ids; see
    ``segmentation``.  ``exact`` tells that decoding gives the text back.  A
    short text can have fewer than N segmentations; a null or empty one has
    no pieces and no scores.  Repeated rows are encoded alike; an empty table
    gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch["text"], SLICE_BYTES):
                alone = len(part) == 1 and len(part.data) > PART_BYTES
                found = encode_long(part.data, shared.value, n_best) if alone else encode_slice(part, shared.value, n_best)
                ranked = [
                    [{"score": score, "changes": [dict(zip(("start", "length", "piece_ids"), c)) for c in changes]} for score, changes in x]
                    for x in found.n_best
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["id"].slice(part.first, len(part)),
                        pa.ListArray.from_arrays(pa.array(found.bounds, pa.int32()), pa.array(found.ids)),
                        pa.array([[score for score, _ in x] for x in found.n_best], pa.list_(pa.float64())),
                        pa.array(found.exact, pa.bool_()),
                        pa.array(ranked, _SEGMENTATIONS_ARROW),
                    ],
                    ["id", "piece_ids", "scores", "exact", "segmentations"],
                )

    rows = docs.select(F.col(id_column).alias("id"), text_of(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, piece_ids array<int>, scores array<double>, exact boolean, segmentations {_SEGMENTATIONS}"
    return rows.mapInArrow(encode, schema).withColumnRenamed("id", id_column)


def segmentation(rank: int) -> Column:
    """All piece ids of an encoded text's ``rank``-th best segmentation, from 1; null if it has fewer."""
    changes = F.reverse(F.get("segmentations", F.lit(rank - 1))["changes"])

    def put(ids: Column, change: Column) -> Column:
        after = change["start"] + change["length"]
        return F.concat(F.slice(ids, 1, change["start"]), change["piece_ids"], F.slice(ids, after + 1, F.size(ids)))

    return F.aggregate(changes, F.col("piece_ids"), put)


def decode_texts(encoded: DataFrame, vocabulary: Vocabulary, id_column: str = "doc_id", ids_column: str = "piece_ids") -> DataFrame:
    """``id_column`` and ``text`` of every row of piece ids; without ids, null included, the text is empty."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [shared.value.decode(np.array(ids.as_py() or [], np.int32)) for ids in batch["ids"]]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(texts, pa.string())], ["id", "text"])

    rows = encoded.select(F.col(id_column).alias("id"), F.col(ids_column).alias("ids"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(decode, f"id {kind}, text string").withColumnRenamed("id", id_column)


def default_vocabulary() -> Vocabulary:
    """The 32,000-piece vocabulary in the folder that TOKENIZER_DIR names."""
    return Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """All documents encoded, with the scores of the three best segmentations."""
    encoded = encode_texts(read_table(spark, folder, "documents"), default_vocabulary())
    return encoded.withColumn("n_pieces", F.size("piece_ids").cast("long"))
