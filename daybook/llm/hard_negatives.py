"""Hard negatives: rows of other labels that score almost as high as an anchor's own.

Anchors are joined to a spanning tree by their shortest distances.  A
candidate's score with an anchor lies within (distance to the parent anchor)
x (length of the candidate) of its score with the parent.  Walking the tree
therefore bounds all scores of an anchor, and only candidates whose bounds
reach into the wanted window are scored again.

Anchors are handled in blocks of bounded size.  Each block is sent to all
tasks, which read the candidates where they lie and keep the best few per
anchor; the candidates are never shuffled for it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.llm.tables import read_table, stored
from daybook.llm.vectors import as_matrix, is_complete, whole_numbers

#: Anchors sent to the tasks together, about; the broadcast holds their vectors and best rows.
ANCHORS_AT_ONCE = 2048
#: Candidates scored at once.
CANDIDATES_AT_ONCE = 8192
RESULT_SCHEMA = "anchor_id {0}, positive_id {0}, rank int, negative_id {0}, positive_score bigint, negative_score bigint"


@dataclass
class AnchorTree:
    """A spanning tree of anchors; ``order`` names parents before children, -1 is the root's parent."""

    vectors: np.ndarray
    order: list[int]
    parent: np.ndarray
    edge: np.ndarray


def spanning_tree(vectors: np.ndarray) -> AnchorTree:
    """The minimum spanning tree of the rows of ``vectors``, grown from the first row.

    Small subtrees come first in ``order``, so that few parents wait for children at any time.
    """
    n = len(vectors)
    points = vectors.astype(float)
    parent, edge = np.full(n, -1), np.full(n, np.inf)
    outside, added = np.ones(n, bool), []
    edge[:1] = 0
    for _ in range(n):
        near = int(np.argmin(np.where(outside, edge, np.inf)))
        outside[near] = False
        added.append(near)
        distance = np.sqrt(((points - points[near]) ** 2).sum(axis=1))
        closer = outside & (distance < edge)
        edge[closer], parent[closer] = distance[closer], near
    sizes = np.ones(n, int)
    children: list[list[int]] = [[] for _ in range(n)]
    for node in reversed(added[1:]):
        sizes[parent[node]] += sizes[node]
        children[parent[node]].append(node)
    order, waiting = [], added[:1]
    while waiting:
        node = waiting.pop()
        order.append(node)
        waiting += sorted(children[node], key=lambda c: -sizes[c])
    return AnchorTree(vectors, order, parent, edge)


def exact_type(*matrices: np.ndarray) -> type:
    """``float`` where it holds every product of rows exactly, else whole numbers."""
    widest = [int(np.abs(m).max(initial=0)) for m in matrices]
    return float if matrices[0].shape[1] * widest[0] * widest[1] < 2**53 else np.int64


def scores_within(
    tree: AnchorTree, rows: np.ndarray, lowest: np.ndarray, highest: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor, the places and exact scores of all ``rows`` between its ``lowest`` and ``highest``."""
    kind = exact_type(tree.vectors, rows)
    anchors, rows = tree.vectors.astype(kind), rows.astype(kind)
    lengths = np.sqrt((rows.astype(float) ** 2).sum(axis=1)) * (1 + 1e-9)
    pending = np.bincount(tree.parent[tree.parent >= 0], minlength=len(anchors))
    known: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for anchor in tree.order:
        parent = tree.parent[anchor]
        near = None
        if parent >= 0:
            score, slack = known[parent]
            slack = slack + tree.edge[anchor] * lengths
            near = np.flatnonzero((score + slack >= lowest[anchor] - 1) & (score - slack <= highest[anchor] + 1))
            pending[parent] -= 1
            if not pending[parent]:
                del known[parent]
        if near is None or 2 * len(near) > len(rows):
            # Most rows may be wanted: scoring all of them also gives the children exact bounds.
            score, slack = rows @ anchors[anchor], np.zeros(len(rows))
        else:
            score = score.copy()
            score[near], slack[near] = rows[near] @ anchors[anchor], 0
        if pending[anchor]:
            known[anchor] = score, slack
        found = np.flatnonzero((slack == 0) & (score >= lowest[anchor]) & (score <= highest[anchor]))
        yield anchor, found, score[found].astype(np.int64)


class Best:
    """The first ``size`` rows of each group by falling score, ties by smaller id."""

    def __init__(self, groups: int, size: int) -> None:
        self.size = size
        self.ids = [np.empty(0, np.int64)] * groups
        self.scores = [np.empty(0, np.int64)] * groups
        self.least = np.full(groups, -np.inf)

    def add(self, group: int, ids: np.ndarray, scores: np.ndarray) -> None:
        useful = scores >= self.least[group]
        ids = np.concatenate((self.ids[group], ids[useful]))
        scores = np.concatenate((self.scores[group], scores[useful]))
        if len(scores) > self.size:
            last = np.partition(scores, len(scores) - self.size)[len(scores) - self.size]
            ids, scores = ids[scores >= last], scores[scores >= last]
        order = np.lexsort((ids, -scores))[: self.size]
        self.ids[group], self.scores[group] = ids[order], scores[order]
        if len(order) == self.size:
            self.least[group] = scores[order[-1]]

    def table(self) -> pa.RecordBatch:
        group = np.repeat(np.arange(len(self.ids)), [len(x) for x in self.ids])
        columns = [pa.array(x) for x in (group, np.concatenate(self.ids), np.concatenate(self.scores))]
        return pa.RecordBatch.from_arrays(columns, ["place", "other", "score"])


@dataclass
class AnchorBlock:
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for first in range(0, len(batch), CANDIDATES_AT_ONCE):
            part = batch.slice(first, CANDIDATES_AT_ONCE)
            yield part["id"].to_numpy(), part["label"].to_numpy(), as_matrix(part["x"])


def _first(found: DataFrame, size: int) -> DataFrame:
    """``found`` of all tasks, ranked within ``place`` and cut to its first ``size`` rows."""
    order = Window.partitionBy("place").orderBy(F.desc("score"), "other")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def nearest_positives(candidates: DataFrame, block: AnchorBlock, size: int) -> DataFrame:
    """The first ``size`` other rows of each anchor's label: ``place`` (of the anchor), ``other``, ``score``, ``rank``."""
    members = {label: np.flatnonzero(block.labels == label) for label in np.unique(block.labels)}
    trees = {label: spanning_tree(block.vectors[at]) for label, at in members.items()}
    shared = candidates.sparkSession.sparkContext.broadcast((block.ids, members, trees))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor_ids, members, trees = shared.value
        kept = Best(len(anchor_ids), size)
        for ids, labels, rows in _chunks(batches):
            for label, at in members.items():
                same = np.flatnonzero(labels == label)
                if not len(same):
                    continue
                no_limit = np.full(len(at), np.inf)
                for k, found, scores in scores_within(trees[label], rows[same], kept.least[at], no_limit):
                    other = ids[same[found]]
                    not_itself = other != anchor_ids[at[k]]
                    kept.add(at[k], other[not_itself], scores[not_itself])
        yield kept.table()

    return _first(candidates.mapInArrow(best, "place long, other long, score long"), size)


def negatives_between(
    candidates: DataFrame, block: AnchorBlock, anchor: np.ndarray, lowest: np.ndarray, highest: np.ndarray, size: int
) -> DataFrame:
    """For each window, the first ``size`` rows with another label than its ``anchor`` and a score inside it."""
    shared = candidates.sparkSession.sparkContext.broadcast((block.labels, spanning_tree(block.vectors)))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor_labels, tree = shared.value
        kept = Best(len(anchor), size)
        order = np.argsort(anchor, kind="stable")
        cuts = np.searchsorted(anchor[order], np.arange(len(anchor_labels) + 1))
        for ids, labels, rows in _chunks(batches):
            need = np.maximum(lowest, kept.least)
            low, high = np.full(len(anchor_labels), np.inf), np.full(len(anchor_labels), -np.inf)
            np.minimum.at(low, anchor, need)
            np.maximum.at(high, anchor, highest)
            for k, found, scores in scores_within(tree, rows, low, high):
                other = labels[found] != anchor_labels[k]
                found, scores = ids[found[other]], scores[other]
                for window in order[cuts[k] : cuts[k + 1]]:
                    inside = (scores >= need[window]) & (scores <= highest[window])
                    kept.add(window, found[inside], scores[inside])
        yield kept.table()

    return _first(candidates.mapInArrow(best, "place long, other long, score long"), size)


def _mine_block(candidates: DataFrame, block: AnchorBlock, positives: int, negatives: int, window) -> DataFrame:
    """Rows of the result for one block of anchors."""
    near = stored(nearest_positives(candidates, block, positives), "positives").toArrow()
    anchor, positive, score = (near[c].to_numpy() for c in ("place", "other", "score"))
    low, high = window
    lowest, highest = -(-low * score // 100), high * score // 100
    found = stored(negatives_between(candidates, block, anchor, lowest, highest, negatives), "negatives")
    pairs = pa.table({
        "place": pa.array(np.arange(len(anchor))), "anchor_id": pa.array(block.ids[anchor]),
        "positive_id": pa.array(positive), "positive_score": pa.array(score),
    })
    named = candidates.sparkSession.createDataFrame(pairs).join(found, "place")
    return named.select(
        "anchor_id", "positive_id", "rank", F.col("other").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )


def hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    scale: int = 256,
    id_column: str = "vec_id",
    label_column: str = "label",
    vector_column: str = "embedding",
) -> DataFrame:
    """Per anchor and positive, the highest-scoring rows of other labels within a window.

    Anchors are the rows for which ``is_anchor``, an expression over the id,
    holds.  A component ``c`` counts as ``floor(scale * c)`` and a score is the
    inner product with the anchor.  An anchor's positives are the first
    ``positives`` other rows of its label; a negative's score must lie between
    the two ``window`` percentages of the positive's.  Higher scores come
    first, ties by smaller id.

    Rows take no part if the id, the label, the vector or a component is null
    or not finite, or if their vector has a rarer length than the others.
    Rows that share an id count once, as the one with the smallest label and
    vector.  Further columns are ignored.  A positive without negatives in its
    window has no rows; nor has an empty table.
    """
    vector = F.col(vector_column)
    usable = F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & is_complete(vector)
    rows = embeddings.where(usable).select(
        F.col(id_column).cast("long").alias("id"),
        F.struct(F.col(label_column).cast("long").alias("label"), whole_numbers(vector, scale).alias("x")).alias("row"),
        is_anchor.alias("anchor"),
    )
    once = rows.groupBy("id").agg(F.min("row").alias("row"), F.bool_or("anchor").alias("anchor"))
    candidates = stored(once.select("id", "row.label", "row.x", "anchor"), "candidates")
    lengths = candidates.groupBy(F.size("x").alias("length")).agg(F.count(F.lit(1)).alias("n"))
    usual = lengths.orderBy(F.desc("n"), F.desc("length")).first()
    if usual is None:
        return embeddings.sparkSession.createDataFrame([], RESULT_SCHEMA.format("bigint"))
    candidates = candidates.where(F.size("x") == usual["length"])
    anchors = candidates.where("anchor")
    blocks = max(1, -(-anchors.count() // ANCHORS_AT_ONCE))
    anchors = stored(anchors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))), "anchors")
    results = []
    for k in range(blocks):
        part = anchors.where(F.col("block") == k).orderBy("id").toArrow().combine_chunks()
        if len(part):
            vectors = as_matrix(pa.concat_arrays(part["x"].chunks))
            block = AnchorBlock(part["id"].to_numpy(), part["label"].to_numpy(), vectors)
            results.append(_mine_block(candidates.drop("anchor"), block, positives, negatives, window))
    if not results:
        return embeddings.sparkSession.createDataFrame([], RESULT_SCHEMA.format("bigint"))
    return reduce(DataFrame.unionAll, results)


def embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth embedding; a seventh of the labels are moved by one to act as noise."""
    noisy = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    embeddings = read_table(spark, folder, "embeddings").withColumn("label", noisy)
    return hard_negatives(embeddings, F.col("vec_id") % 100 == 0)
