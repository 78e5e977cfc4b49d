"""Toxicity by a factorization machine over hashed terms.

A term is a word or a word's beginning, hashed to one of ``TERM_SLOTS``
slots.  The machine has a weight per term and a short vector per term; the
product of two vectors is the weight of the pair, so an insult can count for
more next to a mention of a group.  It is fitted on a bounded sample of
labelled documents and scores every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.arrays import TextSlice, find_words, running_hash, span_hash, text_slices
from daybook.llm.tables import fold, read_table, stored

TERM_SLOTS = 1 << 20
#: Lengths in bytes of the word beginnings that are terms besides whole words.
BEGINNINGS = (4, 6)
#: Labelled documents that the machine is fitted on, at most.
SAMPLE_DOCS = 20_000
#: Terms that the machine has weights for: the most telling ones of the sample.
MAX_TERMS = 2048
FACTORS = 8


@dataclass
class Machine:
    """A fitted machine; ``column`` maps a term's slot to its row of weights, or -1."""

    column: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, present: np.ndarray) -> np.ndarray:
        """Probabilities for rows of 0/1 term columns."""
        mixed = present @ self.factors
        pairs = 0.5 * (mixed**2 - present @ (self.factors**2)).sum(1)
        return 1 / (1 + np.exp(-np.clip(self.bias + present @ self.weights + pairs, -30, 30)))


def document_terms(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Term slots of a slice and each one's document, with repeats."""
    words = find_words(part)
    sums = running_hash(part.data)
    found = [span_hash(sums, words.starts, words.ends)]
    for size in BEGINNINGS:
        found.append(span_hash(sums, words.starts, np.minimum(words.starts + size, words.ends)) + np.uint64(size))
    slots = (np.concatenate(found) & np.uint64(TERM_SLOTS - 1)).astype(np.int64)
    return slots, np.tile(words.doc, len(found))


def fit_machine(
    chosen: np.ndarray, terms: list[np.ndarray], toxic: np.ndarray, rounds: int = 30, batch: int = 256, seed: int = 7
) -> Machine:
    """Fit weights for the ``chosen`` slots on documents given as slots, with their labels.

    Without both labels in the sample, every document gets the same score.
    """
    toxic = np.asarray(toxic, np.float32)
    n, n_toxic = len(toxic), float(toxic.sum())
    column = np.full(TERM_SLOTS, -1, np.int32)
    bias = float(np.log((n_toxic + 0.5) / (n - n_toxic + 0.5)))
    if not 0 < n_toxic < n:
        return Machine(column, bias, np.zeros(1, np.float32), np.zeros((1, FACTORS), np.float32))
    column[chosen] = np.arange(len(chosen))
    present = np.zeros((n, len(chosen)), np.uint8)
    for row, slots in zip(present, terms, strict=True):
        at = column[slots]
        row[at[at >= 0]] = 1

    rng = np.random.default_rng(seed)
    weights = np.zeros(len(chosen), np.float32)
    factors = rng.normal(0, 0.02, (len(chosen), FACTORS)).astype(np.float32)
    squares = [1e-6, np.full_like(weights, 1e-6), np.full_like(factors, 1e-6)]
    for _ in range(rounds):
        order = rng.permutation(n)
        for first in range(0, n, batch):
            rows = order[first : first + batch]
            x = present[rows].astype(np.float32)
            machine = Machine(column, bias, weights, factors)
            error = (machine.score(x) - toxic[rows]) / len(rows)
            mixed = x @ factors
            steps = (
                float(error.sum()),
                x.T @ error + 1e-5 * weights,
                x.T @ (error[:, None] * mixed) - factors * (x.T @ error)[:, None] + 1e-4 * factors,
            )
            for k, step in enumerate(steps):
                squares[k] = squares[k] + step * step
            bias -= 0.1 * steps[0] / squares[0] ** 0.5
            weights -= 0.1 * steps[1] / np.sqrt(squares[1])
            factors -= 0.02 * steps[2] / np.sqrt(squares[2])
    return Machine(column, bias, weights, factors)


def labelled_sample(docs: DataFrame, labels: DataFrame, limit: int, id_column: str = "doc_id") -> DataFrame:
    """At most ``limit`` labelled documents as ``terms`` and ``toxic``.

    The sample is the first by a hash of the id.  A document labelled more
    than once is toxic if any label says so.
    """
    marks = (
        labels.where(F.col("toxic").isNotNull() & F.col(id_column).isNotNull())
        .groupBy(F.col(id_column).alias("id"))
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(limit)
    )

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for part in text_slices(batch["text"]):
                slots, doc = document_terms(part)
                distinct = np.unique(doc * TERM_SLOTS + slots)
                cuts = np.searchsorted(distinct, np.arange(1, len(part)) * TERM_SLOTS)
                found += np.split((distinct % TERM_SLOTS).astype(np.int32), cuts)
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(found, pa.list_(pa.int32()))], ["toxic", "terms"])

    texts = docs.select(F.col(id_column).alias("id"), F.col("text"))
    # ``limit`` bounds the broadcast table.
    return texts.join(F.broadcast(marks), "id").select("text", "toxic").mapInArrow(terms, "toxic int, terms array<int>")


def telling_terms(sample: DataFrame, limit: int = MAX_TERMS) -> np.ndarray:
    """The ``limit`` slots whose toxic count lies farthest from what their frequency alone would give.

    Terms of fewer than three documents tell nothing.
    """
    share = sample.agg(F.avg("toxic")).first()[0] or 0.0
    surprise = (F.col("hits") - F.col("seen") * share) / F.sqrt(F.col("seen") * (share * (1 - share)) + 1)
    counts = (
        sample.select("toxic", F.explode("terms").alias("slot"))
        .groupBy("slot")
        .agg(F.count(F.lit(1)).alias("seen"), F.sum("toxic").alias("hits"))
        .where("seen >= 3")
    )
    ranked = counts.orderBy(F.abs(surprise).desc(), "slot")
    return ranked.select("slot").limit(limit).toArrow()["slot"].to_numpy()


def fit_toxicity(docs: DataFrame, labels: DataFrame, limit: int = SAMPLE_DOCS, id_column: str = "doc_id") -> Machine:
    """Fit on at most ``limit`` documents.  Only their telling terms reach the Spark driver."""
    sample = stored(labelled_sample(docs, labels, limit, id_column), "toxicity-sample")
    chosen = telling_terms(sample)
    rows = sample.select("toxic", F.array_intersect("terms", F.lit(chosen)).alias("terms")).toArrow()
    found = [np.sort(x) for x in rows["terms"].to_numpy()]
    toxic = rows["toxic"].to_numpy()
    order = sorted(range(len(found)), key=lambda i: (toxic[i], found[i].tobytes()))  # the same machine in every run
    return fit_machine(chosen, [found[i] for i in order], toxic[order])


def score_toxicity(docs: DataFrame, machine: Machine, id_column: str = "doc_id") -> DataFrame:
    """``id_column`` and ``score`` (0 to 1) of every document; null and empty texts get the base rate."""
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            found = [np.empty(0)]
            for part in text_slices(batch["text"]):
                slots, doc = document_terms(part)
                at = model.column[slots]
                known = at >= 0
                for first in range(0, len(part), 512):
                    rows = known & (doc >= first) & (doc < first + 512)
                    present = np.zeros((min(512, len(part) - first), len(model.weights)), np.float32)
                    present[doc[rows] - first, at[rows]] = 1
                    found.append(model.score(present))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(np.concatenate(found), pa.float64())], ["id", "score"])

    rows = docs.select(F.col(id_column).alias("id"), F.col("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(scores, f"id {kind}, score double").withColumnRenamed("id", id_column)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents are held out from fitting."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    machine = fit_toxicity(docs, labels.where(fold("doc_id", 5) != 0))
    held_out = fold("doc_id", 5) == 0
    return score_toxicity(docs, machine).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
