"""Language identification with one Bloom filter for all languages.

The filter has a bit mask of languages at every position instead of a bit.
An n-gram's masks at its few positions, combined by AND, are the languages
that know it.  A text's count per language, corrected for the share of
chance matches, decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.llm.arrays import TextSlice, running_hash, span_hash, text_slices
from daybook.llm.tables import fold, read_table, stored, text_of

GRAM_BYTES = 4
FILTER_SLOTS = 1 << 19
PROBES = 3
#: Documents that each language's n-grams are learned from, about.
SAMPLE_DOCS = 3000
#: N-grams kept per language, at most: those that make up this share of its text.
LEAST_SHARE = 1 / 50_000
#: A language knows an n-gram if it uses it at least this often, against the one that uses it most.
LEAST_RATIO = 0.2


@dataclass
class LanguageFilter:
    """Masks of up to 64 languages per layer; ``chance`` is each language's rate of false matches."""

    languages: list[str] = field(default_factory=list)
    layers: list[np.ndarray] = field(default_factory=list)
    chance: np.ndarray = field(default_factory=lambda: np.empty(0))


def _positions(grams: np.ndarray) -> list[np.ndarray]:
    return [((grams >> np.uint64(20 * k)) & np.uint64(FILTER_SLOTS - 1)).astype(np.int32) for k in range(PROBES)]


def build_filter(grams: np.ndarray, languages: list[str], gram_language: np.ndarray) -> LanguageFilter:
    """A filter from n-gram hashes, each with the place of its language in ``languages``."""
    layers, chance = [], np.zeros(len(languages))
    for first in range(0, len(languages), 64):
        here = languages[first : first + 64]
        kind = np.uint8 if len(here) <= 8 else np.uint64
        masks = np.zeros(FILTER_SLOTS, kind)
        for k in range(len(here)):
            for at in _positions(grams[gram_language == first + k]):
                masks[at] |= kind(1 << k)
            chance[first + k] = np.mean((masks >> kind(k)) & kind(1)) ** PROBES
        layers.append(masks)
    return LanguageFilter(languages, layers, chance)


def _grams(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-grams of a slice, and where each document's begin."""
    starts = np.arange(max(0, len(part.data) - GRAM_BYTES + 1))
    grams = span_hash(running_hash(part.data), starts, starts + GRAM_BYTES)
    inside = np.ones(len(starts), bool)
    for back in range(1, GRAM_BYTES):  # n-grams that run into the next document
        cut = part.bounds[1:-1] - back
        inside[cut[(cut >= 0) & (cut < len(starts))]] = False
    bounds = np.concatenate(([0], np.cumsum(inside)))[np.minimum(part.bounds, len(starts))]
    return grams[inside], bounds


def count_languages(part: TextSlice, known: LanguageFilter) -> tuple[np.ndarray, np.ndarray]:
    """Per document and language the n-grams that the language knows, and all n-grams."""
    grams, bounds = _grams(part)
    total = np.diff(bounds)
    counts = np.zeros((len(part), len(known.languages)))
    places = _positions(grams)
    for layer, masks in enumerate(known.layers):
        found = masks[places[0]]
        for at in places[1:]:
            found &= masks[at]
        for k in range(min(64, len(known.languages) - 64 * layer)):
            hits = np.concatenate(([0], np.cumsum((found >> masks.dtype.type(k)) & masks.dtype.type(1), dtype=np.int64)))
            counts[:, 64 * layer + k] = np.diff(hits[bounds])
    return counts, total


def fit_languages(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LanguageFilter:
    """Learn every non-null ``lang`` from a sample of about ``sample_docs`` of its documents.

    A language with fewer documents is learned from all of them.
    """
    named = docs.where(F.col("lang").isNotNull()).select("doc_id", "lang", text_of("text").alias("text"))
    # One row per language; stored, so that Spark knows its size and leaves the texts where they are.
    sizes = stored(named.groupBy("lang").agg(F.count(F.lit(1)).alias("n")), "language-sizes")
    picked = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("language")), F.col("n")) < sample_docs

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang = batch["lang"].dictionary_encode()
            codes = lang.indices.to_numpy()
            for part in text_slices(batch["text"]):
                found, bounds = _grams(part)
                of = np.repeat(codes[part.first : part.first + len(part)], np.diff(bounds))
                for code in np.unique(of):
                    hashes, n = np.unique(found[of == code], return_counts=True)
                    columns = [pa.repeat(lang.dictionary[int(code)], len(n)), pa.array(hashes.view(np.int64)), pa.array(n)]
                    yield pa.RecordBatch.from_arrays(columns, ["lang", "gram", "n"])

    counts = (
        named.join(sizes, "lang")
        .where(picked)
        .select("lang", "text")
        .mapInArrow(grams, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    share = F.col("n") / F.sum("n").over(Window.partitionBy("lang"))
    often = counts.withColumn("share", share).where(F.col("share") >= LEAST_SHARE)
    most = F.max("share").over(Window.partitionBy("gram"))
    # At most 1 / LEAST_SHARE rows per language reach the driver.
    rows = often.withColumn("most", most).where(F.col("share") >= LEAST_RATIO * F.col("most")).select("lang", "gram").toArrow()
    languages = sorted(set(rows["lang"].to_pylist()))
    code = {lang: k for k, lang in enumerate(languages)}
    of = np.array([code[x] for x in rows["lang"].to_pylist()], np.int64)
    return build_filter(rows["gram"].to_numpy().view(np.uint64), languages, of)


def identify_language(docs: DataFrame, known: LanguageFilter, id_column: str = "doc_id") -> DataFrame:
    """``id_column``, ``lang_pred`` and ``score`` (0 to 1) of every document.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if no language was learned.  A text too short to match any
    language gets the first one with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            names, scores = [], [np.empty(0)]
            for part in text_slices(batch["text"]):
                counts, total = count_languages(part, model)
                likely = np.maximum(counts - model.chance * total[:, None], 0) / (1 - model.chance)
                best = likely.argmax(1)
                names.append(best)
                scores.append(likely.max(1) / np.maximum(likely.sum(1), 1e-9))
            lettered = batch["lettered"].to_numpy(zero_copy_only=False)
            picked = pa.array(model.languages).take(pa.array(np.concatenate([np.empty(0, np.int64), *names])))
            lang = pa.compute.if_else(pa.array(lettered), picked, "und")
            score = np.where(lettered, np.concatenate(scores), 0.0)
            yield pa.RecordBatch.from_arrays([batch["id"], lang, pa.array(score)], ["id", "lang_pred", "score"])

    lettered = text_of("text").rlike(r"\p{L}")
    rows = docs.select(F.col(id_column).alias("id"), F.col("text"), lettered.alias("lettered"))
    if not known.languages:
        return rows.select(F.col("id").alias(id_column), F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(predict, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_column)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a third of the documents are held out from learning."""
    docs = read_table(spark, folder, "documents")
    held_out = fold("doc_id", 3) == 1
    found = identify_language(docs, fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
