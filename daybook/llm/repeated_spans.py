"""Removing passages that repeat anywhere in the corpus, by prefix-free parsing.

A rolling hash picks a trigger in every window of ``SPAN`` bytes: the place
where the hash is smallest.  Neighbouring windows with the same trigger form a
phrase, so equal passages are cut into equal phrases wherever they stand.  The
distinct phrases are the dictionary; the parse says where each occurs, in the
corpus order of document and position.

A phrase that occurred before repeats in all of its windows.  Windows of two
different phrases can only be equal if the phrases share their trigger, so
only those dictionary phrases have their windows (the suffixes of the phrase,
cut to ``SPAN`` bytes) ranked against each other.  Ranks are hashes: equal
windows must meet, but their alphabetical order does not matter.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.llm.arrays import TextSlice, mix, running_hash, span_hash, text_slices
from daybook.llm.tables import read_table, stored, text_of

#: Bytes that must repeat.
SPAN = 100
#: Bytes that the rolling hash looks at.
TRIGGER = 32
#: With more dictionary phrases than this on one trigger, their windows are dealt out one by one.
SHARED_PHRASES = 2000
_CODES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)


def parse_phrases(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every phrase's trigger hash, content hash, first window and number of windows."""
    size = len(part.data)
    if size < SPAN:
        return np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    sums = running_hash(part.data, _CODES)
    at = np.arange(size - TRIGGER + 1)
    hashes = span_hash(sums, at, at + TRIGGER)
    # The place fills the low bits, so the smallest value also tells where it stands.
    low = np.uint64(max(24, size.bit_length()))
    least, reach, width = (hashes >> low << low) | at.astype(np.uint64), 1, SPAN - TRIGGER + 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < width:
        least = np.minimum(least[: reach - width], least[width - reach :])
    trigger = (least & ((np.uint64(1) << low) - np.uint64(1))).astype(np.int64)
    inner = np.zeros(size + 1, np.int64)
    inner[part.bounds[1:-1]] = 1
    crossed = np.cumsum(inner)
    starts = np.arange(len(trigger))
    starts = starts[crossed[starts + SPAN - 1] == crossed[starts]]
    if not len(starts):
        return np.empty(0, np.uint64), np.empty(0, np.uint64), starts, starts
    new = np.ones(len(starts), bool)
    new[1:] = (trigger[starts[1:]] != trigger[starts[:-1]]) | (np.diff(starts) > 1)
    first = starts[new]
    windows = np.diff(np.append(np.flatnonzero(new), len(starts)))
    return hashes[trigger[first]], span_hash(sums, first, first + windows - 1 + SPAN), first, windows


def _document_phrases(texts: DataFrame) -> DataFrame:
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch["text"]):
                trigger, phrase, first, windows = parse_phrases(part)
                doc = np.searchsorted(part.bounds, first, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["id"].take(pa.array(doc + part.first)),
                        pa.array(trigger.view(np.int64)),
                        pa.array(phrase.view(np.int64)),
                        pa.array((first - part.bounds[doc]).astype(np.int32)),
                        pa.array(windows.astype(np.int32)),
                    ],
                    ["id", "trigger", "phrase", "at", "windows"],
                )

    return texts.mapInArrow(parse, "id long, trigger long, phrase long, at int, windows int")


def _shared_windows(texts: DataFrame) -> DataFrame:
    """Bytes of the phrases listed in ``open``, keyed so that equal windows meet."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, phrases in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                data = text.encode()
                for phrase in phrases:
                    at, n = phrase["at"], phrase["windows"]
                    if phrase["alone"]:
                        for k in range(at, at + n):
                            window = data[k : k + SPAN]
                            key = int.from_bytes(hashlib.blake2b(window, digest_size=8).digest(), signed=True)
                            rows.append((key, doc, k, window))
                    else:
                        rows.append((phrase["trigger"], doc, at, data[at : at + n - 1 + SPAN]))
                if len(rows) > 50_000:
                    yield pa.RecordBatch.from_pydict(dict(zip(names, zip(*rows, strict=True), strict=True)), schema)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_pydict(dict(zip(names, zip(*rows, strict=True), strict=True)), schema)

    names = ["key", "id", "at", "bytes"]
    schema = pa.schema([("key", pa.int64()), ("id", pa.int64()), ("at", pa.int32()), ("bytes", pa.binary())])
    return texts.mapInArrow(cut, "key long, id long, at int, bytes binary")


def repeated_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of windows that came before, from phrases in order of key, document and place.

    Besides the batch, only the windows of the last key are kept in memory.
    """
    last, seen = None, np.empty(0, np.uint64)
    for batch in batches:
        if not batch.num_rows:
            continue
        keys, at = batch["key"].to_numpy(), batch["at"].to_numpy()
        sizes = np.array([len(x) for x in batch["bytes"].to_pylist()], np.int64)
        data = np.frombuffer(b"".join(batch["bytes"].to_pylist()), np.uint8)
        windows = sizes - SPAN + 1
        row = np.repeat(np.arange(len(keys)), windows)
        offset = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
        starts = (np.cumsum(sizes) - sizes)[row] + offset
        hashes = span_hash(running_hash(data, _CODES), starts, starts + SPAN) ^ mix(keys.view(np.uint64))[row]
        _, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        again = first[place] != np.arange(len(hashes))
        if keys[0] == last:
            again |= np.isin(hashes, seen)
        else:
            seen = seen[:0]
        ending = np.unique(hashes[keys[row] == keys[-1]])
        seen = np.union1d(seen, ending) if keys[-1] == last else ending
        last = keys[-1]
        found = np.flatnonzero(again)
        new = np.ones(len(found), bool)
        new[1:] = (np.diff(found) > 1) | (row[found[1:]] != row[found[:-1]])
        heads = found[new]
        length = np.diff(np.append(np.flatnonzero(new), len(found)))
        columns = [batch["id"].take(pa.array(row[heads])), pa.array((at[row[heads]] + offset[heads]).astype(np.int32))]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(length.astype(np.int32))], ["id", "at", "windows"])


def cut_spans(text: bytes, runs: list[tuple[int, int]]) -> tuple[bytes, int]:
    """``text`` without the bytes that the runs of windows cover, and the number of removed spans."""
    kept, end, spans = [], 0, 0
    for at, windows in sorted(runs):
        if at > end or not spans:
            kept.append(text[end:at])
            spans += 1
        end = max(end, at + windows - 1 + SPAN)
    return b"".join([*kept, text[end:]]), spans


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document without the bytes of passages that started earlier in the corpus.

    Earlier is a smaller id, or an earlier place in the same text.  Returns
    ``id_column``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the
    remaining bytes, which may cut a character in two).  Null texts are
    empty; texts shorter than a window keep everything.  Ids are integers;
    rows that repeat an id lose what repeats in any of them.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), text_of(text_column).alias("text"))
    by_phrase = Window.partitionBy("trigger").orderBy("phrase", "id", "at")
    group = Window.partitionBy("trigger")
    parsed = _document_phrases(texts).select(
        "*",
        F.coalesce(F.lag("phrase").over(by_phrase) == F.col("phrase"), F.lit(False)).alias("again"),
        (F.min("phrase").over(group) != F.max("phrase").over(group)).alias("shared"),
        F.count(F.lit(1)).over(group).alias("n"),
    )
    run = F.struct("at", "windows")
    phrase = F.struct("at", "windows", "trigger", (F.col("n") > SHARED_PHRASES).alias("alone"))
    listed = stored(
        parsed.where("again or shared")
        .groupBy("id")
        .agg(
            F.collect_list(F.when(F.col("again"), run)).alias("runs"),
            F.collect_list(F.when(~F.col("again"), phrase)).alias("open"),
        ),
        "repeated-phrases",
    )
    opened = listed.where(F.size("open") > 0).select("id", "open")
    shared = _shared_windows(texts.join(opened, "id").select("id", "text", "open"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    more = (
        shared.repartition(parts, "key")
        .sortWithinPartitions("key", "id", "at")
        .mapInArrow(repeated_windows, "id long, at int, windows int")
        .groupBy("id")
        .agg(F.collect_list(run).alias("more"))
    )
    none = F.array().cast("array<struct<at:int,windows:int>>")
    every = F.concat(F.coalesce("runs", none), F.coalesce("more", none))
    found = listed.select("id", "runs").join(more, "id", "left").select("id", every.alias("runs"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, runs in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                data = text.encode()
                kept, spans = cut_spans(data, [(x["at"], x["windows"]) for x in runs or ()])
                rows.append((doc, len(data), len(data) - len(kept), spans, kept))
            if rows:
                yield pa.RecordBatch.from_pydict(dict(zip(names, zip(*rows, strict=True), strict=True)), schema)

    names = ["id", "n_bytes", "n_removed", "n_spans", "kept"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    schema = pa.schema(list(zip(names, kinds, strict=True)))
    result = texts.join(found, "id", "left").select("id", "text", "runs")
    result = result.mapInArrow(remove, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return result.withColumnRenamed("id", id_column)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without repeated passages, the remaining bytes given by their digest."""
    found = remove_repeats(read_table(spark, folder, "documents"))
    return found.select("*", F.sha2("kept", 256).alias("kept_sha256")).drop("kept")
