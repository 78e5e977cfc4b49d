"""Groups of near duplicates by the Jaccard similarity of their word n-grams.

The join is exact.  Two sets that are similar enough must share one of their
first few elements in any fixed order (the prefix filter); rare n-grams come
first, so a passage that many documents quote brings none of them together.
Documents that share such an element and have similar sizes meet in tiles of
bounded size.  There, hashed bitmaps bound each pair's overlap from above,
and only pairs that pass are intersected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.llm.arrays import TextSlice, find_words, running_hash, shingles, span_hash, text_slices
from daybook.llm.components import connected_components
from daybook.llm.tables import read_table, stored

#: Counters of the table that tells rare n-grams from frequent ones.
COUNTERS = 1 << 20
_COUNTER_BLOCKS = 32
#: Documents in one side of a tile, at most.
TILE_DOCS = 512


def shingle_sets(part: TextSlice, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Every document's distinct n-gram hashes, sorted, end to end; and where each set begins."""
    words = find_words(part)
    hashes = span_hash(running_hash(part.data), words.starts, words.ends)
    found, doc = shingles(hashes, words, size)
    bounds = np.searchsorted(doc, np.arange(len(part) + 1))
    for first, last in zip(bounds[:-1], bounds[1:], strict=True):
        found[first:last].sort()
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (doc[1:] != doc[:-1])
    return found[new], np.concatenate(([0], np.cumsum(new)))[bounds]


def count_shingles(texts: DataFrame, size: int) -> np.ndarray:
    """In how many documents n-grams of each counter occur; a table of fixed size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for part in text_slices(batch["text"]):
                found, _ = shingle_sets(part, size)
                total += np.bincount((found & np.uint64(COUNTERS - 1)).astype(np.int64), minlength=COUNTERS)
        blocks = [x.astype(np.int32).tobytes() for x in np.split(total, _COUNTER_BLOCKS)]
        yield pa.RecordBatch.from_pydict({"block": pa.array(range(_COUNTER_BLOCKS), pa.int32()), "counts": blocks})

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py(), np.int32).astype(np.int64) for x in table["counts"])
        counts = np.minimum(total, 2**31 - 1).astype(np.int32).tobytes()
        return pa.table({"block": table["block"][:1], "counts": [counts]})

    kind = "block int, counts binary"
    counts = texts.select("text").mapInArrow(count, kind).withColumn("part", F.spark_partition_id() % 64)
    some = counts.groupBy("block", "part").applyInArrow(lambda t: add(t.select(["block", "counts"])), kind)
    rows = some.groupBy("block").applyInArrow(add, kind).toArrow().sort_by("block")
    if not len(rows):
        return np.zeros(COUNTERS, np.int32)
    return np.concatenate([np.frombuffer(x.as_py(), np.int32) for x in rows["counts"]])


def _prefixes(texts: DataFrame, counts: np.ndarray, size: int, percent: int) -> DataFrame:
    """Per document: ``n`` n-grams, two sums that identify the set, and its rarest n-grams as keys."""
    shared = texts.sparkSession.sparkContext.broadcast(counts)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency = shared.value
        for batch in batches:
            for part in text_slices(batch["text"]):
                found, bounds = shingle_sets(part, size)
                n = np.diff(bounds)
                doc = np.repeat(np.arange(len(part)), n)
                many = np.where(n > 0, n - (percent * n + 99) // 100 + 1, 0)
                order = np.lexsort((found, frequency[found & np.uint64(COUNTERS - 1)], doc))
                place = np.arange(len(found)) - np.repeat(bounds[:-1], n)
                keys = found[order][place < many[doc]]
                sums = np.concatenate(([np.uint64(0)], np.cumsum(found)))
                squares = np.concatenate(([np.uint64(0)], np.cumsum(found * found)))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["id"].slice(part.first, len(part)),
                        pa.array(n.astype(np.int64)),
                        pa.array(np.diff(sums[bounds]).view(np.int64)),
                        pa.array(np.diff(squares[bounds]).view(np.int64)),
                        pa.ListArray.from_arrays(
                            pa.array(np.concatenate(([0], np.cumsum(many))), pa.int32()), pa.array(keys.view(np.int64))
                        ),
                    ],
                    ["id", "n", "sum1", "sum2", "keys"],
                )

    return texts.mapInArrow(rarest, "id long, n long, sum1 long, sum2 long, keys array<long>")


def _tiles(entries: DataFrame, percent: int) -> DataFrame:
    """``tile``, ``side`` and ``id``: which documents to compare with each other.

    Of the documents with a common key, those next to one of similar size form
    a group under the smallest of them.  A group is cut into blocks by size,
    and two blocks meet in a tile if their sizes allow a link.
    """
    by_size = Window.partitionBy("key").orderBy("n", "id")
    ends = {"before": F.lag("n").over(by_size), "after": F.lead("n").over(by_size), "head": F.first("id").over(by_size)}
    close = F.expr(f"100 * before >= {percent} * n or 100 * n >= {percent} * after")
    members = entries.withColumns(ends).where(close).select("head", "id", "n").distinct()
    rank = F.row_number().over(Window.partitionBy("head").orderBy("n", "id")) - 1
    members = stored(members.withColumn("block", F.floor(rank / TILE_DOCS)), "tile-members")
    spans = members.groupBy("head", "block").agg(F.min("n").alias("least"), F.max("n").alias("most"))
    left, right = spans.alias("l"), spans.alias("r")
    pairs = left.join(right, "head").where(f"l.block <= r.block and 100 * l.most >= {percent} * r.least")
    pairs = pairs.select("head", F.col("l.block").alias("low"), F.col("r.block").alias("high"))
    sides = F.when(F.col("low") == F.col("high"), F.array(F.lit(0))).otherwise(F.array(F.lit(0), F.lit(1)))
    placed = pairs.withColumn("side", F.explode(sides)).withColumn(
        "block", F.when(F.col("side") == 0, F.col("low")).otherwise(F.col("high"))
    )
    return members.join(placed, ["head", "block"]).select("head", "low", "high", "side", "id")


def tile_links(sets: list[np.ndarray], side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join each component of a tile, as places in ``sets``.

    With two sides, only pairs across them are compared.  Pairs already
    joined by earlier links are not intersected again.
    """
    n = np.array([len(x) for x in sets], np.int64)
    width = 1 << int(np.clip(np.ceil(np.log2(4 * max(1, n.mean()))), 8, 12))
    bits = np.zeros((len(sets), width), np.float32)
    for row, found in zip(bits, sets, strict=True):
        row[(found >> np.uint64(40)).astype(np.int64) & (width - 1)] = 1
    # A bit set on one side only stands for at least one element missing on the other.
    spare = n - bits.sum(1)
    bound = bits @ bits.T + np.minimum(spare[:, None], spare[None, :])
    possible = (100 + percent) * bound >= percent * (n[:, None] + n[None, :])
    possible &= side[:, None] != side[None, :] if side.any() else np.triu(np.ones_like(possible), 1)
    first, second = np.nonzero(np.triu(possible, 1))
    root = list(range(len(sets)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    links = []
    for a, b in zip(first.tolist(), second.tolist(), strict=True):
        x, y = find(a), find(b)
        if x != y:
            small, large = (sets[a], sets[b]) if n[a] <= n[b] else (sets[b], sets[a])
            at = np.minimum(np.searchsorted(large, small), len(large) - 1)
            common = int(np.count_nonzero(large[at] == small))
            if 100 * common >= percent * (n[a] + n[b] - common):
                root[max(x, y)] = min(x, y)
                links.append((a, b))
    return links


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 5, percent: int = 80
) -> DataFrame:
    """``id_column``, ``n_shingles`` and ``component_id`` of every document.

    Documents link when the distinct ``size``-word n-grams of both are at
    least ``percent`` hundredths of those of either.  ``component_id`` is the
    smallest id that links lead to.  A shorter document's whole word sequence
    is its only n-gram; one without words, null text included, stands alone.
    Ids are integers; rows that repeat an id get the same component.  An
    empty table gives no rows.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sets = stored(_prefixes(texts, count_shingles(texts, size), size, percent), "shingle-prefixes")

    # Documents with equal sets are one from here on.
    same = ["n", "sum1", "sum2"]
    firsts = stored(sets.where("n > 0").groupBy(*same).agg(F.min("id").alias("first")), "equal-sets")
    distinct = sets.join(firsts.select(F.col("first").alias("id")), "id", "left_semi").dropDuplicates(["id"])
    entries = distinct.select(F.explode("keys").alias("key"), "id", "n")
    tiles = _tiles(entries, percent)

    def compare(table: pa.Table) -> pa.Table:
        ids, found = table["id"].to_numpy(), []
        for part in text_slices(table["text"]):
            hashes, bounds = shingle_sets(part, size)
            found += np.split(hashes, bounds[1:-1])
        links = np.array(tile_links(found, table["side"].to_numpy(), percent), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[links[:, 0]], "b": ids[links[:, 1]]})

    tiled = tiles.join(texts, "id")
    links = tiled.groupBy("head", "low", "high").applyInArrow(compare, "a long, b long")
    groups = connected_components(links)
    named = firsts.join(groups, F.col("first") == F.col("node"), "left")
    named = stored(named.select(*same, F.coalesce("component", "first").alias("component_id")), "near-groups")
    return sets.join(named, same, "left").select(
        F.col("id").alias(id_column),
        F.col("n").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"),
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share 85 % of their four-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), size=4, percent=85)
