"""A hierarchical Pitman-Yor language model, fitted by sampled seatings.

Every text is a restaurant of its own, in which its words are dishes: a word is
likelier once the text has used it.  A new table there orders from the
restaurant of the preceding word, which knows what follows that word in all
texts.  Those restaurants share one parent, the restaurant of all words.  A new
table there orders a word from the spelling model, in which restaurants stand
for letter contexts of three, two, one and no bytes.  Seatings are sampled
given the other restaurants, and averaged.

Word pairs are too many for any one machine.  Tasks count the pairs of about a
million words at a time and deal them, packed, over buckets.  To score texts,
tasks ask the buckets for the pairs they met, and the answers return to them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.arrays import find_words, mix, running_hash, span_hash, take_spans, text_slices
from daybook.llm.tables import fold, noted_folders, read_table, remove_noted, stored

#: Words with a short code, which every task knows; the codes of others are hashes.
FREQUENT_WORDS = 1 << 18
#: Pairs that begin with one of the most frequent words are dealt over all buckets.
SPREAD_WORDS = 1 << 12
#: Words whose pairs are packed together, and words of the corpus for each bucket, about.
CHUNK_WORDS, BUCKET_WORDS = 1 << 20, 1 << 21
#: Discounts and strengths of the restaurants of all words, of a preceding word, of a text and of letters.
WORD_DISCOUNT, WORD_STRENGTH = 0.6, 10.0
PAIR_DISCOUNT, PAIR_STRENGTH = 0.8, 10.0
TEXT_DISCOUNT, TEXT_STRENGTH = 0.9, 300.0
LETTER_DISCOUNT, LETTER_STRENGTH = 0.5, 1.0
SAMPLES, BURN_IN = 5, 10
_END = 0x20  # ends a spelling; no word contains it
_EDGE = 0  # the code of a text's end, which also stands before its first word


def seat(customers: np.ndarray, opening: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables that the customers of each dish take, seated one after another.

    A customer opens a table with odds ``opening`` to the customers already
    seated, less the discount of each table.  Beyond ten customers, tenths of
    those seated arrive together.
    """
    tables = (customers > 0).astype(np.float64)
    seated = tables.copy()
    left = np.flatnonzero(seated < customers)
    while len(left):
        step = np.minimum(np.maximum(1, seated[left] // 10), customers[left] - seated[left])
        odds = opening[left] / (seated[left] - discount * tables[left] + opening[left])
        tables[left] += rng.binomial(step.astype(np.int64), odds)
        seated[left] += step
        left = left[seated[left] < customers[left]]
    return tables


@dataclass
class Spelling:
    """Probability of each next byte after up to three others, from the longest context down.

    For each length, ``grams`` has the sorted sequences seen and ``mass`` what
    their own restaurant gives them; ``contexts`` and ``back`` have the share
    that each restaurant leaves to its parent.
    """

    grams: list[np.ndarray]
    mass: list[np.ndarray]
    contexts: list[np.ndarray]
    back: list[np.ndarray]

    def next_byte(self, grams: np.ndarray) -> np.ndarray:
        prob = np.full(len(grams), 1 / 256)
        for k in (3, 2, 1, 0):
            ending = grams & ((1 << 8 * (4 - k)) - 1)
            prob = find(self.grams[k], self.mass[k], ending, 0.0) + find(self.contexts[k], self.back[k], ending >> 8, 1.0) * prob
        return prob

    def score(self, column: pa.Array) -> np.ndarray:
        """Log10 probabilities of whole words, their ends included."""
        found = [np.empty(0)]
        for part in text_slices(column):
            sizes = np.diff(part.bounds) + 1
            starts = np.concatenate(([0], np.cumsum(sizes)))
            letters = np.full(starts[-1], _END, np.int64)
            inside = np.ones(len(letters), bool)
            inside[starts[1:] - 1] = False
            letters[inside] = part.data
            grams, place = np.unique(pack_letters(letters, starts[:-1]), return_inverse=True)
            found.append(np.add.reduceat(np.log10(self.next_byte(grams))[place], starts[:-1]))
        return np.concatenate(found)


def find(known: np.ndarray, values: np.ndarray, asked: np.ndarray, default: float) -> np.ndarray:
    """The values of ``asked`` among the sorted ``known``, or ``default``."""
    if not len(known):
        return np.full(len(asked), default)
    at = np.minimum(np.searchsorted(known, asked), len(known) - 1)
    return np.where(known[at] == asked, values[at], default)


def pack_letters(letters: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Each byte with the three before it in its word, packed in 32 bits."""
    packed, before = letters, letters
    for back in range(1, 4):
        before = np.concatenate(([_END], before[:-1]))
        before[starts] = _END
        packed = packed | before << 8 * back
    return packed


def fit_spelling(grams: np.ndarray, counts: np.ndarray, seed: int = 3) -> Spelling:
    """Fit the letter restaurants to counts of sorted packed sequences; every context seen has one."""
    rng = np.random.default_rng(seed)
    d, s = LETTER_DISCOUNT, LETTER_STRENGTH
    levels = [grams]
    for width in (3, 2, 1):
        levels.append(np.unique(levels[-1] & ((1 << 8 * width) - 1)))
    above = [np.searchsorted(levels[k + 1], levels[k] & ((1 << 8 * (3 - k)) - 1)) for k in range(3)]
    contexts, of = zip(*(np.unique(x >> 8, return_inverse=True) for x in levels), strict=True)
    tables = [np.zeros(len(x)) for x in levels]

    def guests_of(k: int) -> np.ndarray:
        return np.bincount(above[k - 1], tables[k - 1], len(levels[k])) if k else counts.astype(np.float64)

    def shares(k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        guests = guests_of(k)
        total = s + np.bincount(of[k], guests, len(contexts[k]))
        opening = s + d * np.bincount(of[k], tables[k], len(contexts[k]))
        return (guests - d * tables[k]) / total[of[k]], opening / total, opening

    mass, back = [0.0] * 4, [0.0] * 4
    for sweep in range(BURN_IN + SAMPLES):
        ordered, prob = [None] * 4, np.full(len(levels[3]), 1 / 256)
        for k in (3, 2, 1, 0):
            own, left, opening = shares(k)
            parent = prob[above[k]] if k < 3 else prob
            ordered[k] = opening[of[k]] * parent
            prob = own + left[of[k]] * parent
        for k in range(4):
            tables[k] = seat(guests_of(k), ordered[k], d, rng)
        if sweep >= BURN_IN:
            for k in range(4):
                own, left, _ = shares(k)
                mass[k], back[k] = mass[k] + own / SAMPLES, back[k] + left / SAMPLES
    return Spelling(levels, mass, list(contexts), back)


@dataclass
class DistinctWords:
    """The distinct words of whole texts by hash, each with its count and one span that spells it."""

    ids: pa.Array
    counts: np.ndarray  # words of each text
    hashes: np.ndarray
    n: np.ndarray
    place: np.ndarray  # of each word's hash
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def spell(self, which: np.ndarray | slice = slice(None)) -> pa.Array:
        return take_spans(self.data, self.starts[which], self.ends[which])


def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[DistinctWords]:
    """The words of about ``CHUNK_WORDS`` at a time from columns ``id`` and ``text``.

    What is done for every distinct word is then done far less often than for every word.
    """
    ids, parts, found, hashes = [], [], [], []

    def chunk() -> DistinctWords:
        distinct, place, n = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
        some = np.empty(len(distinct), np.int64)
        some[place] = np.arange(len(place))
        offsets = np.cumsum([0, *map(len, parts)])
        starts, ends = (
            np.concatenate([getattr(words, edge) + at for words, at in zip(found, offsets[:-1], strict=True)])[some]
            for edge in ("starts", "ends")
        )
        counts = np.concatenate([words.counts for words in found])
        return DistinctWords(pa.concat_arrays(ids), counts, distinct, n, place, np.concatenate(parts), starts, ends)

    for batch in batches:
        for part in text_slices(batch["text"]):
            words = find_words(part)
            hashes.append(span_hash(running_hash(part.data), words.starts, words.ends).view(np.int64))
            ids.append(batch["id"].slice(part.first, len(part)))
            parts.append(part.data)
            found.append(words)
            if sum(len(x.starts) + len(x.counts) for x in found) >= CHUNK_WORDS:
                yield chunk()
                ids, parts, found, hashes = [], [], [], []
    if found:
        yield chunk()


def count_words(texts: DataFrame) -> DataFrame:
    """``word``, its ``hash`` and its count ``n`` over all of ``texts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in distinct_words(batches):
            yield pa.RecordBatch.from_arrays([words.spell(), pa.array(words.hashes), pa.array(words.n)], ["word", "hash", "n"])

    rows = texts.select("id", "text").mapInArrow(count, "word string, hash long, n long")
    return rows.groupBy("word", "hash").agg(F.sum("n").alias("n"))


def _letter_counts(words: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Counts of packed letters for ``fit_spelling`` over the spellings of all words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(pa.compute.binary_join_element_wise(batch["word"], "", " ")):
                found, n = np.unique(pack_letters(part.data.astype(np.int64), part.bounds[:-1]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["gram", "n"])

    counted = words.select("word").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    table = counted.toArrow().sort_by("gram")
    return table["gram"].to_numpy(), table["n"].to_numpy()


def pack(values: np.ndarray) -> bytes:
    """Compressed bytes of an array, first bytes of all numbers first."""
    numbers = np.ascontiguousarray(values).view(f"<u{values.itemsize}")
    planes = np.empty((values.itemsize, len(values)), np.uint8)
    for place, plane in enumerate(planes):
        plane[:] = numbers >> 8 * place  # keeps the lowest byte
    return planes.nbytes.to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, kind: type) -> np.ndarray:
    size, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data[8:], size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, size // width).T).view(kind).ravel()


def unpack_all(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.concatenate([np.empty(0, kind), *(unpack(x, kind) for x in column.to_pylist())])


def pack_sorted(values: np.ndarray) -> bytes:
    """Sorted whole numbers, packed as the steps from each to the next."""
    return pack(np.diff(values, prepend=0))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, np.int64))


def pack_pairs(first: np.ndarray, second: np.ndarray) -> tuple[bytes, bytes]:
    """Sorted pairs, packed as steps; those of ``second`` start anew with each ``first``."""
    anew = np.diff(first, prepend=first[:1] - 1) != 0
    return pack_sorted(first), pack(np.where(anew, second, np.diff(second, prepend=0)))


def unpack_pairs(first: bytes, second: bytes) -> tuple[np.ndarray, np.ndarray]:
    first, steps = unpack_sorted(first), unpack(second, np.int64)
    starts = np.flatnonzero(np.diff(first, prepend=first[:1] - 1))
    total = np.cumsum(steps)
    return first, total - np.repeat(total[starts] - steps[starts], np.diff(np.append(starts, len(first))))


def unpack_all_pairs(first: pa.ChunkedArray, second: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    found = [unpack_pairs(*x) for x in zip(first.to_pylist(), second.to_pylist(), strict=True)]
    return tuple(np.concatenate([np.empty(0, np.int64), *x]) for x in (zip(*found) if found else ((), ())))


@dataclass
class Codes:
    """Codes of words: 1 and up by falling frequency, or a negative number made from the hash."""

    hashes: np.ndarray
    code: np.ndarray

    def of(self, hashes: np.ndarray) -> np.ndarray:
        code = find(self.hashes, self.code, hashes, 0).astype(np.int64)
        return np.where(code > 0, code, hashes | np.iinfo(np.int64).min)


def order_of(keys: np.ndarray, bits: int) -> np.ndarray:
    """The places of ``keys``, none negative or longer than ``bits``, from the least on; equal ones keep their order."""
    of_place = len(keys).bit_length()
    if bits + of_place > 63:
        return np.argsort(keys, kind="stable")
    # NumPy sorts numbers several times faster than it finds their order, so each takes its place along.
    ordered = np.sort(keys.astype(np.int64) << of_place | np.arange(len(keys)))
    return ordered & ((1 << of_place) - 1)


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(mix(first.view(np.uint64)) + second.view(np.uint64))


def bucket_of(first: np.ndarray, second: np.ndarray, buckets: int) -> np.ndarray:
    """A word's pairs share a bucket, unless the word is so frequent that they are spread.

    Even then neighbouring codes stay together, since their steps pack well.
    """
    spread = (first >= 0) & (first <= SPREAD_WORDS)
    return (np.where(spread, pair_keys(first, second >> 8), mix(first.view(np.uint64))) % np.uint64(buckets)).astype(np.int32)


@dataclass
class Pairs:
    """The distinct pairs of neighbours among a chunk's words, ordered by bucket and then by their codes."""

    first: np.ndarray
    second: np.ndarray
    n: np.ndarray
    place: np.ndarray  # of each word's pair
    bucket: np.ndarray


def _runs(ordered: np.ndarray) -> Iterator[tuple[int, slice]]:
    values, starts, sizes = np.unique(ordered, return_index=True, return_counts=True)
    for value, start, size in zip(values.tolist(), starts.tolist(), sizes.tolist(), strict=True):
        yield value, slice(start, start + size)


def find_pairs(vocabulary: np.ndarray, words: np.ndarray, buckets: int) -> Pairs:
    """``words`` are places in the sorted ``vocabulary``; every text ends with ``_EDGE``."""
    before = np.concatenate(([np.searchsorted(vocabulary, _EDGE)], words[:-1]))
    bits = len(vocabulary).bit_length()
    keys = before << bits | words
    by_key = order_of(keys, 2 * bits)
    keys = keys[by_key]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    n = np.diff(np.append(starts, len(keys)))
    first, second = vocabulary[keys[starts] >> bits], vocabulary[keys[starts] & ((1 << bits) - 1)]
    bucket = bucket_of(first, second, buckets)
    order = order_of(bucket, buckets.bit_length())
    new_place = np.empty(len(order), np.int64)
    new_place[order] = np.arange(len(order))
    place = np.empty(len(keys), np.int64)
    place[by_key] = np.repeat(new_place, n)
    return Pairs(first[order], second[order], n[order], place, bucket[order])


@dataclass
class Chunk:
    """Whole texts as word codes, each text closed by ``_EDGE``, with spellings' scores of rare words."""

    ids: pa.Array
    sizes: np.ndarray
    vocabulary: np.ndarray
    words: np.ndarray
    spelled: np.ndarray  # of each negative code in the vocabulary


def read_chunks(batches: Iterator[pa.RecordBatch], codes: Codes, spelling: Spelling | None = None) -> Iterator[Chunk]:
    """Chunks of about ``CHUNK_WORDS`` words from columns ``id`` and ``text``."""
    for found in distinct_words(batches):
        code = codes.of(found.hashes)
        vocabulary, of = np.unique(np.append(code, _EDGE), return_inverse=True)
        words = np.insert(of[found.place], np.cumsum(found.counts), of[-1])
        spelled = np.empty(0)
        if spelling:
            rare = np.flatnonzero(code < 0)
            _, first = np.unique(code[rare], return_index=True)
            spelled = spelling.score(found.spell(rare[first]))
        yield Chunk(found.ids, found.counts + 1, vocabulary, words, spelled)


@dataclass
class WordModel:
    """``table``: packed pairs and rare words by bucket; ``frequent``: counts, probabilities and tables by code."""

    table: DataFrame
    frequent: np.ndarray
    codes: Codes
    spelling: Spelling
    buckets: int
    documents: int
    tokens: int
    distinct: int
    new_word: float  # the probability that a token is ordered from the spelling model


_TABLE = "bucket int, first binary, second binary, n binary, tables binary, prob binary"


def _seat_pairs(texts: DataFrame, codes: Codes, chance: np.ndarray, buckets: int, seed: int) -> DataFrame:
    """All pairs with their counts and mean tables, packed by bucket.

    ``chance`` has the share of each coded word.  A word without a short code
    counts as the last of them when its seats are sampled.
    """
    spark = texts.sparkSession
    shared = spark.sparkContext.broadcast((codes, chance))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in read_chunks(batches, shared.value[0]):
            pairs = find_pairs(chunk.vocabulary, chunk.words, buckets)
            rows = [(b, *pack_pairs(pairs.first[at], pairs.second[at]), pack(pairs.n[at])) for b, at in _runs(pairs.bucket)]
            columns = [pa.array(x, kind) for x, kind in zip(zip(*rows), (pa.int32(), *[pa.binary()] * 3), strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["bucket", "first", "second", "n"])

    def merge(table: pa.Table) -> pa.Table:
        first, second = unpack_all_pairs(table["first"], table["second"])
        n = unpack_all(table["n"], np.int64)
        order = np.lexsort((second, first))
        first, second = first[order], second[order]
        starts = np.flatnonzero(np.concatenate(([True], (first[1:] != first[:-1]) | (second[1:] != second[:-1]))))
        first, second, n = first[starts], second[starts], np.add.reduceat(n[order], starts)
        spread = np.bincount(first[(first >= 0) & (first <= SPREAD_WORDS)], minlength=SPREAD_WORDS + 1)
        packed = zip(("first", "second", "n"), (*pack_pairs(first, second), pack(n)), strict=True)
        columns = {name: pa.array([x], pa.binary()) for name, x in packed}
        return pa.table({"bucket": table["bucket"][:1], **columns, "spread": pa.array([spread])})

    kind = "bucket int, first binary, second binary, n binary"
    merged = texts.mapInArrow(count, kind).groupBy("bucket").applyInArrow(merge, f"{kind}, spread array<long>")
    working: list[str] = []
    with noted_folders(working):
        merged = stored(merged, "word-pairs")
    by_word = merged.select(F.posexplode("spread").alias("code", "n")).groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    followers = np.zeros(SPREAD_WORDS + 1, np.int64)
    followers[by_word["code"].to_numpy()] = by_word["n"].to_numpy()

    def seatings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chance = shared.value[1]
        for batch in batches:
            tables = []
            for bucket, *packed in zip(*(batch[x].to_pylist() for x in ("bucket", "first", "second", "n")), strict=True):
                (first, second), n = unpack_pairs(*packed[:2]), unpack(packed[2], np.int64)
                _, of, others = np.unique(first, return_inverse=True, return_counts=True)
                spread = (first >= 0) & (first <= SPREAD_WORDS)
                distinct = np.where(spread, followers[np.where(spread, first, 0)], others[of])
                opening = (PAIR_STRENGTH + PAIR_DISCOUNT * distinct) * chance[np.where(second < 0, len(chance) - 1, second)]
                mean, more = np.ones(len(n), np.float32), np.flatnonzero(n > 1)
                rng = np.random.default_rng([seed, bucket])
                mean[more] = sum(seat(n[more], opening[more], PAIR_DISCOUNT, rng) for _ in range(SAMPLES)) / SAMPLES
                tables.append(pack(mean))
            columns = [*(batch[x] for x in ("bucket", "first", "second", "n")), pa.array(tables, pa.binary())]
            yield pa.RecordBatch.from_arrays([*columns, pa.nulls(len(tables), pa.binary())], _NAMES)

    seated = stored(merged.drop("spread").mapInArrow(seatings, _TABLE), "pair-seatings")
    remove_noted(spark, working)
    return seated


_NAMES = [x.split()[0] for x in _TABLE.split(", ")]


def _tables_by_word(pairs: DataFrame) -> DataFrame:
    """Per ``code``: ``guests``, the tables that order the word, and ``tables`` in its own restaurant."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, second, tables in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                tables = unpack(tables, np.float32)
                for codes, kind in zip(unpack_pairs(first, second), (0, 1), strict=True):
                    code, of = np.unique(codes, return_inverse=True)
                    total, none = np.bincount(of, tables), np.zeros(len(code))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(code), pa.array(total if kind else none), pa.array(none if kind else total)],
                        ["code", "guests", "tables"],
                    )

    rows = pairs.select("first", "second", "tables").mapInArrow(add, "code long, guests double, tables double")
    return rows.groupBy("code").agg(F.sum("guests").alias("guests"), F.sum("tables").alias("tables"))


def fit_words(docs: DataFrame, text_column: str = "text", seed: int = 5) -> WordModel:
    """Fit to every document; each one ends with an end token.

    Without documents, all probability lies with the spelling model.
    """
    spark = docs.sparkSession
    texts = docs.select(F.lit(0).alias("id"), F.col(text_column).alias("text"))
    working: list[str] = []
    with noted_folders(working):
        counted = stored(count_words(texts), "word-counts")
    documents = texts.count()
    row = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    distinct, tokens = row[0] + (documents > 0), row[1] + documents
    spelling = fit_spelling(*_letter_counts(counted))
    often = counted.select("hash", "n").orderBy(F.desc("n"), "hash").limit(FREQUENT_WORDS).toArrow()
    order = np.argsort(often["hash"].to_numpy())
    codes = Codes(often["hash"].to_numpy()[order], order + 1)
    chance = np.concatenate(([documents], often["n"].to_numpy())) / max(1, tokens)
    buckets = -(-tokens // BUCKET_WORDS) or 1
    pairs = _seat_pairs(texts, codes, chance, buckets, seed)
    shared = spark.sparkContext.broadcast((codes, spelling))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, spelling = shared.value
        for batch in batches:
            columns = [pa.array(codes.of(batch["hash"].to_numpy())), batch["n"], pa.array(10.0 ** spelling.score(batch["word"]))]
            yield pa.RecordBatch.from_arrays(columns, ["code", "n", "spelled"])

    def seatings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            guests = np.maximum(1, np.rint(batch["guests"].to_numpy()))
            rng = np.random.default_rng([seed, int(np.bitwise_xor.reduce(batch["code"].to_numpy())) & 0xFFFFFFFF])
            opening = (WORD_STRENGTH + WORD_DISCOUNT * distinct) * batch["spelled"].to_numpy()
            ordered = sum(seat(guests, opening, WORD_DISCOUNT, rng) for _ in range(SAMPLES)) / SAMPLES
            columns = [*(batch[x] for x in ("code", "n", "spelled", "tables")), pa.array(guests), pa.array(ordered)]
            yield pa.RecordBatch.from_arrays(columns, ["code", "n", "spelled", "tables", "guests", "ordered"])

    edge = spark.range(int(documents > 0)).select(
        F.lit(_EDGE).cast("long").alias("code"), F.lit(documents).cast("long").alias("n"), F.lit(0.0).alias("spelled")
    )
    words = counted.mapInArrow(spell, "code long, n long, spelled double").unionAll(edge).join(_tables_by_word(pairs), "code")
    kind = "code long, n long, spelled double, tables double, guests double, ordered double"
    with noted_folders(working):
        seated = stored(words.mapInArrow(seatings, kind), "word-seatings")
    guests, ordered = (x or 0 for x in seated.agg(F.sum("guests"), F.sum("ordered")).first())
    whole = WORD_STRENGTH + guests
    new_word = (WORD_STRENGTH + WORD_DISCOUNT * ordered) / whole
    # The predictive probability is linear in the tables, so their mean gives its mean.
    prob = (F.col("guests") - WORD_DISCOUNT * F.col("ordered")) / whole + new_word * F.col("spelled")
    known = seated.select("code", "n", "tables", prob.alias("prob"))
    frequent = known.where("code >= 0").toArrow().sort_by("code")
    frequent = np.stack([frequent[x].to_numpy().astype(np.float64) for x in ("n", "prob", "tables")])

    def bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code = batch["code"].to_numpy()
            at = bucket_of(code, code, buckets)
            order = np.lexsort((code, at))
            columns = {x: batch[x].to_numpy()[order] for x in ("n", "tables", "prob")}
            rows = [
                {"bucket": b, "second": pack_sorted(code[order[part]])} | {k: pack(x[part]) for k, x in columns.items()}
                for b, part in _runs(at[order])
            ]
            yield pa.RecordBatch.from_pylist(rows, _schema(_TABLE))

    figures = [F.col(x).cast("float").alias(x) for x in ("tables", "prob")]
    rare = known.where("code < 0").select("code", "n", *figures).mapInArrow(bucket, _TABLE)
    table = pairs.unionAll(stored(rare, "rare-words"))
    remove_noted(spark, working)
    return WordModel(table, frequent, codes, spelling, buckets, documents, tokens, distinct, new_word)


def _schema(columns: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "binary": pa.binary(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in columns.split(", "))])


def look_up(asked: pa.Table, table: pa.Table) -> pa.Table:
    """Answers to a bucket's questions: what pairs get from their own restaurant, and rare first words' figures.

    Every word of a text comes first in some pair, as the text's end follows its last word.
    """
    is_pair = table["first"].is_valid()
    pairs, words = table.filter(is_pair), table.filter(pa.compute.invert(is_pair))
    keys = pair_keys(*unpack_all_pairs(pairs["first"], pairs["second"]))
    order = np.argsort(keys)
    mass = unpack_all(pairs["n"], np.int64) - PAIR_DISCOUNT * unpack_all(pairs["tables"], np.float32)
    keys, mass = keys[order], mass[order].astype(np.float32)
    codes = np.concatenate([np.empty(0, np.int64), *map(unpack_sorted, words["second"].to_pylist())])
    order = np.argsort(codes)
    figures = {x: unpack_all(words[x], kind)[order] for x, kind in _FIGURES.items()}
    codes, rows = codes[order], []
    for row in asked.to_pylist():
        first, second = unpack_pairs(row["first"], row["second"])
        rare = np.unique(first[first < 0])
        found = find(keys, mass, pair_keys(first, second), 0.0).astype(np.float32)
        of_words = {x: pack(find(codes, values, rare, 0).astype(_FIGURES[x])) for x, values in figures.items()}
        rows.append({"chunk": row["chunk"], "bucket": row["bucket"], "mass": pack(found)} | of_words)
    return pa.Table.from_pylist(rows, _schema(_ANSWER))


#: What is known of a rare word.
_FIGURES = {"n": np.int64, "prob": np.float32, "tables": np.float32}
_ANSWER = "chunk string, bucket int, mass binary, n binary, prob binary, tables binary"


@dataclass
class Repeats:
    """For each word of a chunk: is it new to its text, how often it came before, and the odds of a new table."""

    new: np.ndarray
    before: np.ndarray
    open_table: np.ndarray
    length: np.ndarray


def find_repeats(words: np.ndarray, sizes: np.ndarray) -> Repeats:
    doc = np.repeat(np.arange(len(sizes)), sizes)
    bits = int(words.max()).bit_length()
    key = doc << bits | words
    order = order_of(key, bits + len(sizes).bit_length())
    starts = np.flatnonzero(np.diff(key[order], prepend=-1))
    before = np.empty(len(key), np.int64)
    before[order] = np.arange(len(key)) - np.repeat(starts, np.diff(np.append(starts, len(key))))
    new = before == 0
    firsts = np.cumsum(sizes) - sizes
    seen = np.concatenate(([0], np.cumsum(new)))
    distinct = seen[:-1] - seen[firsts[doc]]
    length = np.arange(len(key)) - firsts[doc]
    return Repeats(new, before, TEXT_STRENGTH + TEXT_DISCOUNT * distinct, TEXT_STRENGTH + length)


def score_texts(
    docs: DataFrame, model: WordModel, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Token counts and log10 probabilities of every text, its end token included.

    Returns ``id_column``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``base_score`` (by smoothed counts) and ``score`` (the
    model's).  A null or empty text is its end token alone.  Repeated rows
    get equal scores; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.codes, model.spelling, model.frequent))
    buckets, new_word = model.buckets, model.new_word
    log_all = float(np.log10(model.tokens + 0.1 * (model.distinct + 1)))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    packed = f"chunk string, ids array<{kind}>, sizes binary, vocabulary binary, words binary, spelled binary"
    asked = "chunk string, bucket int, first binary, second binary"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, spelling, _ = shared.value
        for chunk in read_chunks(batches, codes, spelling):
            ids = pa.ListArray.from_arrays(pa.array([0, len(chunk.ids)], pa.int32()), chunk.ids)
            own = pack(chunk.sizes), pack_sorted(chunk.vocabulary), pack_places(chunk), pack(chunk.spelled.astype(np.float32))
            columns = [pa.array([uuid.uuid4().hex]), ids, *(pa.array([x], pa.binary()) for x in own)]
            yield pa.RecordBatch.from_arrays(columns, ["chunk", "ids", "sizes", "vocabulary", "words", "spelled"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, *own in zip(*(batch[x].to_pylist() for x in ("chunk", "vocabulary", "words")), strict=True):
                vocabulary, words = unpack_places(*own)
                pairs = find_pairs(vocabulary, words, buckets)
                rows = [(name, b, *pack_pairs(pairs.first[at], pairs.second[at])) for b, at in _runs(pairs.bucket)]
                columns = [pa.array(x, f.type) for x, f in zip(zip(*rows), _schema(asked), strict=True)]
                yield pa.RecordBatch.from_arrays(columns, schema=_schema(asked))

    def score(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        frequent = shared.value[2]
        row = {x: chunk[x][0].as_py() for x in ("sizes", "vocabulary", "words", "spelled")}
        sizes, (vocabulary, words) = unpack(row["sizes"], np.int64), unpack_places(row["vocabulary"], row["words"])
        answers = answers.sort_by("bucket")
        pairs = find_pairs(vocabulary, words, buckets)
        mass = unpack_all(answers["mass"], np.float32)[pairs.place]
        rare = vocabulary[vocabulary < 0]
        rare = rare[np.argsort(bucket_of(rare, rare, buckets), kind="stable")]
        figures = np.zeros((3, len(vocabulary)))
        figures[:, np.searchsorted(vocabulary, rare)] = [unpack_all(answers[x], width) for x, width in _FIGURES.items()]
        coded = vocabulary >= 0
        if frequent.shape[1]:
            figures[:, coded] = frequent[:, vocabulary[coded]]
        n, prob, tables = figures
        unseen = np.flatnonzero(~coded & (n == 0))
        prob[unseen] = new_word * 10.0 ** unpack(row["spelled"], np.float32)[unseen].astype(np.float64)
        prob[coded & (n == 0)] = new_word
        before = np.concatenate(([np.searchsorted(vocabulary, _EDGE)], words[:-1]))
        opening = PAIR_STRENGTH + PAIR_DISCOUNT * tables
        follows = (mass + opening[before] * prob[words]) / (PAIR_STRENGTH + n[before])
        text = find_repeats(words, sizes)
        seated = np.where(text.new, 0, text.before - TEXT_DISCOUNT)
        logs = np.log10((seated + text.open_table * follows) / text.length)
        starts = np.cumsum(sizes) - sizes
        known = np.add.reduceat((n > 0)[words].astype(np.int64), starts)
        base = np.add.reduceat(np.log10(n + 0.1)[words], starts) - sizes * log_all
        ids = chunk["ids"].combine_chunks().flatten()
        return pa.table({"id": ids, "n_tokens": sizes, "n_known": known, "base_score": base, "score": np.add.reduceat(logs, starts)})

    chunks = stored(texts.mapInArrow(read, packed), "text-chunks")
    questions = chunks.select("chunk", "vocabulary", "words").mapInArrow(ask, asked)
    answers = questions.groupBy("bucket").cogroup(model.table.groupBy("bucket")).applyInArrow(
        lambda asked, table: look_up(asked, table) if len(asked) else _schema(_ANSWER).empty_table(), _ANSWER
    )
    scored = chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        score, f"id {kind}, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.withColumnRenamed("id", id_column)


def pack_places(chunk: Chunk) -> bytes:
    """The chunk's words as places in its vocabulary, counted from the most frequent word on."""
    rare = np.searchsorted(chunk.vocabulary, 0)
    return pack(((chunk.words - rare) % len(chunk.vocabulary)).astype(np.int32))


def unpack_places(vocabulary: bytes, words: bytes) -> tuple[np.ndarray, np.ndarray]:
    vocabulary = unpack_sorted(vocabulary)
    places = unpack(words, np.int32).astype(np.int64) + np.searchsorted(vocabulary, 0)
    return vocabulary, places % len(vocabulary)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability; a tenth of the documents are held out from fitting."""
    docs = read_table(spark, folder, "documents")
    held_out = fold("doc_id", 10) == 0
    model = fit_words(docs.where(~held_out))
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", train_tokens, "base_score", "score"
    )
