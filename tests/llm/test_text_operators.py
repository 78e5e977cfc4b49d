"""Text operators against brute force on small made-up documents, odd rows included."""

import gzip
import hashlib
import itertools
import math
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from daybook.llm import language_id, pieces, repeated_spans, toxicity, warc, word_model
from daybook.llm.arrays import find_words, text_slices
from daybook.llm.components import connected_components
from daybook.llm.exact_dedup import exact_duplicates
from daybook.llm.jaccard_join import near_duplicates
from daybook.llm.mixing import mix_sources, word_count
from daybook.llm.quality_rules import ablation, measure, rule_ledger
from daybook.llm.word_model import fit_words, score_texts

RNG = random.Random(4)
WORDS = ["Alder", "birch", "cédre", "dogwood", "elm", "fir", "ginkgo", "hazel", "iris", "juniper", "kauri", "larch"]


def prose(n):
    return " ".join(RNG.choice(WORDS) + RNG.choice(["", ".", ",", "\n"]) for _ in range(n))


LONG = prose(400)
TEXTS = [
    None, "", "  \n\t", "one", LONG, LONG, LONG + " more words", LONG[:1500], "x " * 300, prose(80), prose(30),
    "a\nb\na\n\na b c a b c", prose(120) + LONG[200:700], "e e e e", "ß" * 150, prose(5000),
]
SCHEMA = "doc_id long, text string, source string, lang string, id long, n string"


@pytest.fixture(scope="module")
def docs(spark):
    """The texts with columns whose names the operators use themselves."""
    rows = [(i, t, [None, "a", "b"][i % 3], "xx", 7, "n") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_words_match_a_regular_expression():
    column = pa.array(TEXTS)
    found = []
    for part in text_slices(column, 500):
        words = find_words(part)
        spans = [part.data[a:b].tobytes().decode() for a, b in zip(words.starts, words.ends)]
        cuts = np.cumsum(words.counts)[:-1]
        found += [list(x) for x in np.split(np.array(spans, object), cuts)]
    assert found == [words_of(t) for t in TEXTS]


def test_exact_duplicates(docs, nothing):
    rows = {r["doc_id"]: r for r in exact_duplicates(docs, digest_all=True).collect()}
    for i, text in enumerate(TEXTS):
        same = [k for k, other in enumerate(TEXTS) if (other or "") == (text or "")]
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        expected = (max(same), len(same), i == max(same), digest)
        assert (rows[i]["keep_id"], rows[i]["group_size"], rows[i]["kept"], rows[i]["text_sha256"]) == expected
    assert exact_duplicates(nothing).count() == 0


@pytest.mark.parametrize("size, percent", [(5, 80), (2, 60)])
def test_near_duplicates(docs, nothing, size, percent):
    sets = []
    for text in TEXTS:
        w = [x.translate({c: c + 32 for c in range(65, 91)}) for x in words_of(text)]
        sets.append({tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set())
    group = list(range(len(TEXTS)))
    for a, b in itertools.combinations(range(len(TEXTS)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    rows = near_duplicates(docs, size=size, percent=percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {
        i: (len(s), group[i]) for i, s in enumerate(sets)
    }
    assert near_duplicates(nothing).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == dict.fromkeys(range(41), 0) | {90: 90, 100: 90}


@pytest.mark.parametrize("shared", [2000, 1])
def test_repeated_spans(docs, nothing, monkeypatch, shared):
    monkeypatch.setattr(repeated_spans, "SHARED_PHRASES", shared)
    rows = {r["doc_id"]: r for r in repeated_spans.remove_repeats(docs).collect()}
    seen = set()
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        covered = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                covered[k : k + 100] = b"\1" * 100
            seen.add(data[k : k + 100])
        kept = bytes(b for b, gone in zip(data, covered) if not gone)
        spans = len([x for x in bytes(covered).split(b"\0") if x])
        assert (rows[i]["n_bytes"], rows[i]["n_removed"], rows[i]["n_spans"]) == (len(data), sum(covered), spans)
        assert bytes(rows[i]["kept"]) == kept
    assert repeated_spans.remove_repeats(nothing).count() == 0


def test_quality_measurements_and_ablation(docs, nothing):
    rows = {r["doc_id"]: r for r in measure(docs).collect()}
    for i, text in enumerate(TEXTS):
        w = words_of(text)
        runs = [tuple(w[k : k + 3]) for k in range(len(w) - 2)]
        inside = {k + j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(3)} if len(w) < 2000 else None
        lines = [x for x in (text or "").split("\n") if words_of(x)]
        assert (rows[i]["n_words"], rows[i]["word_chars"]) == (len(w), sum(map(len, w)))
        assert rows[i]["n_dup_lines"] == len(lines) - len(set(lines))
        assert inside is None or rows[i]["n_repeat_words"] == len(inside)
    ledger = rule_ledger(docs)
    removed = {r["rule"]: (r["n_failed"], r["n_only_this"]) for r in ablation(ledger, "v1").collect()}
    assert removed["too_few_words"][0] == sum(len(words_of(t)) < 50 for t in TEXTS)
    assert rule_ledger(nothing).count() == 0


def test_mix_meets_its_targets(spark, nothing):
    rows = [(i, "w " * (1 + i % 7), f"s{i % 4}" if i % 5 else None) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs, word_count(), F.lit(1.0))
    totals = mixed.groupBy("source_size", "target").agg(F.sum("taken").alias("taken")).collect()
    assert math.isclose(sum(r["target"] for r in totals), sum(r["source_size"] for r in totals))
    assert all(abs(r["taken"] - r["target"]) <= 7 and r["target"] <= 3 * r["source_size"] for r in totals)
    assert mix_sources(nothing, word_count(), F.lit(1.0)).count() == 0


def test_mix_targets_equal_repeated_resharing(spark):
    """Also with qualities so low that most keys are large."""
    sizes = {"a": 200, "b": 4000, "c": 900, "d": 30, None: 1500}
    rows = [(10_000 * k + i, source) for k, (source, size) in enumerate(sizes.items()) for i in range(size)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, source string"), F.lit(1), F.lit(0.05))
    weight, open_sources = dict(zip(sizes, (5, 2, 1, 5, 2), strict=True)), set(sizes)
    target, left = {}, sum(sizes.values())
    while open_sources:
        level = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if level * weight[s] > 3 * sizes[s]}
        target |= {s: 3 * sizes[s] if s in full else level * weight[s] for s in full or open_sources}
        left -= sum(3 * sizes[s] for s in full)
        open_sources = open_sources - full if full else set()
    found = mixed.groupBy("source_size").agg(F.first("target").alias("target"), F.sum("taken").alias("taken")).collect()
    by_size = {r["source_size"]: r for r in found}
    for source, size in sizes.items():
        assert math.isclose(by_size[size]["target"], target[source])
        assert abs(by_size[size]["taken"] - target[source]) <= 1


def test_pipeline_treats_rows_with_null_and_repeated_ids_like_others(spark, tmp_path):
    """Made-up texts: those with "hurl" are labelled toxic."""
    schema = "doc_id long, text string, source string"
    known = [(100 + i, f"{prose(20)} {'hurl' if i % 3 == 0 else 'calm'}", "a") for i in range(90)]
    labels = spark.createDataFrame([(100 + i, i % 3 == 0) for i in range(90)], "doc_id long, toxic boolean")
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    def left(stage, rows):
        found = stage(spark, spark.createDataFrame(rows, schema), str(tmp_path))
        assert found.columns == ["doc_id", "text", "source"]
        return sorted(((r["doc_id"], r["text"]) for r in found.collect()), key=str)

    clean, toxic = f"{prose(20)} calm", f"{prose(20)} hurl"
    kept = left(corpus_pipeline.drop_toxic, [*known, (7, clean, "a"), (7, toxic, "a"), (None, clean, "a"), (None, toxic, "a")])
    assert [x for x in kept if x[0] in (7, None)] == [(7, clean), (None, clean)]
    one, other = prose(60), prose(60)
    rows = [(7, one, "a"), (7, one, "a"), (9, one, "a"), (9, other, "a"), (None, other, "a"), (None, clean, "a"), (None, clean, "a")]
    for stage in (corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies):
        first = 9 if stage is corpus_pipeline.drop_copies else 7
        assert left(stage, rows) == sorted([(first, one), (9, other), (None, clean)], key=str)
    rows = [(None, one, "a"), (None, other, "a"), (7, clean, "a"), (7, toxic, "a")]
    assert left(corpus_pipeline.mix, rows) == sorted([x[:2] for x in rows], key=str)


def test_word_model_counts_and_prefers_what_it_saw(docs, nothing):
    model = fit_words(docs)
    rows = {r["doc_id"]: r for r in score_texts(docs, model).collect()}
    assert {i: r["n_tokens"] for i, r in rows.items()} == {i: len(words_of(t)) + 1 for i, t in enumerate(TEXTS)}
    assert all(r["n_known"] == r["n_tokens"] and r["score"] < 0 for r in rows.values())
    assert rows[0]["score"] == rows[1]["score"] == rows[2]["score"]
    strange = docs.where("doc_id = 10").withColumn("text", F.translate("text", "aeiou", "uoiea"))
    assert score_texts(strange, model).first()["score"] < rows[10]["score"]
    assert score_texts(nothing, fit_words(nothing)).count() == 0


def test_packed_pairs_come_back():
    rng = np.random.default_rng(1)
    codes = np.concatenate((rng.integers(-(2**63), 0, 20), np.arange(30)))
    for n in (0, 1, 500):
        pairs = np.array(sorted({tuple(x) for x in rng.choice(codes, (n, 2)).tolist()}), np.int64).reshape(-1, 2)
        first, second = word_model.unpack_pairs(*word_model.pack_pairs(pairs[:, 0], pairs[:, 1]))
        assert (first == pairs[:, 0]).all() and (second == pairs[:, 1]).all() and len(first) == len(pairs)


def test_each_distinct_word_is_looked_up_once():
    """A text of 3,000 words, 12 of them distinct, and an empty one."""
    asked = []

    class Codes(word_model.Codes):
        def of(self, hashes):
            asked.append(len(hashes))
            return super().of(hashes)

    batch = pa.RecordBatch.from_pydict({"id": [1, 2], "text": [" ".join(WORDS * 250), None]})
    none = np.empty(0, np.int64)
    (chunk,) = word_model.read_chunks(iter([batch]), Codes(none, none))
    assert asked == [12]
    assert chunk.sizes.tolist() == [3001, 1] and len(chunk.vocabulary) == 13
    ends = np.flatnonzero(chunk.vocabulary[chunk.words] == 0)
    assert ends.tolist() == [3000, 3001] and (chunk.words[:12] == chunk.words[12:24]).all()


def test_order_of_equals_a_stable_sort():
    keys = np.random.default_rng(2).integers(0, 50, 1000)
    for bits in (6, 60):
        assert (word_model.order_of(keys, bits) == np.argsort(keys, kind="stable")).all()


def test_word_order_counts(spark, monkeypatch):
    """Made-up texts in which each word has one successor; shuffled, they are less likely."""
    monkeypatch.setattr(word_model, "FREQUENT_WORDS", 6)
    monkeypatch.setattr(word_model, "SPREAD_WORDS", 2)
    monkeypatch.setattr(word_model, "BUCKET_WORDS", 100)
    rows = [(i, " ".join(WORDS[(i + k) % 12] for k in range(12))) for i in range(60)]
    model = fit_words(spark.createDataFrame(rows, "doc_id long, text string"))
    asked = [(1, " ".join(WORDS)), (2, " ".join(WORDS[::-1]))]
    scores = {r["doc_id"]: r for r in score_texts(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()}
    assert scores[1]["n_known"] == scores[2]["n_known"] == 13
    assert scores[1]["score"] > scores[2]["score"] + 3


def test_spelling_knows_every_letter_context():
    """Each of 20,000 contexts of three bytes has a next byte of its own."""
    context = np.arange(20_000) * 97 + (1 << 21)
    following = context * 31 % 251
    spelling = word_model.fit_spelling(context << 8 | following, np.full(len(context), 50))
    assert (spelling.next_byte(context << 8 | following) > 0.9).all()
    total = sum(spelling.next_byte(context[:50] << 8 | byte) for byte in range(256))
    assert np.allclose(total, 1)


def test_languages_and_texts_without_letters(spark, nothing):
    kinds = {"aa": "bada gado", "bb": "xyst wyrm"}
    rows = [(i, lang, " ".join(RNG.sample(text.split() * 9, 9))) for i in range(60) for lang, text in kinds.items()]
    known = language_id.fit_languages(spark.createDataFrame(rows, "doc_id long, lang string, text string"))
    asked = spark.createDataFrame([(1, "gado bada"), (2, "wyrm xyst"), (3, "12 !"), (4, None)], "doc_id long, text string")
    found = {r["doc_id"]: r["lang_pred"] for r in language_id.identify_language(asked, known).collect()}
    assert found == {1: "aa", 2: "bb", 3: "und", 4: "und"}
    assert language_id.identify_language(nothing, language_id.fit_languages(nothing)).count() == 0


def test_toxicity_learns_a_pair_of_terms():
    """The label depends on two terms together, which no sum of single weights can tell."""
    both = [(a, b) for a in (0, 1) for b in (0, 1)] * 100
    terms = [np.array([10 + a, 20 + b], np.int32) for a, b in both]
    toxic = np.array([a == b for a, b in both], int)
    machine = toxicity.fit_machine(np.array([10, 11, 20, 21]), terms, toxic, rounds=300)
    present = np.zeros((len(both), len(machine.weights)), np.float32)
    for row, found in zip(present, terms):
        row[machine.column[found]] = 1
    assert ((machine.score(present) > 0.5) == toxic).all()


def test_toxicity_learns_from_labels_and_scores_every_row(docs, spark, nothing):
    """Made-up texts: those with "hurl" are labelled toxic."""
    rows = [(100 + i, f"{prose(20)} {'hurl' if i % 3 == 0 else 'calm'}") for i in range(90)]
    known = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(100 + i, i % 3 == 0) for i in range(90)] + [(None, True), (1, None)], "doc_id long, toxic boolean")
    machine = toxicity.fit_toxicity(known, labels)
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(known, machine).collect()}
    assert all((scores[100 + i] > 0.5) == (i % 3 == 0) for i in range(90))
    odd = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, machine).collect()}
    assert len(odd) == len(TEXTS) and odd[0] == odd[1] == odd[2] and all(0 <= x <= 1 for x in odd.values())
    assert toxicity.score_toxicity(nothing, toxicity.fit_toxicity(nothing, labels)).count() == 0


def test_archives_round_trip(spark, tmp_path):
    html = ["<p>é</p>", None, "same", "same", "", gzip.compress(b"WARC/1.1 no record").hex(), "z" * 200_000]
    pages = spark.createDataFrame(list(enumerate(html)), "page_id long, html string").withColumn("url", F.lit("http://x/ y"))
    archives = warc.write_archives(pages, tmp_path.as_uri())
    for split in (50, 1 << 20):
        rows = {r["page_id"]: r for r in warc.read_archives(archives, tmp_path.as_uri(), split).collect()}
        assert {i: r["refers_to"] for i, r in rows.items() if r["record_type"] == "revisit"} == {3: 2, 4: 1}
        assert {i: r["payload_bytes"] for i, r in rows.items()} == {i: len((h or "").encode()) for i, h in enumerate(html)}
        assert all(bytes(r["payload"]) == (html[i] or "").encode() for i, r in rows.items() if r["refers_to"] is None)


def test_records_are_found_wherever_a_read_block_ends():
    record = warc.make_record(7, "http://x/", prose(300).encode(), None)
    for before in range(200):
        data = bytes(warc._BLOCK - before) + record
        found = list(warc.read_members(pa.BufferReader(data), 0, len(data)))
        assert found == [gzip.decompress(record)], before


PARTS = [None, b" ", b"a", b"b", b"ab", b" a", b" ab", b"ba", b"bb"]


@pytest.fixture
def small_vocabulary():
    scores = [-float(i) for i in range(len(PARTS))] + [0.0] * 256
    return pieces.Vocabulary(PARTS + [bytes([b]) for b in range(256)], scores, list(range(len(PARTS), len(PARTS) + 256)))


def test_long_texts_and_words_are_cut_without_changing_the_result(small_vocabulary, monkeypatch):
    rng = random.Random(6)
    text = " ".join("".join(rng.choice("abé") for _ in range(rng.choice([3, 200]))) for _ in range(60)) + "a" * 300
    part = next(text_slices(pa.array([text])))
    monkeypatch.setattr(pieces, "LONG_WORD", 10**9)
    whole = pieces.encode_slice(part, small_vocabulary, 3)
    monkeypatch.setattr(pieces, "LONG_WORD", 16)
    for size in (50, 1000):
        monkeypatch.setattr(pieces, "PART_BYTES", size)
        cut = pieces.encode_long(part.data, small_vocabulary, 3)
        assert cut.exact == [True] and small_vocabulary.decode(cut.ids) == text
        assert small_vocabulary.scores[cut.ids].sum() == small_vocabulary.scores[whole.ids].sum()
        assert np.allclose([x for x, _ in cut.n_best[0]], [x for x, _ in whole.n_best[0]])


def test_every_segmentation_decodes_to_the_text(spark, small_vocabulary):
    texts = [(1, "abba ab"), (2, None), (None, "ab ba b"), (2, "")]
    encoded = pieces.encode_texts(spark.createDataFrame(texts, "doc_id long, text string"), small_vocabulary)
    ranked = encoded.select("doc_id", "scores", *[pieces.segmentation(k).alias(f"s{k}") for k in (1, 2, 3)]).cache()
    for k in (1, 2, 3):
        some = ranked.where(F.col(f"s{k}").isNotNull())
        decoded = {(r["doc_id"], r["text"]) for r in pieces.decode_texts(some, small_vocabulary, ids_column=f"s{k}").collect()}
        assert decoded == {(1, "abba ab"), (None, "ab ba b")}
        for row in some.collect():
            assert small_vocabulary.scores[row[f"s{k}"]].sum() == pytest.approx(row["scores"][k - 1])
    assert {r["text"] for r in pieces.decode_texts(encoded, small_vocabulary).collect()} == {"abba ab", "ab ba b", ""}


def test_n_best_segmentations(small_vocabulary):
    parts, vocabulary, bytes_from = PARTS, small_vocabulary, len(PARTS)

    def every(data):
        if not data:
            return [0.0]
        ways = [(p, i) for i, p in enumerate(parts) if p and data.startswith(p)]
        ways = ways if data[:1] in parts else [*ways, (data[:1], bytes_from + data[0])]
        return [vocabulary.scores[i] + rest for p, i in ways for rest in every(data[len(p) :])]

    texts = ["abba", "ab ba b", "é", "", " a"]
    encoded = pieces.encode_slice(next(text_slices(pa.array(texts))), vocabulary, 4)
    for i, text in enumerate(texts):
        ids = encoded.ids[encoded.bounds[i] : encoded.bounds[i + 1]]
        assert vocabulary.decode(ids) == text
        expected = sorted(every((" " + text).encode()), reverse=True)[:4] if text else []
        assert np.allclose([score for score, _ in encoded.n_best[i]], expected)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")
def test_texts_encode_and_decode_exactly(docs, nothing):
    vocabulary = pieces.default_vocabulary()
    assert pieces.encode_texts(docs, vocabulary).where("exact").count() == len(TEXTS)
    assert pieces.encode_texts(nothing, vocabulary).count() == 0


def test_encoding_many_texts_takes_bounded_memory(small_vocabulary):
    letters = np.random.default_rng(5).integers(97, 123, (1500, 1000), dtype=np.uint8)
    letters[:, ::8] = 32
    texts = pa.array([row.tobytes().decode() for row in letters])
    tracemalloc.start()
    for part in text_slices(texts, pieces.SLICE_BYTES):
        pieces.encode_slice(part, small_vocabulary, 3)
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert most < 150 << 20
