"""From raw documents to encoded training text, in five stages.

``STAGES`` lists them in order.  Each stage is a function of the session, the
documents left so far and the folder of tables.  It returns the documents that
go on, with the columns of ``documents``; the last one returns encoded texts.
``run`` writes every stage's result to the shared working folder and reads it
back for the next.

Null texts count as empty.  Each stage gives every row a key of its own and
decides by that key, so rows whose ``doc_id`` is null or repeated are treated
like all others.  An empty table passes through all stages.

A stage's result must be written before the next stage is called: that one
first deletes the working tables of the stage before it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.exact_dedup import exact_duplicates
from daybook.llm.jaccard_join import near_duplicates
from daybook.llm.mixing import mix_sources, plain_text_share, word_count
from daybook.llm.pieces import default_vocabulary, encode_texts
from daybook.llm.tables import noted_folders, read_table, remove_noted, stored
from daybook.llm.toxicity import fit_toxicity, score_toxicity
from daybook.session import scratch_folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

#: Working tables of the stage that ran last.
_working: list[str] = []


def _tidy(stage: Stage) -> Stage:
    """``stage``, which then keeps disk only for its own working tables."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        remove_noted(spark, _working)
        with noted_folders(_working):
            return stage(spark, docs, sf_dir)

    return run_stage


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique ``_row``, stored so that every later read finds the same keys."""
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()), "keyed-documents")


def _without(rows: DataFrame, dropped: DataFrame, purpose: str) -> DataFrame:
    """``rows`` less the keys in ``dropped``, which are stored first so that Spark knows how few they are."""
    return rows.join(stored(dropped.select("_row"), purpose), "_row", "left_anti").drop("_row")


def _all_but_one(rows: DataFrame, groups: DataFrame, chosen: Column) -> DataFrame:
    """Keys of the members of each ``_group`` other than the row that ``chosen`` picks."""
    members = stored(groups.join(rows.select("_row", "doc_id"), "_row"), "copy-members")
    kept = members.groupBy("_group").agg(chosen.alias("_kept")).select(F.col("_kept._row").alias("_row"))
    return members.join(kept, "_row", "left_anti")


@_tidy
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are likelier toxic than not, as learned from ``labels``."""
    rows = _keyed(docs)
    scores = score_toxicity(rows, fit_toxicity(rows, read_table(spark, sf_dir, "labels")), "_row")
    return _without(rows, scores.where("score >= 0.5"), "toxic-documents")


@_tidy
def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the largest id of those with equal texts."""
    rows = _keyed(docs)
    groups = exact_duplicates(rows, "_row").where("group_size > 1").select("_row", F.col("keep_id").alias("_group"))
    return _without(rows, _all_but_one(rows, groups, F.max(F.struct("doc_id", "_row"))), "copied-documents")


@_tidy
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates; a null id comes last."""
    rows = _keyed(docs)
    found = stored(near_duplicates(rows, "_row").select("_row", F.col("component_id").alias("_group")), "near-groups")
    shared = found.where("_row != _group").select("_group").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("_none"), "doc_id", "_row"))
    return _without(rows, _all_but_one(rows, found.join(shared, "_group", "left_semi"), first), "near-copies")


@_tidy
def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source reaches its share of words."""
    rows = _keyed(docs)
    # Rows without an id are drawn by their texts, since a rerun may give them other keys.
    draw = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.col("doc_id"))
    mixed = mix_sources(rows, word_count(), plain_text_share(), "_row", draw_by=draw)
    taken = rows.join(mixed.where("repeats > 0").select("_row", "repeats"), "_row")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "repeats"))).select(docs.columns)


@_tidy
def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text into the pieces of the vocabulary."""
    return encode_texts(docs, default_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the encoded texts."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        written = scratch_folder(spark, f"stage-{name}")
        stage(spark, docs, sf_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    remove_noted(spark, _working)
    return docs
