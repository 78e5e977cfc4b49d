"""Exact duplicates by progressive refinement, in DataFrame operations only.

Texts are compared in three steps of rising cost: by length, by a hash of
their first characters, and by the SHA-256 of the whole text.  Only texts
that still share length and beginning with another text reach the last step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.tables import read_table, stored, text_of

#: Characters of the beginning that the second step hashes.
HEAD_CHARS = 128
#: Size of the filter of shared beginnings: 2**24 bits, 2 MB whatever the input.
FILTER_BITS = 1 << 24


def _shared_heads(keys: DataFrame) -> DataFrame:
    """A bitmap, in buckets, of the (length, beginning) pairs that occur more than once.

    Its size is fixed.  Two pairs may share a bit; the last step then hashes a
    few texts more, which changes no result.
    """
    shared = keys.groupBy("length", "head").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    bit = F.pmod(F.xxhash64("length", "head"), F.lit(FILTER_BITS)) + 1
    return (
        shared.select(bit.alias("bit"))
        .groupBy(F.bitmap_bucket_number("bit").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    )


def _bit_is_set(bits: Column, position: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bits, F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10)
    return F.getbit(byte.cast("int"), (position % 8).cast("int")) == 1


def exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", digest_all: bool = False
) -> DataFrame:
    """One row per document: the copy that stays, the group's size and the text's digest.

    Returns ``id_column``, ``keep_id`` (the largest id among equal texts),
    ``group_size``, ``kept`` and ``text_sha256``.  The digest is null for
    texts that an earlier step found to be unique, unless ``digest_all``.
    A null text counts as empty.  Rows that repeat both id and text are kept
    or dropped together.  An empty table gives no rows; other columns of
    ``docs`` are ignored, whatever their names.
    """
    text = text_of(text_column)
    rows = docs.select(
        F.col(id_column).alias("id"),
        text.alias("text"),
        F.octet_length(text).alias("length"),
        F.xxhash64(F.substring(text, 1, HEAD_CHARS)).alias("head"),
    )
    lengths = rows.groupBy("length").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("length")
    heads = _shared_heads(rows.select("length", "head").join(lengths, "length", "left_semi"))

    bit = F.pmod(F.xxhash64("length", "head"), F.lit(FILTER_BITS)) + 1
    tested = rows.withColumn("bit", bit).withColumn("bucket", F.bitmap_bucket_number("bit"))
    # FILTER_BITS bounds the broadcast table.
    tested = tested.join(F.broadcast(stored(heads, "shared-heads")), "bucket", "left")
    shared = F.coalesce(_bit_is_set(F.col("bits"), F.bitmap_bit_position("bit")), F.lit(False))
    hashed = stored(
        tested.select("id", "length", "head", "text", shared.alias("shared")).select(
            "id",
            "length",
            "head",
            "shared",
            F.when(F.col("shared") | F.lit(digest_all), F.sha2("text", 256)).alias("text_sha256"),
        ),
        "text-digests",
    )
    keys = ["length", "head", "text_sha256"]
    groups = stored(
        hashed.where("shared")
        .groupBy(*keys)
        .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1"),
        "copy-groups",
    )
    keep = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return hashed.join(groups, keys, "left").select(
        F.col("id").alias(id_column),
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"),
        "text_sha256",
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents, with every text's digest."""
    return exact_duplicates(read_table(spark, folder, "documents"), digest_all=True)
