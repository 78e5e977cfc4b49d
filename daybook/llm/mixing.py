"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a share of the mix in proportion to its weight, but at most
a few times its own size.  Whole epochs of a source are taken first.  The
rest of its target is filled with the documents that have the smallest
exponential keys ``-ln(u) / quality``, so a better document is likelier to be
repeated (Efraimidis and Spirakis).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.llm.tables import WORD, read_table, stored, text_of

WEIGHTS = (5, 2, 1)
#: A source is repeated at most this often.
MAX_EPOCHS = 3


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, epochs: int = MAX_EPOCHS) -> DataFrame:
    """Each source's target size, from one row per source with ``source_size``.

    Sources in code point order, null last, take the weights in turn.  The
    mix is as large as all sources together.  Sources reach their limit in
    the order of limit over weight; the first one whose share of what is left
    fits its limit sets the level for all that follow.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double"))
    weighed = weighed.withColumn("most", (F.col("source_size") * epochs).cast("double"))
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    level = weighed.withColumn("level", left / F.sum("weight").over(onward))
    fits = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))
    return level.withColumn("final", F.max(fits).over(everything)).select(
        "source", "source_size", F.least("most", F.col("final") * F.col("weight")).alias("target")
    )


def mix_sources(
    docs: DataFrame,
    size: Column,
    quality: Column,
    id_column: str = "doc_id",
    source_column: str = "source",
    weights: tuple[float, ...] = WEIGHTS,
    epochs: int = MAX_EPOCHS,
    seed: int = 0,
    draw_by: Column | None = None,
) -> DataFrame:
    """How much of each document the mix takes.

    Returns ``id_column``, ``size``, ``source_size``, ``target`` (the
    source's), ``repeats`` and ``taken`` (size times repeats).  ``quality``
    is above 0; the keys come from a hash of ``draw_by``, or else the id, and
    ``seed``, so a rerun takes the same documents.  A null source is a source.  Sources without words take
    nothing.  Rows that repeat an id are
    sampled one by one.  An empty table gives no rows.
    """
    drawn = F.col(id_column) if draw_by is None else draw_by
    uniform = (F.xxhash64(drawn, F.lit(seed)).bitwiseAND(F.lit((1 << 52) - 1)) + 0.5) / float(1 << 52)
    rows = stored(
        docs.select(
            F.col(id_column).alias("id"),
            F.col(source_column).alias("source"),
            size.cast("long").alias("size"),
            (-F.log(uniform) / quality).alias("key"),
        ),
        "mix-sizes",
    )
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sizes, weights, epochs), "mix-targets")
    # Ranges of the order keep the running sums of a large source out of one task.  Spark cuts them at
    # sampled rows, so they are of like size whatever the qualities.
    cut = rows.repartitionByRange("source", "key", "id", "size").withColumn("range", F.spark_partition_id())
    named = stored(cut, "mix-ranges").withColumnRenamed("source", "of")
    joined = named.join(targets, F.col("of").eqNullSafe(F.col("source")))
    full = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    ranged = joined.withColumn("full", full)
    ranges = ranged.groupBy("of", "range").agg(F.sum("size").alias("range_size"))
    earlier = Window.partitionBy("of").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.select(
        F.col("of").alias("source_"),
        F.col("range").alias("range_"),
        F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("offset"),
    )
    within = Window.partitionBy("of", "range").orderBy("key", "id", "size")
    summed = ranged.withColumn("upto", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)))
    placed = summed.join(offsets, F.col("of").eqNullSafe(F.col("source_")) & (F.col("range") == F.col("range_")))
    middle = F.col("offset") + F.col("upto") - F.col("size") / 2
    extra = F.when(middle < F.col("target") - F.col("full") * F.col("source_size"), 1).otherwise(0)
    return placed.select(
        F.col("id").alias(id_column),
        "size",
        "source_size",
        "target",
        (F.col("full") + extra).cast("int").alias("repeats"),
    ).withColumn("taken", F.col("size") * F.col("repeats"))


def word_count(text_column: str = "text") -> Column:
    return F.regexp_count(text_of(text_column), F.lit(WORD))


def plain_text_share(text_column: str = "text") -> Column:
    """Quality from 0.05 to 1: less for each character of markup or decoration."""
    text = text_of(text_column)
    symbols = F.regexp_count(text, F.lit("[#*$%&|<>]"))
    return F.greatest(F.lit(0.05), 1 - 5 * symbols / F.greatest(F.char_length(text), F.lit(1)))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents by source, measured in words."""
    return mix_sources(read_table(spark, folder, "documents"), word_count(), plain_text_share())
