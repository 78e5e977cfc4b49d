"""Appending to and reading from an external relational table over JDBC.

Writes go in batches of ``batch_size`` rows per insert statement from every
partition in parallel; reads split the table into ``partitions`` ranges of
a numeric column so that several tasks read it at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_BATCH_SIZE = 1000


def append_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                 batch_size: int = DEFAULT_BATCH_SIZE) -> int:
    """Append ``df`` to ``table``; return the rows written."""
    count = df.count()
    (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", batch_size)
        .options(**(properties or {}))
        .mode("append")
        .save()
    )
    return count


def read_table_in_ranges(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
                         partitions: int, properties: dict | None = None) -> DataFrame:
    """Read ``table`` split into ``partitions`` ranges of the numeric ``column``."""
    return (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", column)
        .option("lowerBound", lower)
        .option("upperBound", upper)
        .option("numPartitions", partitions)
        .options(**(properties or {}))
        .load()
    )


def roundtrip_regions(spark: SparkSession, region_dim: DataFrame, url: str, table: str,
                      partitions: int = 4, properties: dict | None = None, buckets: int = 1024) -> DataFrame:
    """Append a region dimension to ``table`` and read it back in parallel ranges.

    A hash bucket of the key is stored as the numeric split column, so the
    ranges are even without a global numbering; it is dropped on the way
    back.  Provinces keep NULL as NULL and the text ``None`` as text.
    """
    bucketed = region_dim.select(
        F.pmod(F.xxhash64("region_key"), F.lit(buckets)).alias("key_bucket"),
        "region_key",
        "country_region",
        "province_state",
    )
    append_table(bucketed, url, table, properties)
    back = read_table_in_ranges(spark, url, table, "key_bucket", 0, buckets, partitions, properties)
    return back.select("region_key", "country_region", "province_state")
