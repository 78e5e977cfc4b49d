"""Shared pieces of the text operators: stored intermediate tables, word patterns, folds."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.session import scratch_folder
from daybook.sources.storage import Storage

#: A word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


#: Where ``stored`` notes its folders while ``noted_folders`` is active.
_noted: list[list[str]] = []


@contextmanager
def noted_folders(folders: list[str]) -> Iterator[None]:
    """Add the folder of every table that ``stored`` writes within the block to ``folders``."""
    _noted.append(folders)
    try:
        yield
    finally:
        _noted.pop()


def remove_noted(spark: SparkSession, folders: list[str]) -> None:
    """Delete tables written within ``noted_folders``, once nothing reads them any more."""
    while folders:
        folder = folders.pop()
        Storage(spark, folder).remove_folder(folder)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the cluster's shared working folder and read it back.

    Later steps read the stored rows, so they neither repeat the work nor
    depend on executors that may be lost, and Spark knows the table's size.
    """
    path = scratch_folder(df.sparkSession, purpose)
    for folders in _noted:
        folders.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_of(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def fold(id_column: str, folds: int) -> Column:
    """A document's fold, 0 to ``folds`` - 1, from the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % folds, F.lit(0))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, also inside lambdas."""
    return F.transform(F.array(value), body)[0]
