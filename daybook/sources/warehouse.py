"""The warehouse: bronze, silver and gold tables whose states change all at once.

Every write puts its rows into a folder of its own.  Which folders make up
each table is stated by a small file, the warehouse's state: per table and
partition, the folders that hold its rows.  Publishing a new state is one
rename, so a reader finds all tables as they were before a load or as they
are after it, never a mixture, and a load that breaks off changes nothing.

Bronze and silver are partitioned by ``ingested_at`` and the fact table by
``date_key``; a rerun replaces the partitions of the dates it loads, so
loading a date twice never duplicates rows.  The dimensions are insert-only.
One load runs at a time; readers need not wait for it.  Row counts come from
``Observation``s on the writes, so no table is scanned again for them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.operators.star import name_facts, new_regions
from daybook.schemas import (
    BRONZE_SCHEMA,
    DATE_DIM_SCHEMA,
    FACT_SCHEMA,
    REGION_DIM_SCHEMA,
    SILVER_SCHEMA,
)
from daybook.sources.storage import Storage

FILE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("lines", T.LongType()),
        T.StructField("rows_written", T.LongType()),
        T.StructField("file_date", T.DateType()),
    ]
)
# The partition of rows without a value, as Spark names it.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"

CLEANSE_REJECT_SCHEMA = T.StructType(
    [
        T.StructField("country_region", T.StringType()),
        T.StructField("province_state", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("ingested_at", T.DateType()),
    ]
)

DAILY_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("rows", T.LongType()),
        T.StructField("total_confirmed", T.LongType()),
        T.StructField("total_deaths", T.LongType()),
        T.StructField("ingested_at", T.DateType()),
    ]
)

# Every file that a guarded load has judged, and what became of it.
DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("file_date", T.DateType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("lines", T.LongType()),
        T.StructField("kept", T.LongType()),
    ]
)

# What each guarded load read, kept, removed and added, per business date.
LOAD_COUNT_SCHEMA = T.StructType(
    [T.StructField("file_date", T.DateType()), T.StructField("file_name", T.StringType())]
    + [
        T.StructField(name, T.LongType())
        for name in ("rows_read", "rows_kept", "rows_removed", "dates_added", "regions_added", "facts_added")
    ]
)

# The facts of every file that was ever the best of its date, and when it was.
FACT_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("known_from", T.TimestampNTZType()),
        T.StructField("known_until", T.TimestampNTZType()),
        *[f for f in SILVER_SCHEMA.fields if f.name != "ingested_at"],
        T.StructField("date_key", T.IntegerType()),
    ]
)

# Lines rescued from refused files, or set aside with the reason.
SALVAGED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        *[T.StructField(f.name, f.dataType) for f in SILVER_SCHEMA.fields if f.name != "ingested_at"],
        T.StructField("outcome", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("ingested_at", T.DateType()),
    ]
)

# table name -> (schema, partition column or None)
TABLES = {
    "bronze": (BRONZE_SCHEMA, "ingested_at"),
    "silver": (SILVER_SCHEMA, "ingested_at"),
    "date_dim": (DATE_DIM_SCHEMA, None),
    "region_dim": (REGION_DIM_SCHEMA, None),
    "fact": (FACT_SCHEMA, "date_key"),
    "file_log": (FILE_LOG_SCHEMA, "file_date"),
    "daily_totals": (DAILY_TOTALS_SCHEMA, "ingested_at"),
    "cleanse_rejects": (CLEANSE_REJECT_SCHEMA, "ingested_at"),
    "deliveries": (DELIVERY_SCHEMA, None),
    "load_counts": (LOAD_COUNT_SCHEMA, None),
    "fact_history": (FACT_HISTORY_SCHEMA, "date_key"),
    "quarantine": (SALVAGED_SCHEMA, "ingested_at"),
}


class LoadRefused(RuntimeError):
    """Planned rows would break a rule of their table, so nothing was changed."""


# One warehouse state: table -> partition folder name ("" without partitions) -> folders with its rows.
State = dict[str, dict[str, list[str]]]
# What no row of a write may be, by name.
Rules = dict[str, Column]


class Warehouse:
    """Tables under one root folder, with typed reads and writes.

    Outside ``change`` every write is published by itself.  Within it, this
    object sees its own writes and all other readers see the tables as they
    were, until the block ends and everything is published together.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._storage = Storage(spark, self.root)
        self._planned: State | None = None
        self._drafted_from: State = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # --- states -------------------------------------------------------------

    def _states(self) -> list[str]:
        return [name for name in self._storage.names(self.path("_states")) if name.endswith(".json")]

    def state(self) -> State:
        """The newest published state, or the planned one within ``change``."""
        if self._planned is not None:
            return self._planned
        states = self._states()
        return json.loads(self._storage.read_text(self.path(f"_states/{states[-1]}"))) if states else {}

    def _publish(self, state: State) -> None:
        states = self._states()
        number = int(states[-1].removesuffix(".json")) + 1 if states else 1
        written = self.path(f"_states/{uuid.uuid4().hex}.new")
        self._storage.make_folder(self.path("_states"))
        self._storage.write_text(written, json.dumps(state))
        self._storage.rename(written, self.path(f"_states/{number:09d}.json"))

    @contextmanager
    def change(self) -> Iterator[None]:
        """Publish all writes of the block together at its end, or none if it fails."""
        if self._planned is not None:  # part of a larger change
            yield
            return
        self._planned = self.state()
        before = json.dumps(self._planned)
        try:
            yield
            if json.dumps(self._planned) != before:
                self._publish(self._planned)
        finally:
            self._planned = None

    def at_one_moment(self) -> Warehouse:
        """A reader of the present state, whatever is published later."""
        reader = Warehouse(self.spark, self.root)
        reader._planned = self.state()
        return reader

    def draft(self) -> Warehouse:
        """The present state, for writes that nobody else sees until ``adopt`` takes them over."""
        draft = self.at_one_moment()
        draft._drafted_from = json.loads(json.dumps(draft._planned))
        return draft

    def adopt(self, draft: Warehouse) -> int | None:
        """Publish what was written to ``draft``.

        Other drafts may have been adopted since it was made, but none that
        loaded the same dates.  A region that one of them added meanwhile is
        not added again; its key is the same, as it is made from its names.
        Where that had to be looked up, the number of regions left to add is returned.
        """
        regions = None
        with self.change():
            for table, after in draft._planned.items():
                before, now = draft._drafted_from.get(table, {}), self._planned.setdefault(table, {})
                if TABLES[table][1]:
                    for name in [n for n in before.keys() | after.keys() if before.get(n) != after.get(n)]:
                        now.pop(name, None)
                        now.update({name: after[name]} if name in after else {})
                    continue
                old = before.get("", [])
                added = [folder for folder in after.get("", []) if folder not in old]
                if not added:
                    continue
                if table == "region_dim" and now.get("", []) != old:
                    regions = self.append(new_regions(self._read_folders(table, added), self.read(table)), table)
                else:
                    now[""] = now.get("", []) + added
        return regions

    # --- reading ------------------------------------------------------------

    def _read_folders(self, table: str, folders: list[str]) -> DataFrame:
        schema, _ = TABLES[table]
        if not folders:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path(table))
        return reader.parquet(*[self.path(f"{table}/{folder}") for folder in folders]).select(*schema.fieldNames())

    def read(self, table: str) -> DataFrame:
        """The table with its declared schema; empty if nothing was written yet."""
        parts = self.state().get(table, {})
        return self._read_folders(table, [folder for folders in parts.values() for folder in folders])

    def read_partitions(self, table: str, values) -> DataFrame:
        """The rows of the given partitions; no other folder is listed."""
        _, partition = TABLES[table]
        parts = self.state().get(table, {})
        names = [f"{partition}={value}" for value in values]
        return self._read_folders(table, [folder for name in names for folder in parts.get(name, [])])

    def rows_per_folder(self, table: str) -> dict[str, int]:
        """Rows of every folder ever written for ``table``, by the name that states use for it."""
        if not self._storage.names(self.path(table)):
            return {}
        schema, partition = TABLES[table]
        keys = ["load", partition] if partition else ["load"]
        layout = T.StructType([*schema.fields, T.StructField("load", T.StringType())])
        counts = self.spark.read.schema(layout).parquet(self.path(table)).groupBy(*keys).count().collect()
        return {"/".join(f"{key}={row[key]}" for key in keys): row["count"] for row in counts}

    # --- writing ------------------------------------------------------------

    def _conform(self, df: DataFrame, table: str) -> DataFrame:
        schema, _ = TABLES[table]
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])

    def _write(self, df: DataFrame, table: str, clustered: bool, rules: Rules | None = None) -> tuple[State, int]:
        """Write ``df`` to a new folder; returns what a state needs to name it, and the rows written.

        ``rules`` name conditions that no row may meet.  They are counted
        while the rows are written, and one that is met refuses the whole
        change before any reader can see it.
        """
        _, partition = TABLES[table]
        observation = Observation()
        counts = [F.count(F.lit(1)).alias("rows"), *[F.count_if(broken).alias(name) for name, broken in (rules or {}).items()]]
        rows = self._conform(df, table).observe(observation, *counts)
        rows = rows.hint("rebalance", F.col(partition)) if partition and not clustered else rows
        load = f"load={uuid.uuid4().hex}"
        writer = rows.write.partitionBy(partition) if partition else rows.write
        writer.parquet(self.path(f"{table}/{load}"))
        found = observation.get
        broken = [f"{found[name]} {name}" for name in rules or {} if found.get(name)]
        if broken:
            raise LoadRefused(f"{table} refused, nothing was changed: {', '.join(broken)}")
        count = int(found.get("rows") or 0)
        if not partition:
            return {table: {"": [load]}} if count else {}, count
        names = [name for name in self._storage.names(self.path(f"{table}/{load}")) if "=" in name]
        return {table: {name: [f"{load}/{name}"] for name in names}}, count

    def empty_partitions(self, table: str, values) -> None:
        """Leave the given partitions without rows."""
        _, partition = TABLES[table]
        with self.change():
            for value in values:
                self._planned.get(table, {}).pop(f"{partition}={value}", None)

    def replace_partitions(self, df: DataFrame, table: str, clustered: bool = False, rules: Rules | None = None) -> int:
        """Write ``df``, replacing only the partitions it holds; return its rows.

        Rows are brought together by partition, and large partitions split,
        so that a load leaves few files.  Rows read from another layer's
        partitions are ``clustered`` already and are written without a shuffle.
        A table without partitions is replaced as a whole.
        """
        with self.change():
            written, count = self._write(df, table, clustered, rules)
            if TABLES[table][1] is None:
                self._planned.pop(table, None)
            self._planned.setdefault(table, {}).update(written.get(table, {}))
        return count

    def append(self, df: DataFrame, table: str, rules: Rules | None = None) -> int:
        """Append ``df`` to the table; return the rows appended."""
        with self.change():
            written, count = self._write(df, table, clustered=False, rules=rules)
            parts = self._planned.setdefault(table, {})
            for name, folders in written.get(table, {}).items():
                parts[name] = parts.get(name, []) + folders
        return count

    def seed_dimensions(self, region_dim: DataFrame, date_dim: DataFrame) -> None:
        """Start the dimensions from previously stored ones (e.g. a registry)."""
        with self.change():
            self.replace_partitions(region_dim, "region_dim")
            self.replace_partitions(date_dim, "date_dim")

    def register_views(self) -> None:
        """Register every table as a temporary view under its own name."""
        for table in TABLES:
            self.read(table).createOrReplaceTempView(table)

    def sql(self, query: str, **args) -> DataFrame:
        """Run caller-written SQL over the layer tables (bound parameters allowed)."""
        self.register_views()
        return self.spark.sql(query, args=args or None)

    def named_facts(self) -> DataFrame:
        """Stored fact rows with region names looked up by key."""
        return name_facts(self.read("fact"), self.read("region_dim"))
