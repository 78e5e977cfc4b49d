"""Session settings and the shared working folder.

Jobs that write tables or cut lineage put them under the folder the cluster
names in ``spark.checkpoint.dir``.  Only a local session with no such
setting gets a fresh folder of its own.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Settings the jobs are designed for; a cluster's own settings take priority.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "daybook", **conf: str) -> SparkSession:
    """A session with the recommended settings plus any given ones."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set to a fresh local one only when unset.

    A cluster session must name a shared folder in ``spark.checkpoint.dir``;
    a machine-local folder would not be visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="daybook-checkpoints-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and read it back.

    Used before a frame is scanned several times, so later passes read the
    written rows instead of recomputing the lineage, and a lost executor
    does not force a recomputation from the sources.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df, purpose: str, *partitioned_by: str):
    """Write ``df`` to the shared working folder and read it back.

    Later passes read the written columns instead of repeating the work, and
    with ``partitioned_by`` only the folders of the values they ask for.
    """
    path = scratch_folder(df.sparkSession, purpose)
    df.write.partitionBy(*partitioned_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def at_once(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run steps that do not need each other at the same time and return their results in order.

    All of them end before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        started = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    return [step.result() for step in started]


def small_frame(spark: SparkSession, rows: list[dict], schema: T.StructType):
    """A frame of a few rows known to the caller, made without starting a Python worker."""
    values = F.from_json(F.lit(json.dumps(rows, default=str)), T.ArrayType(schema))
    return spark.range(1, numPartitions=1).select(F.inline(values))
