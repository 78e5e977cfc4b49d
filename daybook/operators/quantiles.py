"""Exact quantiles by distributed range narrowing.

Spark's exact ``percentile`` keeps every distinct value of a column in one
aggregation buffer, which does not scale.  Here each order statistic is
found by repeated histogram passes: a pass counts the values of the current
candidate range in ``buckets`` equal-width buckets (one aggregation whose
output has at most ``buckets`` rows per probe), the bucket holding the
wanted rank becomes the next range, until a range holds a single distinct
value.  No values are fetched.
Bucketing is monotone in the value, so every bucket is a contiguous value
range and the narrowing is exact.  All columns and ranks share each pass.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 4096
MAX_ROUNDS = 64


@dataclass
class _Probe:
    column: str
    rank: int  # 0-based rank among the column's non-null values
    low: float
    high: float
    below: int  # values of the column smaller than ``low``
    value: float | None = None

    @property
    def done(self) -> bool:
        return self.value is not None


def _histograms(df: DataFrame, probes: list[_Probe], buckets: int) -> dict[tuple, list]:
    """Count, min and max per bucket for each distinct (column, low, high) range."""
    ranges = sorted({(p.column, p.low, p.high) for p in probes})
    entries = []
    for i, (column, low, high) in enumerate(ranges):
        value = F.col(column)
        width = high - low
        bucket = F.least(
            F.floor((value - F.lit(low)) / F.lit(width) * F.lit(buckets)).cast("int"),
            F.lit(buckets - 1),
        )
        inside = value.isNotNull() & (value >= F.lit(low)) & (value <= F.lit(high))
        entries.append(F.when(inside, F.struct(F.lit(i).alias("r"), bucket.alias("b"), value.alias("v"))))
    hits = df.select(F.explode(F.array(*entries)).alias("h")).where(F.col("h").isNotNull())
    stats = hits.groupBy("h.r", "h.b").agg(
        F.count(F.lit(1)).alias("n"), F.min("h.v").alias("lo"), F.max("h.v").alias("hi")
    )
    found: dict[tuple, list] = {key: [] for key in ranges}
    for row in stats.collect():
        found[ranges[row["r"]]].append((row["b"], row["n"], row["lo"], row["hi"]))
    for key in found:
        found[key].sort()
    return found


def exact_order_statistics(
    df: DataFrame,
    stats: dict[str, tuple[int, float, float]],
    ranks: dict[str, Sequence[int]],
    buckets: int = DEFAULT_BUCKETS,
) -> dict[str, dict[int, float]]:
    """Values at the given 0-based ranks of each column's non-null values.

    ``stats`` holds (count, min, max) per column from an earlier pass.
    """
    probes = []
    for column, wanted in ranks.items():
        count, low, high = stats[column]
        for rank in sorted(set(wanted)):
            if 0 <= rank < count:
                probe = _Probe(column, rank, low, high, 0)
                if low == high:
                    probe.value = low
                probes.append(probe)
    for _ in range(MAX_ROUNDS):
        open_probes = [p for p in probes if not p.done]
        if not open_probes:
            break
        histograms = _histograms(df, open_probes, buckets)
        for probe in open_probes:
            seen = probe.below
            for _, n, lo, hi in histograms[(probe.column, probe.low, probe.high)]:
                if probe.rank < seen + n:
                    probe.low, probe.high, probe.below = lo, hi, seen
                    if lo == hi:
                        probe.value = lo
                    break
                seen += n
    result: dict[str, dict[int, float]] = {c: {} for c in ranks}
    for probe in probes:
        if not probe.done:
            raise RuntimeError(f"quantile of {probe.column} did not converge")
        result[probe.column][probe.rank] = probe.value
    return result


def column_stats(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[int, float, float]]:
    """(count, min, max) of each column's non-null values in one pass."""
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.count(c).alias(f"n{i}"), F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"n{i}"], row[f"lo{i}"], row[f"hi{i}"]) for i, c in enumerate(columns)}


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    stats: dict[str, tuple[int, float, float]] | None = None,
) -> dict[str, dict[float, float | None]]:
    """Linearly interpolated quantiles of double columns, as pandas computes them.

    For probability ``p`` the position is ``(count - 1) * p``; the result
    interpolates between the order statistics around it.  A column with no
    values gives NULL.
    """
    stats = stats or column_stats(df, columns)
    ranks: dict[str, list[int]] = {}
    for c in columns:
        count = stats[c][0]
        wanted = []
        for p in probabilities:
            if count:
                pos = (count - 1) * p
                wanted += [math.floor(pos), math.ceil(pos)]
        ranks[c] = wanted
    order = exact_order_statistics(df, stats, ranks)
    result: dict[str, dict[float, float | None]] = {}
    for c in columns:
        count = stats[c][0]
        result[c] = {}
        for p in probabilities:
            if not count:
                result[c][p] = None
                continue
            pos = (count - 1) * p
            below, above = order[c][math.floor(pos)], order[c][math.ceil(pos)]
            result[c][p] = below + (above - below) * (pos - math.floor(pos))
    return result
