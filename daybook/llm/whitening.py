"""Whitening of embeddings with an exact covariance.

Components are whole numbers here.  Their products are summed from bit planes:
bit ``b`` of one dimension, taken over 64 rows, is one machine word, and the
bits that two such words share, counted and weighted by their places, add up
to the sum of products.  The sums are centred as whole numbers, so nothing is
lost to cancellation before the eigenvectors are computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.tables import read_table, stored
from daybook.llm.vectors import as_matrix, is_complete, whole_numbers

#: Numbers of a matrix handled at once.
SLICE_VALUES = 1 << 20
#: Eigenvalues below this share of the largest are rounding noise, not variance.
LEAST_VARIANCE = 1e-12


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Packed bits of non-negative ``values`` (rows, dimensions): one row of words per bit and dimension."""
    bits = max(1, int(values.max(initial=0)).bit_length())
    padded = np.zeros((values.shape[1], -(-len(values) // 64) * 64), np.int64)
    padded[:, : len(values)] = values.T
    planes = [np.packbits((padded >> b & 1).astype(np.uint8), axis=1).view(np.uint64) for b in range(bits)]
    return np.stack(planes)


def product_sums(values: np.ndarray) -> np.ndarray:
    """Sums over the rows of every product of two dimensions, as Python integers."""
    least = values.min(axis=0)
    planes = bit_planes(values - least)
    bits, dims, _ = planes.shape
    # Python integers take over where a sum of products could pass 63 bits.
    kind = np.int64 if 2 * bits + len(values).bit_length() < 63 else object
    shifted = np.zeros((dims, dims), kind)
    for a in range(bits):
        for i in range(dims):
            shared = np.bitwise_count(planes[a, i] & planes[:, i:]).sum(axis=2, dtype=np.int64)
            for b in range(bits):
                shifted[i, i:] += shared[b].astype(kind) << (a + b)
    shifted = shifted.astype(object)
    shifted = np.triu(shifted) + np.triu(shifted, 1).T
    # Undo the shift: (y + s)(z + t) = yz + yt + sz + st.
    least, sums = least.astype(object), (values - least).sum(axis=0).astype(object)
    return shifted + np.outer(sums, least) + np.outer(least, sums) + len(values) * np.outer(least, least)


def scatter(vectors: DataFrame) -> DataFrame:
    """``dims``, ``i``, ``j``, ``total``: sums of products of ``x``, for vectors of each length.

    A leading dimension that is always 1 stands for the constant, so place
    (0, 0) has the number of rows and (0, j) the sum of dimension j.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            column = batch["x"]
            lengths = column.value_lengths().to_numpy(zero_copy_only=False)
            for dims in np.unique(lengths):
                same = as_matrix(column.filter(pa.array(lengths == dims))) if dims else np.empty((0, 0), np.int64)
                step = max(64, SLICE_VALUES // (int(dims) + 1))
                for first in range(0, len(same), step):
                    part = same[first : first + step]
                    part = np.column_stack([np.ones(len(part), np.int64), part])
                    sums[int(dims)] = sums.get(int(dims), 0) + product_sums(part)
        for dims, total in sums.items():
            i, j = np.triu_indices(dims + 1)
            found = pa.array([Decimal(v) for v in total[i, j]], pa.decimal128(38, 0))
            columns = [pa.array(np.full(len(i), dims), pa.int32()), pa.array(i, pa.int32()), pa.array(j, pa.int32()), found]
            yield pa.RecordBatch.from_arrays(columns, ["dims", "i", "j", "total"])

    parts = vectors.select("x").mapInArrow(partial, "dims int, i int, j int, total decimal(38,0)")
    return parts.groupBy("dims", "i", "j").agg(F.sum("total").cast("decimal(38,0)").alias("total"))


@dataclass
class Whitening:
    """``n`` rows with sums ``sums``; ``axes`` are unit eigenvectors by falling eigenvalue."""

    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    def apply(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whitened rows, and each row's sum of squares of ``n * x - sums`` as Python integers."""
        whole, rest = np.array([divmod(s, self.n) for s in self.sums], np.int64).reshape(-1, 2).T
        off = x - whole
        widest = self.n * (int(np.abs(off).max(initial=0)) + 1)
        kind = np.int64 if x.shape[1] * widest**2 < 2**63 else object
        deviation = ((off.astype(kind) * self.n - rest.astype(kind)) ** 2).sum(axis=1)
        return (off - rest / self.n) @ (self.axes / np.sqrt(self.variances)), deviation


def fit_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """Fit on all of ``vectors``; with several lengths, on the most frequent one (the longest, if tied).

    Only one number per pair of dimensions reaches the Spark driver.  Without
    rows there is no whitening.
    """
    totals = stored(scatter(vectors), "scatter")
    most = totals.where("i = 0 and j = 0").orderBy(F.desc("total"), F.desc("dims")).first()
    if most is None:
        return None
    dims, n = most["dims"], int(most["total"])
    table = np.zeros((dims + 1, dims + 1), object)
    for row in totals.where(F.col("dims") == dims).collect():
        table[row["i"], row["j"]] = table[row["j"], row["i"]] = int(row["total"])
    sums = table[0, 1:]
    centred = n * table[1:, 1:] - np.outer(sums, sums)
    covariance = np.array([[float(Decimal(v) / n / n) for v in row] for row in centred], float).reshape(dims, dims)
    found, axes = np.linalg.eigh(covariance)
    order = np.argsort(-found, kind="stable")[:components]
    order = order[found[order] > LEAST_VARIANCE * max(found.max(), 0)]
    return Whitening(n, [int(s) for s in sums], axes[:, order], found[order], float(np.trace(covariance)))


def whiten(vectors: DataFrame, model: Whitening, id_column: str) -> DataFrame:
    """``id_column``, ``deviation`` and ``whitened`` (one number per component) of ``vectors``."""
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), max(64, SLICE_VALUES // len(shared.value.sums))):
                part = batch.slice(first, max(64, SLICE_VALUES // len(shared.value.sums)))
                whitened, deviation = shared.value.apply(as_matrix(part["x"]))
                found = pa.array([Decimal(int(v)) for v in deviation], pa.decimal128(38, 0))
                listed = pa.FixedSizeListArray.from_arrays(pa.array(whitened.ravel()), whitened.shape[1])
                columns = [part["id"], found, listed.cast(pa.list_(pa.float64()))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "deviation", "whitened"])

    fitting = vectors.where(F.size("x") == len(model.sums)).select(F.col(id_column).alias("id"), "x")
    kind = fitting.schema["id"].dataType.simpleString()
    schema = f"id {kind}, deviation decimal(38,0), whitened array<double>"
    return fitting.mapInArrow(rows, schema).withColumnRenamed("id", id_column)


def identity_error(whitened: DataFrame, components: int) -> float:
    """The largest distance of the covariance of ``whitened`` from the identity, measured over all rows."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((components + 1, components + 1))
        for batch in batches:
            z = as_matrix(batch["whitened"])
            z = np.column_stack([np.ones(len(z)), z]) if len(z) else np.empty((0, components + 1))
            total += z.T @ z
        place = pa.array(np.arange(total.size, dtype=np.int32))
        yield pa.RecordBatch.from_arrays([place, pa.array(total.ravel())], ["place", "total"])

    parts = whitened.select("whitened").mapInArrow(partial, "place int, total double")
    sums = parts.groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").toArrow()["total"].to_numpy()
    sums = sums.reshape(components + 1, -1)
    mean = sums[0, 1:] / sums[0, 0]
    return float(np.abs(sums[1:, 1:] / sums[0, 0] - np.outer(mean, mean) - np.eye(components)).max())


WHITENED_SCHEMA = (
    "{id}, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"
)


def whitened_components(
    embeddings: DataFrame,
    components: int = 32,
    scale: int = 64,
    offset: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """One row per vector and component, the largest variance first.

    A component ``c`` of a vector counts as ``floor(scale * c) + offset``.
    ``n`` is the number of vectors fitted on, ``deviation`` the sum over all
    dimensions of the squares of ``n * x`` less the dimension's sum,
    ``whitened`` the centred vector along the component at unit variance,
    ``explained`` the component's share of all variance, and
    ``identity_error`` how far the whitened covariance lies from the identity.

    Vectors that are null, or hold null or non-finite numbers, take no part,
    nor do those of a rarer length.  Repeated rows count as often as they
    stand, ids may be null or repeated, and further columns are ignored.
    Components without variance are left out, so a table that is empty or has
    equal vectors only gives no rows.
    """
    kept = embeddings.where(is_complete(F.col(vector_column)))
    vectors = kept.select(F.col(id_column), whole_numbers(F.col(vector_column), scale, offset).alias("x"))
    model = fit_whitening(vectors, components)
    if model is None or not len(model.variances):
        id_field = vectors.schema[id_column]
        schema = WHITENED_SCHEMA.format(id=f"`{id_column}` {id_field.dataType.simpleString()}")
        return embeddings.sparkSession.createDataFrame([], schema)
    rows = whiten(vectors, model, id_column)
    explained = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances])
    return rows.select(id_column, "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        id_column,
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(identity_error(rows, len(model.variances))).alias("identity_error"),
    )


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """The 32 largest components of every embedding; a deviation too large for a long is null."""
    found = whitened_components(read_table(spark, folder, "embeddings"), 32, scale=64, offset=1_000_000)
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
