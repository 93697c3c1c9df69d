"""Whiten embeddings: turn vectors into uncorrelated components of unit variance.

Vectors are whole numbers (quantised embeddings), so that equal vectors and
sums are exact.  The distinct ones, less their mean, become the rows of a
distributed BlockMatrix, whose product with its own transpose is the scatter
matrix.  Its eigenvectors give the whitening matrix, and a second product
projects every row.  What is local has as many rows as a vector has entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relink.session import fresh_work_dir

BLOCK_ROWS = 1024
MOST_COMPONENTS = 16


@dataclass
class Whitening:
    """What was learned from ``n`` distinct vectors with these ``sums`` of each
    entry: columns of ``matrix`` whiten a centred vector, and each explains a
    share of the variance.  ``identity_error`` is the largest distance of an
    entry of the whitened vectors' covariance from the identity matrix."""

    n: int
    sums: list[int]
    matrix: np.ndarray
    explained: list[float]
    identity_error: float


def to_blocks(rows: DataFrame, most_rows: int, path: str) -> DataFrame:
    """Rows ``_id, _x`` as numbered blocks of up to ``most_rows``, stored at
    ``path``: ``block``, the rows' ``ids`` and the entries ``x`` end to end."""
    parts = rows.rdd.getNumPartitions()
    id_type = rows.schema["_id"].dataType.simpleString()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId()
        for batch in batches:
            for at in range(0, batch.num_rows, most_rows):
                part = batch.slice(at, most_rows)
                x = part.column("_x").flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                ids = part.column("_id")
                ids = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)
                yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), ids, pa.array([x.tobytes()])], ["block", "ids", "x"])
                number += parts  # no two partitions share a number

    rows.mapInArrow(packed, f"block int, ids array<{id_type}>, x binary").write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def centred(blocks: DataFrame, n: int, sums: list[int], most_rows: int) -> BlockMatrix:
    """Stored blocks less the mean, as a matrix.  Short blocks are filled up
    with rows of zeros, which add nothing to a product."""
    width, total = len(sums), np.array(sums, float)
    exact = max(map(abs, sums)) < 2**62

    def matrix(row) -> tuple[tuple[int, int], DenseMatrix]:
        x = np.frombuffer(row["x"], np.int64).reshape(-1, width)
        out = np.zeros((most_rows, width))
        # n * x - sums is exact while it fits, so that nothing is lost to a large mean.
        out[: len(x)] = (x * n - np.array(sums)) / n if exact else x - total / n
        return (row["block"], 0), DenseMatrix(most_rows, width, out.ravel(), True)

    return BlockMatrix(blocks.select("block", "x").rdd.map(matrix), most_rows, width)


def product_with_transpose(matrix: BlockMatrix, parts: int) -> np.ndarray:
    """``matrix`` transposed times ``matrix``.  Its row blocks are multiplied and
    added up in ``parts`` tasks first; otherwise all would meet in one."""
    left, right = matrix.transpose(), matrix
    product = left._java_matrix_wrapper.call("multiply", right._java_matrix_wrapper._java_model, parts)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def times(matrix: BlockMatrix, right: np.ndarray) -> BlockMatrix:
    """``matrix`` times a small local matrix."""
    spark = SparkSession.active()
    local = DenseMatrix(*right.shape, np.ascontiguousarray(right).ravel(), True)
    return matrix.multiply(BlockMatrix(spark.sparkContext.parallelize([((0, 0), local)], 1), *right.shape))


def column_sums(vectors: DataFrame, width: int) -> tuple[int, list[int]]:
    """How many vectors ``_x`` there are, and the sum of each entry."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("_x").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(width + 1)), pa.array([*x.sum(0).tolist(), len(x)], pa.int64())], ["at", "part"]
            )

    totals = vectors.mapInArrow(summed, "at long, part long").groupBy("at").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("s"))
    found = [int(r["s"]) for r in totals.orderBy("at").collect()]
    return (found[-1], found[:-1]) if found else (0, [0] * width)


def learn(vectors: DataFrame, width: int, most: int, work: str) -> Whitening | None:
    """The whitening of distinct vectors ``_x``; None where they don't vary."""
    n, sums = column_sums(vectors, width)
    if n < 2:
        return None
    parts = vectors.rdd.getNumPartitions()
    rows = min(BLOCK_ROWS, -(-n // parts))
    matrix = centred(to_blocks(vectors.select(F.lit(0).alias("_id"), "_x"), rows, f"{work}/fit"), n, sums, rows)
    covariance = product_with_transpose(matrix, parts) / n
    values, directions = np.linalg.eigh((covariance + covariance.T) / 2)
    falling = np.argsort(values)[::-1][:most]
    falling = falling[values[falling] > values[-1] * width * np.finfo(float).eps]
    if not len(falling) or values[-1] <= 0:
        return None
    whitening = directions[:, falling] / np.sqrt(values[falling])
    found = product_with_transpose(times(matrix, whitening), parts) / n
    error = float(np.abs(found - np.eye(len(falling))).max())
    return Whitening(n, sums, whitening, (values[falling] / np.trace(covariance)).tolist(), error)


def whiten(vectors: DataFrame, key: str, vector: str, most: int = MOST_COMPONENTS) -> tuple[DataFrame, Whitening | None]:
    """Each vector's key, the vector and ``whitened``, its first ``most``
    components by falling variance; and what was learned.

    ``vector`` is an array of longs.  Each distinct vector counts once in
    learning, however many rows hold it; every row is projected.  Rows whose
    vector is null, empty or holds a null are left out, and so are those that
    are shorter or longer than most.  Directions in which the vectors don't
    vary can't be scaled to unit variance and give no component; without any,
    the result has no rows.  Keys can be null or repeat."""
    spark = vectors.sparkSession
    rows = vectors.select(F.col(key).alias("_id"), F.col(vector).alias("_x")).where(
        (F.size("_x") > 0) & ~F.exists("_x", lambda e: e.isNull())
    )
    id_type = rows.schema["_id"].dataType.simpleString()
    schema = f"_id {id_type}, _x array<bigint>, whitened array<double>"
    common = rows.groupBy(F.size("_x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    work = fresh_work_dir(spark, "whitening")
    learned = None
    if common:
        width = common["width"]
        rows = rows.where(F.size("_x") == width)
        rows.select("_x").distinct().write.parquet(f"{work}/distinct")
        learned = learn(spark.read.parquet(f"{work}/distinct"), width, most, work)
    if learned is None:
        return spark.createDataFrame([], schema).toDF(key, vector, "whitened"), None

    size = min(BLOCK_ROWS, -(-common["count"] // rows.rdd.getNumPartitions()))
    blocks = to_blocks(rows, size, f"{work}/rows")
    projected = times(centred(blocks, learned.n, learned.sums, size), learned.matrix)
    found = spark.createDataFrame(
        projected.blocks.map(lambda b: (b[0][0], bytearray(np.ascontiguousarray(b[1].toArray()).tobytes()))),
        "_block int, _whitened binary",
    )
    components = learned.matrix.shape[1]

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, x, z in zip(batch.column("ids"), batch.column("x"), batch.column("_whitened")):
                x, z, n = np.frombuffer(x.as_py(), np.int64), np.frombuffer(z.as_py(), float), len(ids.values)
                lists = lambda flat, each: pa.ListArray.from_arrays(np.arange(0, n * each + 1, each, dtype=np.int32), pa.array(flat[: n * each]))
                yield pa.RecordBatch.from_arrays([ids.values, lists(x, width), lists(z, components)], ["_id", "_x", "whitened"])

    joined = blocks.join(found, blocks["block"] == found["_block"]).select("ids", "x", "_whitened")
    return joined.mapInArrow(unpacked, schema).toDF(key, vector, "whitened"), learned


def fixed_point(vector: Column) -> Column:
    """Entries in steps of 1/64 as whole numbers above zero; null where one is
    null, not finite or too large for it."""
    fits = lambda e: F.coalesce(F.abs(e.cast("double")) < 2.0**50, F.lit(False))
    steps = F.transform(vector, lambda e: F.floor(e.cast("double") * 64).cast("bigint") + 1_000_000)
    return F.when(F.forall(vector, fits), steps)


def embedding_components(spark: SparkSession, root: str) -> DataFrame:
    """The whitened components of every embedding, one a row, with the distance
    of each vector from the mean and how well the components fit."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", fixed_point(F.col("embedding")).alias("x"))
    rows, learned = whiten(vectors, "vec_id", "x")
    n, sums, explained, error = (learned.n, learned.sums, learned.explained, learned.identity_error) if learned else (0, [], [], 0.0)
    away = F.zip_with("x", F.array(*map(F.lit, sums)).cast("array<bigint>"), lambda x, s: x * n - s)
    far = F.aggregate(away, F.lit(0).cast("bigint"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    return rows.select("vec_id", far.alias("deviation"), F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).cast("int").alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
        F.element_at(F.array(*map(F.lit, explained)).cast("array<double>"), (F.col("at") + 1).cast("int")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
