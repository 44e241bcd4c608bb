"""Approximate nearest neighbours by cross-polytope hashing.

A fast pseudo-rotation (random signs and a Hadamard transform, three times)
turns each unit vector, and its nearest signed axis is its bucket. Several
tables with rotations of their own index every row. A query looks into the
buckets of its nearest axes in each table and ranks what it finds there by
the exact distance of the original vectors.

Buckets are searched in bounded units: a part of a bucket's rows against a
part of its queries. However full a bucket is, no task holds more. Queries
whose buckets hold too few rows are compared with all rows, in such units too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.common import groups_of
from courtside.session import stored

#: Rows and queries of a unit.
UNIT_ROWS, UNIT_QUERIES = 8192, 1024


def rotated(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Pseudo-rotated vectors, padded to a power of two; ``signs`` has a row for each round."""
    out = np.zeros((len(vectors), signs.shape[1]))
    out[:, :vectors.shape[1]] = vectors
    for sign in signs:
        out *= sign
        width = 1
        while width < out.shape[1]:
            pairs = out.reshape(len(out), -1, 2, width)
            out = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(len(out), -1)
            width *= 2
        out /= np.sqrt(width)
    return out


def buckets(vectors: np.ndarray, table: int, hashes: int, probes: int, seed: int = 11) -> np.ndarray:
    """The ``probes`` nearest buckets of each vector in a table, best first.

    A bucket is named by the nearest axes under ``hashes`` rotations.
    """
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    width = max(1 << (units.shape[1] - 1).bit_length(), 1)
    best, near = np.zeros((len(units), 1), np.int64), np.zeros((len(units), 1))
    for k in range(hashes):
        signs = np.random.default_rng((seed, table, k, units.shape[1])).choice([-1.0, 1.0], (3, width))
        turned = rotated(units, signs)
        axes = np.concatenate((turned, -turned), axis=1)
        first = np.argsort(-axes, axis=1, kind="stable")[:, :probes]
        near = (near[:, :, None] + np.take_along_axis(axes, first, axis=1)[:, None]).reshape(len(units), -1)
        best = (best[:, :, None] * (2 * width) + first[:, None]).reshape(len(units), -1)
        keep = np.argsort(-near, axis=1, kind="stable")[:, :probes]
        near, best = np.take_along_axis(near, keep, axis=1), np.take_along_axis(best, keep, axis=1)
    return best


def _hashed(tables: int, hashes: int, probes: int, kind: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (bucket, id) for each bucket that a batch's vectors fall or look into."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.column("size").to_numpy()
            for n in np.unique(size):
                part = batch.filter(pa.array(size == n))
                vectors = np.frombuffer(b"".join(part.column("vector").to_pylist()), kind).reshape(-1, n).astype(float)
                for table in range(tables):
                    found = buckets(vectors, table, hashes, probes)
                    # Vectors of another length, and other tables, have buckets of their own.
                    keys = (found * tables + table) * 65536 + n % 65536
                    rows = np.repeat(np.arange(len(part)), found.shape[1])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys.ravel()), part.column("id").take(pa.array(rows)), part.column("vector").take(pa.array(rows))],
                        ["bucket", "id", "vector"])

    return run


def _ranked(count: int, kind: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The nearest rows of each query in each unit."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in groups_of(batches, ["bucket", "part", "ask"]):
            asks = unit["query"]
            if asks.all() or not asks.any():
                continue
            ids, width = unit["id"], len(unit["vector"][0])
            vectors = np.frombuffer(b"".join(unit["vector"]), kind).reshape(len(ids), -1).astype(float)
            assert width == vectors.shape[1] * np.dtype(kind).itemsize
            rows, row_ids = vectors[~asks], ids[~asks]
            norms = (rows ** 2).sum(axis=1)
            out: list[tuple[int, int, float]] = []
            for query, own in zip(vectors[asks], ids[asks]):
                rough = norms - 2 * (rows @ query)
                rough[row_ids == own] = np.inf
                # Rounding may swap near-equal distances: what lies within it is measured exactly.
                limit = np.partition(rough, count - 1)[count - 1] if len(rough) > count else np.inf
                close = np.flatnonzero((rough <= limit + 1e-9 * (1 + norms.max() + query @ query)) & (row_ids != own))
                exact = np.sqrt(((rows[close] - query) ** 2).sum(axis=1))
                best = np.lexsort((row_ids[close], exact))[:count]
                out += [(own, i, d) for i, d in zip(row_ids[close][best], exact[best])]
            if out:
                a, b, d = zip(*out)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(d, pa.float64())], ["query_id", "id", "score"])

    return run


def _searched(index: DataFrame, asked: DataFrame, count: int, kind: str) -> DataFrame:
    """The nearest rows of ``index`` for each row of ``asked`` in the same bucket, best of each unit."""

    def parts(name: str, df: DataFrame, size: int) -> DataFrame:
        return df.groupBy("bucket").agg(F.ceil(F.count("*") / size).cast("int").alias(name))

    sizes = parts("parts", index, UNIT_ROWS).join(parts("asks", asked, UNIT_QUERIES), "bucket")

    def units(df: DataFrame, query: bool) -> DataFrame:
        own, other = ("ask", "part") if query else ("part", "ask")
        spread = F.pmod(F.xxhash64("id"), F.col(f"{own}s")).cast("int")
        return df.join(sizes, "bucket").select(
            "bucket", "id", "vector", F.lit(query).alias("query"), spread.alias(own),
            F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)).alias(other))

    keys = ["bucket", "part", "ask"]
    return units(index, False).unionByName(units(asked, True)).repartition(*keys).sortWithinPartitions(*keys).mapInArrow(
        _ranked(count, kind), "query_id long, id long, score double")


def _best(found: DataFrame, count: int) -> DataFrame:
    """The first ``count`` distinct rows found for each query, with their ``rank``."""
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return found.distinct().withColumn("rank", rank).where(F.col("rank") <= count)


def nearest(vectors: DataFrame, queries: Column, count: int = 10, tables: int = 12, probes: int = 8, hashes: int = 1,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``count`` nearest rows found for each row where ``queries`` holds, itself excluded.

    Columns: ``query_id``, ``rank`` from 1, the id and ``score``, the
    Euclidean distance; ties go to the smaller id. More tables and probes
    find more of the true neighbours. Each further hash divides buckets by
    twice the dimensions, for larger tables or more clustered vectors.

    Ids are longs. Rows with a null id, and vectors that are null, empty or
    zero or hold null or non-finite components take no part; vectors meet
    only those of their own length. Repeated ids count once. Only a query with
    fewer than ``count`` other rows gets fewer, and then all of them; an empty table gives an empty result.
    """
    column = F.col(vector_col)
    kind = "<f4" if vectors.schema[vector_col].dataType.elementType.typeName() == "float" else "<f8"
    sound = ~F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(column, lambda x: x != 0)
    rows = vectors.where(sound & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), column.alias("vector"), F.coalesce(queries, F.lit(False)).alias("query"))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = [np.array(v, kind) for v in batch.column("vector").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("query"), pa.array([len(c) for c in cells], pa.int64()), pa.array([(c + 0).tobytes() for c in cells], pa.binary())],
                ["id", "query", "size", "vector"])

    rows = stored(rows.mapInArrow(packed, "id long, query boolean, size long, vector binary"), "vectors")
    # Of equal vectors, only the first few ids can be among any query's nearest.
    nth = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    indexed = rows.withColumn("nth", nth).where(F.col("nth") <= count + 1).dropDuplicates(["vector", "id"]).select("id", "size", "vector")
    schema = "bucket long, id long, vector binary"
    index = stored(indexed.mapInArrow(_hashed(tables, hashes, 1, kind), schema), "vector-index")
    asked = stored(rows.where("query").select("id", "size", "vector").mapInArrow(_hashed(tables, hashes, probes, kind), schema), "vector-queries")

    found = stored(_best(_searched(index, asked, count, kind), count), "neighbours")
    full = found.groupBy("query_id").count().where(F.col("count") >= count)
    # All vectors of one length are one bucket.
    short = stored(rows.where("query").join(full, F.col("id") == F.col("query_id"), "left_anti").select(
        F.col("size").alias("bucket"), "id", "vector"), "short-queries")
    if not short.isEmpty():
        everything = indexed.select(F.col("size").alias("bucket"), "id", "vector")
        found = _best(found.drop("rank").unionByName(_searched(everything, short, count, kind)), count)
    return found.select("query_id", "rank", F.col("id").alias(id_col), "score")
