"""Helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.session import stored


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, lengthened until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def text_or_empty(name: str) -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(name), F.lit(""))


def is_held_out(id_col: str, folds: int = 5) -> Column:
    """True for the fold of rows that models never learn from, chosen by the id alone."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == 0, F.lit(False))


def groups_of(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[dict[str, np.ndarray]]:
    """The columns of each whole group in batches that are sorted by ``keys``."""
    kept: dict[str, np.ndarray] = {}

    def split(rows: dict[str, np.ndarray], last: bool) -> Iterator[dict[str, np.ndarray]]:
        nonlocal kept
        starts = [0, *(np.flatnonzero(np.any([rows[k][1:] != rows[k][:-1] for k in keys], axis=0)) + 1).tolist()]
        for a, b in zip(starts, starts[1:]):
            yield {k: v[a:b] for k, v in rows.items()}
        kept = {k: v[starts[-1]:] for k, v in rows.items()}  # the next batch may go on with it
        if last:
            yield kept

    for batch in batches:
        if len(batch):
            new = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in batch.schema.names}
            yield from split({k: np.concatenate([kept[k], v]) for k, v in new.items()} if kept else new, last=False)
    if kept:
        yield from split(kept, last=True)


def give_back() -> None:
    """Return freed memory to the system, which allocators else keep for the next task of a worker process."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def first_by_hash(rows: DataFrame, group: str, place: str, most: int) -> DataFrame:
    """The ``most`` rows of each group with the smallest 64-bit hash in column ``place``; of equal hashes any.

    Hashes are spread evenly, so a bound on them leaves little more than the
    rows wanted, and only those are ranked. Where a group comes out short, the
    bound is widened. Groups are few, as labels or languages are.
    """
    spark, sizes = rows.sparkSession, dict(rows.groupBy(group).count().collect())
    wanted = most + 8 * math.sqrt(most)
    while True:
        bounds = spark.createDataFrame([(g, wanted / n * 2.0 ** 64 - 2.0 ** 63) for g, n in sizes.items()],
                                       f"{group} {rows.schema[group].dataType.simpleString()}, bound double")
        near = rows.join(F.broadcast(bounds), group).where(F.col(place) <= F.col("bound")).drop("bound")
        rank = F.row_number().over(Window.partitionBy(group).orderBy(place))
        found = stored(near.withColumn("rank", rank).where(F.col("rank") <= most).drop("rank"), "sample")
        held = dict(found.groupBy(group).count().collect())
        if all(held.get(g, 0) == min(most, n) for g, n in sizes.items()):
            return found
        wanted *= 16
