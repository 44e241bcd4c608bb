"""Balanced shards by a consistent-hash ring with bounded loads.

Each shard owns many points on a ring, and a row belongs to the first point
clockwise of its key's hash. A shard takes no more than its bound; rows that
find it full go on clockwise. All rows of an arc between two points meet the
same shards in the same order, so the placement is worked out on the arcs'
counts, a table of fixed size, and every row then finds its shard by its
rank on the ring.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.session import stored

#: Points of each shard on the ring.
POINTS = 256


def ring(shards: int, points: int = POINTS) -> tuple[np.ndarray, np.ndarray]:
    """Places of all points on the ring of signed 64-bit hashes, in order, and the shard of each."""
    places = np.array([[xxhash.xxh64_intdigest(f"{s}/{p}") for p in range(points)] for s in range(shards)], np.uint64).view(np.int64).ravel()
    order = np.argsort(places, kind="stable")
    return places[order], np.repeat(np.arange(shards), points)[order]


def place_arcs(counts: np.ndarray, owners: np.ndarray, bounds: np.ndarray) -> pd.DataFrame:
    """Runs of ring ranks and the shard each goes to: ``first`` and ``last`` rank, ``shard``, ``slot`` of the first.

    ``counts`` holds the rows of each arc, ``owners`` the shard at its end.
    What a full shard turns away is carried to the next points, nearest
    first.
    """
    starts = np.concatenate(([0], np.cumsum(counts)))
    room, taken = bounds.astype(np.int64).copy(), defaultdict(int)
    carried: list[tuple[int, int]] = []  # runs of ranks on their way clockwise
    runs = []
    for lap in range(2):
        for arc, shard in enumerate(owners):
            if not lap:
                carried.append((int(starts[arc]), int(starts[arc + 1])))
            while carried and room[shard]:
                first, stop = carried.pop()
                take = min(stop - first, int(room[shard]))
                if take:
                    runs.append((first, first + take - 1, int(shard), taken[shard]))
                    room[shard] -= take
                    taken[shard] += take
                if first + take < stop:
                    carried.append((first + take, stop))
    return pd.DataFrame(runs, columns=["first", "last", "shard", "slot"]).sort_values("first", ignore_index=True)


def even_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", slack: float = 0.0) -> DataFrame:
    """One row per input row: id, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    No shard takes more than ``1 + slack`` times its even share of the rows;
    without slack, shard sizes differ by one row at most. ``size`` is the
    text's UTF-8 bytes (none for null) plus 1, ``text_crc32`` its unsigned
    CRC-32, and slots run from 0 without gaps in each shard. Rows with equal
    or null ids hash alike and are spread like any run of rows. Other columns
    are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = stored(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(F.col(id_col).cast("string")).alias("place"), F.monotonically_increasing_id().alias("row")), "shard-rows")
    # Sorted along the ring; the position within a file and the files' counts give every row its rank.
    ordered = stored(rows.repartitionByRange("place", "row").sortWithinPartitions("place", "row")
                     .withColumn("nth", F.monotonically_increasing_id()).drop("row"), "shard-order")
    places, owners = ring(shards)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arcs = np.searchsorted(places, batch.column("place").to_numpy()) % len(places)
            part = batch.column("nth").to_numpy() >> 33
            found = pd.DataFrame({"part": part, "arc": arcs}).value_counts().reset_index()
            yield pa.RecordBatch.from_arrays([pa.array(found[c].astype("int64")) for c in ("part", "arc", "count")], ["part", "arc", "n"])

    counted = stored(ordered.select("place", "nth").mapInArrow(count, "part long, arc long, n long"), "shard-arcs")
    arcs = counted.groupBy("arc").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(len(places), np.int64)
    counts[arcs["arc"]] = arcs["n"]
    # Hashes beyond the last point belong to the first arc and come last in rank.
    total = int(counts.sum())
    share = np.full(shards, total // shards) + (np.arange(shards) < total % shards)
    runs = place_arcs(counts, owners, np.ceil(share * (1 + slack)))
    wrapped = ordered.where(F.col("place") > int(places[-1])).count() if total else 0

    parts = counted.groupBy("part").agg(F.sum("n").alias("n")).toPandas().sort_values("part")
    before = dict(zip(parts["part"], np.cumsum(parts["n"]) - parts["n"]))
    firsts, shard_of, slot_of = (runs[c].to_numpy(np.int64) for c in ("first", "shard", "slot"))

    @F.pandas_udf("shard int, slot long")
    def placed(nth: pd.Series) -> pd.DataFrame:
        parts = nth.to_numpy() >> 33
        rank = (np.array([before[p] for p in parts.tolist()], np.int64) + (nth.to_numpy() & (1 << 33) - 1) + wrapped) % total
        run = np.searchsorted(firsts, rank, side="right") - 1
        return pd.DataFrame({"shard": shard_of[run].astype(np.int32), "slot": slot_of[run] + rank - firsts[run]})

    return ordered.withColumn("placed", placed("nth")).select(
        F.col("id").alias(id_col), "size", "text_crc32", "placed.shard", "placed.slot")
