"""Exact duplicates by two passes over a Bloom filter.

The first pass hashes every text to two bits of a blocked Bloom filter and
keeps the bits that more than one row set. The second pass tests each row
against them: a row with a bit that nothing else set is unique and passes
straight through; only the others are shuffled and compared by SHA-256.

The filter has ``BLOCKS`` blocks of 4 KB, 32 MB at most whatever the input,
which is what makes it safe to broadcast. When far more rows than it has
bits share it, more unique rows take the shuffle; the result is the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.common import text_or_empty
from courtside.session import stored

BLOCKS = 8192
BLOCK_BITS = 32768


def _bits(text: Column) -> list[Column]:
    """Block number and two bit positions within the block, from one 64-bit hash."""
    h = F.xxhash64(text)
    return [
        F.pmod(h, F.lit(BLOCKS)).cast("int").alias("block"),
        F.shiftrightunsigned(h, 20).bitwiseAND(BLOCK_BITS - 1).alias("bit1"),
        F.shiftrightunsigned(h, 40).bitwiseAND(BLOCK_BITS - 1).alias("bit2"),
    ]


def repeated_bits(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The filter: for each block a bitmap of the bits that two or more rows set."""
    return (
        docs.select(*_bits(text_or_empty(text_col)))
        .select("block", F.explode(F.array_distinct(F.array("bit1", "bit2"))).alias("bit"))
        .groupBy("block", "bit").count().where("count > 1")
        .groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bitmap"))
    )


def _is_set(bit: str) -> Column:
    byte = F.substring(F.col("bitmap"), (F.col(bit) / 8).cast("int") + 1, F.lit(1))
    return F.getbit(F.conv(F.hex(byte), 16, 10).cast("long"), (F.col(bit) % 8).cast("int")) == 1


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row with the group of identical texts it belongs to.

    Columns: the id, ``keep_id`` (largest id of the group), ``group_size``,
    ``kept`` and ``text_sha256``. A null text counts as the empty text, so
    both fall into one group. Exactly one row of a group is kept, also when
    whole rows repeat; null ids rank lowest. Other columns are ignored. An
    empty table gives an empty result.
    """
    text = text_or_empty(text_col)
    tested = docs.select(F.col(id_col).alias("id"), F.sha2(text, 256).alias("sha"), *_bits(text)).join(
        F.broadcast(repeated_bits(docs, text_col)), "block", "left")
    rows = stored(tested.select(
        "id", "sha", F.monotonically_increasing_id().alias("row"),
        F.coalesce(_is_set("bit1") & _is_set("bit2"), F.lit(False)).alias("maybe_repeated")), "exact-dedup")

    unique = rows.where("not maybe_repeated").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "sha")
    candidates = rows.where("maybe_repeated").select("id", "row", "sha")
    # Stored, so that the join below deals out both sides afresh and can split a hot group.
    groups = stored(candidates.groupBy("sha").agg(
        F.max(F.struct("id", "row")).alias("last"), F.count("*").alias("group_size")), "exact-groups")
    repeated = candidates.join(groups, "sha").select(
        "id", F.col("last.id").alias("keep_id"), "group_size", (F.col("row") == F.col("last.row")).alias("kept"), "sha")
    return unique.unionByName(repeated).select(
        F.col("id").alias(id_col), "keep_id", "group_size", "kept", F.col("sha").alias("text_sha256"))
