"""Near-duplicates by SimHash fingerprints and BK-trees.

A fingerprint has 64 bits. Two that differ in at most ``radius`` bits agree
in full on one of ``radius + 1`` blocks of bits, so fingerprints are sharded
by block value and only compared within a shard. Each shard is searched with
a BK-tree. A shard too large for one tree is cut into parts, and the tree of
each part is sent to the queries of every part, so no task ever holds more
than two parts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.common import give_back, groups_of
from courtside.llm.components import components
from courtside.session import stored

#: Fingerprints in one BK-tree.
TREE_SIZE = 4096
#: Shingles whose bits are counted at a time.
BLOCK = 1 << 14


def fingerprint(text: str | None, words: int = 3, seed: int = 42) -> int:
    """SimHash of a text's shingles of ``words`` words, 0 where it has no word.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.
    A bit is set where it is set in over half of the shingles' XXH64 values.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    line = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    ends = ends[min(words, len(parts)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], seed) for a, b in zip(starts, ends)], dtype="<u8")
    counts = sum(np.unpackbits(hashes[i:i + BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
                 for i in range(0, len(hashes), BLOCK))
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, words: int = 3) -> Column:
    """:func:`fingerprint` of a text column, as a long with the same 64 bits."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        found = np.array([fingerprint(t, words) for t in texts], dtype=np.uint64).view(np.int64)
        give_back()
        return pd.Series(found)

    return of(text)


def tree_links(tree: np.ndarray, queries: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
    """Tree members with the queries within ``radius`` bits of each.

    The BK-tree's root is its first member and a child edge carries the
    distance of everything below it to the parent. Subtrees are laid out as
    the search reaches them, and it follows only edges whose distance is
    within the radius of the query's own distance.
    """
    stack = [(np.arange(len(tree)), np.arange(len(queries)))]
    while stack:
        members, asking = stack.pop()
        root, rest = members[0], members[1:]
        away = np.bitwise_count(queries[asking] ^ tree[root]).astype(np.int16)
        yield int(root), asking[away <= radius]
        if len(rest):
            edge = np.bitwise_count(tree[rest] ^ tree[root]).astype(np.int16)
            for distance in np.unique(edge):
                follow = asking[np.abs(away - distance) <= radius]
                if len(follow):
                    stack.append((rest[edge == distance], follow))


def spanning_links(prints: np.ndarray, in_tree: np.ndarray, asks: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that join what the tree search joins, fewer than there are fingerprints."""
    tree, queries = np.flatnonzero(in_tree), np.flatnonzero(asks)
    group, links = np.arange(len(prints)), []
    for root, near in tree_links(prints[tree], prints[queries], radius):
        here, near = tree[root], queries[near]
        for other in np.unique(group[near]):
            if other != group[here]:
                links.append((here, near[group[near] == other][0]))
                group[group == other] = group[here]
    return links


def _search(radius: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[int, int]] = []

        def links() -> pa.RecordBatch:
            pairs = np.array(found, np.int64).reshape(-1, 2)
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

        for unit in groups_of(batches, ["shard", "low", "high"]):
            prints, part = unit["print"], unit["part"]
            found += [(prints[a], prints[b]) for a, b in spanning_links(
                prints.view(np.uint64), part == unit["low"][0], part == unit["high"][0], radius)]
            if len(found) > BLOCK:
                yield links()
        yield links()

    return run


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints (column ``print``) within ``radius`` bits."""
    edges = [round(i * 64 / (radius + 1)) for i in range(radius + 2)]
    shards = F.explode(F.array(*(
        F.shiftrightunsigned(F.shiftleft("print", 64 - high), 64 - high + low).bitwiseXOR(F.lit(i << 60)) if high - low < 60
        else F.col("print")
        for i, (low, high) in enumerate(zip(edges, edges[1:])))))
    members = stored(prints.select("print", shards.alias("shard")), "shards")
    sizes = members.groupBy("shard").count().where("count > 1").select(
        "shard", F.ceil(F.col("count") / TREE_SIZE).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    units = (
        members.join(sizes, "shard").withColumn("part", part)
        .select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
        .select("shard", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "print")
    )
    return units.repartition("shard", "low", "high").sortWithinPartitions("shard", "low", "high").mapInArrow(
        _search(radius), "a long, b long")


def _grouped(docs: DataFrame, words: int, radius: int, id_col: str, text_col: str) -> DataFrame:
    """Every row's ``id``, hash of its ``text``, fingerprint (``print``) and ``component_id``."""
    rows = stored(docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"), fingerprints(F.col(text_col), words).alias("print")),
                  "fingerprints")
    nodes = stored(rows.groupBy("print").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    roots = components(near_links(nodes.select("print"), radius))
    rooted = nodes.join(roots, nodes["print"] == roots["vertex"], "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rows.join(rooted.join(smallest, "root").select("print", "component_id"), "print")


def near_duplicates(docs: DataFrame, words: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Fingerprints link at ``radius`` or fewer differing bits, and
    ``component_id`` is the smallest id reachable over links. Null, empty
    and blank texts have fingerprint zero and link like any other. Repeated
    rows get the same component. A component is null only where all its ids
    are null. Other columns are ignored; an empty table gives an empty result.
    """
    return _grouped(docs, words, radius, id_col, text_col).select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, words: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the smallest id of each group of near-duplicates; rows with a null id stay.

    Where an id stands on several texts, each is judged by its own group.
    Rows that repeat id and text stay or go together.
    """
    gone = _grouped(docs, words, radius, id_col, text_col).where(F.col("id") != F.col("component_id")).select(
        F.col("id").alias("gone_id"), F.col("text").alias("gone_text"))
    return docs.join(gone, (docs[id_col] == gone["gone_id"]) & (F.xxhash64(docs[text_col]) == gone["gone_text"]), "left_anti")
