"""Removal of boilerplate lines that recur across many sites.

Each distinct line gets a HyperLogLog sketch of the sites it stands on;
the sketches merge in the aggregation, so a line on every page costs one
small row per task. A sketch decides the clear cases. Lines whose estimate
lies near the threshold get an exact distinct count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.common import free_name
from courtside.session import stored

#: Relative error of the sketches, and how many errors around the threshold are counted exactly.
SKETCH_ERROR = 0.1
EXACT_BAND = 5
#: Parts that the rows of one line are dealt to for the exact count.
PARTS = 32


def line_table(docs: DataFrame, id_col: str, text_col: str, site_col: str) -> DataFrame:
    """One narrow row per non-blank line: document, its text's hash, position, site, line hash."""
    line = F.lower(F.trim(F.col("line")))
    return (
        docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                    F.coalesce(F.col(site_col).cast("string"), F.lit("")).alias("site"),
                    F.posexplode(F.split(text_col, "\n", -1)).alias("pos", "line"))
        .where(F.trim("line") != "")
        .select("id", "text_hash", "site", "pos", F.xxhash64(line).alias("line_hash"))
    )


def spread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Lines on ``min_sites`` or more distinct sites, with the smallest document id that has each."""
    spread = lines.groupBy("line_hash").agg(
        F.count("*").alias("n"), F.approx_count_distinct("site", SKETCH_ERROR).alias("sites"),
        F.min("id").alias("first_id")).where(F.col("n") >= min_sites)
    margin = SKETCH_ERROR * EXACT_BAND
    spread = spread.where(F.col("sites") >= min_sites * (1 - margin))
    near = F.col("sites") <= min_sites * (1 + margin)
    part = F.pmod(F.xxhash64("id", "pos"), F.lit(PARTS)).cast("int")
    wanted = spread.where(near).select("line_hash", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    exact = (
        lines.withColumn("part", part).join(wanted, ["line_hash", "part"], "left_semi")
        .groupBy("line_hash").agg(F.countDistinct("site").alias("sites"), F.min("id").alias("first_id"))
        .where(F.col("sites") >= min_sites)
    )
    return spread.where(~near).select("line_hash", "first_id").unionByName(exact.select("line_hash", "first_id"))


def remove_boilerplate(docs: DataFrame, min_sites: int = 4, id_col: str = "doc_id", text_col: str = "text",
                       site_col: str = "source", removed_col: str | None = None) -> DataFrame:
    """``docs`` without the lines that stand on ``min_sites`` or more distinct sites.

    Lines are compared without case and outer spaces. The document with the
    smallest id keeps such a line, so no content leaves the corpus; all
    others lose it. The default is low because a small corpus, or one with
    most of its rows on one site, shows even a common passage on few sites.
    Every row stays, with all its columns; a text may become empty. ``removed_col`` adds the number of lines removed.

    Null and empty texts and blank lines stay as they are. A null site is a
    site of its own. Rows that repeat whole are treated alike.
    """
    lines = stored(line_table(docs, id_col, text_col, site_col), "lines")
    drops = (
        lines.join(stored(spread_lines(lines, min_sites), "spread-lines"), "line_hash")
        .where(~F.col("id").eqNullSafe(F.col("first_id")))
        .groupBy("id", "text_hash").agg(F.collect_set("pos").alias("drops"))
    )
    names = {c: free_name(docs, f"_{c}") for c in ("id", "text_hash", "drops", "lines", "bounds")}
    drops = drops.select(*(F.col(c).alias(names[c]) for c in ("id", "text_hash", "drops")))
    at, parts, bounds = F.col(names["drops"]), F.col(names["lines"]), F.col(names["bounds"])
    joined = docs.join(drops, docs[id_col].eqNullSafe(drops[names["id"]])
                       & (F.xxhash64(docs[text_col]) == drops[names["text_hash"]]), "left")
    # The kept lines are the runs between dropped positions.
    cut = joined.withColumn(names["lines"], F.when(at.isNotNull(), F.split(text_col, "\n", -1))).withColumn(
        names["bounds"], F.concat(F.array(F.lit(-1)), F.sort_array(at), F.array(F.size(parts))))
    runs = F.transform(F.sequence(F.lit(1), F.size(bounds) - 1),
                       lambda i: F.slice(parts, bounds[i - 1] + 2, bounds[i] - bounds[i - 1] - 1))
    text = F.when(at.isNull(), F.col(text_col)).otherwise(F.array_join(F.flatten(runs), "\n"))
    out = [text.alias(c) if c == text_col else F.col(c) for c in docs.columns]
    if removed_col:
        out.append(F.when(at.isNull(), 0).otherwise(F.size(at)).alias(removed_col))
    return cut.select(*out)
