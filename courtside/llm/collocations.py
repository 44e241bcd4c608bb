"""Collocations: phrases whose words stand together far more often than apart.

Phrases are counted in streams, from which everything else is read by merge
joins: in the order of their first words, where the count of what stands on
the left comes from, and in the order of their last words for what stands on
the right. The same two orders give every phrase its longest extension.

A phrase can only be frequent where its parts are. Pairs of words are
therefore first counted by hash, and a Bloom filter of fixed size keeps those
that may be frequent. Only they, and triples made of them, enter the streams
and are counted exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.common import give_back
from courtside.llm.words import coded_words, replaced, slices
from courtside.session import stored

#: Lower-cases A-Z, turns tabs into spaces and punctuation that ends a piece into line feeds.
PIECES = bytes(10 if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Bits of the filter, 16 MB.
FILTER_BITS = 1 << 27
#: Bits that a row of the filter holds on its way through Spark.
ROW_BITS = 1 << 15
#: Bytes of text whose phrases are counted together, unless one text is longer. Counting takes some 50 times that memory.
COUNTED = 1 << 22
#: Parts that a language's phrases are dealt to before the final ranking.
PARTS = 64


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A 64-bit hash of two, in order."""
    x = (a * np.uint64(0x9E3779B97F4A7C15) ^ b) * np.uint64(0xC2B2AE3D27D4EB4F)
    return x ^ x >> np.uint64(29)


class Phrases:
    """The words of a batch, by piece and language, and the phrases that they make."""

    def __init__(self, batch: pa.RecordBatch):
        lists = pc.split_pattern(replaced(batch.column("text"), PIECES), "\n")
        text = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
        self.words, codes, self.piece = coded_words(lists.flatten())
        langs = batch.column("lang").dictionary_encode()
        self.langs, self.lang = langs.dictionary, langs.indices.to_numpy(zero_copy_only=False)[text[self.piece]].astype(np.int64)
        self.codes = codes.astype(np.int64)

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Where two words follow each other in a piece, and a hash of both and their language."""
        at = np.flatnonzero(self.piece[1:] == self.piece[:-1])
        words, langs = (np.array([xxhash.xxh64_intdigest(w) for w in names.to_pylist()], np.uint64) for names in (self.words, self.langs))
        return at, _mixed(_mixed(words[self.codes[at]], words[self.codes[at + 1]]), langs[self.lang[at]])

    def counted(self, keys: np.ndarray, at: np.ndarray, size: int) -> pa.RecordBatch:
        """Rows (lang, size, phrase, n) of the phrases of ``size`` words that start at ``at``; equal keys are equal phrases."""
        _, first, n = np.unique(keys, return_index=True, return_counts=True)
        at = at[first]
        phrase = self.words.take(pa.array(self.codes[at]))
        for k in range(1, size):
            phrase = pc.binary_join_element_wise(phrase, self.words.take(pa.array(self.codes[at + k])), " ")
        return pa.RecordBatch.from_arrays([self.langs.take(pa.array(self.lang[at])), pa.array(np.full(len(at), size, np.int32)), phrase, pa.array(n)],
                                          ["lang", "size", "phrase", "n"])


def _counted_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of rows that are counted together; memory freed meanwhile goes back to the system."""
    for batch in batches:
        yield from slices(batch, "text", COUNTED)
        give_back()


def _pair_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in _counted_together(batches):
        keys, n = np.unique(Phrases(part).pairs()[1], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])


def frequent_pairs(docs: DataFrame, least: int) -> np.ndarray:
    """The filter: a bit for each hash that occurs ``least`` times or more."""
    hashes = docs.mapInArrow(_pair_hashes, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    bit = F.pmod("key", F.lit(FILTER_BITS))
    rows = hashes.select(F.floor(bit / ROW_BITS).cast("int").alias("row"), (bit % ROW_BITS).alias("bit")).groupBy("row").agg(
        F.bitmap_construct_agg("bit").alias("bits"))
    found = np.zeros((FILTER_BITS // ROW_BITS, ROW_BITS // 8), np.uint8)
    for row in rows.toLocalIterator():
        found[row["row"]] = np.frombuffer(row["bits"], np.uint8)
    return found.reshape(-1)


def _streams(bits) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts of single words, and of pairs and triples that may be frequent by the broadcast filter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = bits.value
        for part in _counted_together(batches):
            found = Phrases(part)
            many = len(found.words)
            single = found.lang * many + found.codes
            yield found.counted(single, np.arange(len(single)), 1)
            at, keys = found.pairs()
            bit = (keys.view(np.int64) % FILTER_BITS)
            at = at[held[bit // 8] >> (bit % 8).astype(np.uint8) & 1 == 1]
            pairs = single[at] * many + found.codes[at + 1]
            yield found.counted(pairs, at, 2)
            _, pair = np.unique(pairs, return_inverse=True)
            follows = np.flatnonzero(at[1:] == at[:-1] + 1)  # both pairs of a triple, so in one piece
            yield found.counted(pair[follows] * many + found.codes[at[follows] + 2], at[follows], 3)

    return run


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """Counts per language of all single words, and of pairs and triples from ``least`` on: lang, size, phrase, n."""
    bits = docs.sparkSession.sparkContext.broadcast(frequent_pairs(docs, least))
    counts = docs.mapInArrow(_streams(bits), "lang string, size int, phrase string, n long").groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))
    return stored(counts.where((F.col("n") >= least) | (F.col("size") == 1)), "phrase-counts")


def collocations(docs: DataFrame, least: int = 10, inside: int = 50, count: int = 2000, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``count`` best phrases of two and three words in each language.

    Texts are cut into pieces at ``. , ; : ! ?`` and line ends, and pieces into
    words at spaces and tabs, with A-Z lower-cased. A phrase with ``a >=
    least`` occurrences is cut in two, and occurrences ``l`` of the left and
    ``r`` of the right part give it the score ``floor(10^6 a^2 / (l r))``; of
    its cuts the lowest score counts, then the one with the shorter left
    part. Pairs go that stand in a triple with at least ``inside`` per cent of
    their occurrences.

    Columns: ``lang``, ``rank`` from 1 (by score, then ``a``, then the phrase),
    ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and
    ``score``. A null language counts as ``und``. Null and empty texts have
    no words, repeated rows count each time, other columns are ignored, and
    an empty table gives an empty result.
    """
    docs = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    counts = phrase_counts(docs, least)
    totals = counts.where("size = 1").groupBy("lang").agg(F.sum("n").alias("n"))
    known = counts.where(F.col("n") >= least).select("lang", "phrase", "n")
    cuts = counts.where("size > 1").select(
        "lang", "size", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "*", F.expr("substring_index(phrase, ' ', k)").alias("left"), F.expr("substring_index(phrase, ' ', k - size)").alias("right"))

    by_first = known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    by_last = known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    scored = cuts.join(by_first.hint("merge"), ["lang", "left"]).join(by_last.hint("merge"), ["lang", "right"])
    # Exact: products of counts have up to 38 digits.
    a, l, r = (F.col(c).cast("decimal(15,0)") for c in ("a", "l", "r"))
    scored = scored.withColumn("top", a * a * F.lit(1_000_000).cast("decimal(7,0)")).withColumn("bottom", l * r)
    best = scored.groupBy("lang", "phrase").agg(F.min(F.struct(F.expr("top div bottom").alias("score"), "k", "a", "l", "r")).alias("cut"))

    longer = cuts.where("size = 3").select("lang", F.when(F.col("k") == 2, F.col("left")).otherwise(F.col("right")).alias("phrase"), "a")
    longest = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longest"))
    alone = best.join(longest.hint("merge"), ["lang", "phrase"], "left").where(
        F.col("longest").isNull() | (100 * F.col("longest") < inside * F.col("cut.a")))

    found = alone.select("lang", "phrase", "cut.*", F.pmod(F.xxhash64("phrase"), F.lit(PARTS)).alias("part"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    for keys in (["lang", "part"], ["lang"]):  # so that no task ranks all phrases of a language
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= count)
    return found.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
