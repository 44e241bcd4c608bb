"""Ranked lexical search: the best documents for each of a stated set of items.

One pass over the documents keeps how often each holds the items' terms.
Then each item is searched in blocks of documents: bit operations give every
document the mask of the terms it holds, and documents with the same mask
form a group. The most that each term adds anywhere in the block bounds the
score of a mask. Masks are scored from the highest bound down, until no
bound reaches the worst score that would still be listed.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.words import coded_words, replaced, slices
from courtside.session import stored

#: Lower-cases A-Z and turns all other ASCII characters that are no letter or digit into spaces.
TERMS = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))
#: Items searched together.
ITEMS = 1000
#: Documents whose masks are grouped together.
BLOCK = 8192
#: Documents scored before the bounds are looked at again, at first; twice as many each time.
FIRST_SCORED = 64


def term_counts(text: str | None) -> Counter[str]:
    """How often each term stands in a text."""
    words, codes, _ = coded_words(replaced(pa.array([text or ""]), TERMS))
    return Counter(words.take(pa.array(codes)).to_pylist())


def _postings(terms: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each document's number of terms, and the known ones it holds with their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(terms, pa.string())
        for batch in batches:
            for part in slices(batch, "text"):
                words, codes, text = coded_words(replaced(part.column("text"), TERMS))
                number = pc.fill_null(pc.index_in(words, value_set=known), -1).to_numpy(zero_copy_only=False)[codes]
                held = number >= 0
                pairs, counts = np.unique(text[held].astype(np.int64) * len(terms) + number[held], return_counts=True)
                rows, numbers = np.divmod(pairs, max(len(terms), 1))
                ends = pa.array(np.searchsorted(rows, np.arange(len(part) + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(np.bincount(text, minlength=len(part))),
                     pa.ListArray.from_arrays(ends, pa.array(numbers.astype(np.int32))), pa.ListArray.from_arrays(ends, pa.array(counts.astype(np.int32)))],
                    ["id", "n", "terms", "counts"])

    return run


class Best:
    """The ``count`` best documents so far: highest score, then smallest id."""

    def __init__(self, count: int):
        self.count, self.scores, self.ids = count, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def least(self) -> int:
        """The lowest score that may still be listed."""
        return int(self.scores[-1]) if len(self.scores) == self.count else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least()
        scores, ids = np.concatenate((self.scores, scores[good])), np.concatenate((self.ids, ids[good]))
        first = np.lexsort((ids, -scores))[:self.count]
        self.scores, self.ids = scores[first], ids[first]


def masks(held: list[np.ndarray], docs: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct masks of documents, a row of flags each, and every document's mask; ``held`` lists each term's documents."""
    mask = np.zeros(docs, np.int64)
    flags = np.zeros((1, 0), bool)
    for start in range(0, len(held), 32):  # 32 terms at a time, behind the number of the mask so far
        terms = held[start:start + 32]
        mask <<= 32
        for bit, rows in enumerate(terms):
            mask[rows] |= 1 << bit
        found, mask = np.unique(mask, return_inverse=True)
        flags = np.concatenate((flags[found >> 32], found[:, None] >> np.arange(len(terms)) & 1 == 1), axis=1)
    return flags, mask


def search_block(ids: np.ndarray, held: list[np.ndarray], added: list[np.ndarray], best: Best) -> int:
    """Score one item in a block until no other mask can be listed; returns the number of documents scored.

    ``held`` has the documents of each term in ascending order, ``added`` what the term adds to each.
    """
    flags, mask = masks(held, len(ids))
    most = np.array([a.max() if len(a) else 0 for a in added], np.int64)
    bounds = flags @ most
    order = np.argsort(-bounds, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    docs = np.argsort(place[mask], kind="stable")
    bound, at, step = bounds[mask[docs]], 0, FIRST_SCORED
    while at < len(docs) and bound[at] >= best.least():
        some = np.sort(docs[at:at + step])
        scores = np.zeros(len(some), np.int64)
        for rows, values in zip(held, added):
            if len(rows):
                found = np.minimum(np.searchsorted(rows, some), len(rows) - 1)
                scores += np.where(rows[found] == some, values[found], 0)
        best.add(scores, ids[some])
        at, step = at + step, 2 * step
    return min(at, len(docs))


def _search(items: list[dict[int, int]], weight: np.ndarray, docs: int, length: int, count: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The best documents of each item among a task's documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(count) for _ in items]
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                part = batch.slice(start, BLOCK)
                lists = part.column("terms")
                rows = np.repeat(np.arange(len(part)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
                terms = lists.flatten().to_numpy().astype(np.int64)
                tf = part.column("counts").flatten().to_numpy().astype(np.int64)
                norm = 75 + 25 * part.column("n").to_numpy() * docs // length
                adds = weight[terms] * (1_000_000_000 * tf // (1000 * tf + 12 * norm[rows]))
                order = np.argsort(terms, kind="stable")
                rows, adds = rows[order], adds[order]
                ends = np.searchsorted(terms[order], np.arange(len(weight) + 1))
                ids = part.column("id").to_numpy()
                for item, found in zip(items, best):
                    spans = [(slice(ends[t], ends[t + 1]), times) for t, times in item.items()]
                    search_block(ids, [rows[s] for s, _ in spans], [adds[s] * times for s, times in spans], found)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(items)), [len(b.ids) for b in best]), pa.int32()),
             pa.array(np.concatenate([b.ids for b in best])), pa.array(np.concatenate([b.scores for b in best]))], ["item", "id", "score"])

    return run


def _searched(docs: DataFrame, asked: Iterable[tuple], kind: str, count: int) -> DataFrame:
    """The listed documents of one block of items, each given as (id, text)."""
    spark = docs.sparkSession
    names, counted = zip(*((name, term_counts(text)) for name, text in asked))
    terms = sorted(set().union(*counted))
    number = {t: i for i, t in enumerate(terms)}
    postings = stored(docs.mapInArrow(_postings(terms), "id long, n long, terms array<int>, counts array<int>"), "postings")
    total, length = postings.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weight = np.full(len(terms), 0, np.int64)
    for term, df in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # a row for each of the items' terms
        weight[term] = math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1)))
    items = [{number[t]: n for t, n in c.items()} for c in counted]
    found = postings.where("size(terms) > 0").mapInArrow(_search(items, weight, total, length, count), "item int, id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    ids = spark.createDataFrame([(i, name) for i, name in enumerate(names)], f"item int, item_id {kind}")
    return stored(ranked.join(ids, "item").select("item_id", "rank", "id", "score"), "found-documents")


def search(docs: DataFrame, items: DataFrame, count: int = 20, item_col: str = "item_id", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ``count`` documents with the highest score above 0 for each item: item's id, ``rank`` from 1, document's id, ``score``.

    Terms are runs of letters, digits and non-ASCII characters, with A-Z
    lower-cased. N counts the documents with a term, L all their terms, n one
    document's, df the documents that hold a term and tf how often one does.
    A term adds ``floor(1000 ln((2N + 2) / (2df + 1))) * (10^9 tf div (1000 tf + 12m))``
    with ``m = 75 + 25nN div L``, for each time that the item has it. Equal
    scores go by the document's id.

    Document ids are longs; rows with a null id take no part. Null and empty
    texts have no terms, so they match nothing. Repeated documents are listed
    once for each row, and every row of ``items`` is searched by itself.
    Empty tables give an empty result. Items go in blocks of ``ITEMS``, each
    with a pass over the documents.
    """
    docs = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    kind = items.schema[item_col].dataType.simpleString()
    out = docs.sparkSession.createDataFrame([], f"item_id {kind}, rank int, id long, score long")
    for asked in batched(items.select(item_col, text_col).toLocalIterator(), ITEMS):
        out = out.unionByName(_searched(docs, asked, kind, count))
    return out.select(F.col("item_id").alias(item_col), "rank", F.col("id").alias(id_col), "score")
