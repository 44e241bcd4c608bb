"""Language identification by prediction by partial matching (PPM).

Each language has a variable-order tree of byte contexts. A byte costs
``-log2`` of its share in the longest context that the language knows, with
an escape cost for every context given up on the way (method C), and the
language that codes the text in the fewest bits wins. Statistics are frozen
after learning, so the cost of a byte depends only on the few bytes before
it. The trees of all languages therefore share one trie, and whole batches
of text are scored by walking it with array look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.common import first_by_hash, give_back

#: Longest string in the trees: a context of up to ORDER - 1 bytes and the byte it predicts.
ORDER = 4
#: What a text is taken to follow.
LEAD = b"\n" * (ORDER - 1)
UNKNOWN = "und"
#: Texts and bytes scored at a time.
TEXTS, STEP = 1000, 1 << 16
_LETTER = regex.compile(r"\p{L}")


def count_strings(texts: Iterator[str]) -> dict[int, int]:
    """How often each string of ORDER bytes occurs, keyed by its big-endian number."""
    total: dict[int, int] = {}
    for text in texts:
        data = np.frombuffer(LEAD + text.encode("utf-8", "surrogatepass"), np.uint8).astype(np.int64)
        keys = sum(data[i:len(data) - ORDER + 1 + i] << (8 * (ORDER - 1 - i)) for i in range(ORDER))
        for key, n in zip(*(x.tolist() for x in np.unique(keys, return_counts=True))):
            total[key] = total.get(key, 0) + n
    return total


@dataclass
class ContextTrees:
    """Frozen context trees of several languages."""

    languages: list[str]
    symbol: np.ndarray  # byte -> symbol; 0 for bytes that no language has
    child: np.ndarray   # (node, symbol) -> node; node 0 is a dead end, 1 the root
    cost: np.ndarray    # node, language -> bits of its last byte after the bytes before it
    escape: np.ndarray  # node, language -> bits to give up the node as a context

    @classmethod
    def learn(cls, counts: pd.DataFrame) -> ContextTrees:
        """From rows (lang, string, n) as :func:`count_strings` gives them."""
        languages = sorted(counts["lang"].unique())
        column = {lang: i for i, lang in enumerate(languages)}
        seen: dict[bytes, np.ndarray] = {}
        for lang, key, n in zip(counts["lang"], counts["string"], counts["n"]):
            whole = int(key).to_bytes(ORDER, "big")
            for start in range(ORDER + 1):
                seen.setdefault(whole[start:], np.zeros(len(languages)))[column[lang]] += n
            for end in range(1, ORDER):
                seen.setdefault(whole[:end], np.zeros(len(languages)))
        total, kinds = ({s: np.zeros(len(languages)) for s in seen if len(s) < ORDER} for _ in range(2))
        for s, n in seen.items():
            if s:
                total[s[:-1]] += n
                kinds[s[:-1]] += n > 0
        ordered = sorted(seen, key=lambda s: (len(s), s))
        node = {s: i + 1 for i, s in enumerate(ordered)}
        symbol = np.zeros(256, np.int32)
        used = sorted({s[0] for s in seen if len(s) == 1})
        symbol[used] = np.arange(1, len(used) + 1)
        inner = sum(len(s) < ORDER for s in ordered) + 1
        child = np.zeros((inner, len(used) + 1), np.int32)
        cost, escape = np.zeros((len(node) + 1, len(languages))), np.zeros((len(node) + 1, len(languages)))
        for s in ordered:
            i = node[s]
            if len(s) < ORDER:
                n, d = total[s], kinds[s]
                escape[i] = np.where(n > 0, -np.log2(np.maximum(d, 1) / np.maximum(n + d, 1)), 0)
            if s:
                n, d = total[s[:-1]], kinds[s[:-1]]
                shorter = cost[node[s[1:]]] if len(s) > 1 else 8.0
                cost[i] = np.where(seen[s] > 0, -np.log2(np.maximum(seen[s], 1) / np.maximum(n + d, 1)),
                                   escape[node[s[:-1]]] + shorter)
                child[node[s[:-1]], symbol[s[-1]]] = i
        return cls(languages, symbol, child, cost.astype(np.float32), escape.astype(np.float32))

    def _bits(self, data: np.ndarray) -> np.ndarray:
        """Bits of every byte but the first ORDER - 1, a row each."""
        symbols = self.symbol[data]
        levels = [np.ones(len(data), np.int32)]  # node of the last k bytes up to each position
        for k in range(ORDER):
            before = np.concatenate(([0], levels[k][:-1])) if k else levels[0]
            levels.append(self.child[before, symbols])
        out = self.cost[levels[ORDER]]
        missing = np.flatnonzero(levels[ORDER] == 0)
        for k in range(ORDER - 1, -1, -1):  # give up one byte of context at a time
            missing = missing[missing > 0]
            if not len(missing):
                break
            out[missing] += self.escape[levels[k][missing - 1]]
            found = levels[k][missing] > 0 if k else np.ones(len(missing), bool)
            out[missing[found]] += self.cost[levels[k][missing[found]]] if k else 8.0
            missing = missing[~found]
        return out[ORDER - 1:]

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits of each whole text in each language."""
        data = np.frombuffer(b"".join(part for text in texts for part in (LEAD, text)), np.uint8)
        ends = np.cumsum([len(LEAD) + len(t) for t in texts])
        starts = ends - [len(t) for t in texts]
        marks = np.concatenate((starts, ends)) - len(LEAD)  # bytes scored before each mark
        totals, carry = np.zeros((len(marks), len(self.languages))), np.zeros(len(self.languages))
        for at in range(0, max(len(data) - len(LEAD), 0), STEP):
            run = np.cumsum(self._bits(data[at:at + STEP + len(LEAD)]), axis=0, dtype=float) + carry
            here = np.flatnonzero((marks > at) & (marks <= at + len(run)))
            totals[here] = run[marks[here] - at - 1]
            carry = run[-1]
        return totals[len(texts):] - totals[:len(texts)]

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        """``lang`` and ``score``, the language's share of the probability of the text under all."""
        bits = self.code_lengths([(t or "").encode("utf-8", "surrogatepass") for t in texts])
        odds = np.exp2(bits.min(axis=1, keepdims=True) - bits)
        known = np.array([bool(t and _LETTER.search(t)) for t in texts], bool)
        best = np.array(self.languages, object)[bits.argmin(axis=1)]
        return pd.DataFrame({"lang": np.where(known, best, UNKNOWN), "score": np.where(known, 1 / odds.sum(axis=1), 0.0)})


def learn_languages(docs: DataFrame, per_language: int = 1000, id_col: str = "doc_id", text_col: str = "text",
                    lang_col: str = "lang") -> ContextTrees | None:
    """Context trees from up to ``per_language`` whole documents of each language, or None without any.

    The documents are those with the smallest hash of their id; documents
    that share the last one's id all count. Rows with a null text or language
    teach nothing.
    """
    order = F.xxhash64(F.col(id_col).cast("string"))
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    places = known.select(F.col(lang_col).alias("lang"), order.alias("place"))
    limits = first_by_hash(places, "lang", "place", per_language).groupBy("lang").agg(F.max("place").alias("last"))  # a row for each language
    sample = known.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), order.alias("place")).join(
        F.broadcast(limits), "lang").where("place <= last").select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pandas()
            for lang, group in rows.groupby("lang"):
                found = count_strings(group["text"])
                yield pa.RecordBatch.from_pydict({"lang": [lang] * len(found), "string": list(found), "n": list(found.values())})

    counts = sample.mapInArrow(count, "lang string, string long, n long").groupBy("lang", "string").agg(F.sum("n").alias("n")).toPandas()
    return ContextTrees.learn(counts) if len(counts) else None


def predicted_language(text: Column, trees: ContextTrees | None) -> Column:
    """Struct (lang, score) of a whole text; ``und`` with score 0 for null, letterless or unlearnable texts.

    Of languages that code a text in equally few bits, the first by name wins.
    """
    if trees is None:
        return F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = pd.concat([trees.predict(texts[a:a + TEXTS].tolist()) for a in range(0, max(len(texts), 1), TEXTS)], ignore_index=True)
        give_back()
        return found

    return predict(text)
