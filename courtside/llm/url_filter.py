"""Allow and block rules for urls, found by their rarest literal token.

A rule names a host, with all its subdomains, and the start of a path. It is
indexed under the one of its tokens that fewest urls hold; the tokens of a
url fetch the rules worth trying, and only those run their expression.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(r"[A-Za-z0-9]+")


@dataclass(frozen=True)
class Rule:
    """``host/path`` with a verdict, ``allow`` or ``block``."""

    name: str
    verdict: str

    @cached_property
    def expression(self) -> re.Pattern[str]:
        host, slash, path = self.name.partition("/")
        return re.compile(rf"(?:[^/]*\.)?{re.escape(host)}\n{re.escape(slash + path)}", re.DOTALL)

    @cached_property
    def tokens(self) -> list[str]:
        """Tokens that every url under the rule has whole; the path's last one may go on in a url."""
        return [m[0] for m in _TOKEN.finditer(self.name) if m.end() < len(self.name) or "/" not in self.name]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased, and the path after it.

    Both are empty for null and for urls without ``://``.
    """
    start = F.instr(url, F.lit("://"))
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise("")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), capitals, capitals.lower())
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def token_counts(urls: DataFrame, rules: Sequence[Rule]) -> dict[str, int]:
    """How many urls (columns ``host``, ``path``) hold each token of the rules."""
    wanted = {t for rule in rules for t in rule.tokens}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()
        for batch in batches:
            for host, path in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist()):
                total.update(wanted.intersection(_TOKEN.findall(f"{host}/{path}")))
        yield pa.RecordBatch.from_pydict({"token": pa.array(list(total), pa.string()), "n": pa.array(list(total.values()), pa.int64())})

    found = urls.select("host", "path").mapInArrow(count, "token string, n long").groupBy("token").agg(F.sum("n").alias("n"))
    return {r["token"]: r["n"] for r in found.collect()}


class RuleIndex:
    """Rules under their rarest token."""

    def __init__(self, rules: Sequence[Rule], counts: dict[str, int]):
        self.by_token: dict[str | None, list[Rule]] = {}
        for rule in rules:
            rarest = min(rule.tokens, key=lambda t: (counts.get(t, 0), t), default=None)
            self.by_token.setdefault(rarest, []).append(rule)

    def match(self, host: str, path: str) -> Rule | None:
        """The longest rule that fits; of two as long, the one with the longer host."""
        tokens = {None, *_TOKEN.findall(f"{host}/{path}")}.intersection(self.by_token)
        fits = [r for t in tokens for r in self.by_token[t] if r.expression.match(f"{host}\n{path}")]
        return max(fits, key=lambda r: (len(r.name), r.name.find("/"), r.verdict), default=None)


def judge_urls(pages: DataFrame, rules: Sequence[Rule], default: str = "allow", id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per input row: id, ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``.

    ``default`` is the verdict where no rule fits, which includes null urls
    and those without ``://``. Repeated rows are judged alike; other columns
    are ignored; an empty table gives an empty result.
    """
    host, path = host_and_path(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("id"), F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"))
    index = RuleIndex(rules, token_counts(urls, rules))

    @F.pandas_udf("rule string, verdict string")
    def judged(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        found = [index.match(h, p) for h, p in zip(hosts, paths)]
        return pd.DataFrame({"rule": [r and r.name for r in found], "verdict": [r.verdict if r else default for r in found]}, dtype=object)

    return urls.withColumn("judged", judged("host", "path")).select(
        F.col("id").alias(id_col), "host", "path", "judged.rule", "judged.verdict")
