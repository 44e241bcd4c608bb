import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from courtside.llm import neighbours
from courtside.llm.neighbours import nearest
from courtside.llm.sharding import even_shards, ring
from courtside.llm.url_filter import Rule, judge_urls


@pytest.mark.parametrize("slack", [0.0, 0.1])
def test_shards_are_even_and_slots_gapless(make_docs, odd_rows, slack):
    rows = odd_rows + [(i, f"text {i}", "en", "a") for i in range(100, 500)] + [(9, "hot", "en", "a")] * 200
    found = even_shards(make_docs(rows), 7, slack=slack).collect()
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in found) == Counter(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, *_ in rows)
    slots = {}
    for r in found:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots.get(s, [])) for s in range(7)]
    assert max(sizes) - min(sizes) <= 1 if not slack else max(sizes) <= len(rows) / 7 * 1.1 + 2
    assert even_shards(make_docs(odd_rows).where("false"), 7).count() == 0


def test_one_more_shard_moves_few_rows(make_docs):
    docs = make_docs([(i, "t", "en", "a") for i in range(4000)])
    before, after = ({r["doc_id"]: r["shard"] for r in even_shards(docs, n, slack=0.2).collect()} for n in (8, 9))
    moved = sum(before[i] != after[i] for i in before) / len(before)
    assert 0.08 < moved < 0.3  # a new hash for each count would move eight of nine


def test_urls_meet_the_longest_rule(spark):
    rules = [Rule("net/", "block"), Rule("example.net/en", "allow"), Rule("a-b.org/x/", "block"), Rule("org", "allow")]
    cases = {
        "http://Example.NET/en/1?q": ("example.net", "/en/1", "example.net/en"), "https://m.example.net/english": ("m.example.net", "/english", "example.net/en"),
        "http://other.net/": ("other.net", "/", "net/"), "http://other.net": ("other.net", "", None), "http://notexample.net/en/": ("notexample.net", "/en/", "net/"),
        "x://a-b.org/x/y": ("a-b.org", "/x/y", "a-b.org/x/"), "x://a-b.org/x": ("a-b.org", "/x", "org"), "http://a.org:80/x": ("a.org:80", "/x", None),
        "http://h.net?u=http://org/": ("h.net", "", None), "a/b.net/": ("", "", None), "": ("", "", None), None: ("", "", None),
        "://x.net#/": ("x.net", "", None), "http://n\ne.net/\n": ("n\ne.net", "/\n", "net/"), "ÀA://ÀA.net/": ("Àa.net", "/", "net/"),
    }
    pages = spark.createDataFrame([(i, u, "h", "r") for i, u in enumerate(cases)] + [(None, None, None, None)] * 2, "page_id long, url string, host string, rule string")
    found = {r["page_id"]: r for r in judge_urls(pages, rules).collect()}
    verdicts = {r.name: r.verdict for r in rules}
    for i, want in enumerate(cases.values()):
        assert (found[i]["host"], found[i]["path"], found[i]["rule"]) == want and found[i]["verdict"] == verdicts.get(want[2], "allow")
    assert judge_urls(pages, rules).count() == len(cases) + 2 and judge_urls(pages.where("false"), rules).count() == 0
    assert judge_urls(pages, []).where("rule is null").count() == len(cases) + 2


def exact_nearest(rows, query, count):
    own = next(v for i, v in rows if i == query)
    return sorted((float(np.sqrt(((np.array(v, float) - np.array(own, float)) ** 2).sum())), i) for i, v in rows if i != query)[:count]


@pytest.mark.parametrize("hashes", [1, 2])
def test_neighbours_are_exact_where_found_and_mostly_found(spark, monkeypatch, hashes):
    monkeypatch.setattr(neighbours, "UNIT_ROWS", 50)
    monkeypatch.setattr(neighbours, "UNIT_QUERIES", 3)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(20, 24))
    sound = [(i, (centres[i % 20] + 0.3 * draw.normal(size=24)).astype(np.float32).tolist()) for i in range(600)]
    sound += [(i, sound[7][1]) for i in range(1000, 1100)]  # a hot vector
    random.Random(1).shuffle(sound)
    unsound = [(2000, None), (2010, [0.0] * 24), (2020, [float("nan")] * 24), (2030, [None] * 24), (2040, []), (None, [1.0] * 24), (2050, [float("inf")] * 24)]
    data = spark.createDataFrame([(i, v, 5) for i, v in sound + unsound], "vec_id long, embedding array<float>, rank int")
    found = {}
    for r in nearest(data, F.col("vec_id") % 10 == 0, hashes=hashes).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["score"], r["vec_id"]))
    hits = 0
    for query in (i for i, _ in sound if i % 10 == 0):
        got, want = sorted(found.pop(query)), exact_nearest(sound, query, 10)
        assert [g[0] for g in got] == list(range(1, 11)) and [g[1:] for g in got] == sorted(g[1:] for g in got)
        hits += len({g[2] for g in got} & {i for _, i in want})
        if query >= 1000:
            assert [g[1:] for g in got] == want
    assert not found and hits >= 0.9 * 10 * 70


def test_queries_with_sparse_buckets_get_full_lists(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "UNIT_ROWS", 4)
    monkeypatch.setattr(neighbours, "UNIT_QUERIES", 3)
    draw = np.random.default_rng(5)
    rows = [(i, draw.normal(size=64 if i < 20 else 48 if i < 31 else 40).tolist()) for i in range(36)]
    found = {}
    for r in nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.lit(True)).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["score"], r["vec_id"]))
    assert all(len(found[query]) == 10 for query in range(20))
    for same in (rows[20:31], rows[31:]):  # ten other rows at most, so all of them
        for query, _ in same:
            assert [g[1:] for g in sorted(found[query])] == exact_nearest(same, query, 10)


def test_few_vectors_give_few_neighbours(spark):
    data = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 0.1]), (1, [1.0, 0.1]), (2, [1.0])], "vec_id long, embedding array<double>")
    assert [tuple(r)[:3] for r in nearest(data, F.col("vec_id") == 0).collect()] == [(0, 1, 1)]
    assert nearest(data.where("false"), F.lit(True)).count() == 0


def test_copies_of_a_row_push_nobody_out(spark):
    same = [1.0, 2.0]
    data = spark.createDataFrame([(0, [1.0, 2.1])] + [(1, same)] * 15 + [(2, same), (3, [5.0, 5.0])], "vec_id long, embedding array<double>")
    assert sorted((r["rank"], r["vec_id"]) for r in nearest(data, F.col("vec_id") == 0, count=3).collect()) == [(1, 1), (2, 2), (3, 3)]


@pytest.mark.parametrize("slack", [0.0, 0.25])
def test_shards_match_a_walk_round_the_ring(make_docs, slack):
    ids, shards = list(range(700)), 5
    places, owners = ring(shards)
    hashed = {i: xxhash.xxh64_intdigest(str(i), 42) for i in ids}
    signed = {i: h - (1 << 64) if h >> 63 else h for i, h in hashed.items()}
    room = [math.ceil((len(ids) // shards + (s < len(ids) % shards)) * (1 + slack)) for s in range(shards)]
    arcs = [[] for _ in places]
    for i in sorted(ids, key=lambda i: (signed[i] <= places[-1], signed[i])):  # past the last point the ring goes on at the first
        arcs[np.searchsorted(places, signed[i]) % len(places)].append(i)
    want, waiting = {}, []
    for arc, owner in list(zip(arcs, owners)) + [([], owner) for owner in owners]:
        waiting += reversed(arc)
        while waiting and room[owner]:
            want[waiting.pop()] = owner
            room[owner] -= 1
    found = even_shards(make_docs([(i, "t", "en", "a") for i in ids]), shards, slack=slack)
    assert {r["doc_id"]: r["shard"] for r in found.collect()} == want


def test_urls_match_trying_every_rule(spark):
    draw = random.Random(14)
    hosts, paths = ["net", "a.net", "b.a.net", "x-a.net", "org", "q.org", "neta"], ["", "/", "/e", "/en/", "/en/x", "/EN/"]
    rules = [Rule(n, draw.choice(["allow", "block"])) for n in sorted({draw.choice(hosts) + draw.choice(paths) for _ in range(25)})]
    urls = sorted({f"http://{draw.choice(['', 'm.', 'M.'])}{draw.choice(hosts)}{draw.choice(paths)}{draw.choice(['', '?x=/en/', 'more', '#'])}" for _ in range(300)})
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r["page_id"]: r for r in judge_urls(pages, rules).collect()}
    for i, url in enumerate(urls):
        host, path = re.fullmatch(r"http://([^/?#]*)([^?#]*).*", url).groups()
        fits = [r.name for r in rules for h, slash, p in [r.name.partition("/")]
                if f".{host.lower()}".endswith(f".{h}") and path.startswith(slash + p)]
        assert len(found[i]["rule"] or "") == max(map(len, fits), default=0) and found[i]["rule"] in (fits or [None])
