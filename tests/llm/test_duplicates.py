import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import xxhash
from pyspark.sql import functions as F

from courtside.llm import line_dedup, simhash
from courtside.llm.components import components
from courtside.llm.exact_dedup import exact_duplicates
from courtside.llm.line_dedup import remove_boilerplate
from courtside.llm.simhash import fingerprint, near_duplicates, one_of_each


def test_exact_duplicates_match_a_dictionary(make_docs, odd_rows):
    draw = random.Random(3)
    rows = odd_rows + [(i, f"text {draw.randrange(40)}", "en", "a") for i in range(10, 150)]
    rows += [(i, "copied everywhere", "en", "a") for i in range(200, 300)]
    ids = defaultdict(list)
    for i, text, *_ in rows:
        ids[text or ""].append(i)
    found = exact_duplicates(make_docs(rows)).collect()
    digest = {hashlib.sha256(t.encode()).hexdigest(): v for t, v in ids.items()}
    assert Counter(r["doc_id"] for r in found) == Counter(r[0] for r in rows)
    kept = Counter()
    for r in found:
        group = digest[r["text_sha256"]]
        assert r["keep_id"] == max((i for i in group if i is not None), default=None) and r["group_size"] == len(group)
        assert not r["kept"] or r["doc_id"] == r["keep_id"]
        kept[r["text_sha256"]] += r["kept"]
    assert kept == Counter(dict.fromkeys(digest, 1))


def test_lines_on_many_sites_stay_in_one_document(make_docs):
    rows = [(i, f"own line {i}\nShared Everywhere\n\nlast {i}", "en", f"s{i}") for i in range(12)]
    rows += [(20 + i, f"a\nmany times on one site\nb {i}", "en", "s0") for i in range(30)]
    rows += [(60 + i, f"shared everywhere \nshared everywhere\nend {i}", "en", "s1") for i in range(2)]
    out = {r["doc_id"]: r for r in remove_boilerplate(make_docs(rows), removed_col="removed").collect()}
    assert out[0]["text"] == rows[0][1] and out[0]["removed"] == 0
    assert all(out[i]["text"] == f"own line {i}\n\nlast {i}" and out[i]["removed"] == 1 for i in range(1, 12))
    assert all(out[20 + i]["text"] == rows[12 + i][1] for i in range(30))
    assert out[60]["text"] == "end 0" and out[61]["removed"] == 2


def test_passages_on_few_sites_go_and_clean_documents_stay_whole(make_docs):
    passage = " ".join(f"word{i}" for i in range(60))
    rows = [(i, f"first {i}\n{passage}\nlast {i}", "en", f"s{i}") for i in range(4)]
    # Most copies of this passage stand on one hot site.
    rows += [(100 + i, f"open {i}\nhot {passage}", "en", "hot" if i < 20 else f"s{i}") for i in range(23)]
    clean = [(200 + i, f"own {i}\non three sites\n\nthe end of {i}", "en", f"s{i % 3}") for i in range(30)]
    clean += [(300 + i, f"own text {i}\non the hot site only", "en", "hot") for i in range(30)]
    out = {r["doc_id"]: r["text"] for r in remove_boilerplate(make_docs(rows + clean)).collect()}
    assert out[0] == rows[0][1] and all(out[i] == f"first {i}\nlast {i}" for i in range(1, 4))
    assert out[100] == rows[4][1] and all(out[100 + i] == f"open {i}" for i in range(1, 23))
    assert all(out[r[0]] == r[1] for r in clean)


def test_sites_near_the_threshold_are_counted_exactly(make_docs):
    rows = [(100 * n + i, f"on {n} sites", "en", f"site {i}") for n in range(5, 30) for i in range(n)]
    lines = line_dedup.line_table(make_docs(rows), "doc_id", "text", "source")
    found = {r["first_id"] // 100 for r in line_dedup.spread_lines(lines, 10).collect()}
    assert found == set(range(10, 30))


def test_boilerplate_removal_keeps_odd_rows_and_columns(make_docs, odd_rows):
    docs = make_docs(odd_rows)
    out = remove_boilerplate(docs, min_sites=4)
    assert out.columns == docs.columns and sorted(map(str, out.collect())) == sorted(map(str, docs.collect()))
    assert remove_boilerplate(docs.where("false")).count() == 0


def plain_fingerprint(text):
    """The same by the definition, one bit at a time."""
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_groups(prints, ids, radius):
    parent = list(range(len(prints)))

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= radius:
                parent[top(i)] = top(j)
    return [min((ids[j] for j in range(len(ids)) if top(j) == top(i) and ids[j] is not None), default=None) for i in range(len(ids))]


def test_fingerprints_and_groups_match_all_pairs(make_docs, odd_rows):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    rows = odd_rows + [(10, "ÀB c", "en", "a"), (11, "a B C a b c a b c", "en", "a")]
    for i in range(12):
        text = draw.choices(words, k=150)
        for j in range(6):
            copy = list(text)
            copy[draw.randrange(150)] = "changed"
            rows.append((100 * (i + 1) + j, " ".join(copy), "en", "a"))
    prints = [plain_fingerprint(r[1]) for r in rows]
    assert [fingerprint(r[1]) for r in rows] == prints
    want = Counter(zip((r[0] for r in rows), (f"{p:016x}" for p in prints), plain_groups(prints, [r[0] for r in rows], 2)))
    docs = make_docs(rows)
    got = near_duplicates(docs).collect()
    assert Counter(map(tuple, got)) == want and len({g[2] for g in got}) < len(set(prints))
    kept = one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {c for _, _, c in want} | {None}
    assert near_duplicates(docs.where("false")).count() == 0


def test_large_shards_are_searched_in_parts(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TREE_SIZE", 16)
    draw = np.random.default_rng(1)
    base = draw.integers(0, 2**63, 4, np.uint64)
    prints = sorted({int(base[i % 4]) ^ (1 << int(draw.integers(20))) ^ (1 << int(draw.integers(64))) for i in range(200)})
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "print long"), 2)
    roots = {r["vertex"]: r["root"] for r in components(links).collect()}
    assert [roots.get(p, p) for p in signed] == plain_groups(prints, signed, 2)


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    random.Random(2).shuffle(edges)
    found = dict(map(tuple, components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)}
    assert components(spark.range(0).select(F.col("id").alias("a"), F.col("id").alias("b"))).count() == 0


def test_an_id_on_two_texts_loses_neither(make_docs):
    draw = random.Random(12)
    texts = [" ".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=60)) for _ in range(3)]
    docs = make_docs([(1, texts[0], "en", "a"), (5, texts[0], "en", "a"), (5, texts[1], "en", "a"), (7, texts[2], "en", "a"), (7, texts[2], "en", "a")])
    kept = one_of_each(docs)
    assert sorted((r["doc_id"], r["text"]) for r in kept.collect()) == sorted([(1, texts[0]), (5, texts[1]), (7, texts[2]), (7, texts[2])])
    assert kept.columns == docs.columns


def test_boilerplate_matches_counting_sites_in_a_dictionary(make_docs, odd_rows):
    draw = random.Random(13)
    rows = [r for r in odd_rows if r[0] not in (1, 5, None)]
    rows += [(i, "\n".join(draw.choice([f"Line {draw.randrange(60)} ", "", "  everywhere", f"own {i}"]) for _ in range(6)), "en", draw.choice([None, *"abcdefg"]))
             for i in range(10, 150)]
    sites, first = defaultdict(set), {}
    for i, text, _, site in rows:
        for line in (text or "").split("\n"):
            line = line.strip(" ").lower()
            if line:
                sites[line].add(site)
                first[line] = min(i, first.get(line, i))
    want = {i: None if text is None else "\n".join(x for x in text.split("\n") if len(sites[x.strip(" ").lower()]) < 4 or first[x.strip(" ").lower()] == i)
            for i, text, *_ in rows}
    assert {r["doc_id"]: r["text"] for r in remove_boilerplate(make_docs(rows)).collect()} == want
    assert any(len(w or "") < len(t or "") for w, (_, t, *_) in zip(want.values(), rows))
