import random

import corpus_pipeline


def test_stages_drop_what_they_should_and_keep_the_rest(spark, make_docs, tmp_path):
    draw = random.Random(9)
    words = [a + b + c for a in "klmn" for b in "aeiou" for c in ("ta", "ron", "s")]
    prose = [" ".join(draw.choices(words, k=60)) for _ in range(300)]
    rows = [(i, f"shared on all sites\n{t}", "en", f"s{i % 12}") for i, t in enumerate(prose)]
    # Made-up junk: shouted words, numbers alone, and near copies.
    rows += [(1000 + i, t.upper().replace(" ", "!! "), "en", "s1") for i, t in enumerate(prose[:60])]
    rows += [(2000, "12 34 56", "en", "s1"), (2001, None, "en", "s1")] + [(3000 + i, prose[7], "en", "s2") for i in range(5)]
    make_docs(rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(r[0], int(not 1000 <= r[0] < 2000)) for r in rows], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        docs = out.cache()
        ids.append({r["doc_id"] for r in docs.collect()})
    assert ids[0] == {r[0] for r in rows} - {2000, 2001}
    assert ids[1] == ids[2] == {r[0] for r in rows if r[0] < 1000 or r[0] >= 3000}
    assert ids[3] == set(range(300))
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(range(300))


def test_documents_with_letters_stay_where_no_language_is_known(spark, make_docs, tmp_path):
    docs = make_docs([(1, "some words", None, "a"), (2, "12 34\nété", None, "b"), (3, "12 34!", None, "a"), (4, "", None, "a"), (5, None, None, "a")])
    out = corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path))
    assert out.columns == docs.columns and {r["doc_id"] for r in out.collect()} == {1, 2}
