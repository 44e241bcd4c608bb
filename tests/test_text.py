from pyspark.sql import functions as F

from courtside.functions.text import clean_text, strip_text


def test_text_loses_white_space_of_any_kind_at_its_ends_only(spark):
    texts = [" \t a 　b\r\n", "\xa0 ", "", None, "a​"]  # the last one ends in a character that is no space
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", clean_text(F.col("t")).alias("t"))
    assert [r["t"] for r in sorted(rows.collect())] == ["a 　b", None, None, None, "a​"]


def test_text_is_looked_at_from_both_ends(spark):
    texts = ["a b", "a\u3000", "\u3000a", "é", " é", "a\x7f", "-", "\t"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", strip_text(F.col("t")).alias("s"), clean_text(F.col("t")).alias("c"))
    assert [(r["s"], r["c"]) for r in sorted(rows.collect())] == [(t.strip(), t.strip() or None) for t in texts]
