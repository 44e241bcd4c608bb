import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, id int, pos int, shard string, row int"


@pytest.fixture
def make_docs(spark):
    """Documents from (doc_id, text, lang, source), with further columns whose names operators use inside."""

    def make(rows):
        return spark.createDataFrame([(*r, len(r[1] or ""), 1, 2, "x", None) for r in rows], COLUMNS).repartition(3)

    return make


@pytest.fixture
def odd_rows():
    """Nulls in every column, empty and blank texts, a repeated row, a repeated id and a long text."""
    return [
        (1, "one two three four", "en", "a"), (1, "one two three four", "en", "a"), (2, None, "en", "a"),
        (3, "", None, "b"), (4, " \n\t ", "fr", None), (None, "one two three four", "de", "c"), (5, "é" * 30, None, None),
        (5, "other words under the same id", "en", "b"), (6, "word " * 20000, "en", "b"), (None, None, None, None),
    ]
