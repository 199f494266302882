"""Small document tables for the tests, odd rows included."""

from __future__ import annotations

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, digest string"


def documents(spark, texts):
    """A table of ``(doc_id, text)`` pairs with extra columns whose names operators use themselves."""
    rows = [(i, t, "en", f"s{n % 3}" if n % 4 else None, len(t or ""), "x", "y") for n, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


LONG = "many words in one text " * 5000
ODD = [(1, None), (2, ""), (3, " \t\n"), (4, LONG), (5, "a b c"), (6, "a  b\tc"), (7, "a b c"), (7, "a b c"), (None, "a b c"), (None, "no id"), (8, "é中👩 1?!")]
