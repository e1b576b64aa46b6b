from __future__ import annotations

import pytest

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: nulls in every column, repeated rows, repeated ids, an empty and a
    very long text, and extra columns named like those that the operators use inside."""
    long = " ".join(f"w{i % 977}" for i in range(60_000)) + "\n" + "x" * 40_000
    rows = [
        (1, "one two three four\nfive six seven\neight nine ten", "en", "a", 1),
        (1, "one two three four\nfive six seven\neight nine ten", "en", "a", 1),
        (1, "another text with the same id", "en", "b", None),
        (None, "no id here", None, "a", 2),
        (None, "no id here", None, "a", 2),
        (2, None, "en", None, None),
        (3, "", "de", "b", 0),
        (4, " \t\n\n ", "de", "b", 5),
        (5, long, "fr", "c", len(long)),
        (6, "Ünïcödé 中文 🙂 text", None, None, 1),
    ]
    names = ["row", "size", "taken", "draw", "id", "body", "key", "removed", "tokens", "label", "words", "kept"]
    return spark.createDataFrame([(*r, *["extra"] * len(names)) for r in rows], COLUMNS + "".join(f", {n} string" for n in names))


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
