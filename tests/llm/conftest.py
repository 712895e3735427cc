"""Small tables for the operators that prepare training data."""

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Build rows (doc_id, text[, source]) with an extra column whose name clashes with results."""
    def build(rows):
        rows = [(r[0], r[1], r[2] if len(r) > 2 else "a", "x") for r in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, source string, score string")
    return build


#: Nulls, empty and blank texts, a repeated row, a long text and an unusual white space.
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "One two"), (4, "One two"), (None, "no id here"),
       (5, "word " * 30_000), (6, "café bar \U0001f600"), (7, "One  two\n")]


@pytest.fixture(scope="session")
def odd_rows():
    return ODD
