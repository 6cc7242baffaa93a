"""Small tables of odd texts, made up for the tests."""

import pytest

LONG = "Von der Straße, die in die Stadt führt.\n" * 400 + "wort " * 3000

TEXTS = [
    None, "", " ", "\n\n \t\n", "one", "one two", "One TWO three", "a b a b a b a b", "a a a a a", "same line\nsame line\nsame line \nother\n",
    "Ünïcode wörds, with  double   spaces and hard ones here", "naïve café — déjà vu; don't we'll 12345 67 x1y2 \U0001f600\U0001f600 ok",
    "tab\tvt\x0bff\x0ccr\rend", "zero\x00byte \x1c sep \x85 next", "#*$ %&| <> symbols!! !!", "x" * 5000, LONG, "mixed \n  \n\n indents\n\t\tdeep   ",
    "Released under the MIT License. Apache license? mit license mit license", "café İstanbul ΣΑΣ ǅ ﬁ", "same line\nsame line\nsame line \nother\n", "one two",
]


@pytest.fixture(scope="session")
def odd_texts(spark):
    """Texts with nulls, repeats and clashing extra columns, over several partitions."""
    rows = [(i, t, f"extra {i}", i * 0.5) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ledger string, score double").repartition(3)


@pytest.fixture(scope="session")
def texts_of():
    """The texts of a small table folder and the odd ones, by id."""
    def read(spark, location):
        rows = spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "text").collect()
        return {r.doc_id: r.text for r in rows}
    return read


@pytest.fixture(scope="session")
def small_dir():
    import os
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
