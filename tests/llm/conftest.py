import pytest

# Made up for the tests: nulls, empty and blank texts, repeated rows, a very long text, and columns whose names
# the operators use themselves.
LONG = " ".join(f"wort{i % 977} über {i}" for i in range(60_000))
ROWS = [
    (1, "The quick brown fox jumps over the lazy dog near the river bank today", "en"),
    (1, "The quick brown fox jumps over the lazy dog near the river bank today", "en"),
    (2, "the QUICK brown fox jumps over the lazy dog near the river bank today", None),
    (3, None, "de"),
    (4, "", None),
    (5, " \n\t ", "en"),
    (None, "A row without an id", None),
    (6, LONG, "de"),
    (7, "One word\n\nOne word\r\nOne word 漢字 é", "fr"),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    schema = "doc_id long, text string, lang string"
    return spark.createDataFrame(ROWS, schema).selectExpr(
        "*", "1 AS doc", "2 AS key", "3 AS print", "4 AS row", "5 AS data", "6 AS word", "7 AS words", "8 AS n_chars", "9 AS score"
    )


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")


@pytest.fixture()
def save_tables(tmp_path):
    """Writes tables to a data folder, as jobs read them."""

    def save(**tables):
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return save
