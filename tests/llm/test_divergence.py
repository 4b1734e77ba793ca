from pathlib import Path

import duckdb
import pytest

from reviewlens.llm import divergence

SQL = (Path(divergence.__file__).parent / "sql" / "source_divergence.sql").read_text(encoding="utf-8")


def _expected(path: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{path}')")
    return sorted(con.execute(SQL).fetchall())


def test_sources_of_a_table_equal_reference_sql(spark, sf0001):
    found = sorted(tuple(r) for r in divergence.document_divergence(spark, sf0001).collect())
    assert found == _expected(f"{sf0001}/documents.parquet")
    assert {r[2] for r in found} == {"pair", "term"}


# Made up for the test: sources without terms, alone in their language, or missing, and terms in few documents.
ROWS = [
    (1, "Red red GREEN 12 über", "en", "a"),
    (2, "red\x00green\x7fÜber über", "en", "a"),
    (3, "red green blue", "en", "b"),
    (4, "red -- 99", "en", None),
    (5, "12 34", "en", "digits"),
    (6, None, "en", "nothing"),
    (7, "alone alone", "de", "one"),
    (8, "alone", "de", "one"),
    (9, "alone", "de", "one"),
    (10, "few words", None, "x"),
    (11, "few words", None, "y"),
    (12, "red green " * 50_000, "en", "b"),
]


@pytest.mark.parametrize(("block", "pairs"), [(1 << 19, 1 << 20), (1, 1)])
def test_small_blocks_and_odd_rows_change_nothing(spark, tmp_path, monkeypatch, block, pairs):
    monkeypatch.setattr(divergence, "BLOCK", block)
    monkeypatch.setattr(divergence, "PAIRS", pairs)
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, lang string, source string").selectExpr("*", "1 AS term", "2 AS n", "3 AS rank")
    docs.repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    found = sorted(tuple(r) for r in divergence.document_divergence(spark, str(tmp_path)).collect())
    assert found == _expected(f"{tmp_path}/documents.parquet/*.parquet")
    assert ("", "x", "pair", "y", 0, 1) in found


def test_no_documents(spark, no_docs):
    assert divergence.source_divergence(no_docs.withColumn("source", no_docs.lang)).collect() == []
