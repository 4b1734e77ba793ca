import pytest
from pyspark.sql import functions as F

from reviewlens.llm import sketches
from reviewlens.llm.ranges import in_ranges


def _shares(spark, a, b):
    row = spark.createDataFrame([(a, b)], "a string, b string").select(
        sketches.containment(sketches.sketch(F.col("a")), sketches.sketch(F.col("b"))).alias("c")
    )
    return row.first()["c"]


def test_containment_estimates_the_common_shingles_of_very_unequal_texts(spark):
    book = [f"w{i}" for i in range(40_000)]
    page = book[5_000:7_000] + [f"x{i}" for i in range(2_000)]
    assert _shares(spark, " ".join(page), " ".join(book)) == pytest.approx(0.5, abs=0.08)
    assert _shares(spark, " ".join(page[:2_000]), " ".join(book)) == 1.0
    assert _shares(spark, " ".join(page[2_000:]), " ".join(book)) == 0.0


def test_equal_words_have_equal_fingerprints_however_few(spark):
    rows = [("One two", "one\n TWO"), ("a", "a"), ("", " \n"), (None, "")]
    df = spark.createDataFrame(rows, "a string, b string")
    for row in df.select(sketches.sketch(F.col("a")).alias("a"), sketches.sketch(F.col("b")).alias("b")).collect():
        assert row.a == row.b
    assert _shares(spark, "", None) == 1.0
    assert _shares(spark, "", "word") == 0.0


def test_merged_fingerprints_are_that_of_both_texts(spark):
    texts = [" ".join(f"{c}{i}" for i in range(500)) for c in "ab"]
    row = spark.createDataFrame([texts], "a string, b string").select(
        *(sketches.sketch(F.col(c)).alias(c) for c in "ab"), sketches.merged(sketches.sketch(F.col("a")), sketches.sketch(F.col("b"))).alias("m")
    ).first()
    assert row.m == sorted(row.a + row.b)
    assert all(h < (1 << 63) // sketches.SCALE for h in row.m)


def test_ranges_cover_all_rows_once(spark):
    rows = spark.range(5_000).selectExpr("id * 7 % 5000 AS id", "CAST(id AS string) AS v").repartition(5)
    found = in_ranges(rows, "id").groupBy("range").agg(
        F.count_if(~F.col("ahead")).alias("n"), F.min("id").alias("first"), F.max(F.when(~F.col("ahead"), F.col("id"))).alias("last"),
        F.max(F.when(F.col("ahead"), F.col("id"))).alias("next"),
    ).orderBy("range").collect()
    assert sum(r.n for r in found) == 5_000
    assert [r.next for r in found] == [r.first for r in found[1:]] + [None]
    assert all(r.last + 1 == r.next for r in found[:-1])
