"""Rows in one order over many partitions, where the last row of a partition still finds the one after it."""

from __future__ import annotations

from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_ranges(rows: DataFrame, *order: str, around: bool = False) -> DataFrame:
    """``rows`` with the columns ``range`` and ``ahead``, each range in a partition of its own.

    Ranges follow ``order`` (integers or binaries without NULLs). Each also holds a copy, marked ``ahead``, of
    the rows that begin the next range; with ``around``, the last range is followed by the first. As many ranges
    are made as the session has shuffle partitions, at most; the driver only learns the first key of each.
    """
    spark = rows.sparkSession
    key = F.struct(*order)
    keys = rows.select(*order).repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order)
    firsts = keys.groupBy(F.spark_partition_id().alias("range")).agg(F.min(key).alias("first"))
    starts = sorted(tuple(row["first"]) for row in firsts.collect())
    count = max(1, len(starts))

    @F.arrow_udf("array<struct<range: int, ahead: boolean>>")
    def places(found: pa.Array) -> pa.Array:
        out = []
        for value in zip(*(c.to_pylist() for c in found.flatten()), strict=True):
            own = max(0, bisect_right(starts, value) - 1)
            out.append([(own, False)])
            if starts[own] == value and (own or around):
                out[-1].append(((own - 1) % count, True))
        return pa.array(out, pa.list_(pa.struct([("range", pa.int32()), ("ahead", pa.bool_())])))

    return rows.select("*", F.inline(places(key))).repartitionById(count, F.col("range"))
