"""Lets each key of a stream pass once, by state that Spark keeps per key."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


class _FirstRow(StatefulProcessor):
    def __init__(self, order: Sequence[str]):
        self._order = order

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._passed = handle.getValueState("passed", "passed boolean")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        if not self._passed.exists():
            self._passed.update((True,))
            yield min(rows, key=lambda row: [row[c] for c in self._order])

    def handleInitialState(self, key, initialState, timerValues) -> None:
        self._passed.update((True,))

    def close(self) -> None:
        pass


def first_rows(stream: DataFrame, key: str, order: Sequence[str], passed: DataFrame) -> DataFrame:
    """The first row of each ``key`` in ``stream``: of those that arrive together, the smallest by ``order``.

    Keys in ``passed`` count as seen; it is read once, when the stream first starts. After that a row costs the same
    however many came before: its key's state is one flag. ``order`` holds columns without NULLs.
    """
    state = passed.select(key).distinct().groupBy(key)
    return stream.groupBy(key).transformWithState(_FirstRow(order), stream.schema, "append", "none", state)


@contextmanager
def keyed_state(spark: SparkSession):
    """Streams started within use the state store that ``first_rows`` needs."""
    before = spark.conf.get(_PROVIDER, None)
    spark.conf.set(_PROVIDER, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_PROVIDER)
        else:
            spark.conf.set(_PROVIDER, before)
