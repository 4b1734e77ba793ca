"""``ai_query``: send each row's prompt to a model and keep the raw answer.

Model calls are the dominant cost, and Catalyst cannot see that. The
operator therefore runs as ``mapInArrow``, a physical operator that is
evaluated once per partition per action (a projected Python UDF may be
re-evaluated when later filters or projections reference it), and:

* skips NULL prompts without a call,
* keeps at most ``max_in_flight`` requests open per task, so the load on the
  endpoint is partitions x max_in_flight at most; when the endpoint refuses
  requests, fewer are open, and more again as it answers,
* retries retryable failures with exponential backoff, then records the last
  error on the row instead of failing the job (unless ``fail_on_error``),
* leaves every other column of the row unchanged.

Callers should filter and deduplicate before this operator and materialise
its output before branching, so each prompt is paid for once. A task that is
retried after an executor loss repeats its calls: stored results are
exactly-once, model calls are at-least-once.
"""

from __future__ import annotations

import math
import threading
import time
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.operators.backends import ModelBackend, ModelCallError, RequestOptions


#: Times that a request may be refused for the number of requests before it counts as failed.
MOST_REFUSALS = 100


class _InFlight:
    """How many requests are open at once: more with every answer, half as many after a refusal."""

    def __init__(self, most: int):
        self._most, self._limit, self._open, self._refusals = most, 1.0, 0, 0
        self._rising = True  # until the first refusal, each answer makes room for one more
        self._changed = threading.Condition()

    def begin(self) -> int:
        with self._changed:
            self._changed.wait_for(lambda: self._open < int(self._limit))
            self._open += 1
            return self._refusals

    def end(self, begun: int, refused: bool) -> None:
        with self._changed:
            self._open -= 1
            if not refused:
                self._limit = min(self._most, self._limit + (1 if self._rising else 1 / self._limit))
            elif begun == self._refusals:  # requests that were open together lower the limit once
                self._limit, self._rising = max(1.0, self._limit / 2), False
                self._refusals += 1
            self._changed.notify_all()


def _call(client, prompt, choices, max_attempts, backoff_s, counter, in_flight):
    """One logical request: (response, error, latency_ms, attempts, whether trying again may help)."""
    error, attempt, refusals = None, 1, 0
    while True:
        if counter is not None:
            counter.add(1)
        begun, refused = in_flight.begin(), False
        started = time.perf_counter()
        try:
            text, reported_ms = client.complete(prompt, choices)
            latency = reported_ms if reported_ms is not None else (time.perf_counter() - started) * 1000.0
            return text, None, latency, attempt, None
        except Exception as err:
            # Backend errors carry ``retryable`` (matched by attribute, since a
            # backend shipped by value may raise its own copy of the class);
            # anything else is a transport bug, recorded on the row and retried.
            if hasattr(err, "retryable"):
                error, refused = str(err), getattr(err, "refused", False)
                if not err.retryable:
                    return None, error, None, attempt, False
            else:
                error = f"{type(err).__name__}: {err}"
        finally:
            in_flight.end(begun, refused)
        if refused and refusals < MOST_REFUSALS:
            refusals += 1
            time.sleep(backoff_s * min(refusals, 10) / 10)
            continue
        if attempt == max_attempts:
            return None, error, None, max_attempts, True
        time.sleep(backoff_s * (2 ** (attempt - 1)))
        attempt += 1


def ai_query(
    df: DataFrame,
    prompt: str,
    backend: ModelBackend,
    *,
    options: RequestOptions = RequestOptions(),
    choices: str | None = None,
    model: str | None = None,
    response: str = "response",
    error: str = "error",
    usage: bool = False,
    max_in_flight: int = 1,
    max_attempts: int = 3,
    backoff_s: float = 0.5,
    fail_on_error: bool = False,
    call_counter=None,
) -> DataFrame:
    """Append the model's raw answer to every row of ``df``.

    ``prompt`` names the prompt column; ``choices`` optionally names an
    ``array<string>`` column of allowed answers (for judges), ``model`` a
    column with the model to ask instead of that in ``options``. Adds
    ``response`` and ``error`` columns, and with ``usage`` also
    ``prompt_tokens`` and ``completion_tokens`` (ceil of code points / 4),
    ``latency_ms``, ``attempts`` and, for errors, ``retryable``. ``call_counter`` is an optional Spark
    accumulator incremented once per model call attempt.
    """
    fields = [T.StructField(response, T.StringType()), T.StructField(error, T.StringType())]
    if usage:
        fields += [
            T.StructField("prompt_tokens", T.LongType()),
            T.StructField("completion_tokens", T.LongType()),
            T.StructField("latency_ms", T.DoubleType()),
            T.StructField("attempts", T.IntegerType()),
            T.StructField("retryable", T.BooleanType()),
        ]
    out_schema = T.StructType(df.schema.fields + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        clients: dict = {}
        pool = ThreadPoolExecutor(max_in_flight) if max_in_flight > 1 else None
        in_flight = _InFlight(max_in_flight)
        try:
            for batch in batches:
                columns = {name: batch.column(batch.schema.get_field_index(name)).to_pylist() for name in {prompt, choices, model} if name}
                prompts = columns[prompt]
                models = columns[model] if model else [options.model] * len(prompts)
                allowed = columns[choices] if choices else [None] * len(prompts)
                todo = [i for i, p in enumerate(prompts) if p is not None]
                for name in {models[i] for i in todo} - clients.keys():
                    clients[name] = backend.open(replace(options, model=name or options.model))

                def one(i):
                    return _call(clients[models[i]], prompts[i], allowed[i], max_attempts, backoff_s, call_counter, in_flight)

                rows = [(None,) * 7] * len(prompts)
                for i, (text, err, ms, tries, again) in zip(todo, pool.map(one, todo) if pool else map(one, todo), strict=True):
                    if err is not None and fail_on_error:
                        raise ModelCallError(f"model call failed after {tries} attempts: {err}", retryable=False)
                    rows[i] = (text, err, math.ceil(len(prompts[i]) / 4), None if text is None else math.ceil(len(text) / 4), ms, tries, again)
                types = (pa.string(), pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.int32(), pa.bool_())
                answers = [pa.array([r[k] for r in rows], t) for k, t in enumerate(types)][: len(fields)]
                # Other columns pass as they came, whatever their values.
                yield pa.RecordBatch.from_arrays([*batch.columns, *answers], [*batch.schema.names, *(f.name for f in fields)])
        finally:
            if pool:
                pool.shutdown()
            for client in clients.values():
                client.close()

    return df.mapInArrow(run, out_schema)


def register_ai_query(
    spark: SparkSession, backend: ModelBackend, *, options: RequestOptions = RequestOptions(), name: str = "ai_query", max_attempts: int = 3
) -> None:
    """Makes ``ai_query(model, prompt)`` callable in SQL; it gives the raw answer, NULL for a NULL prompt.

    A call that fails for good fails the statement. Store the result of a
    statement that calls it: every evaluation asks the model again.
    """

    @F.arrow_udf("string")
    def ask(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        clients: dict = {}
        in_flight = _InFlight(1)
        for models, prompts in batches:
            answers = []
            for model, prompt in zip(models.to_pylist(), prompts.to_pylist(), strict=True):
                if prompt is None:
                    answers.append(None)
                    continue
                if model not in clients:
                    clients[model] = backend.open(replace(options, model=model or options.model))
                text, error, _, tries, _ = _call(clients[model], prompt, None, max_attempts, 0.5, None, in_flight)
                if error is not None:
                    raise ModelCallError(f"model call failed after {tries} attempts: {error}", retryable=False)
                answers.append(text)
            yield pa.array(answers, pa.string())

    spark.udf.register(name, ask.asNondeterministic())
