"""Condenses any number of texts into one line for each group, under a limit on every prompt.

Texts are dealt to parts that fit into a prompt, each part is condensed to a line, and the lines are dealt again until
a group has only one. Parts are formed within buckets of bounded size, so that a group may hold most of all texts
without ever passing through one task; which texts meet depends on their contents alone.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.text import collapse_white_space, estimated_tokens
from reviewlens.operators import prompts as P
from reviewlens.operators.backends import ModelBackend, ModelCallError
from reviewlens.operators.inference import ai_query
from reviewlens.sources.sinks import fresh_dir, write_parquet

#: Code points that a token stands for where prompts are measured.
CHARS_PER_TOKEN = 4
#: Prompts' worth of text in a bucket.
BUCKET = 64


def _room(template: str, token_limit: int) -> int:
    """Code points of text that a prompt has room for, however often the template repeats it."""
    hits = [v for v in P.template_variables(template) if v == P.REVIEW]
    fixed = len(P.VARIABLE.sub("", template))
    room = (token_limit * CHARS_PER_TOKEN - fixed) // max(1, len(hits))
    if not hits or room < 2:
        raise P.PromptError("the template leaves no room for text")
    return room


def _parts(texts: DataFrame, room: int) -> DataFrame:
    """``grp``, ``place`` and ``text``: the texts of each group, joined line by line to at most ``room`` code points."""
    half = room // 2
    size = F.length("text")
    starts = F.sequence(F.lit(0), F.floor(F.greatest(size - 1, F.lit(0)) / (half - 1)).cast("int"))
    pieces = texts.select("grp", "place", "text", F.explode(starts).alias("piece")).select(
        "grp", "place", "piece", F.substring("text", F.col("piece") * (half - 1) + 1, F.lit(half - 1)).alias("text")
    )
    total = pieces.groupBy("grp").agg(F.sum(size + 1).alias("total"))
    buckets = F.ceil(F.col("total") / (room * BUCKET))
    same = F.col("p.grp").eqNullSafe(F.col("t.grp"))
    dealt = pieces.alias("p").join(total.alias("t"), same).select("p.*", F.pmod(F.xxhash64("place", "piece"), buckets).alias("bucket"))
    # A piece belongs to the part in which it begins; parts leave room for the longest piece to go on.
    bucket = Window.partitionBy("grp", "bucket")
    before = F.sum(size + 1).over(bucket.orderBy("place", "piece", "text").rowsBetween(Window.unboundedPreceding, -1))
    part = F.floor(F.coalesce(before, F.lit(0)) / (room - F.max(size).over(bucket)))
    lines = dealt.withColumn("part", part).groupBy("grp", "bucket", "part").agg(
        F.array_sort(F.collect_list(F.struct("place", "piece", "text"))).alias("lines")
    )
    return lines.select("grp", F.xxhash64("bucket", "part").alias("place"), F.array_join("lines.text", "\n").alias("text"))


def condense(texts: DataFrame, group: str, text: str, template: str, backend: ModelBackend, token_limit: int = 4096) -> DataFrame:
    """``group``, ``brief`` (one line of model text) and ``max_prompt_tokens`` for each group of ``texts``.

    Every text reaches the model: one too long for a prompt is split. NULL is a group; NULL texts are left out.
    Each round's answers are stored before the next, so that no part is paid for twice. The lines of a
    part without a usable answer go into the next round; a round in which no call succeeds ends the job.
    """
    spark = texts.sparkSession
    room, target = _room(template, token_limit), fresh_dir(spark, "briefs")
    todo = texts.where(F.col(text).isNotNull()).select(F.col(group).alias("grp"), F.xxhash64(text).alias("place"), F.col(text).alias("text"))
    rounds: list[DataFrame] = []
    while True:
        parts = _parts(todo, room).withColumn("prompt", P.render_review(template, F.col("text")))
        answered = ai_query(parts, "prompt", backend, response="answer", error="error")
        line = collapse_white_space(F.col("answer"))
        answered = answered.select(
            "grp", "place", "text", F.when(line != "", line).alias("line"), estimated_tokens(F.col("prompt")).alias("tokens"), "error"
        )
        stored = write_parquet(answered, f"{target}/round-{len(rounds) + 1}")
        rounds.append(stored)
        # Groups with a single answered part are done.
        parts_left = stored.groupBy("grp").agg(F.count("*").alias("parts"), F.count("line").alias("lines"))
        counts = parts_left.agg(F.sum("lines"), F.count_if((F.col("parts") > 1) | (F.col("lines") == 0)), F.sum("parts")).first()
        if not counts[1]:
            break
        if not counts[0]:
            raise ModelCallError(f"no part could be condensed: {stored.select('error').first()[0]}")
        open_groups = parts_left.where((F.col("parts") > 1) | (F.col("lines") == 0)).select("grp")
        same = F.col("s.grp").eqNullSafe(F.col("o.grp"))
        again = stored.alias("s").join(open_groups.alias("o"), same, "left_semi")
        lines = F.when(F.col("line").isNull(), F.split("text", "\n")).otherwise(F.array("line"))
        todo = again.select("grp", "place", F.posexplode(lines).alias("at", "text")).select("grp", F.xxhash64("place", "at").alias("place"), "text")
        if len(rounds) > _most_rounds(counts[2]):
            raise ModelCallError("answers are as long as what they condense")
    found = None
    for number, stored in enumerate(rounds):
        rows = stored.select("grp", F.lit(number).alias("round"), "line", "tokens")
        found = rows if found is None else found.union(rows)
    # The last round of a group had one part.
    return found.groupBy("grp").agg(F.max_by("line", "round").alias("brief"), F.max("tokens").alias("max_prompt_tokens")).withColumnRenamed("grp", group)


def _most_rounds(parts: int) -> int:
    """Rounds that are enough if each halves the number of parts, and some for calls that fail."""
    return 8 + math.ceil(math.log2(parts + 1))
