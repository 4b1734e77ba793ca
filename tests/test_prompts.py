"""Prompt rendering, few-shot insertion and alias resolution."""

import pytest
from pyspark.sql import functions as F

from reviewlens.operators import prompts as P

TEMPLATE = 'Answer as JSON {"a": 1}.\nReview:\n{{review}}\nEnd'
# Made-up reviews that look like template syntax or regex replacement text.
TRICKY = ["it's", "back\\slash", "costs $1 or \\1", "{{review}} inside", "line\nbreak", "美味しいパン", None]


def test_render_copies_reviews_verbatim(spark):
    df = spark.createDataFrame([(t,) for t in TRICKY], "review string")
    got = [r[0] for r in df.select(P.render_review(TEMPLATE, F.col("review"))).collect()]
    expected = [None if t is None else TEMPLATE.replace("{{review}}", t) for t in TRICKY]
    assert got == expected


def test_concat_equals_render_for_one_placeholder(spark):
    df = spark.createDataFrame([(t,) for t in TRICKY], "review string")
    prefix, suffix = P.split_single_placeholder(TEMPLATE)
    a = [r[0] for r in df.select(P.render_review(TEMPLATE, F.col("review"))).collect()]
    b = [r[0] for r in df.select(P.concat_prompt(prefix, F.col("review"), suffix)).collect()]
    assert a == b


def test_both_spellings_and_two_placeholders(spark):
    df = spark.createDataFrame([("X",)], "review string")
    out = df.select(P.render_review("a {{review}} b {{ review }} c", F.col("review"))).collect()[0][0]
    assert out == "a X b X c"
    with pytest.raises(P.PromptError):
        P.split_single_placeholder("a {{review}} b {{review}}")
    with pytest.raises(P.PromptError):
        P.split_single_placeholder("no placeholder")
    with pytest.raises(P.PromptError):
        P.render_review("{{review}} and {{examples}}", F.col("review"))
    with pytest.raises(P.PromptError):
        P.render_review("nothing to fill", F.col("review"))


def test_few_shot_block_and_missing_anchor(spark):
    df = spark.createDataFrame([("R",)], "review string")
    examples = [("good bread", '{"s":1}'), ("slow {{review}}", '{"s":2}')]
    out = df.select(P.render_few_shot("Ex:\n{{examples}}\nReview: {{review}}", examples, F.col("review"))).collect()[0][0]
    assert out == 'Ex:\nReview: good bread\nOutput: {"s":1}\n\nReview: slow {{review}}\nOutput: {"s":2}\nReview: R'
    with pytest.raises(P.PromptError):
        P.render_few_shot("Review: {{review}}", examples, F.col("review"))


def test_alias_last_assignment_wins_and_unknown_raises(spark):
    log = spark.createDataFrame(
        [(1, "p", "t1 {{review}}", "m", None), (2, "p", "t2 {{review}}", "m", None)],
        "seq long, name string, template string, commit_message string, registered_at timestamp",
    )
    aliases = spark.createDataFrame(
        [(1, "p", "production", 1, None), (2, "p", "production", 2, None), (3, "p", "production", 1, None),
         (4, "p", "canary", 9, None)],
        "seq long, name string, alias string, version int, set_at timestamp",
    )
    ref = P.resolve_alias(aliases, log, "p", "production")
    assert (ref.version, ref.template) == (1, "t1 {{review}}")
    with pytest.raises(P.PromptError):
        P.resolve_alias(aliases, log, "p", "canary")
    with pytest.raises(P.PromptError):
        P.resolve_alias(aliases, log, "p", "Production")
