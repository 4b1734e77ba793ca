"""Prompt registry, alias resolution and prompt rendering.

The registry is two append-only logs: ``prompt_log`` (one row per
registration) and ``alias_log`` (one row per alias move). Versions and the
current alias targets are derived from them with window functions and
aggregates; the logs are tiny and never grow with review volume.

Rendering binds a template once per run. The template is resolved on the
driver (like loading a prompt by URI) and split at its variables; each row's
prompt is then a single ``concat`` of literal pieces and row values, so a
placeholder, ``$`` or backslash inside a review is copied verbatim and never
expanded, and a NULL review gives a NULL prompt.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REVIEW = "review"
# A template variable: two braces, optional spaces, a name, optional spaces, two braces.
VARIABLE_PATTERN = r"\{\{ *([A-Za-z0-9_]+) *\}\}"
VARIABLE = re.compile(VARIABLE_PATTERN)
# The two accepted spellings of the review placeholder.
REVIEW_PLACEHOLDERS = ("{{review}}", "{{ review }}")


class PromptError(ValueError):
    """A prompt cannot be resolved or rendered as asked."""


def count_review_placeholders(template: Column) -> Column:
    """Occurrences of ``{{review}}`` or ``{{ review }}`` in a template column."""
    return F.size(F.regexp_extract_all(template, F.lit(r"\{\{review\}\}|\{\{ review \}\}"), F.lit(0))).cast("int")


def prompt_versions(prompt_log: DataFrame) -> DataFrame:
    """Version table: the n-th registration of a name (by ``seq``) is version n."""
    by_name = Window.partitionBy("name").orderBy("seq")
    return prompt_log.select(
        "name",
        F.row_number().over(by_name).cast("int").alias("version"),
        "seq",
        "template",
        "commit_message",
        "registered_at",
        count_review_placeholders(F.col("template")).alias("placeholders"),
    )


def lint_templates(versions: DataFrame) -> DataFrame:
    """Check every registered template before it can be aliased.

    ``review_slots`` counts the review variable, ``other_vars`` lists other
    variable names, ``same_as`` is the earliest earlier version with a
    byte-identical template, and ``renderable`` needs at least one review slot
    and no other variable.
    """
    names = F.regexp_extract_all(F.col("template"), F.lit(VARIABLE_PATTERN), F.lit(1))
    linted = versions.select(
        "name",
        "version",
        "template",
        F.size(F.filter(names, lambda n: n == F.lit(REVIEW))).cast("int").alias("review_slots"),
        F.array_sort(F.array_distinct(F.filter(names, lambda n: n != F.lit(REVIEW)))).alias("other_vars"),
    )
    earlier = versions.select(
        F.col("name").alias("e_name"), F.col("template").alias("e_template"), F.col("version").alias("e_version")
    )
    same = (
        linted.join(
            earlier,
            (F.col("name") == F.col("e_name"))
            & (F.col("template") == F.col("e_template"))
            & (F.col("e_version") < F.col("version")),
            "left",
        )
        .groupBy("name", "version", "review_slots", "other_vars")
        .agg(F.min("e_version").alias("same_as"))
    )
    return same.select(
        "name",
        "version",
        "review_slots",
        "other_vars",
        F.col("same_as").cast("int").alias("same_as"),
        ((F.col("review_slots") >= 1) & (F.size("other_vars") == 0)).alias("renderable"),
    )


def current_aliases(alias_log: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Current version of each (name, alias): the assignment with the greatest ``seq``.

    With ``as_of``, only assignments with ``set_at <= as_of`` count.
    """
    log = alias_log if as_of is None else alias_log.where(F.col("set_at") <= as_of)
    last = log.groupBy("name", "alias").agg(F.max(F.struct("seq", "version")).alias("last"))
    return last.select("name", "alias", F.col("last.version").alias("version"))


def resolve_aliases(alias_log: DataFrame, prompt_log: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Every alias with its version and template; ``valid`` is false for a missing version."""
    versions = prompt_versions(prompt_log).select("name", "version", "template")
    return (
        current_aliases(alias_log, as_of)
        .join(versions, ["name", "version"], "left")
        .select("name", "alias", "version", "template", F.col("template").isNotNull().alias("valid"))
    )


@dataclass(frozen=True)
class PromptRef:
    """A resolved prompt: registry name, version and template text."""

    name: str
    version: int
    template: str


def resolve_version(prompt_log: DataFrame, name: str, version: int) -> PromptRef:
    """Template of ``name`` version ``version``; raises if it was never registered."""
    rows = (
        prompt_versions(prompt_log)
        .where((F.col("name") == name) & (F.col("version") == version))
        .select("template")
        .limit(2)
        .collect()
    )
    if len(rows) != 1:
        raise PromptError(f"prompt {name!r} has no version {version}")
    return PromptRef(name, version, rows[0]["template"])


def resolve_alias(alias_log: DataFrame, prompt_log: DataFrame, name: str, alias: str) -> PromptRef:
    """Resolve ``name@alias`` once; raises for an unknown alias or a missing version."""
    rows = (
        resolve_aliases(alias_log, prompt_log)
        .where((F.col("name") == name) & (F.col("alias") == alias))
        .select("version", "template")
        .collect()
    )
    if not rows:
        raise PromptError(f"prompt {name!r} has no alias {alias!r}")
    if rows[0]["template"] is None:
        raise PromptError(f"alias {name}@{alias} points at missing version {rows[0]['version']}")
    return PromptRef(name, int(rows[0]["version"]), rows[0]["template"])


def template_variables(template: str) -> list[str]:
    return [m.group(1) for m in VARIABLE.finditer(template)]


def render(
    template: str,
    values: Mapping[str, Column | str],
    *,
    require: Sequence[str] = (),
    keep_unknown: bool = False,
) -> Column:
    """Render a constant template against per-row values in one ``concat``.

    Every variable in the template must have a value (a Column, or a str used
    literally) unless ``keep_unknown``, which leaves variables without a value
    as written. Values are never scanned for further variables. Each name in
    ``require`` must appear at least once.
    """
    pieces: list[Column] = []
    pos = 0
    seen: set[str] = set()
    for match in VARIABLE.finditer(template):
        name = match.group(1)
        if name not in values and keep_unknown:
            continue
        if name not in values:
            raise PromptError(f"template variable {{{{{name}}}}} has no value")
        seen.add(name)
        if match.start() > pos:
            pieces.append(F.lit(template[pos : match.start()]))
        value = values[name]
        pieces.append(F.lit(value) if isinstance(value, str) else value)
        pos = match.end()
    if pos < len(template):
        pieces.append(F.lit(template[pos:]))
    missing = [n for n in require if n not in seen]
    if missing:
        raise PromptError(f"template has no placeholder for {missing}")
    if not pieces:
        return F.lit("")
    return F.concat(*pieces)


def render_column(template: Column, values: Mapping[str, Column]) -> Column:
    """Render templates that come from a column; values are copied verbatim, other variables stay as written."""
    names = F.regexp_extract_all(template, F.lit(VARIABLE_PATTERN), F.lit(1))
    written = F.regexp_extract_all(template, F.lit(VARIABLE_PATTERN), F.lit(0))
    given = F.create_map(*[x for name, value in values.items() for x in (F.lit(name), value)])
    filled = F.zip_with(names, written, lambda name, text: F.coalesce(F.element_at(given, name), text))
    between = F.split(template, VARIABLE_PATTERN, -1)
    return F.array_join(F.zip_with(between, filled, lambda text, value: F.concat(text, F.coalesce(value, F.lit("")))), "")


def render_review(template: str, review: Column) -> Column:
    """Prompt for each review: every review placeholder replaced verbatim.

    A template without a review placeholder, or with any other variable, is
    an error.
    """
    return render(template, {REVIEW: review}, require=[REVIEW])


def render_review_only(template: str, review: Column) -> Column:
    """Replace only the review placeholders, leaving any other variable as written.

    A template without a placeholder renders to itself.
    """
    return render(template, {REVIEW: review}, keep_unknown=True)


def split_single_placeholder(template: str) -> tuple[str, str]:
    """Prefix and suffix around the one review placeholder; raises unless exactly one. Other variables stay as written."""
    hits = [m for m in VARIABLE.finditer(template) if m.group(0) in REVIEW_PLACEHOLDERS]
    if len(hits) != 1:
        raise PromptError(f"template must hold exactly one review placeholder, found {len(hits)}")
    return template[: hits[0].start()], template[hits[0].end() :]


def concat_prompt(prefix: str, review: Column, suffix: str) -> Column:
    """``prefix + review + suffix``; NULL review gives NULL."""
    return F.concat(F.lit(prefix), review, F.lit(suffix))


def examples_block(examples: Sequence[tuple[str, str]]) -> str:
    """Few-shot block: each example as ``Review: ...`` and ``Output: ...``, blank line between."""
    return "\n\n".join(f"Review: {review}\nOutput: {output}" for review, output in examples)


def few_shot_examples(examples: DataFrame, prompt_name: str) -> list[tuple[str, str]]:
    """Ordered (review, output) examples of a prompt; all of them become part of every prompt."""
    rows = examples.where(F.col("prompt_name") == prompt_name).dropDuplicates(["prompt_name", "ord"]).orderBy("ord")
    return [(r["review"], r["output"]) for r in rows.select("review", "output").collect()]


def fill_examples(template: str, examples: Sequence[tuple[str, str]]) -> str:
    """The template with the examples block in place of ``{{examples}}``, to be registered as one of its own."""
    if "examples" not in template_variables(template):
        raise PromptError("template has no {{examples}} variable")
    block = examples_block(examples)
    return VARIABLE.sub(lambda m: block if m.group(1) == "examples" else m.group(0), template)


def render_few_shot(template: str, examples: Sequence[tuple[str, str]], review: Column) -> Column:
    """Insert the examples block at ``{{examples}}``, then the review at its placeholders."""
    if "examples" not in template_variables(template):
        raise PromptError("template has no {{examples}} variable")
    return render(template, {"examples": examples_block(examples), REVIEW: review}, require=[REVIEW])


def register_prompt(prompt_log: DataFrame, log_path: str, name: str, template: str, commit_message: str) -> int:
    """Append a registration to the prompt log at ``log_path``; returns the new version of ``name``."""
    version = prompt_log.where(F.col("name") == name).count() + 1
    _append_entry(prompt_log, log_path, {"name": name, "template": template, "commit_message": commit_message}, "registered_at")
    return version


def set_alias(alias_log: DataFrame, log_path: str, name: str, alias: str, version: int) -> None:
    """Point ``alias`` at a version from now on, by a new row in the alias log at ``log_path``."""
    _append_entry(alias_log, log_path, {"name": name, "alias": alias, "version": version}, "set_at")


def next_seq(log: DataFrame) -> int:
    return (log.agg(F.max("seq")).first()[0] or 0) + 1


def _append_entry(log: DataFrame, path: str, values: dict[str, object], time: str) -> None:
    seq = next_seq(log)
    entry = {c: F.lit(v) for c, v in values.items()} | {"seq": F.lit(seq), time: F.current_timestamp()}
    row = log.sparkSession.range(1).select(*(entry[f.name].cast(f.dataType).alias(f.name) for f in log.schema.fields))
    row.write.mode("append").parquet(path)
