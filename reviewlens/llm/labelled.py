"""Labelled texts, on which classifiers are fitted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(key: Column, folds: int, part: int) -> Column:
    """Whether the CRC-32 of the key's text, modulo ``folds``, is ``part``; a NULL key is in no part."""
    return F.coalesce(F.crc32(key.cast("string")) % folds == part, F.lit(False))


def _usable(labels: DataFrame, label: str, learn: Column) -> DataFrame:
    return labels.where(learn & F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)).select(
        F.col("doc_id").alias("id"), F.col(label).cast("int").alias("y")
    )


def label_counts(labels: DataFrame, label: str, learn: Column) -> dict[int, int]:
    """How many usable labels are 0 and 1, whatever a sample takes of them."""
    return {r.y: r.n for r in _usable(labels, label, learn).groupBy("y").agg(F.count("*").alias("n")).collect()}


def all_labelled_texts(docs: DataFrame, labels: DataFrame, label: str, learn: Column, group: str, parts: int) -> DataFrame:
    """``id``, ``y``, ``text`` and ``found_in`` (the column ``group``) of every document with a usable label, in ``parts`` partitions by id.

    A ``doc_id`` that occurs repeatedly gives one text; NULL keys, labels and texts are left out.
    """
    # Both sides are dealt alike, so that texts move once.
    usable = _usable(labels, label, learn).repartition(parts, "id").groupBy("id").agg(F.max("y").alias("y"))
    found = F.struct("text", F.col(group).cast("string").alias("found_in")).alias("found")
    texts = docs.where("text IS NOT NULL").select(F.col("doc_id").alias("id"), found).repartition(parts, "id")
    return texts.join(usable, "id").groupBy("id").agg(F.max("y").alias("y"), F.max("found").alias("found")).select("id", "y", "found.*")


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label: str, per_class: int, learn: Column, group: str | None = None
) -> tuple[list[str], list[int], list[str | None]]:
    """Whole texts, labels and values of the column ``group`` of about ``per_class`` documents of each label.

    Labels are 0 and 1; documents are picked by a hash of ``doc_id``. ``learn`` says which rows of ``labels``
    may be used. A ``doc_id`` that occurs repeatedly gives one text; NULL keys, labels and texts are left out.
    """
    usable = _usable(labels, label, learn)
    share = {y: per_class / n for y, n in label_counts(labels, label, learn).items()}
    if not share:
        return [], [], []
    draw = F.pmod(F.xxhash64(F.lit(label), "id"), F.lit(1 << 20)) / (1 << 20)
    picked = usable.where(draw < F.when(F.col("y") == 1, share.get(1, 0.0)).otherwise(share.get(0, 0.0)))
    picked = picked.groupBy("id").agg(F.max("y").alias("y"))  # at most a few more than two times per_class
    texts = docs.where("text IS NOT NULL").select(
        F.col("doc_id").alias("id"), F.struct("text", (F.col(group) if group else F.lit(None)).cast("string")).alias("found")
    )
    rows = texts.join(F.broadcast(picked), "id").groupBy("id", "y").agg(F.max("found").alias("found")).orderBy("id")
    columns = rows.select("found.*", "y").toArrow().columns
    return columns[0].to_pylist(), columns[2].to_pylist(), columns[1].to_pylist()
