"""Licences that texts name, by ordered signature rules, in Spark expressions only.

Every licence of the table below gives several patterns: an identifier tag, a grant, a name with and without its
version. A rule's pattern is tried only on texts that hold its keyword. Where detections overlap, one that lies
within another of the same or a higher rank is dropped, so "general public license" does not count beside
"GNU General Public License, version 3".
"""

from __future__ import annotations

import json
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.sources.tables import table_path

#: Label, keyword, names and versions of each licence, written as words in lower case.
LICENSES = (
    ("apache", "apache", ("apache license", "apache software license", "apache public license"), ("1 0", "1 1", "2 0")),
    ("gpl", "general", ("gnu general public license", "general public license"), ("1", "2", "3")),
    ("gpl", "gpl", ("gnu gpl", "gpl"), ("1", "2", "3", "2 0", "3 0")),
    ("lgpl", "lesser", ("gnu lesser general public license", "lesser general public license"), ("2 1", "3")),
    ("lgpl", "library", ("gnu library general public license", "library general public license"), ("2",)),
    ("lgpl", "lgpl", ("gnu lgpl", "lgpl"), ("2", "2 1", "3", "3 0")),
    ("agpl", "affero", ("gnu affero general public license", "affero general public license"), ("1", "3")),
    ("agpl", "agpl", ("gnu agpl", "agpl"), ("1", "3", "3 0")),
    ("gfdl", "documentation", ("gnu free documentation license", "free documentation license"), ("1 1", "1 2", "1 3")),
    ("mit", "mit", ("mit license", "mit expat license"), ()),
    ("mit", "expat", ("expat license",), ()),
    ("x11", "x11", ("x11 license",), ()),
    ("isc", "isc", ("isc license",), ()),
    ("zlib", "zlib", ("zlib license", "zlib libpng license"), ()),
    ("bsd", "bsd", ("bsd license",), ()),
    ("bsd", "berkeley", ("berkeley software distribution license",), ()),
    ("bsd-2-clause", "bsd", ("bsd 2 clause", "2 clause bsd", "simplified bsd license"), ()),
    ("bsd-2-clause", "freebsd", ("freebsd license",), ()),
    ("bsd-3-clause", "bsd", ("bsd 3 clause", "3 clause bsd", "new bsd license", "modified bsd license"), ()),
    ("bsd-4-clause", "bsd", ("bsd 4 clause", "4 clause bsd", "original bsd license"), ()),
    ("mpl", "mozilla", ("mozilla public license",), ("1 0", "1 1", "2 0")),
    ("mpl", "mpl", ("mpl",), ("1 0", "1 1", "2 0")),
    ("epl", "eclipse", ("eclipse public license",), ("1 0", "2 0")),
    ("cpl", "common", ("common public license",), ("1 0",)),
    ("cddl", "distribution", ("common development and distribution license",), ("1 0", "1 1")),
    ("eupl", "european", ("european union public license", "european union public licence"), ("1 0", "1 1", "1 2")),
    ("artistic", "artistic", ("artistic license",), ("1 0", "2 0")),
    ("boost", "boost", ("boost software license",), ("1 0",)),
    ("python", "python", ("python software foundation license",), ("2",)),
    ("python", "psf", ("psf license",), ("2",)),
    ("php", "php", ("php license",), ("3 0", "3 01")),
    ("ofl", "font", ("sil open font license", "open font license"), ("1 0", "1 1")),
    ("odbl", "database", ("open database license", "open data commons open database license"), ("1 0",)),
    ("unlicense", "unlicense", ("unlicense",), ()),
    ("wtfpl", "wtfpl", ("wtfpl",), ("2",)),
    ("cc0", "cc0", ("cc0",), ("1 0",)),
    *(
        (f"cc-{terms.replace(' ', '-')}", keyword, (f"{prefix} {words}",), ("1 0", "2 0", "2 5", "3 0", "4 0"))
        for terms, long_terms in (
            ("by", "attribution"),
            ("by sa", "attribution sharealike"),
            ("by nd", "attribution noderivatives"),
            ("by nc", "attribution noncommercial"),
            ("by nc sa", "attribution noncommercial sharealike"),
            ("by nc nd", "attribution noncommercial noderivatives"),
        )
        for keyword, prefix, words in (("cc", "cc", terms), ("commons", "creative commons", long_terms))
    ),
    ("public-domain", "domain", ("released into the public domain", "dedicated to the public domain"), ()),
    ("all-rights-reserved", "reserved", ("all rights reserved",), ()),
)
#: Label, SPDX short identifiers and versions. Many are everyday words, so they count in identifier tags only.
IDENTIFIERS = (
    ("apache", ("apache",), ("1 0", "1 1", "2 0")),
    ("gfdl", ("gfdl",), ("1 1", "1 2", "1 3")),
    ("mit", ("mit",), ()),
    ("x11", ("x11",), ()),
    ("isc", ("isc",), ()),
    ("zlib", ("zlib",), ()),
    ("epl", ("epl",), ("1 0", "2 0")),
    ("cpl", ("cpl",), ("1 0",)),
    ("cddl", ("cddl",), ("1 0", "1 1")),
    ("eupl", ("eupl",), ("1 0", "1 1", "1 2")),
    ("artistic", ("artistic",), ("1 0", "2 0")),
    ("boost", ("bsl",), ("1 0",)),
    ("python", ("python", "psf"), ("2",)),
    ("php", ("php",), ("3 0", "3 01")),
    ("ofl", ("ofl",), ("1 0", "1 1")),
    ("odbl", ("odbl",), ("1 0",)),
)
#: Rank (lower goes first), certainty, and pattern around a licence's name.
TAG = (1, 1.0, "spdx license identifier {name}")
FORMS = (
    TAG,
    (1, 0.95, "(?:licensed|released|distributed|available|published|provided|covered) (?:under|by) (?:the )?(?:terms of )?(?:the |a )?{name}"),
    (2, 0.7, "{name}"),
)
#: Phrases that always count, and their labels.
PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))
#: Certainty of a phrase that no rule has confirmed.
PHRASE_ONLY = 0.5

_BETWEEN = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD = f"[^{_BETWEEN}]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_RULE = "array<struct<label: string, keyword: string, rank: int, certainty: double, pattern: string>>"


def signature_rules() -> list[dict]:
    """All rules, those with a version first."""
    rules = []
    tags = ((label, "spdx", names, versions, (TAG,)) for label, names, versions in IDENTIFIERS)
    for label, keyword, names, versions, forms in (*((*x, FORMS) for x in LICENSES), *tags):
        name = f"(?:{'|'.join(names)})"
        for rank, certainty, form in forms:
            for version in versions:
                words = f"{name}(?: license)?(?: version| v)? v?{version}(?: only| or later)?"
                rules.append((f"{label}-{version.replace(' ', '.')}", keyword, rank, min(1.0, certainty + 0.05), form.format(name=words)))
            rules.append((label, keyword, rank, certainty, form.format(name=name)))
    keys = ("label", "keyword", "rank", "certainty", "pattern")
    return [dict(zip(keys, r, strict=True)) | {"pattern": f"(?<= ){r[4]}(?= )"} for r in rules]


def _versions_apart(words: Column) -> Column:
    """Text with "gplv3" and "gpl3" as "gpl 3", for all names of one word that have versions."""
    names = {name for _, _, names, versions in LICENSES if versions for name in names if name.isalpha()}
    return F.regexp_replace(words, f"(?<= )({'|'.join(sorted(names))})v?(?=[0-9])", "$1 ")


def _any_name() -> str:
    """Pattern of raw texts that hold a licence's name, an identifier tag or a phrase, as all that match a rule do."""
    names = sorted({name for _, _, names, _ in LICENSES for name in names} | {phrase for phrase, _ in PHRASES} | {"spdx"})
    by_letter = (f"{letter}(?:{'|'.join(name[1:] for name in some)})" for letter, some in groupby(names, lambda name: name[0]))
    return f"(?i)(?<![^{_BETWEEN}])(?:{'|'.join(by_letter)})(?:v?[0-9]|(?![^{_BETWEEN}]))".replace(" ", f"[{_BETWEEN}]+")


def _keywords(rules: list[dict]) -> list[str]:
    return sorted({r["keyword"] for r in rules})


def _places(text: Column, pattern: Column) -> Column:
    """Start and end of all matches, from the lengths of the matches and of what stands between them."""
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    steps = F.zip_with(F.split(text, pattern, -1), matches, lambda gap, match: F.struct(F.length(gap).alias("gap"), F.length(match).alias("size")))
    none = F.from_json(F.lit("[]"), "array<struct<start: int, end: int>>")
    return F.aggregate(
        F.filter(steps, lambda s: s["size"].isNotNull()),
        F.struct(F.lit(0).alias("at"), none.alias("places")),
        lambda done, s: F.struct(
            (done["at"] + s["gap"] + s["size"]).alias("at"),
            F.concat(
                done["places"],
                F.array(F.struct((done["at"] + s["gap"]).alias("start"), (done["at"] + s["gap"] + s["size"]).alias("end"))),
            ).alias("places"),
        ),
        lambda done: done["places"],
    )


def _detections(text: Column, rules: list[dict]) -> Column:
    """Rule matches that no other one contains: an array of distinct (label, certainty)."""
    present = F.array_intersect(F.split(text, " "), F.array(*map(F.lit, _keywords(rules))))
    tried = F.filter(F.from_json(F.lit(json.dumps(rules)), _RULE), lambda r: F.array_contains(present, r["keyword"]))
    found = F.flatten(
        F.transform(
            tried,
            lambda r: F.transform(
                _places(text, r["pattern"]),
                lambda p: F.struct(
                    p["start"].alias("start"),
                    (-p["end"]).alias("before"),
                    r["rank"].alias("rank"),
                    r["label"].alias("label"),
                    r["certainty"].alias("certainty"),
                ),
            ),
        )
    )
    # In order of start, longest first: a match lies within an earlier one if that reaches as far.
    nothing = F.from_json(F.lit("[]"), "array<struct<label: string, certainty: double>>")

    def keep_outer(done: Column, d: Column) -> Column:
        end = -d["before"]
        outer = F.when(d["rank"] == 1, done["first"]).otherwise(F.greatest(done["first"], done["second"]))
        return F.struct(
            F.when(d["rank"] == 1, F.greatest(done["first"], end)).otherwise(done["first"]).alias("first"),
            F.when(d["rank"] == 2, F.greatest(done["second"], end)).otherwise(done["second"]).alias("second"),
            F.when(end <= outer, done["kept"])
            .otherwise(F.array_union(done["kept"], F.array(F.struct(d["label"].alias("label"), d["certainty"].alias("certainty")))))
            .alias("kept"),
        )

    start = F.struct(F.lit(0).alias("first"), F.lit(0).alias("second"), nothing.alias("kept"))
    return F.aggregate(F.array_sort(found), start, keep_outer, lambda done: done["kept"])


def _phrase_starts(words: Column) -> Column:
    """Start (word number) and label of every phrase of PHRASES, in order."""

    def at(i: Column) -> Column:
        found = F.lit(None).cast("string")
        for phrase, label in PHRASES:
            same = F.lit(True)
            for k, word in enumerate(phrase.split()):
                same = same & (F.get(words, i + k) == word)
            found = F.when(same, label).otherwise(found)
        return F.struct(i.alias("start"), found.alias("label"))

    places = F.sequence(F.lit(0), F.greatest(F.size(words) - 1, F.lit(0)))
    return F.filter(F.transform(places, at), lambda p: p["label"].isNotNull())


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc`` (the row as it was) and ``found``.

    ``found`` has ``n_words``, ``phrases`` (start and label of each phrase), ``detections`` (label and certainty).
    Words are runs of digits, letters A-Z in either case and characters beyond ASCII. NULL counts as empty text.
    """
    rules = signature_rules()
    raw = F.coalesce(F.col(text).cast("string"), F.lit(""))
    # Only texts that name a licence are taken apart.
    lowered = F.when(raw.rlike(_any_name()), F.translate(raw, _UPPER, _LOWER)).otherwise("")
    rows = docs.select(F.struct("*").alias("doc"), F.regexp_count(raw, F.lit(_WORD)).alias("n_words"), lowered.alias("lowered"))
    rows = rows.select("doc", "n_words", F.regexp_extract_all("lowered", F.lit(_WORD), F.lit(0)).alias("words"))
    joined = _versions_apart(F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" ")))
    rows = rows.select("doc", "n_words", "words", joined.alias("joined"))
    named = F.size("words") > 0
    phrases = F.when(named, _phrase_starts(F.col("words")))
    detections = F.when(named, _detections(F.col("joined"), rules))
    return rows.select("doc", F.struct("n_words", phrases.alias("phrases"), detections.alias("detections")).alias("found"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document names, with the places of the plain phrases."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    phrases = F.coalesce("found.phrases", F.from_json(F.lit("[]"), "array<struct<start: int, label: string>>"))
    detections = F.coalesce("found.detections", F.from_json(F.lit("[]"), "array<struct<label: string, certainty: double>>"))
    rows = scan_licenses(docs).select("doc.doc_id", "found.n_words", phrases.alias("phrases"), detections.alias("detections"))
    plain = F.array_distinct("phrases.label")
    sure = F.coalesce(F.array_max("detections.certainty"), F.when(F.size("phrases") > 0, PHRASE_ONLY), F.lit(0.0))
    return rows.select(
        "doc_id",
        F.col("n_words").cast("bigint").alias("n_words"),
        F.size("phrases").cast("bigint").alias("n_base"),
        F.get("phrases.start", F.lit(0)).cast("bigint").alias("first_word"),
        F.array_max("phrases.start").cast("bigint").alias("last_word"),
        F.array_join(F.array_sort(plain), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(plain, "detections.label")), ",").alias("labels"),
        sure.alias("score"),
    )
