"""Operators made of Spark expressions: the importance filter and the licence scan."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from reviewlens.llm.importance import document_importance, fit_importance, text_statistics, texts_of, with_ngrams
from reviewlens.llm.licenses import LICENSES, PHRASES, document_licenses, signature_rules


def _statistics(text):
    text = text or ""
    words = [w for w in re.split("[\x20\x09-\x0d]+", text) if w]
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_text_statistics(spark, odd_docs, no_docs):
    draw = random.Random(9)
    texts = ["".join(draw.choices(["a ", "b ", "c\n", "a b c d e ", "#é", "\t", "\n"], k=draw.randint(0, 60))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for df in (docs, odd_docs):
        for r in text_statistics(df).collect():
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _statistics(r.doc.text)
    assert text_statistics(no_docs).count() == 0


def test_texts_unlike_the_trusted_ones_go(spark, save_tables, odd_docs):
    draw = random.Random(3)
    good, bad = [f"wo{i}" for i in range(80)], [f"xq{i}#" for i in range(80)]
    rows = [(i + 100, " ".join(draw.choices(bad if i % 4 == 0 else good, k=40))) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").union(odd_docs.select("doc_id", "text"))
    labels = spark.createDataFrame([(i + 100, int(i % 4 > 0)) for i in range(200)], "doc_id long, quality int")
    data_dir = save_tables(documents=docs, labels=labels)
    found = {r.doc_id: r for r in document_importance(spark, data_dir).collect()}
    made = [(i, found[i + 100]) for i in range(400) if not found[i + 100].base_failed]
    assert sum(r.kept == (i % 4 > 0) for i, r in made) > 0.98 * len(made)
    assert found[4].base_failed and not found[4].kept


def test_every_trusted_text_counts(spark):
    # Each made-up text is one word of its own. Words of the texts from which the threshold comes are left out.
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("w"), "id").alias("text"))
    model = fit_importance(docs, docs.select("doc_id"))
    counted = docs.where(F.pmod(F.xxhash64("doc_id", F.lit("unseen")), F.lit(5)) != 0)
    scores = with_ngrams(counted.select(F.array("text").alias("words"))).select(model.score().alias("score"))
    assert scores.agg(F.min("score")).first()[0] > -3  # a word that no trusted text has scores below -4


def test_licences(spark, save_tables, odd_docs):
    texts = {
        "MIT License": ("mit", "mit"),
        "mit license mit license license": ("mit", "mit"),
        "The GNU  General-Public\nLicense, version 3 or later": ("gpl", "gpl,gpl-3"),
        "Licensed under the Apache License, Version 2.0.": ("apache", "apache,apache-2.0"),
        "SPDX-License-Identifier: MPL-2.0": ("", "mpl-2.0"),
        "Licensed under CC BY-NC 4.0. All rights reserved": ("", "all-rights-reserved,cc-by-nc-4.0"),
        "permit license": ("", ""),
        "general general public license": ("gpl", "gpl"),
    }
    rows = [(i + 100, t) for i, t in enumerate(texts)] + [(99, "MIT license " * 3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").union(odd_docs.select("doc_id", "text"))
    found = document_licenses(spark, save_tables(documents=docs)).collect()
    assert len(found) == docs.count()
    text_of = {r.doc_id: r.text for r in docs.collect()}
    for r in found:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text_of[r.doc_id] or "").encode().lower().decode())
        starts = sorted(i for phrase, _ in PHRASES for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split())
        assert (r.n_words, r.n_base) == (len(words), len(starts))
        assert (r.first_word, r.last_word) == ((starts[0], starts[-1]) if starts else (None, None))
        assert 0 <= r.score <= 1 and (r.score > 0) == bool(r.labels)
        if text_of[r.doc_id] in texts:
            assert (r.base_labels, r.labels) == texts[text_of[r.doc_id]]


def test_there_are_hundreds_of_rules_and_all_compile():
    rules = signature_rules()
    assert len(rules) > 300
    assert all(re.compile(r["pattern"]) for r in rules)


def test_notices_need_no_other_hint(spark, save_tables):
    notices = {
        "Released under the GNU GPL version 2 or later": "gpl-2",
        "LGPL 2.1": "lgpl-2.1",
        "GNU AGPL 3": "agpl-3",
        "MPL 2.0": "mpl-2.0",
        "BSD 2-Clause": "bsd-2-clause",
        "the BSD 3-Clause": "bsd-3-clause",
        "4-clause BSD": "bsd-4-clause",
        "WTFPL": "wtfpl",
        "CC0": "cc0",
        "CC BY 4.0": "cc-by-4.0",
        "(CC BY-SA 4.0)": "cc-by-sa-4.0",
        "Creative Commons Attribution-NoDerivatives 3.0": "cc-by-nd-3.0",
    }
    # Every name by itself, too.
    notices |= {name.upper().replace(" ", " \n-"): label for label, _, names, _ in LICENSES for name in names}
    docs = spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string")
    found = {r.doc_id: r.labels.split(",") for r in document_licenses(spark, save_tables(documents=docs)).collect()}
    assert {text: label for i, (text, label) in enumerate(notices.items()) if label not in found[i]} == {}


def test_identifier_tags_and_spellings_of_versions(spark, save_tables):
    tags = {
        "MIT": "mit", "Apache-2.0": "apache-2.0", "ISC": "isc", "Zlib": "zlib", "X11": "x11", "EPL-2.0": "epl-2.0", "CPL-1.0": "cpl-1.0",
        "CDDL-1.1": "cddl-1.1", "EUPL-1.2": "eupl-1.2", "Artistic-2.0": "artistic-2.0", "BSL-1.0": "boost-1.0", "Python-2.0": "python-2",
        "PSF-2.0": "python-2", "PHP-3.01": "php-3.01", "OFL-1.1": "ofl-1.1", "ODbL-1.0": "odbl-1.0", "GFDL-1.3-only": "gfdl-1.3",
        "GPL-3.0-or-later": "gpl-3.0", "LGPL-2.1-only": "lgpl-2.1", "AGPL-3.0-only": "agpl-3.0", "MPL-2.0": "mpl-2.0",
        "BSD-3-Clause": "bsd-3-clause", "Unlicense": "unlicense", "CC0-1.0": "cc0-1.0", "CC-BY-SA-4.0": "cc-by-sa-4.0",
    }
    texts = {f"// SPDX-License-Identifier: {tag}\n": label for tag, label in tags.items()} | {
        "GPLv3": "gpl-3",
        "GPL v3": "gpl-3",
        "under GPLv2+": "gpl-2",
        "LGPLv2.1": "lgpl-2.1",
        "AGPL3": "agpl-3",
        "GNU General Public License v3": "gpl,gpl-3",
        "CC BY v4.0": "cc-by-4.0",
        "mit apache, python 2 and php 3.0": "",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.labels for r in document_licenses(spark, save_tables(documents=docs)).collect()}
    assert {text: found[i] for i, text in enumerate(texts)} == texts


def test_only_trusted_texts_of_a_part_are_dealt_by_id(spark, capsys):
    docs = spark.createDataFrame([(i % 8, f"text {i}") for i in range(12)] + [(None, "no id")], "doc_id long, text string")
    found = texts_of(docs, spark.createDataFrame([(1,), (2,), (3,), (9,)], "doc_id long"), F.col("doc_id") > 1)
    assert sorted(r.text for r in found.collect()) == ["text 10", "text 11", "text 2", "text 3"]
    found.explain()
    assert "Broadcast" not in capsys.readouterr().out  # a small table costs its share of a large one
