"""Each query with reference SQL beside it returns the same rows as DuckDB does."""

from pathlib import Path

import pytest

from reviewlens.plans import evaluation, extraction, monitoring, prompting, reviews, traces
from tests.frames import duck, rows_of_duck, rows_of_spark

SQL_DIR = Path(evaluation.__file__).parent / "sql"
MODULES = (evaluation, extraction, monitoring, prompting, reviews, traces,)
RENAMED = {"ai_query": "ai_query_job"}


def _job(name):
    attr = RENAMED.get(name, name)
    for module in MODULES:
        if hasattr(module, attr):
            return getattr(module, attr)
    raise LookupError(name)


@pytest.mark.parametrize("sql_file", sorted(SQL_DIR.glob("*.sql")), ids=lambda p: p.stem)
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_query_matches_reference_sql(spark, data_root, sql_file, scale):
    data_dir = f"{data_root}/{scale}"
    got = rows_of_spark(_job(sql_file.stem)(spark, data_dir))
    want = rows_of_duck(duck(data_dir), sql_file.read_text())
    assert len(got) == len(want)
    assert got == want
