"""Test each job against its reference SQL on realistic, edge-case and empty tables."""

from pathlib import Path

import pytest

from marketloom.plans.catalog import JOBS
from marketloom.plans.plain_sql import SQL_DIR, load_plain_sql
from tests.comparison import assert_job_matches_sql

JOBS_WITH_REFERENCE_SQL = sorted(path.stem for path in SQL_DIR.glob("*.sql"))
JOBS_WITHOUT_REFERENCE_SQL = sorted(set(JOBS) - set(JOBS_WITH_REFERENCE_SQL))


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(spark, small_dirs, name):
    assert_job_matches_sql(spark, JOBS[name], load_plain_sql(name), small_dirs)


@pytest.mark.parametrize("name", JOBS_WITHOUT_REFERENCE_SQL)
def test_job_without_reference_sql_handles_empty_tables(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == (
        [("all", 0, 0, 0)] if name == "approx_feed_census" else []
    )


def test_every_job_is_documented():
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in JOBS if f"| `{name}` |" not in job_docs] == []
