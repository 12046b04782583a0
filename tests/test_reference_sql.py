"""Each job over the sf0.01 tables equals its reference SQL run on DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from tests.conftest import PACKAGE_DIR, reference_sql, rows_of_duckdb, rows_of_spark, same_bag
from tunecast.plans import jobs

TABLES = ["grid", "weather_hourly", "forecast_payloads", "chart_payloads", "info_payloads",
          "tag_payloads", "track_catalog", "track_staging", "lyrics_scores", "headlines", "track_lyrics"]

# Every query with a reference SQL file beside its code.
QUERIES = sorted(p.stem for p in PACKAGE_DIR.rglob("*.sql"))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    """The sf0.01 tables, and a small copy with NULLs, repeated rows and repeated keys."""
    return str(data_dir / request.param)


@pytest.fixture(scope="module")
def con(tables):
    c = duckdb.connect()
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    return c


@pytest.mark.parametrize("name", QUERIES)
def test_job_matches_reference_sql(spark, con, tables, name):
    got = rows_of_spark(getattr(jobs, name)(spark, tables))
    want = rows_of_duckdb(con, reference_sql(name))
    assert len(got) == len(want), (name, len(got), len(want))
    assert same_bag(got, want), name
