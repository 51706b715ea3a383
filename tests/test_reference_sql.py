"""Jobs whose result SQL can state, compared with that SQL run by DuckDB on the same tables."""

import duckdb
import pytest

from gridledger import jobs
from gridledger.plans import files, prices
from helpers import duck_rows, same_rows, spark_rows

CASES = [
    ("price_limit_intervals", jobs.price_limit_intervals, prices.PRICE_LIMIT_INTERVALS_SQL),
    ("daily_region_price_stats", jobs.daily_region_price_stats, prices.DAILY_REGION_PRICE_STATS_SQL),
    ("regional_price_report", jobs.regional_price_report, prices.REGIONAL_PRICE_REPORT_SQL),
    ("delivery_check", jobs.delivery_check, files.DELIVERY_CHECK_SQL),
    ("file_covered_days", jobs.file_covered_days, files.FILE_COVERED_DAYS_SQL),
    ("rolling_24h_price", jobs.rolling_24h_price, prices.ROLLING_24H_PRICE_SQL),
    ("price_spike_episodes", jobs.price_spike_episodes, prices.PRICE_SPIKE_EPISODES_SQL),
    ("region_price_spread", jobs.region_price_spread, prices.REGION_PRICE_SPREAD_SQL),
    ("intraday_price_volatility", jobs.intraday_price_volatility, prices.INTRADAY_PRICE_VOLATILITY_SQL),
]


def _duck(folder: str):
    con = duckdb.connect()
    for table in ("feed_files", "price_feed", "dispatch_feed", "register_feed"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


@pytest.mark.parametrize("folder_fixture", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, request, folder_fixture, name, job, sql):
    folder = request.getfixturevalue(folder_fixture)
    got = job(spark, folder)
    expected = duck_rows(_duck(folder), sql, got.columns)
    actual = spark_rows(got)
    assert same_rows(actual, expected), next(
        ((a, b) for a, b in zip(actual, expected) if not same_rows([a], [b])), (len(actual), len(expected))
    )
