"""Clean-layer rules on a small landing with odd rows, checked against brute force."""

import math

import pytest

from gridledger import jobs
from landings import FILES, PRICES, write_split_landing

REGIONS = {"NSW1", "QLD1", "VIC1", "SA1", "TAS1"}


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landing"))
    write_split_landing(spark, folder)
    return folder


def _finite(x):
    return x is None or math.isfinite(x)


def brute_force_prices():
    files = {f[0]: f for f in FILES}
    best = {}
    for fid, ts, region, rrp, demand, sched, bad in PRICES:
        if bad is not None or ts is None or region is None or not region.strip():
            continue
        if not (_finite(rrp) and _finite(demand) and _finite(sched)):
            continue
        if ts.minute % 5 or ts.second or ts.microsecond:
            continue
        code = region.strip().upper()
        if code not in REGIONS:
            continue
        f = files[fid]
        rank = (f[4], f[2], f[3], *[(v is not None, v) for v in (rrp, demand, sched)])
        key = (code, ts)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, (code, ts, rrp, f[2]))
    return sorted(v[1] for v in best.values())


def test_silver_prices_match_brute_force(spark, landing):
    got = jobs.silver_prices(spark, landing).select("region_id", "interval_datetime", "rrp", "source_file_name")
    assert sorted(tuple(r) for r in got.collect()) == brute_force_prices()


def test_quarantine_reasons(spark, landing):
    got = jobs.quarantine_rows(spark, landing)
    reasons = sorted((r["feed"], r["reject_reason"]) for r in got.collect())
    assert reasons == sorted(
        [
            ("dispatch_intervals", "non_finite"),
            ("dispatch_intervals", "off_grid"),
            ("dispatch_intervals", "unknown_region"),
            ("dispatch_intervals", "null_key"),
            ("dispatch_intervals", "malformed"),
            ("unit_dispatch", "non_finite"),
            ("reference_generators", "null_key"),
        ]
    )


def test_price_limits_are_inclusive_and_deduplicated(spark, landing):
    got = {(r["region_id"], r["rrp"], r["at_cap"], r["at_floor"]) for r in jobs.price_limit_intervals(spark, landing).collect()}
    assert got == {("NSW1", 17500.0, True, False), ("SA1", -1000.0, False, True), ("QLD1", -1000.5, False, True)}


def test_dispatch_dedup_and_enrichment(spark, landing):
    rows = {r["duid"]: r for r in jobs.silver_dispatch(spark, landing).collect()}
    assert set(rows) == {"UNIT1", "UNIT2"}
    # Same file and time: the greater payload wins.
    assert rows["UNIT1"]["dispatch_mw"] == 100.0
    assert rows["UNIT1"]["dispatch_mwh"] == pytest.approx(100.0 / 12)
    # A NULL region is filled from the register; the register's owner may be NULL.
    assert rows["UNIT2"]["region_id"] == "VIC1"
    assert rows["UNIT2"]["owner"] is None


def test_report_month_of_prices(spark, landing):
    report = {r["region_id"]: r for r in jobs.regional_price_report(spark, landing).collect()}
    assert report["SA1"]["intervals_count_below_floor_price"] == 1
    assert report["NSW1"]["intervals_count_above_price_cap"] == 1
    assert report["VIC1"]["avg_rrp"] is None
