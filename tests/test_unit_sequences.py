"""Unit time-series jobs checked against brute force over collected rows."""

import datetime as dt

from gridledger import jobs
from gridledger.plans import units

STEP = dt.timedelta(minutes=5)


def brute_force_outages(rows):
    """Runs of consecutive zero-output, zero-availability intervals per unit, by a plain loop."""
    idle = sorted((r[0], r[1]) for r in rows if r[2] == 0 and r[3] == 0)
    out, current = [], None
    for duid, ts in idle:
        if current and current[0] == duid and current[2] + STEP == ts:
            current = (duid, current[1], ts, current[3] + 1)
        else:
            if current:
                out.append(current)
            current = (duid, ts, ts, 1)
    if current:
        out.append(current)
    return sorted(out)


def test_outage_episodes_match_brute_force(spark, small_dir):
    clean = jobs.layers(spark, small_dir).silver_dispatch
    rows = [tuple(r) for r in clean.select("duid", "interval_datetime", "dispatch_mw", "availability_mw").collect()]
    got = sorted(tuple(r) for r in jobs.unit_outage_episodes(spark, small_dir).collect())
    assert got == brute_force_outages(rows)


def test_outage_crossing_midnight_is_one_episode(spark):
    # Made-up rows: an outage from 23:50 to 00:10 across two days, then a separate one.
    base = dt.datetime(2024, 8, 1, 23, 50)
    times = [base + i * STEP for i in range(5)] + [base + 7 * STEP]
    rows = [("U1", t, 0.0, 0.0) for t in times] + [("U1", base + 6 * STEP, 5.0, 10.0)]
    df = spark.createDataFrame(rows, "duid string, interval_datetime timestamp_ntz, dispatch_mw double, availability_mw double")
    got = sorted(tuple(r) for r in units.unit_outage_episodes(df).collect())
    assert got == [("U1", times[0], times[4], 5), ("U1", times[5], times[5], 1)]
