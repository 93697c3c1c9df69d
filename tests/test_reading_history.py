"""Readings beside earlier ones of the same place, against brute force."""

import datetime as dt
import random

import pytest

from relink.plans.reports import site_reading_history, with_earlier_readings

PERIOD = dt.timedelta(hours=720)


def check(rows):
    assert rows
    for r in rows:
        before = [o["ph"] for o in rows if o["site_id"] == r["site_id"] and r["collected_at"] - PERIOD <= o["collected_at"] < r["collected_at"]]
        assert r["earlier"] == len(before)
        assert (r["earlier_min"], r["earlier_max"]) == ((min(before), max(before)) if before else (None, None))
        assert r["earlier_mean"] == (pytest.approx(sum(before) / len(before)) if before else None)


def test_readings_at_the_edges_of_the_period(spark):
    # Made-up readings: many in one hour, some at the same instant or exactly 720 hours apart.
    rng, start = random.Random(2), dt.datetime(2026, 1, 1, 5)
    times = [start + dt.timedelta(minutes=rng.choice([0, 7, 7, 59, 60, 61, 9000]), hours=rng.choice([0, 1, 719, 720, 721, 1440])) for _ in range(150)]
    times += [start + PERIOD + dt.timedelta(microseconds=m) for m in (-1, 0, 1)]
    rows = [(i, f"s{i % 2}", t, rng.uniform(5, 9)) for i, t in enumerate(times)]
    readings = spark.createDataFrame(rows, "record_id int, site_id string, collected_at timestamp, ph double")
    got = with_earlier_readings(readings, "site_id", "collected_at", "ph").collect()
    assert len(got) == len(rows)
    check(got)


def test_landed_samples(spark, sf0001):
    check(site_reading_history(spark, sf0001).collect())
