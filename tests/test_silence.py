"""Silent stations: one alert per silence, however the stream is cut and wherever it stops."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from pluvial.streaming.feeds import file_stream
from pluvial.streaming.silence import alerts, watch_stations

SCHEMA = "station_id long, received_at timestamp_ntz"
START = dt.datetime(2024, 2, 27)
SPAN = dt.timedelta(hours=72)


def land(spark, rows, folder, number):
    """One more file of ``rows``, newer than all before."""
    path = f"{folder}/{number:04d}"
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(path)
    for name in os.listdir(path):
        os.utime(f"{path}/{name}", (1_600_000_000 + number * 60,) * 2)


def watch(spark, root, files):
    watch_stations(file_stream(spark, f"{root}/feed", spark.createDataFrame([], SCHEMA).schema, files),
                   f"{root}/stations", f"{root}/checkpoint")
    return sorted(tuple(r) for r in alerts(spark, f"{root}/stations").collect())


@pytest.mark.parametrize("cuts", [2, 5])
def test_every_silence_raises_one_alert(spark, tmp_path, cuts):
    rng = random.Random(cuts)
    rows = sorted(((rng.choice([1, 1, 1, 2, 3, 4]), START + dt.timedelta(hours=rng.randrange(0, 1200, 12)))
                   for _ in range(90)), key=lambda r: r[1])
    rows += rows[-3:]  # repeats
    size = -(-len(rows) // cuts)
    for i in range(cuts):
        land(spark, rows[i * size:(i + 1) * size], f"{tmp_path}/feed", i)
        got = watch(spark, tmp_path, 1)  # stops after each file and starts again
        seen = rows[:(i + 1) * size]
        clock = max(t for _, t in seen)
        want = sorted({(s, t, t + SPAN) for s, t in seen if clock > t + SPAN
                       and not any(o == s and t < u <= t + SPAN for o, u in seen)})
        assert got == want
    assert len(want) > 5 and watch(spark, tmp_path, 1) == want


def test_alert_comes_while_the_station_is_silent(spark, tmp_path):
    """Station 1 stops; station 2 alone moves the clock.  Exactly 72 hours are no silence yet."""
    land(spark, [(1, START), (2, START + SPAN)], f"{tmp_path}/feed", 0)
    assert watch(spark, tmp_path, 1) == []
    land(spark, [(2, START + SPAN + dt.timedelta(seconds=1))], f"{tmp_path}/feed", 1)
    assert watch(spark, tmp_path, 1) == [(1, START, START + SPAN)]
    land(spark, [(1, START + 2 * SPAN)], f"{tmp_path}/feed", 2)
    assert watch(spark, tmp_path, 1) == [(1, START, START + SPAN)]
