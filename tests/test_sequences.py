import random

import pandas as pd

from climawatch.operators import decode
from tests import builders


def _readings(spark, rows):
    """rows: (sensor, t, temperature); offsets follow list order."""
    recs = builders.records(spark, [builders.payload(t, temp, 50, s) for s, t, temp in rows])
    return decode.decode_readings(recs, keep=["topic", "partition", "offset", "timestamp"])


def _made_up_rows(seed=3, n=400):
    rng = random.Random(seed)
    rows, t = [], 0
    for _ in range(n):
        t += rng.choice([0, 1, 2, 5, 30, 130])
        sensor = rng.choice([1, 1, 1, 2, 3])
        temp = rng.choice([20, 20, 20, 21, 22]) if rng.random() < 0.7 else 20
        rows.append((sensor, t, temp))
    return rows


def _brute(rows):
    df = pd.DataFrame(rows, columns=["sensor_id", "t", "temperature"])
    df["offset"] = range(len(df))
    return df.sort_values(["sensor_id", "t", "offset"])


def test_block_width_follows_the_busiest_second(spark):
    from climawatch.operators import replay
    quiet = builders.records(spark, ["{}"] * 10, broker_times=[0] * 10)
    assert replay.block_millis_for(quiet) == 1000
    assert replay.block_millis_for(quiet, rows_per_block=2) == 200
    assert replay.block_millis_for(quiet, rows_per_block=0) == 1
