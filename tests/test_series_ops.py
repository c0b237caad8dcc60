import random

from pyspark.sql import functions as F

from opsdeck.operators.series import previous_in_order, running_max_in_order


def test_chunked_running_max_and_previous(spark):
    # Random keyed sequences made up for the test; chunks of three rows force
    # the carry between chunks, and some chunks hold no value at all.
    rnd = random.Random(7)
    rows = []
    for key in ("a", "b", "c"):
        for pos in range(40):
            value = rnd.choice([None, None, rnd.randrange(100)])
            rows.append((key, pos, value))
    df = spark.createDataFrame(rows, "k string, pos int, v int")
    chunk = F.floor(F.col("pos") / 3)
    out = running_max_in_order(df, "k", ["pos"], F.col("v"), chunk, "m")
    out = previous_in_order(out, "k", ["pos"], ["m"], chunk)
    got = {(r.k, r.pos): (r.m, r.prev_m, r.prev_pos) for r in out.collect()}
    for key in ("a", "b", "c"):
        best, prev_best = None, None
        for pos in range(40):
            v = dict(((k, p), x) for k, p, x in rows)[(key, pos)]
            if v is not None:
                best = v if best is None else max(best, v)
            assert got[(key, pos)] == (best, prev_best, pos - 1 if pos else None)
            prev_best = best
