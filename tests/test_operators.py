import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from riskloom.operators.asof import latest_at_or_before
from riskloom.operators.ranking import average_rank, value_cumulative
from riskloom.operators.versions import combine_single_rows, latest_non_null, latest_per_key


def _brute_cumulative(values):
    out = {}
    for v in set(values):
        out[v] = (values.count(v), sum(1 for x in values if x <= v))
    return out


@pytest.mark.parametrize("distinct_values", [3, 5000])
@pytest.mark.parametrize("partitions", [1, 4, 17])
def test_value_cumulative_is_exact(spark, distinct_values, partitions):
    rng = random.Random(distinct_values)
    values = [float(rng.randrange(distinct_values)) for _ in range(6000)] + [None, None]
    df = spark.createDataFrame([(v, 1) for v in values], "v double, c int").repartition(partitions)
    got = {r["v"]: (r["c"], r["cum_c"]) for r in value_cumulative(df, "v", ["c"], buckets=16).collect()}
    assert got == _brute_cumulative([v for v in values if v is not None])


def test_average_rank_ties_and_groups(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("a", 2.0), ("b", 5.0), ("b", None)], "g string, v double")
    got = {(r["g"], r["v"]): r["avg_rank"] for r in average_rank(df, "v", by=["g"]).collect()}
    assert got == {("a", 1.0): 1.5, ("a", 2.0): 3.0, ("b", 5.0): 1.0}


def _brute_asof(left, right, strict):
    out = {}
    for lid, key, lt in left:
        best = None
        for key2, rt, tb, val in right:
            if key2 == key and (rt < lt if strict else rt <= lt):
                if best is None or (rt, tb) > (best[0], best[1]):
                    best = (rt, tb, val)
        out[lid] = None if best is None else best[2]
    return out


@pytest.mark.parametrize("strict", [True, False])
def test_asof_matches_brute_force(spark, strict):
    rng = random.Random(7)
    base = dt.datetime(2024, 1, 1)
    # Made-up events: several per day, exact time ties, keys with no history.
    right = [(f"K{rng.randrange(4)}", base + dt.timedelta(hours=rng.randrange(0, 24 * 10)), i, float(i))
             for i in range(300)]
    left = [(i, f"K{rng.randrange(5)}", base + dt.timedelta(hours=rng.randrange(-24, 24 * 12))) for i in range(200)]
    left += [(1000, right[0][0], right[0][1]), (1001, right[1][0], right[1][1])]  # exactly on a right time
    ldf = spark.createDataFrame(left, "id int, k string, t timestamp_ntz")
    rdf = spark.createDataFrame(right, "k string, rt timestamp_ntz, tb int, val double")
    got = {r["id"]: (r["m"]["val"] if r["m"] else None) for r in
           latest_at_or_before(ldf, rdf, ["k"], "t", "rt", ["tb"], ["val"], strict=strict, out="m").collect()}
    assert got == _brute_asof(left, right, strict)


def test_latest_versions_and_non_null(spark):
    # Made-up versions for the test: the newest row has a null value.
    df = spark.createDataFrame([("a", 1, 10.0, "x"), ("a", 2, None, "y"), ("b", 1, None, "z")], "k string, o int, v double, s string")
    whole = {r["k"]: (r["v"], r["s"]) for r in latest_per_key(df, ["k"], ["o"]).collect()}
    assert whole == {"a": (None, "y"), "b": (None, "z")}
    filled = {r["k"]: r["v"] for r in latest_non_null(df, ["k"], ["o"], ["v"]).collect()}
    assert filled == {"a": 10.0, "b": None}


def test_combine_single_rows(spark):
    a = spark.range(5).agg(F.count(F.lit(1)).alias("n"))
    b = spark.range(3).agg(F.max("id").alias("m"))
    row = combine_single_rows(a, b).first()
    assert (row["n"], row["m"]) == (5, 2)
