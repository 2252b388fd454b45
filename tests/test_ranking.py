"""Distributed positions agree with a brute-force sort, including ties, NULL groups and many partitions."""

import random

from pyspark.sql import functions as F

from indicator_mart.operators.ranking import global_positions


def _brute(rows):
    def key(r):
        g, v, name = r
        return (g is None, g if g is not None else 0, -v if v is not None else 0, v is None, name)

    out = {}
    for g in {r[0] for r in rows}:
        members = sorted([r for r in rows if r[0] == g], key=key)
        for i, r in enumerate(members, start=1):
            out[r] = i
    return out


def test_positions_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        g = rng.choice([1, 2, 3, None])
        v = rng.choice([None, float(rng.randint(0, 40))])
        rows.append((g, v, f"n{i:05d}"))
    df = spark.createDataFrame(rows, "g int, v double, name string")
    ranked = global_positions(
        df, [F.col("v").desc_nulls_last(), F.col("name").asc()], groups=["g"], num_partitions=7
    ).collect()
    expected = _brute(rows)
    assert len(ranked) == len(rows)
    for r in ranked:
        assert r.position == expected[(r.g, r.v, r.name)]


def test_positions_without_groups_are_one_to_n(spark):
    df = spark.range(0, 1000).select(F.col("id"), (F.col("id") % 13).alias("k"))
    got = global_positions(df, [F.col("k").asc(), F.col("id").desc()], num_partitions=5).collect()
    positions = sorted(r.position for r in got)
    assert positions == list(range(1, 1001))
    by_pos = sorted(got, key=lambda r: r.position)
    assert [(r.k, -r.id) for r in by_pos] == sorted((r.k, -r.id) for r in got)


def test_cumulative_weights_match_brute_force(spark):
    from indicator_mart.operators.ranking import cumulative_weights

    rng = random.Random(3)
    rows = [(rng.choice(["a", "b", None]), float(v), rng.randint(1, 50)) for v in range(400)]
    df = spark.createDataFrame(rows, "g string, v double, w int")
    got = {(r.g, r.v): r.before for r in cumulative_weights(df, [F.col("v").asc()], "w", groups=["g"], before_col="before", num_partitions=6).collect()}
    for g in {r[0] for r in rows}:
        total = 0
        for _, v, w in sorted([r for r in rows if r[0] == g], key=lambda r: r[1]):
            assert got[(g, v)] == total
            total += w
