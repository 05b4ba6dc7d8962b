"""The salted fan-out join returns the same rows as plain chained left joins, hot keys and null keys included."""

from __future__ import annotations

from pyspark.sql import functions as F

from aidlens.operators import joins
from aidlens.operators.joins import left_join, salted_fanout_join


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_salted_join_equals_chained_left_joins(spark):
    # Made-up rows: key 'hot' dominates, 'cold' has no side rows, one base row has a null year.
    base = spark.createDataFrame(
        [("hot", 1, i) for i in range(40)] + [("cold", 1, 100), ("hot", None, 101), ("warm", 2, 102), ("warm", 2, 102)],
        "recipient string, year int, b int",
    )
    flows = spark.createDataFrame(
        [("hot", 1, f"f{i}") for i in range(5)] + [("warm", 2, "w"), ("other", 1, "x")],
        "recipient string, year int, f string",
    )
    sectors = spark.createDataFrame(
        [("hot", 1, float(i)) for i in range(7)] + [("hot", None, -1.0)],
        "recipient string, year int, s double",
    )
    keys = ["recipient", "year"]
    expected = left_join(left_join(base, flows, keys, keys), sectors, keys, keys)
    for budget in (1, 7, 1_000_000):
        got = salted_fanout_join(base, [flows, sectors], keys, null_safe=keys, rows_per_task=budget)
        assert _rows(got.select(*expected.columns)) == _rows(expected)
    assert expected.count() == 40 * 5 * 7 + 1 + 1 + 2


def test_salted_join_spreads_a_hot_key_over_buckets(spark):
    # Made-up rows: one key with many base rows.
    base = spark.createDataFrame([("hot", 1, i) for i in range(200)], "recipient string, year int, b int")
    side = spark.createDataFrame([("hot", 1, j) for j in range(10)], "recipient string, year int, s int")
    got = salted_fanout_join(base, [side], ["recipient", "year"], rows_per_task=100)
    assert got.count() == 2000
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "_salt" in plan


def test_strict_keys_leave_null_keys_unmatched_and_spread(spark):
    # Made-up rows: many base rows with a null year, which must match nothing when year is not null-safe.
    base = spark.createDataFrame([("a", None, i) for i in range(60)] + [("a", 1, 100)],
                                 "recipient string, year int, b int")
    side = spark.createDataFrame([("a", None, "x"), ("a", 1, "y")], "recipient string, year int, f string")
    keys = ["recipient", "year"]
    got = salted_fanout_join(base, [side], keys, null_safe=["recipient"], rows_per_task=10)
    assert _rows(got.select("recipient", "year", "b", "f")) == _rows(left_join(base, side, keys, ["recipient"]))
    sizes = got.groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in sizes) < 60


def test_many_side_rows_of_one_base_row_spread_over_tasks(spark, monkeypatch):
    # Made-up rows: one base row that meets 200 x 200 side rows.
    base = spark.createDataFrame([("hot", 1, 0), ("cold", 1, 1)], "recipient string, year int, b int")
    first, second = (spark.createDataFrame([("hot", 1, i) for i in range(200)], f"recipient string, year int, {c} int") for c in "fs")
    for broadcast_keys in (joins.BROADCAST_MAX_KEYS, 0):
        monkeypatch.setattr(joins, "BROADCAST_MAX_KEYS", broadcast_keys)
        got = salted_fanout_join(base, [first, second], ["recipient", "year"], null_safe=["year"], rows_per_task=1000)
        assert got.distinct().count() == got.count() == 200 * 200 + 1
        assert got.where("f IS NULL").select("recipient", "s").collect() == [("cold", None)]
        sizes = [r["count"] for r in got.groupBy(F.spark_partition_id()).count().collect()]
        assert len(sizes) > 15 and max(sizes) < 10_000


def test_largest_side_is_joined_last(spark):
    # Made-up rows: the first side has the most rows. Joined first, they would all pass through the second join again.
    base = spark.createDataFrame([("a", 1, i) for i in range(5)], "recipient string, year int, b int")
    large, small = (spark.createDataFrame([("a", 1, i) for i in range(n)], f"recipient string, year int, {c} int")
                    for n, c in ((50, "large"), (2, "small")))
    keys = ["recipient", "year"]
    got = salted_fanout_join(base, [large, small], keys, null_safe=keys)
    assert got.columns == [*keys, "b", "large", "small"] and got.count() == 5 * 50 * 2
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    outer = plan[plan.index("Join LeftOuter") :].split("\n")[0]
    assert "_cell1" in outer and "_cell2" not in outer
