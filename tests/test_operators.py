"""Operators on small hand-built rows (all rows here are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from servicelake.functions.casts import boolean_default, to_int
from servicelake.functions.dates import day_boundary_diff, hour_boundary_diff
from servicelake.functions.numeric import round_half_away
from servicelake.functions.text import blank_to_null, normalize_text
from servicelake.operators.graph import connected_components
from servicelake.operators.history import scd2_check
from servicelake.operators.incremental import merge_upsert
from servicelake.operators.quality import (
    expression, not_null, relationship_failures, row_rule_failures, unique_failures,
)
from servicelake.operators.relational import canonical_key, point_in_time_join, sentinel_key_lookup
from servicelake.operators.repeats import pair_counts, repeat_counts, repeat_flags, repeat_sessions

T = dt.datetime


def test_cleaning_trims_unicode_spaces_not_tabs(spark):
    df = spark.createDataFrame([(" a ",), (" b ",), (" ",), ("\tc",), (None,)], "s string")
    got = df.select(blank_to_null("s").alias("p1"), normalize_text("s").alias("p2")).collect()
    assert [tuple(r) for r in got] == [("a", "A"), ("b", "B"), (None, ""), ("\tc", "\tC"), (None, None)]


def test_integer_text_rounds_and_bad_text_fails(spark):
    df = spark.createDataFrame([("12.0",), ("12.5",), ("-2.5",), (None,)], "s string")
    assert [r[0] for r in df.select(to_int("s")).collect()] == [12, 13, -3, None]
    with pytest.raises(Exception):
        spark.createDataFrame([("x",)], "s string").select(to_int("s")).collect()


def test_flags_default_to_false(spark):
    df = spark.createDataFrame([("TRUE",), ("false",), (None,)], "s string")
    assert [r[0] for r in df.select(boolean_default("s")).collect()] == [True, False, False]


def test_hour_and_day_boundaries(spark):
    rows = [(T(2024, 1, 1, 10, 59), T(2024, 1, 1, 11, 1)), (T(2024, 1, 1, 10, 0), T(2024, 1, 1, 10, 59)),
            (T(2024, 1, 1, 11, 1), T(2024, 1, 1, 10, 59)), (T(2024, 3, 1, 23, 59), T(2024, 3, 5, 0, 1)),
            (T(2024, 1, 1), None)]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    got = df.select(hour_boundary_diff("a", "b"), day_boundary_diff("a", "b")).collect()
    assert [r[0] for r in got] == [1, 0, -1, 24 * 4 + 0 - 23, None]
    assert [r[1] for r in got] == [0, 0, 0, 4, None]


def test_rounding_uses_the_binary_value(spark):
    assert spark.createDataFrame([(3 / 160, 4), (1.115, 2), (1.125, 2), (-1.115, 2)], "x double, d int").select(
        round_half_away("x", 4), round_half_away("x", 2)).collect() == [(0.0187, 0.02), (1.115, 1.11), (1.125, 1.13), (-1.115, -1.11)]
    df = spark.createDataFrame([(1.005,), (2.5,), (-2.5,), (0.12345,)], "x double")
    assert [r[0] for r in df.select(round_half_away("x", 2)).collect()] == [1.0, 2.5, -2.5, 0.12]
    assert [r[0] for r in df.select(round_half_away("x", 0)).collect()] == [1.0, 3.0, -3.0, 0.0]


def test_point_in_time_bounds_are_inclusive(spark):
    dim = spark.createDataFrame([("1_2015_MAP", 1, T(2015, 5, 18), T(2023, 5, 14, 23, 59, 59)),
                                 ("1_2023_MAP", 1, T(2023, 5, 15), T(9999, 12, 31, 23, 59, 59))],
                                "ward_map_key string, ward_id int, f timestamp_ntz, t timestamp_ntz")
    rows = spark.createDataFrame([(1, 1, T(2023, 5, 14, 23, 59, 59)), (2, 1, T(2023, 5, 14, 23, 59, 59, 500000)),
                                  (3, 1, T(2023, 5, 15)), (4, 1, T(2014, 1, 1)), (5, None, T(2024, 1, 1))],
                                 "id int, ward_id int, ts timestamp_ntz")
    got = dict(point_in_time_join(rows, dim, "ward_id", "ts", "f", "t", ["ward_map_key"])
               .select("id", "ward_map_key").collect())
    assert got == {1: "1_2015_MAP", 2: None, 3: "1_2023_MAP", 4: None, 5: None}


def test_sentinel_lookup_matches_null_to_blank_and_takes_smallest_key(spark):
    dim = spark.createDataFrame([("A", None, 2), ("A", "", 1), ("B", "x", 3)], "t string, c string, k long")
    rows = spark.createDataFrame([(1, "A", None), (2, "B", None)], "id int, t string, c string")
    nat = {"t": "", "c": ""}
    got = dict(sentinel_key_lookup(rows, canonical_key(dim, nat, "k"), nat, "k").select("id", "k").collect())
    assert got == {1: 1, 2: None}


def test_median_ignores_nulls(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (9.0,), (None,)], "v double")
    assert df.agg(F.median("v")).first()[0] == 3.0


def _requests(spark, times):
    rows = [(f"SR{i}", "T", "1 MAIN ST", t, bool(i % 2)) for i, t in enumerate(times)]
    return spark.createDataFrame(rows, "sr_number string, sr_type string, street_address string, "
                                       "created_date timestamp_ntz, is_duplicate boolean")


def test_repeat_rule_counts_midnights(spark):
    df = _requests(spark, [T(2024, 3, 1, 0, 1), T(2024, 3, 4, 23, 59), T(2024, 3, 8, 0, 1), T(2024, 3, 8, 0, 1)])
    flags = dict(repeat_flags(df, ["sr_type", "street_address"], "created_date", "sr_number")
                 .select("sr_number", "is_repeat").collect())
    assert flags == {"SR0": False, "SR1": True, "SR2": False, "SR3": True}
    counts = repeat_counts(df, ["sr_type", "street_address"], "created_date").first()
    assert (counts["requests"], counts["repeats"]) == (4, 2)


def test_repeat_laws_against_brute_force(spark):
    rnd = random.Random(7)
    base = T(2024, 1, 1)
    times = [base + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 40)) for _ in range(300)]
    df = _requests(spark, times)
    g = ["sr_type", "street_address"]
    order = sorted(times)
    repeats = sum(1 for a, b in zip(order, order[1:]) if (b.date() - a.date()).days <= 3)
    pairs = sum(1 for i in range(len(times)) for j in range(i + 1, len(times))
                if abs((times[i].date() - times[j].date()).days) <= 3)
    assert repeat_counts(df, g, "created_date").first()["repeats"] == repeats
    assert pair_counts(df, g, "created_date").first()["pairs"] == pairs
    sessions = repeat_sessions(df, g, "created_date").collect()
    assert sum(s["requests"] - 1 for s in sessions) == repeats
    assert sum(s["requests"] for s in sessions) == len(times)


def test_merge_keeps_newest_and_never_deletes(spark):
    schema = "k string, v string, ts timestamp_ntz"
    target = spark.createDataFrame([("a", "a0", T(2024, 1, 1)), ("b", "b0", T(2024, 1, 1))], schema)
    changes = spark.createDataFrame([("b", "b1", T(2024, 1, 2)), ("b", "b2", T(2024, 1, 3)),
                                     ("c", "c1", T(2024, 1, 1)), ("a", "old", T(2023, 1, 1))], schema)
    got = dict(merge_upsert(target, changes, "k", ["ts"], ["k", "v"]).select("k", "v").collect())
    assert got == {"a": "a0", "b": "b2", "c": "c1"}


def test_check_history_opens_only_on_tracked_changes(spark):
    cols = ["k", "status", "closed", "ward"]
    schema = "k string, status string, closed timestamp_ntz, ward int"
    first = spark.createDataFrame([("x", "OPEN", None, 1), ("y", "OPEN", None, 1), ("z", "OPEN", None, 1)], schema)
    h1 = scd2_check(None, first, ["k"], ["status", "closed"], cols, F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"))
    second = spark.createDataFrame([("x", "OPEN", T(2024, 1, 5), 1), ("y", "OPEN", None, 7)], schema)
    h2 = scd2_check(h1, second, ["k"], ["status", "closed"], cols, F.lit("2024-02-01 00:00:00").cast("timestamp_ntz"))
    got = sorted((r["k"], r["valid_to"] is None) for r in h2.collect())
    assert got == [("x", False), ("x", True), ("y", True), ("z", True)]


def test_quality_checks_count_failures(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), (None,), (None,)], "c string")
    assert unique_failures(df, "t", "c").first()["failures"] == 1
    assert row_rule_failures(df, "t", [not_null("c")]).first()["failures"] == 2
    child = spark.createDataFrame([(1,), (9,), (9,), (None,)], "k int")
    parent = spark.createDataFrame([(1,)], "k int")
    assert relationship_failures(child, "t", "k", parent, "k").first()["failures"] == 2
    lon = spark.createDataFrame([(-87.95,), (-87.92,), (-87.96,), (None,)], "x double")
    rule = expression("x", "range", F.col("x").between(-87.95, -87.5))
    assert row_rule_failures(lon, "t", [rule]).first()["failures"] == 1


def test_components_against_union_find(spark):
    rnd = random.Random(3)
    names = [f"SR{i:03d}" for i in range(120)]
    edges = [(rnd.choice(names), rnd.choice(names)) for _ in range(90)] + [(names[i], names[i + 1]) for i in range(40)]
    parent = {n: n for n in names}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    want = {}
    for n in names:
        want.setdefault(find(n), []).append(n)
    want = {n: min(group) for group in want.values() for n in group}
    e = spark.createDataFrame(edges, "src string, dst string")
    v = spark.createDataFrame([(n,) for n in names], "v string")
    got = dict(connected_components(v, e).collect())
    assert got == want


def test_timestamp_text_ignores_the_session_time_zone(spark):
    from servicelake.functions.dates import ntz_month, ntz_text

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        # 02:23 on 2018-03-11 does not exist on Chicago clocks (the spring-forward gap)
        df = spark.createDataFrame([("2018-03-11 02:23:06.12",)], "s string").select(
            F.col("s").cast("timestamp_ntz").alias("t"))
        row = df.select(ntz_text("t").alias("a"), ntz_text("t", fraction=True).alias("b"), ntz_month("t").alias("m")).first()
        assert (row["a"], row["b"], row["m"]) == ("2018-03-11 02:23:06", "2018-03-11 02:23:06.120000", "2018-03")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
