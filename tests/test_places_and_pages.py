"""Requests near an earlier one against all pairs, and pages against one global order."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

import pytest

from servicelake.plans.nearby import nearby_repeats_of
from servicelake.plans.paging import publish_pages
from servicelake.plans.warehouse_queries import calendar_activity

SCHEMA = "sr_number string, sr_type string, created_date timestamp_ntz, latitude double, longitude double, street_address string"


def metres(a, b):
    x, y, p, q = map(math.radians, (a[3], b[3], a[4], b[4]))
    return 2 * 6_371_000 * math.asin(math.sqrt(math.sin((x - y) / 2) ** 2 + math.cos(x) * math.cos(y) * math.sin((p - q) / 2) ** 2))


def compare_all(rows):
    out = {}
    sound = [r for r in rows if r[1] and r[3] and r[4] and 41.6 <= r[3] <= 42.1 and -87.95 <= r[4] <= -87.5]
    for a in sound:
        near = [b for b in sound if b[1] == a[1] and (b[2], b[0]) < (a[2], a[0]) and (a[2].date() - b[2].date()).days <= 3 and metres(a, b) <= 100]
        if near:
            out[a[0]] = (a[1], a[2], len(near), sum(b[5] != a[5] for b in near))
    return out


@pytest.mark.parametrize("busy", [5_000, 40])
def test_neighbours_match_all_pairs_in_a_crowded_place_too(spark, busy):
    rng = random.Random(9)
    start, rows = datetime(2024, 2, 27), []
    for i in range(900):
        crowded = i % 3 == 0
        lat, lon, spread = (41.88, -87.63, 0.0006) if crowded else (rng.choice([41.6, 41.9, 42.1]), rng.choice([-87.95, -87.7, -87.5]), 0.003)
        rows.append((f"SR{i:04}", rng.choice(["NOISE", "POTHOLE"]), start + timedelta(hours=rng.randrange(24 * 12)), lat + rng.uniform(-spread, spread),
                     lon + rng.uniform(-spread, spread), rng.choice(["1 N STATE ST", "1 STATE", None])))
    rows += [("X1", None, start, 41.88, -87.63, None), ("X2", "NOISE", start, None, -87.63, None), ("X3", "NOISE", start, 41.88, None, None)]
    got = nearby_repeats_of(spark.createDataFrame(rows, SCHEMA).repartition(4), busy).collect()
    want = compare_all(rows)
    assert len(got) == len(want) > 300 and {r[0]: tuple(r[1:]) for r in got} == want


def test_pages_hold_every_row_once_and_in_order(spark, tmp_path):
    rows = [(f"SR{i * 37 % 1000:04}", "T", datetime(2024, 1, 1) + timedelta(days=i * 37 % 1000 // 90), None, None, None) for i in range(1000)]
    pages = publish_pages(spark.createDataFrame(rows, SCHEMA).repartition(5), str(tmp_path), 64)
    ordered = sorted(rows, key=lambda r: (r[2], r[0]))
    index = {r.page_no: (r.row_count, r.first_created_date, r.last_created_date) for r in pages.index.collect()}
    assert len(index) == 16
    for n in (0, 7, 15):
        part, page = ordered[n * 64:(n + 1) * 64], pages.page(n)
        assert [tuple(r) for r in page.collect()] == [(n, i + 1, *r) for i, r in enumerate(part)]
        assert index[n] == (len(part), part[0][2], part[-1][2])
    for file in (tmp_path / "pages" / "page_no=3").glob("part-*"):
        file.write_bytes(b"unreadable")  # deliberately broken: no other page may need it
    assert pages.page(4).count() == 64
    with pytest.raises(Exception):
        pages.page(3).collect()


def test_pages_together_are_the_requests(spark, tmp_path):
    rows = [(f"SR{i:03}", "T", datetime(2024, 1, 1), None, None, None) for i in range(300)]
    ordered, pages = rows, publish_pages(spark.createDataFrame(rows, SCHEMA).repartition(5), str(tmp_path), 64)
    assert {(r.page_no, r.page_row, r.sr_number) for r in pages.rows.collect()} == {(i // 64, i % 64 + 1, r[0]) for i, r in enumerate(ordered)}


def test_the_calendar_counts_every_request_of_its_days(spark, small_dir):
    days = calendar_activity(spark, small_dir)
    from servicelake.plans.warehouse_queries import fact_requests
    inside = fact_requests(spark, small_dir).where("created_date_key >= 20180101").count()
    assert days.count() == 5475 and days.agg({"created": "sum"}).first()[0] == inside
    assert days.where("date_key = 20240229").first().day_name
