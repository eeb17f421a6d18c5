"""Feed and CSV sources on hand-built lines and records (all made up for the tests)."""

from __future__ import annotations

import json

from servicelake.schema import RAW_COLUMNS
from servicelake.sources.csv_lines import csv_rejects_of, csv_tolerant_scan_of
from servicelake.sources.landing import align_to_raw
from servicelake.sources.records import feed_quarantine_of, json_records_scan_of

HEADER = ",".join(c.upper() for c in RAW_COLUMNS)


def _line(values: dict) -> str:
    out = []
    for c in RAW_COLUMNS:
        v = values.get(c, "")
        out.append('"' + v.replace('"', '""') + '"' if ("," in v or '"' in v) else v)
    return ",".join(out)


def test_csv_keeps_well_formed_lines_only(spark):
    good = _line({"sr_number": "SR1", "street_address": 'A "B", C', "created_date": "01/02/2017 12:05:06 AM"})
    good2 = _line({"sr_number": "SR2", "created_date": "01/02/2017 12:05:06 PM"})
    lines = [("f.csv", 1, HEADER), ("f.csv", 2, good), ("f.csv", 3, good2 + ",extra"), ("f.csv", 4, ""),
             ("f.csv", 5, 'SR3,"unterminated'), ("f.csv", 6, good2)]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    kept = {r["line_no"]: r for r in csv_tolerant_scan_of(df).collect()}
    assert sorted(kept) == [2, 6]
    assert kept[2]["street_address"] == 'A "B", C'
    assert kept[2]["created_date"] == "2017-01-02 00:05:06"
    assert kept[6]["created_date"] == "2017-01-02 12:05:06"
    assert kept[2]["ward"] is None
    rej = {r["line_no"]: (r["reason"], r["field_count"]) for r in csv_rejects_of(df).collect()}
    assert rej == {3: ("field_count", len(RAW_COLUMNS) + 1), 4: ("empty", None), 5: ("unterminated_quote", None)}


def test_json_records_and_quarantine(spark):
    ok = json.dumps({"sr_number": " SR1 ", "created_date": "2026-07-02T10:00:00.000", "ward": None,
                     "location": {"latitude": "41.8"}, "needs_review": "x"})
    rows = [(1, ok), (2, '{"sr_number": "SR2", "created_date":'), (3, json.dumps({"created_date": "2026-07-02"})),
            (4, json.dumps({"sr_number": "SR4"})), (5, json.dumps({"sr_number": "SR5", "created_date": "soon"}))]
    feed = spark.createDataFrame(rows, "record_id long, payload string")
    scanned = {r["record_id"]: r for r in json_records_scan_of(feed).collect()}
    assert sorted(scanned) == [1, 3, 4, 5]
    assert scanned[1]["sr_number"] == " SR1 " and scanned[1]["ward"] is None
    assert json.loads(scanned[1]["location"]) == {"latitude": "41.8"}
    reasons = dict(feed_quarantine_of(feed).collect())
    assert reasons == {2: "invalid_json", 3: "missing_sr_number", 4: "missing_created_date", 5: "bad_created_date"}


def test_append_by_name_aligns_and_rejects_unknown_columns(spark):
    df = spark.createDataFrame([("x", "SR1")], "sr_type string, sr_number string")
    aligned = align_to_raw(df)
    assert aligned.columns[:2] == ["sr_number", "sr_type"]
    assert aligned.first()["ward"] is None
    bad = spark.createDataFrame([("SR1", "?")], "sr_number string, needs_review string")
    try:
        align_to_raw(bad)
    except ValueError:
        pass
    else:
        raise AssertionError("an undeclared column must be rejected")


def test_long_quoted_fields_and_quoted_headers_parse(spark):
    long = 'x, "' * 250_000
    quoted = ",".join(f'"{c.upper()}"' for c in RAW_COLUMNS)
    lines = [("f.csv", 1, quoted), ("f.csv", 2, _line({"sr_number": "SR1", "street_address": long})), ("f.csv", 3, '"' + "y" * 1_000_000)]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    (row,) = csv_tolerant_scan_of(df).collect()
    assert row["sr_number"] == "SR1" and row["street_address"] == long
    assert [r["reason"] for r in csv_rejects_of(df).collect()] == ["unterminated_quote"]


def test_payloads_that_are_not_one_json_object_are_quarantined(spark):
    ok = '{"sr_number": "SR1", "created_date": "2026-07-02"}'
    bad = [ok + " trailing", ok + ok, ok.replace('"', "'"), '{"sr_number": "SR1", "created_date": "2026-07-02", "ward": NaN}', f"[{ok}]", "7", "", ok + "}"]
    feed = spark.createDataFrame(list(enumerate([ok, *bad])), "record_id long, payload string")
    assert [r["record_id"] for r in json_records_scan_of(feed).collect()] == [0]
    assert dict(feed_quarantine_of(feed).collect()) == {i + 1: "invalid_json" for i in range(len(bad))}
