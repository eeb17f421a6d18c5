"""Exports loaded from their paths: line numbers across parts of a file, columns by name, batches of their own."""

from __future__ import annotations

import shutil

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from servicelake.plans.manual import load_files
from servicelake.sources.buckets import publish_buckets, read_buckets
from servicelake.sources.exports import read_csv_lines


@pytest.fixture
def small_parts(spark):
    """Files are read in parts of 100 bytes."""
    settings = {"spark.sql.files.maxPartitionBytes": "100", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_lines_are_numbered_across_the_parts_of_a_file(spark, small_parts, tmp_path):
    want = set()
    for name, end in (("a.csv", "\n"), ("b.csv", "\r\n")):
        lines = [f"line {i} of {name}" + "x" * (i * 7 % 60) for i in range(200)] + [""]
        (tmp_path / name).write_text(end.join(lines) + end, newline="")
        want |= {(name, i + 1, line) for i, line in enumerate(lines)}
    got = read_csv_lines(spark, [str(tmp_path / "a.csv"), str(tmp_path / "b.csv")])
    assert {tuple(r) for r in got.collect()} == want and got.count() == len(want)


def test_each_file_lands_once_as_its_own_batch(spark, small_parts, tmp_path):
    csv, parquet, store = tmp_path / "may.csv", str(tmp_path / "history.parquet"), str(tmp_path / "store")
    csv.write_text('STATUS,SR_NUMBER,CREATED_DATE,EXTRA\nOpen,SR1,01/03/2017 12:41:17 AM,x\n"Open, late",SR2,,\ntoo,short\n' + "Done,SR3,,\n" * 30)
    (tmp_path / "empty.csv").write_text("SR_NUMBER,STATUS\n")
    rows = [(" SR9 ", None, 7), (" SR9 ", None, 7), ("SR8", "open", 8)]
    spark.createDataFrame(rows, "SR_Number string, status string, unknown int").write.parquet(parquet)
    paths = [str(csv), parquet, str(tmp_path / "empty.csv")]
    load_files(spark, paths, store)
    load = load_files(spark, paths, store)
    assert dict(load.batches.collect()) == {"may.csv": 32, "history.parquet": 3, "empty.csv": 0}
    got = sorted(((r.batch_id, r.sr_number, r.status, r.created_date, r.ward) for r in load.records().distinct().collect()), key=str)
    assert got == [("history.parquet", " SR9 ", None, None, None), ("history.parquet", "SR8", "open", None, None), ("may.csv", "SR1", "Open", "2017-01-03 00:41:17", None),
                   ("may.csv", "SR2", "Open, late", None, None), ("may.csv", "SR3", "Done", None, None)]


def test_a_missing_path_or_a_repeated_name_fails_the_load(spark, tmp_path):
    for name in ("none.csv", "none.parquet"):
        with pytest.raises(AnalysisException):
            load_files(spark, [str(tmp_path / name)], str(tmp_path / "store"))
    with pytest.raises(ValueError):
        load_files(spark, ["/a/x.csv", "/b/x.csv"], str(tmp_path / "store"))
    assert not (tmp_path / "store").exists()


def test_rows_in_buckets_are_grouped_without_a_shuffle(spark, tmp_path, capsys):
    path = str(tmp_path / "requests")
    rows = spark.range(1000).select(F.concat(F.lit("SR"), F.col("id") % 300).alias("sr_number"), "id")
    stored = publish_buckets(rows.repartition(4, "sr_number"), path, "sr_number", 4)
    assert len(list((tmp_path / "requests").glob("part-*"))) == 4
    copy = str(tmp_path / "copy")  # as another session finds it, without a note in the catalog
    shutil.copytree(path, copy)
    for table in (stored, read_buckets(spark, copy, "sr_number", 4)):
        counted = table.groupBy("sr_number").agg(F.count("*").alias("n"))
        counted.explain()
        assert "Exchange" not in capsys.readouterr().out
        assert counted.count() == 300 and counted.agg(F.sum("n")).first()[0] == 1000
