"""Tables of several files, repeated file loads and safe replacement."""

import datetime as dt

import pytest

from tidemark.functions.text import to_bigint
from tidemark.plans import staging
from tidemark.sinks import tables
from tidemark.streaming import loads, sessions

LINES = "line_id long, file_name string, line_no long, line string, staged_at timestamp_ntz"
DAY = dt.datetime(2024, 12, 2, 5)


def staged(spark, files, at=DAY):
    rows = [(n * 100 + i, f"stage/session_timestamp/2024-12-02/{name}.csv", i, line, at)
            for n, (name, lines) in enumerate(files.items()) for i, line in enumerate(["sessionId,ts", *lines], 1)]
    return spark.createDataFrame(rows, LINES)


def test_files_without_accepted_rows_are_remembered(spark, tmp_path):
    target, bad = f"{tmp_path}/hits", f"{tmp_path}/rejects"
    session = "a" * 32
    first = staged(spark, {"good": [f"{session},2024-12-02 01:00:00"], "bad": [f"{session},never"], "bare": []})
    assert [r.file_name[-8:] for r in staging.copy_into(spark, first, "timestamp", target, bad).collect()] == ["good.csv"]
    assert [r.file_name[-7:] for r in spark.read.parquet(bad).collect()] == ["bad.csv"]
    again = staged(spark, {name: [f"{session},2024-12-02 02:00:00"] for name in ("good", "bad", "bare", "new")})
    loaded = staging.copy_into(spark, again, "timestamp", target, bad).collect()
    assert [r.file_name[-7:] for r in loaded] == ["new.csv"]


def test_failed_replacement_keeps_the_old_table(spark, tmp_path, monkeypatch):
    path = f"{tmp_path}/table"
    tables.replace_table(spark.range(5), path)
    rename = tables._rename

    def broken(spark, source, target):
        if "__staging-" in source:
            raise OSError("made up for the test")
        rename(spark, source, target)

    monkeypatch.setattr(tables, "_rename", broken)
    with pytest.raises(OSError):
        tables.replace_table(spark.range(9), path)
    assert spark.read.parquet(path).count() == 5
    monkeypatch.setattr(tables, "_rename", rename)
    assert tables.replace_table(spark.read.parquet(path).where("id > 1"), path).count() == 3
    assert not list(tmp_path.glob("table.__old-*"))


def test_replacing_a_table_of_an_earlier_run_keeps_its_rows_aside(spark, tmp_path):
    path = f"{tmp_path}/table"
    spark.range(5).write.parquet(path)
    assert tables.replace_table(spark.range(2), path).count() == 2
    (old,) = tmp_path.glob("table.__old-*")
    assert spark.read.parquet(str(old)).count() == 5


def test_integer_text_ends_with_its_last_digit(spark):
    texts = spark.createDataFrame([("100",), ("100\n",)], "t string")
    assert [r[0] for r in texts.select(to_bigint("t")).collect()] == [100, None]


@pytest.mark.parametrize("query, table", [
    (loads.stream_price_day_loads, "column_batches"), (loads.stream_quote_upserts, "quote_responses"),
    (sessions.stream_daily_hit_counts, "staged_csv_lines")])
def test_streams_read_folders_of_part_files(spark, small_dir, tmp_path, query, table):
    for name in ("price_history", "column_batches", "quote_responses", "staged_csv_lines",
                 "session_timestamp", "user_session_channel"):
        rows = spark.read.parquet(f"{small_dir}/{name}.parquet")
        rows.repartition(3 if name == table else 1).write.parquet(f"{tmp_path}/{name}.parquet")
    got, want = (sorted(map(str, query(spark, d).collect())) for d in (str(tmp_path), small_dir))
    assert got == want and got
