"""Resent channel files, real CSV files and the record of daily loads. All rows are made up for the tests."""

import datetime as dt

from tidemark.plans import staging
from tidemark.sources import staged_csv
from tidemark.streaming import corrections
from tests.compare import assert_same_rows, duck

RESENT = "line_id long, file_name string, line_no long, line string, staged_at timestamp_ntz, file_lines long"
LINES = RESENT.rsplit(",", 1)[0]


def at(day):
    return dt.datetime(2025, 1, day, 5)


def resent(name, day, lines, announced=None):
    whole = ["userId,sessionId,channel", *lines]
    return [(day * 100 + i, f"stage/user_session_channel/{name}.csv", i, line, at(day), announced or len(whole))
            for i, line in enumerate(whole, 1)]


def test_queries_match_sql(spark, small_dir):
    for fn, sql in ((staging.staged_session_conflicts, staging.STAGED_SESSION_CONFLICTS_SQL),
                    (corrections.stream_channel_corrections, corrections.STREAM_CHANNEL_CORRECTIONS_SQL)):
        assert_same_rows(fn(spark, small_dir), duck(small_dir), sql)


def test_corrections_apply_whole_files_once(spark, tmp_path):
    source, root = f"{tmp_path}/in", f"{tmp_path}/state"
    cut, broken = resent("a", 6, ["1,s1,wrong"], announced=3), resent("b", 7, ["9,s2,never"], announced=9)
    whole, again = resent("a", 8, ["1,s1,email", "x,s2,bad"]), resent("a", 9, ["1,s1,later", "2,s2,later"])
    newer = resent("c", 10, ["5,s3,"])
    channels = spark.createDataFrame([(1, "s1", "direct"), (2, "s2", "ads"), (2, "s2", "ads"), (3, "s3", "ads")],
                                     "userId long, sessionId string, channel string")
    # The complete file arrives in two parts, with a stop between them.
    for arrival in (cut + broken + whole[:1], whole[1:], again + newer):
        spark.createDataFrame(arrival, RESENT).coalesce(1).write.mode("append").parquet(source)
        corrections.collect_corrections(spark, source, root, pattern="*.parquet")
    got = sorted(tuple(r) for r in corrections.corrected_channels(spark, channels, root)
                 .select("sessionId", "userId", "channel").collect())
    assert got == [("s1", 1, "email"), ("s2", 2, "ads"), ("s2", 2, "ads"), ("s3", 5, None)]
    left = corrections.incomplete_deliveries(spark, root).collect()
    assert sorted((r.staged_at, r.n_lines, r.file_lines) for r in left) == [(at(6), 2, 3), (at(7), 2, 9)]


def test_real_files_load_once_and_are_recorded(spark, tmp_path):
    folder = tmp_path / "in/stage/user_session_channel/2025-01-06"
    folder.mkdir(parents=True)
    (folder / "one.csv").write_text("userId,sessionId,channel\n1,s1,email\nx,s2,ads\n")
    (folder / "bare.csv").write_text("userId,sessionId,channel\n")
    lines = staged_csv.read_lines(spark, str(tmp_path / "in"))
    assert sorted((r.file_name[-7:], r.line_no) for r in lines.collect()) == [
        ("are.csv", 1), ("one.csv", 1), ("one.csv", 2), ("one.csv", 3)]
    for load_id in ("2025-01-06", "2025-01-07"):
        staging.load_new_files(spark, lines, str(tmp_path / "out"), load_id)
    files = {r.file_name[-7:]: tuple(r)[1:] for r in staging.loaded_files(spark, str(tmp_path / "out")).collect()}
    first = dt.date(2025, 1, 6)
    assert files == {"one.csv": ("user_session_channel", first, 1, 1, 1), "are.csv": ("user_session_channel", first, 0, 0, 1)}


def test_splits_number_lines_across_a_file(spark, tmp_path):
    (tmp_path / "stage/x").mkdir(parents=True)
    (tmp_path / "stage/x/long.csv").write_text("".join(f"{n}\n" for n in range(1, 5001)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        lines = staged_csv.read_lines(spark, str(tmp_path))
        assert lines.where("line_no = cast(line as long)").count() == 5000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
