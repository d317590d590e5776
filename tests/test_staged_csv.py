import datetime as dt

from tidemark.sources import staged_csv as csv

AT = dt.datetime(2024, 12, 3, 1, 0)
LATER = dt.datetime(2024, 12, 5, 1, 0)
CH = "stage/user_session_channel/2024-12-02/upload-000.csv"
OLD = "stage/user_session_channel/2024-12-02/upload-001.csv"
TS = "stage/session_timestamp/2024-12-02/upload-000.csv"

# Made-up staged lines covering each parsing and validation rule.
LINES = [
    (CH, 1, "userId,sessionId,channel", AT),
    (CH, 2, '4000000001,"s1","partner, newsletter"', AT),
    (CH, 3, '4000000002,s2,"the ""winter"" promo"\r', AT),
    (CH, 4, "4000000003,s3,", AT),
    (CH, 5, '4000000004,s4,""', AT),
    (CH, 6, ",s5,email", AT),
    (CH, 7, " 4000000006,s6,email", AT),
    (CH, 8, "n/a,s7,email", AT),
    (CH, 9, "4000000008,s8", AT),
    (CH, 10, "4000000009," + "x" * 33 + ",email", AT),
    (CH, 11, "4000000010,s10," + "c" * 33, AT),
    (CH, 12, '4000000011,s11,bad"quote', AT),
    (OLD, 1, "userId,sessionId", AT),
    (OLD, 2, "4000000012,s12", AT),
    (CH, 1, "userId,sessionId,channel", LATER),
    (CH, 2, "4000000099,s99,direct", LATER),
    (TS, 1, "sessionId,ts", AT),
    (TS, 2, "s1,2024-12-02 01:26:11.409399", AT),
    (TS, 3, "s1,", AT),
    (TS, 4, 's1,""', AT),
    (TS, 5, "s1,2024-02-30 00:00:00", AT),
    (TS, 6, "s1,2024-12-02T01:00:00", AT),
    (TS, 7, ",2024-12-02 01:00:00", AT),
]


def _lines(spark):
    rows = [(i, f, n, line, at) for i, (f, n, line, at) in enumerate(LINES)]
    return spark.createDataFrame(
        rows, "line_id bigint, file_name string, line_no bigint, line string, staged_at timestamp_ntz")


def test_channel_rows_and_rejects(spark):
    lines = _lines(spark)
    rows = {(r.file_name, r.line_no): (r.userId, r.sessionId, r.channel)
            for r in csv.channel_rows(lines).collect()}
    assert rows == {
        (CH, 2): (4000000001, "s1", "partner, newsletter"),
        (CH, 3): (4000000002, "s2", 'the "winter" promo'),
        (CH, 4): (4000000003, "s3", None),
        (CH, 5): (4000000004, "s4", ""),
        (OLD, 2): (4000000012, "s12", "direct"),
    }
    reasons = {(r.file_name, r.line_no, r.staged_at): r.reason
               for r in csv.line_rejects(lines).collect()}
    assert reasons == {
        (CH, 6, AT): "null_user", (CH, 7, AT): "bad_user", (CH, 8, AT): "bad_user",
        (CH, 9, AT): "field_count", (CH, 10, AT): "long_session", (CH, 11, AT): "long_channel",
        (CH, 12, AT): "field_count", (TS, 5, AT): "bad_ts", (TS, 6, AT): "bad_ts",
        (TS, 7, AT): "null_session",
    }


def test_timestamp_rows_and_file_report(spark):
    lines = _lines(spark)
    hits = {r.line_no: r.ts for r in csv.timestamp_rows(lines).collect()}
    assert hits == {2: dt.datetime(2024, 12, 2, 1, 26, 11, 409399), 3: None, 4: None}
    report = {(r.file_name, r.staged_at): (r.kind, r.n_lines, r.n_accepted, r.n_rejected, r.skipped)
              for r in csv.file_report(lines).collect()}
    assert report[(CH, AT)] == ("channel", 11, 4, 7, False)
    assert report[(CH, LATER)] == ("channel", 1, 1, 0, True)
    assert report[(TS, AT)] == ("timestamp", 6, 3, 3, False)
