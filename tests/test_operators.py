import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from tidemark.operators import forecast as fc
from tidemark.operators.keyed import duplicate_keys, first_per_key, latest_per_key, upsert_rows
from tidemark.operators.quality import ALPHAVANTAGE_RULES, check_constraints
from tidemark.operators.shape import align_columns, apply_defaults, concat_series

SLOW = settings(max_examples=8, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])


def test_align_defaults_concat(spark):
    a = spark.createDataFrame([(1, "x")], "id int, name string")
    b = spark.createDataFrame([(2,)], "id int")
    schema = T.StructType([T.StructField("key", T.LongType()), T.StructField("name", T.StringType())])
    got = align_columns(a, schema, {"id": "key"}).collect()
    assert got[0].key == 1 and got[0].name == "x"
    filled = apply_defaults(b, {"name": "direct"}).collect()[0]
    assert filled.name == "direct"
    kept = apply_defaults(spark.createDataFrame([(3, None)], "id int, name string"),
                          {"name": "direct"}).collect()[0]
    assert kept.name is None
    assert sorted(r.id for r in concat_series([a, b]).collect()) == [1, 2]


def test_check_constraints(spark):
    df = spark.createDataFrame(
        [("AAPL", dt.datetime(2024, 1, 1), "1.5", "1", "1", "1", 1),
         ("TOOLONGSYMBOL", dt.datetime(2024, 1, 1), "1000000", "1", "1", "1", None)],
        "symbol string, date timestamp_ntz, open string, high string, low string, close string, "
        "volume bigint")
    good, bad = check_constraints(df, ALPHAVANTAGE_RULES)
    assert [r.symbol for r in good.collect()] == ["AAPL"]
    assert bad.collect()[0].reasons == ["null_volume", "long_symbol", "range_open"]


def test_z_for_level():
    assert abs(fc.z_for_level(0.95) - fc.Z_95) < 1e-12


KEYS = st.lists(st.tuples(st.sampled_from("AB"), st.integers(0, 3), st.integers(0, 50)),
                max_size=12)


@SLOW
@given(target=KEYS, batch=KEYS)
def test_upsert_equals_row_by_row_dict(spark, target, batch):
    schema = "symbol string, day int, close int"
    seq_batch = [(s, d, c, i) for i, (s, d, c) in enumerate(batch)]
    winners = latest_per_key(spark.createDataFrame(seq_batch, schema + ", seq int"),
                             ["symbol", "day"], ["seq"]).drop("seq") if batch else \
        spark.createDataFrame([], schema)
    got = sorted(tuple(r) for r in upsert_rows(spark.createDataFrame(target, schema), winners,
                                               ["symbol", "day"]).collect())
    latest = {}
    for s, d, c in batch:
        latest[(s, d)] = c
    want = sorted([t for t in target if (t[0], t[1]) not in latest]
                  + [(s, d, c) for (s, d), c in latest.items()])
    assert got == want
    again = sorted(tuple(r) for r in upsert_rows(spark.createDataFrame(got, schema), winners,
                                                 ["symbol", "day"]).collect())
    assert again == got


@SLOW
@given(rows=st.lists(st.tuples(st.sampled_from("abc"), st.integers(0, 100)), min_size=1, max_size=15))
def test_first_per_key_equals_grouped_min(spark, rows):
    df = spark.createDataFrame(rows, "k string, v int")
    got = {r.k: r.v for r in first_per_key(df, ["k"], ["v"]).collect()}
    want = {}
    for k, v in rows:
        want[k] = min(v, want.get(k, v))
    assert got == want
    dups = {r.k: r.n for r in duplicate_keys(df, ["k"]).collect()}
    counts = {k: sum(1 for x, _ in rows if x == k) for k in want}
    assert dups == {k: n for k, n in counts.items() if n > 1}


@SLOW
@given(values=st.lists(st.floats(-1e4, 1e4, allow_nan=False), min_size=3, max_size=12))
def test_bounds_enclose_forecast(spark, values):
    rows = [("X", dt.date(2024, 1, 1) + dt.timedelta(days=i), v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "symbol string, date date, close double")
    for r in fc.forecast(fc.fit_drift(df)).collect():
        assert r.lower_bound <= r.forecast <= r.upper_bound


def test_head_and_tail_slices_follow_position(spark):
    from pyspark.sql import functions as F
    from tidemark.operators.keyed import head_per_series, tail_per_series
    # Two entries of one payload in document order: newest first.
    df = spark.createDataFrame([(1, 0, "2024-10-18"), (1, 1, "2024-10-17")],
                               "response_id long, pos int, date string")
    head = head_per_series(df, ["response_id"], [F.col("pos")], n=1).collect()
    tail = tail_per_series(df, ["response_id"], [F.col("pos")], n=1).collect()
    assert [r.date for r in head] == ["2024-10-18"]
    assert [r.date for r in tail] == ["2024-10-17"]
