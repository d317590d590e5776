import os
import tempfile

import pyarrow.parquet as pq
import pytest

from tidemark.session import new_workspace
from tidemark.sinks.tables import table_location
from tidemark.sources.tables import read_table
from tidemark.streaming import loads, sessions
from tests.compare import assert_same_rows, duck

CASES = [
    (loads.stream_session_file_loads, loads.STREAM_SESSION_FILE_LOADS_SQL),
    (loads.stream_quote_upserts, loads.STREAM_QUOTE_UPSERTS_SQL),
    (loads.stream_price_day_loads, loads.STREAM_PRICE_DAY_LOADS_SQL),
    (sessions.stream_session_summary, sessions.STREAM_SESSION_SUMMARY_SQL),
    (sessions.stream_daily_hit_counts, sessions.STREAM_DAILY_HIT_COUNTS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_ends_like_batch(spark, small_dir, fn, sql):
    assert_same_rows(fn(spark, small_dir), duck(small_dir), sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_ends_like_batch_odd(spark, odd_dir, fn, sql):
    assert_same_rows(fn(spark, odd_dir), duck(odd_dir), sql)


def _split(table_file: str, order: list[str], parts: int) -> tuple[str, list[str]]:
    """Write a table's rows, sorted by ``order``, as ``parts`` files in arrival
    order. Boundaries fall by row count, so one delivery can span two files."""
    t = pq.read_table(table_file).sort_by([(c, "ascending") for c in order])
    folder = tempfile.mkdtemp(prefix="tidemark-arrivals-")
    names = []
    step = -(-t.num_rows // parts)
    for i in range(parts):
        names.append(os.path.join(folder, f"part-{i:03d}.parquet"))
        pq.write_table(t.slice(i * step, step), names[-1] + ".tmp")
    return folder, names


def _arrive(names: list[str], upto: int) -> None:
    for i, name in enumerate(names[:upto]):
        if os.path.exists(name + ".tmp"):
            os.rename(name + ".tmp", name)
            os.utime(name, (1_700_000_000 + i, 1_700_000_000 + i))


def test_staged_files_survive_restarts(spark, small_dir):
    folder, names = _split(os.path.join(small_dir, "staged_csv_lines.parquet"),
                           ["staged_at", "file_name", "line_no"], 5)
    root = new_workspace(spark, "test-stream-restart")
    _arrive(names, 2)
    loads.stream_staged_files(spark, folder, root, max_files_per_trigger=1, pattern="*.parquet")
    _arrive(names, 5)
    loads.stream_staged_files(spark, folder, root, max_files_per_trigger=1, pattern="*.parquet")
    loads.stream_staged_files(spark, folder, root, max_files_per_trigger=1, pattern="*.parquet")
    assert_same_rows(loads.loaded_rows(spark, root), duck(small_dir),
                     loads.STREAM_SESSION_FILE_LOADS_SQL)
    # Of the second run's three batches, the first one's waiting lines are gone.
    pending = table_location(root, "state.staged_pending").removeprefix("file:")
    assert sorted(os.listdir(pending)) == [f"epoch={i}" for i in (0, 1, 3, 4)]


def test_quote_upserts_any_batching(spark, small_dir):
    folder, names = _split(os.path.join(small_dir, "quote_responses.parquet"),
                           ["requested_at", "response_id"], 4)
    root = new_workspace(spark, "test-stream-quotes")
    target = table_location(root, "raw_data.stock_data")
    loads.seed_tracked_prices(read_table(spark, small_dir, "price_history"), target)
    _arrive(names, 1)
    loads.stream_upserts(spark, folder, target, root, max_files_per_trigger=1, pattern="*.parquet")
    _arrive(names, 4)
    got = loads.stream_upserts(spark, folder, target, root, max_files_per_trigger=1,
                               pattern="*.parquet")
    assert_same_rows(got, duck(small_dir), loads.STREAM_QUOTE_UPSERTS_SQL)


def test_day_batches_late_runs(spark, small_dir):
    folder, names = _split(os.path.join(small_dir, "column_batches.parquet"),
                           ["fetched_at", "batch_id"], 3)
    root = new_workspace(spark, "test-stream-days")
    target = table_location(root, "raw_data.stock_price")
    _arrive(names, 3)
    got = loads.stream_day_batches(spark, folder, target, root, max_files_per_trigger=1,
                                   pattern="*.parquet")
    assert_same_rows(got, duck(small_dir), loads.STREAM_PRICE_DAY_LOADS_SQL)


def test_summary_revised_by_late_hits(spark, small_dir):
    from tidemark.plans.staging import seed_raw_tables
    folder, names = _split(os.path.join(small_dir, "staged_csv_lines.parquet"),
                           ["staged_at", "file_name", "line_no"], 4)
    root = new_workspace(spark, "test-stream-summary")
    seed_raw_tables(spark, small_dir, root)
    _arrive(names, 2)
    sessions.stream_summary(spark, folder, root, max_files_per_trigger=1, pattern="*.parquet", buckets=5)
    _arrive(names, 4)
    got = sessions.stream_summary(spark, folder, root, max_files_per_trigger=1,
                                  pattern="*.parquet")
    assert_same_rows(got, duck(small_dir), sessions.STREAM_SESSION_SUMMARY_SQL)
    # The number of buckets holds over restarts, and batches leave no copies of their lines.
    assert {r.bucket for r in spark.read.parquet(table_location(root, sessions.SUMMARY)).select("bucket").collect()} <= set(range(5))
    state = os.listdir(table_location(root, "state").removeprefix("file:"))
    assert not [name for name in state if "__staging" in name]


def test_load_new_files_runs_each_file_once(spark, tmp_path):
    from tidemark.streaming.runner import load_new_files
    folder = tmp_path / "in"
    folder.mkdir()
    seen = []
    schema = spark.createDataFrame([], "x int").schema
    import pyarrow as pa
    pq.write_table(pa.table({"x": pa.array([1, 2], pa.int32())}), str(folder / "a.parquet"))
    sink = lambda df, i: seen.extend(r.x for r in df.collect())
    load_new_files(spark, str(folder), schema, sink, str(tmp_path / "cp"), pattern="*.parquet")
    load_new_files(spark, str(folder), schema, sink, str(tmp_path / "cp"), pattern="*.parquet")
    assert sorted(seen) == [1, 2]
