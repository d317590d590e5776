"""Which response bodies count as usable, and what their entries hold."""

import pytest

from tidemark.sources import quotes

SERIES = '"Time Series (Daily)"'
DAY = '"2024-01-02": {"1. open": "1.50", "5. volume": 7}'
OPENED = [("2024-01-02", "1.50", "7")]


def responses(spark, body, status=200):
    return spark.createDataFrame([(1, "AAAA", status, body)],
                                 "response_id long, symbol string, status int, body string")


# All bodies are made up for the test.
@pytest.mark.parametrize("body, entries", [
    (f'{{{SERIES}: {{{DAY}}}}}', OPENED),
    (f'{{"Note": 1, "Note": 2, {SERIES}: {{{DAY}}}}}', OPENED),
    (f'{{{SERIES}: {{"2024-01-03": "closed", {DAY}}}}}', [("2024-01-03", None, None), *OPENED]),
    (f'{{{SERIES}: {{}}}}\n', []),
])
def test_usable_bodies(spark, body, entries):
    got = quotes.parse_daily_series(responses(spark, body)).orderBy("pos").collect()
    assert [(r.date, r.open, r.volume) for r in got] == entries
    assert quotes.failed_responses(responses(spark, body)).isEmpty()


@pytest.mark.parametrize("body, reason", [
    (f'{{{SERIES}: {{{DAY}}}}} and more', "not_json"),
    (f'{{{SERIES}: {{{DAY}', "not_json"),
    (f'{{{SERIES}: {{}}}}, {{}}', "not_json"),
    ("{'a': 1}", "not_json"), ("", "not_json"), (None, "not_json"), ("<html>", "not_json"),
    ("[1]", "no_series"), ("12", "no_series"), ("null", "no_series"), ('{"Information": "later"}', "no_series"),
    (f'{{{SERIES}: [1]}}', "no_series"), (f'{{{SERIES}: "text"}}', "no_series"),
])
def test_unusable_bodies(spark, body, reason):
    assert [r.reason for r in quotes.failed_responses(responses(spark, body)).collect()] == [reason]
    assert quotes.parse_daily_series(responses(spark, body)).isEmpty()


def test_status_comes_first(spark):
    assert [r.reason for r in quotes.failed_responses(responses(spark, "<html>", 500)).collect()] == ["status"]


def test_filters_do_not_parse_bodies_again(spark):
    plan = quotes.parse_daily_series(responses(spark, "{}"))._jdf.queryExecution().optimizedPlan().toString()
    assert "from_json" in plan
    assert not [line for line in plan.splitlines() if "Filter" in line and "from_json" in line]
