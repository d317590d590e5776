import pytest

from tidemark.__main__ import resolve
from tidemark.plans import sessions
from tidemark.streaming import loads


def test_resolve_finds_plans_and_streams():
    assert resolve("sessions.session_summary") is sessions.session_summary
    assert resolve("loads.stream_quote_upserts") is loads.stream_quote_upserts


def test_resolve_rejects_unknown_names():
    with pytest.raises(SystemExit):
        resolve("sessions.no_such_query")
