"""Property checks on generated inputs (few examples each: every one runs Spark)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from ledgerflow.plans.audit import message_chunks

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=60)


@SETTINGS
@given(messages=st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=6),
       size=st.integers(min_value=1, max_value=9))
def test_chunks_rejoin_to_the_message(spark, messages, size):
    rows = [(i, dt.datetime(2018, 1, 1), "s", None, m) for i, m in enumerate(messages)]
    df = spark.createDataFrame(
        rows, "message_id long, logged_at timestamp_ntz, source string, message_type int, message string")
    pieces = {}
    for r in message_chunks(df, size).collect():
        assert 1 <= len(r["message"]) <= size
        pieces.setdefault(r["message_id"], []).append((r["chunk_no"], r["message"]))
    for i, m in enumerate(messages):
        if not m:
            assert i not in pieces
        else:
            parts = sorted(pieces[i])
            assert [n for n, _ in parts] == list(range(1, len(parts) + 1))
            assert "".join(p for _, p in parts) == m


VALUES = st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))
