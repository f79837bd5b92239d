"""Set-based jobs against literal, step-by-step Python versions on random inputs.

Every row here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions import ascii_lower, clean_email, strip_spaces, whole_second
from ledgerline.operators import cursor
from ledgerline.streaming.late import batch_report

BASE = dt.datetime(2026, 7, 1)


def random_extracts(seed: int, n_orders: int = 40, n_batches: int = 8):
    """Extract rows with ties, late arrivals, copies and changing statuses."""
    rnd = random.Random(seed)
    rows = []
    for order_id in range(1, n_orders + 1):
        ts = BASE + dt.timedelta(hours=rnd.randint(0, 24 * n_batches), microseconds=rnd.choice([0, 500000]))
        first = rnd.randint(0, n_batches - 1)
        for version, batch in enumerate(sorted({first, rnd.randint(first, n_batches - 1)})):
            status = rnd.choice(["new", "paid", "PAID", None, "cancelled"])
            extracted = BASE + dt.timedelta(days=batch, hours=2, minutes=version)
            row = (order_id, rnd.randint(1, 5), ts, status, extracted, 20260701 + batch)
            rows.append(row)
            if rnd.random() < 0.2:
                rows.append(row)
    if rows:
        tie = rows[0]
        rows.append((999, 1, tie[2], "new", tie[4], tie[5]))
    return rows


def replay_by_hand(rows):
    """The daily load, literally: batch by batch with a strict cursor."""
    cursor_value = dt.datetime(1970, 1, 1)
    loaded = {}
    for batch in sorted({r[5] for r in rows}):
        candidates = [r for r in rows if r[5] == batch and r[2] > cursor_value]
        best = {}
        for r in candidates:
            if r[0] not in best or r[4] > best[r[0]][4]:
                best[r[0]] = r
        for order_id, r in best.items():
            loaded.setdefault(order_id, r)
        if candidates:
            cursor_value = max(r[2] for r in candidates)
    return loaded


@pytest.mark.parametrize("seed", range(6))
def test_replay_matches_the_day_by_day_load(spark, seed):
    rows = random_extracts(seed)
    extracts = spark.createDataFrame(rows, schemas.ORDER_EXTRACTS)
    loaded, _ = cursor.replay_cursor_load(extracts)
    got = {r.order_id: (r.customer_id, r.order_ts, r.status, r.batch_id) for r in loaded.collect()}
    want = {k: (r[1], r[2], r[3], r[5]) for k, r in replay_by_hand(rows).items()}
    assert got == want
    missed = {r.order_id for r in cursor.missed_orders(extracts, cursor.batch_cursors(extracts)).collect()}
    assert missed == {r[0] for r in rows} - set(want)


@pytest.mark.parametrize("seed", range(4))
def test_late_rows_match_a_running_maximum(spark, seed):
    rows = random_extracts(seed)
    batches = sorted({r[5] for r in rows})
    want, seen_max = {}, None
    for b in batches:
        mine = [r for r in rows if r[5] == b]
        late = sum(1 for r in mine if seen_max is not None and r[2] < seen_max)
        want[b] = (len(mine), len({r[0] for r in mine}), late, max(r[2] for r in mine))
        seen_max = max(seen_max or mine[0][2], max(r[2] for r in mine))
    log = spark.createDataFrame(rows, schemas.ORDER_EXTRACTS).select("batch_id", "order_id", "order_ts")
    got = {r.batch_id: (r.n_rows, r.n_orders, r.late_rows, r.max_order_ts)
           for r in batch_report(log).collect()}
    assert got == want


text = st.text(alphabet=st.sampled_from(list(" \tAaZzÉéØ@.x-1")), max_size=12)


@settings(max_examples=25, deadline=None)
@given(values=st.lists(text, min_size=1, max_size=20))
def test_cleaning_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(strip_spaces("s").alias("a"), ascii_lower("s").alias("b"),
                    clean_email("s").alias("c")).collect()
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    table = str.maketrans(upper, lower)
    for v, r in zip(values, got):
        assert r.a == v.strip(" ")
        assert r.b == v.translate(table)
        assert r.c == v.strip(" ").translate(table)


@settings(max_examples=25, deadline=None)
@given(stamps=st.lists(st.datetimes(min_value=dt.datetime(1900, 1, 1),
                                    max_value=dt.datetime(2100, 1, 1)), min_size=1, max_size=20))
def test_whole_second_truncates(spark, stamps):
    df = spark.createDataFrame([(t,) for t in stamps], "t timestamp_ntz")
    got = [r[0] for r in df.select(whole_second(F.col("t"))).collect()]
    assert got == [t.replace(microsecond=0) for t in stamps]
