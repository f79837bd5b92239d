"""The command line runs a job on a source folder and prints its rows."""

from __future__ import annotations

import contextlib
import io

import pytest

from ledgerline.__main__ import _job_names, main
from tests.conftest import data_dir


def test_cli_lists_every_job():
    names = _job_names()
    assert "dm_sales_daily" in names and "stream_late_arrivals" in names
    assert not any(n.startswith("_") for n in names)


def test_cli_prints_a_mart(spark):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        main(["dm_sales_by_category", data_dir("sf0.001"), "--show", "3"])
    text = out.getvalue()
    assert "total_qty_sold" in text and "only showing top 3 rows" in text


def test_loads_continue_from_the_stored_cursor(spark, warehouse):
    from ledgerline.plans.store import TableStore

    store = TableStore(spark, warehouse)
    run = ["incremental_load_orders", data_dir("sf0.001"), "--warehouse", warehouse]
    main([*run, "--start-cursor", "2026-12-01 00:00:00"])
    loaded, cursor = store.raw_orders().count(), store.read_cursor()
    main(run)
    assert loaded and (store.raw_orders().count(), store.read_cursor()) == (loaded, cursor)


def test_an_option_that_the_job_lacks_is_refused():
    with pytest.raises(SystemExit):
        main(["stg_orders", "unused", "--warehouse", "unused"])
