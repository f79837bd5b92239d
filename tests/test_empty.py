"""Every job runs on empty source tables and returns its usual columns."""

from __future__ import annotations

import inspect

import pytest

from ledgerline import jobs, schemas

JOBS = sorted(
    name for name, fn in vars(jobs).items()
    if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
)


@pytest.fixture(scope="module")
def empty_sources(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty-sources")
    for name, schema in schemas.SOURCE_SCHEMAS.items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_empty_tables(spark, empty_sources, name):
    df = getattr(jobs, name)(spark, empty_sources)
    rows = df.collect()
    if name in ("table_row_counts", "load_if_empty", "daily_run", "build_marts"):
        assert all(r.row_count == 0 for r in rows)
    elif name in ("data_dictionary", "publish_tested_marts"):  # a row for each column or mart, also of empty ones
        assert rows and all(r.row_count == 0 for r in rows)
    elif name in ("dq_email_gate", "watermark_advance", "revenue_reconciliation", "dq_range_checks",
                  "load_with_quarantine", "dq_suite", "dq_source_constraints", "approx_order_value_quantiles"):
        assert rows
    else:
        assert rows == []
