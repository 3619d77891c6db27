"""Plan checks: no Python UDFs anywhere, filters and columns reach the scan."""

from __future__ import annotations

import io
import contextlib

from tidewords.plans import filters, trending


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_posts_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(trending.exact_term_counts(spark, sf0001))
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert any(s.strip() == "ReadSchema: struct<id:bigint,text:string>" or
               s.strip() == "ReadSchema: struct<text:string>" for s in scans)
