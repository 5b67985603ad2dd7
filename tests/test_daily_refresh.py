"""The daily run against a direct Python version over the same pages and warehouse rows."""

import datetime as dt
import os
import tempfile

from quoteflow.operators import html_tables
from quoteflow.operators.clean import clean_quotes
from quoteflow.plans import jobs
from quoteflow.schemas import WAREHOUSE_COLUMNS, WAREHOUSE_SCHEMA

from .compare import diff, same_multiset


def _day(text):
    try:
        return dt.datetime.strptime(text, "%d/%m/%Y").date() if len(text) == 10 else None
    except ValueError:
        return None


def test_daily_refresh_matches_direct_version(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    pages = spark.read.parquet(os.path.join(folder, "quote_pages.parquet"))
    history = spark.read.parquet(os.path.join(folder, "index_history.parquet"))

    meta = [(r.page_id, r.index_code, r.fetched_at, r.range_text) for r in pages.select("page_id", "index_code", "fetched_at", "range_text").collect()]
    one_day = [(_day(rt[:10]), rt) for _, _, _, rt in meta if rt and len(rt) == 23 and rt[:10] == rt[13:] and rt[10:13] == " - " and _day(rt[:10])]
    b = max(d for d, _ in one_day)
    wanted = f"{b:%d/%m/%Y} - {b:%d/%m/%Y}"
    readable = {r.page_id for r in html_tables.extract_rows(html_tables.read_pages(pages)).select("page_id").distinct().collect()}
    latest = {}
    for pid, code, fetched, rt in meta:
        if rt == wanted and pid in readable and (code not in latest or (fetched, pid) > latest[code]):
            latest[code] = (fetched, pid)
    chosen = {pid for _, pid in latest.values()}
    rows = html_tables.extract_rows(html_tables.read_pages(pages.where(pages.page_id.isin(list(chosen)))), keep=["index_code"])
    accepted = [tuple(r[c] for c in WAREHOUSE_COLUMNS) for r in clean_quotes(rows).collect() if r.RECORDED_DATE == b]
    base = [tuple(r) for r in history.select(*WAREHOUSE_COLUMNS).collect()]
    want = [r for r in base if not (r[0] in latest and r[1] == b)] + accepted

    work = tempfile.mkdtemp(prefix="daily-")
    jobs.seed_warehouse(history, f"{work}/wh")
    out, _, _, resolved = jobs.daily_refresh(spark, pages, f"{work}/wh", work)
    assert resolved == b
    got = [tuple(r) for r in out.collect()]
    assert same_multiset(got, want), diff(got, want)


def _page(page_id, hour, body):
    """A fetched quote page made up for these tests."""
    head = "<thead><tr>" + "<th>x</th>" * 10 + "</tr></thead>"
    html = f"<table id='owner-contents-table'>{head}<tbody>{body}</tbody></table>" if body else "<p>Error</p>"
    return (page_id, "A", dt.datetime(2024, 1, 5, hour, tzinfo=dt.timezone.utc), "05/01/2024 - 05/01/2024", html)


def test_page_without_rows_hides_no_earlier_one(spark, tmp_path):
    row = "<tr><td>05/01/2024</td>" + "<td>7</td>" * 9 + "</tr>"
    nothing = "<tr><td colspan='10'>Không có kết quả phù hợp</td></tr>"
    history = spark.createDataFrame([("A", dt.date(2024, 1, 5), *([1.0] * 10)), ("A", None, *([2.0] * 10))], WAREHOUSE_SCHEMA)
    schema = "page_id long, index_code string, fetched_at timestamp, range_text string, html string"
    for name, pages, scores in [
        ("error", [_page(1, 9, row), _page(2, 15, "")], [2.0, 7.0]),
        ("closed", [_page(1, 9, row), _page(2, 15, nothing)], [2.0]),
        ("lost", [_page(2, 15, "")], [1.0, 2.0]),
    ]:
        jobs.seed_warehouse(history, f"{tmp_path}/{name}/wh")
        out, _, rejects, _ = jobs.daily_refresh(spark, spark.createDataFrame(pages, schema), f"{tmp_path}/{name}/wh", f"{tmp_path}/{name}")
        assert sorted(r["INDEX_SCORE"] for r in out.collect()) == scores, name
        assert rejects.count() == (name != "closed")
