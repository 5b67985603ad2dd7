"""Quote-table extraction on hand-made pages, one odd case per page (markup invented for the test)."""

import datetime as dt
import os

import pyarrow as pa

from quoteflow.operators import html_parser, html_tables
from quoteflow.plans import jobs, queries
from quoteflow.schemas import PLACEHOLDER_TEXT

TOP = (
    '<tr><th rowspan="2">Ngày</th><th colspan="2">Giá (nghìn VNĐ)</th><th rowspan="2">Thay đổi (%)</th>'
    '<th colspan="2">GD khớp lệnh</th><th colspan="2">GD thỏa thuận</th><th colspan="3">Giá trong phiên</th>'
    '<th rowspan="2"></th><th rowspan="2"></th></tr>'
)
BOTTOM = (
    "<tr><th>Đóng cửa</th><th>Điều chỉnh</th><th>Khối lượng</th><th>Giá trị</th><th>Khối lượng</th>"
    "<th>Giá trị</th><th>Mở cửa</th><th>Cao nhất</th><th>Thấp nhất</th></tr>"
)


def row(date, close="1,154.68", change="4.25(0.38 %)", blanks=True):
    cells = [date, close, close, change, "750,000,000", "15,000", "40", "900", "1,150.43", "1,156.20", "1,149.10"]
    if blanks:
        cells += ["", ""]
    return "<tr>" + "".join(f"<td>{c}</td>" for c in cells) + "</tr>"


def table(body, head=True, tid="owner-contents-table"):
    h = f"<thead>{TOP}{BOTTOM}</thead>" if head else TOP + BOTTOM
    return f'<table id="{tid}">{h}<tbody>{body}</tbody></table>'


EXPECTED_ROW = ["05/01/2024", "1154.68", "4.25(0.38 %)", "750000000", "15000", "40", "900", "1150.43", "1156.20", "1149.10"]

PAGES = {
    1: "<html><body>" + table(row("05/01/2024")) + "</body></html>",
    # Another table first, a table inside a script and a comment, no <thead>, omitted </td>, entities and <br>.
    2: (
        '<html><head><script>var t = "<table id=\\"owner-contents-table\\"><tr><td>x</td></tr></table>";</script></head>'
        '<body><!-- <table id="owner-contents-table"></table> --><table id="menu"><tr><td>a</td></tr></table>'
        + table(
            "<tr><td>05/01/2024<td>1,154.68<td>1,154.68<td>4.25(0.38&nbsp;%)<td><b>750,000,000</b><td>15,000<td>40<td>900"
            "<td>1,150.43<td>1,156<br>.20<td>1,149.10<td><td></tr>",
            head=False,
        )
        + "</body></html>"
    ),
    3: "<html>" + table('<tr><td colspan="13">Không có kết quả phù hợp</td></tr>') + "</html>",
    4: "<html><body><p>no table here</p></body></html>",
    5: None,
    6: "<html>" + table(row("05/01/2024").replace("</tr>", "<td>extra</td></tr>")) + "</html>",
    7: "<html>" + table("") + "</html>",
    # Body rowspan and a short row.
    8: "<html>" + table('<tr><td rowspan="2">05/01/2024</td>' + row("x")[len("<tr><td>x</td>") :] + "<tr><td>1</td><td>2</td></tr>") + "</html>",
    # Two tables with the id: the first wins; the page is never closed.
    9: "<html>" + table(row("06/01/2024")) + table(row("07/01/2024")) + '<table id="owner-contents-table"><tr><td>open',
}


def _pages(spark):
    return spark.createDataFrame([(k, "IDX", v) for k, v in PAGES.items()], "page_id long, index_code string, html string")


def test_find_table(spark):
    parsed = html_tables.read_pages(_pages(spark), markup=True)
    found = {r.page_id: (r.found, r.table_html) for r in html_tables.html_find_table(parsed).collect()}
    assert found[1][1] == table(row("05/01/2024"))
    assert found[4] == (False, None) and found[5] == (False, None)
    assert found[9][1] == table(row("06/01/2024"))
    assert found[2][1].startswith('<table id="owner-contents-table"><tr><th rowspan="2">')
    unclosed = spark.createDataFrame([(1, '<p><table id="owner-contents-table"><tr><td>x')], "page_id long, html string")
    (r,) = html_tables.html_find_table(html_tables.read_pages(unclosed, keep=["page_id"], markup=True)).collect()
    assert r.found and r.table_html == '<table id="owner-contents-table"><tr><td>x'


def test_extract_rows_and_rejects(spark):
    parsed = html_tables.read_pages(_pages(spark))
    rows = {}
    for r in html_tables.extract_rows(parsed).collect():
        rows.setdefault(r.page_id, []).append((r.row_idx, list(r)[2:]))
    assert rows[1] == [(0, EXPECTED_ROW)]
    # '<br>' inside a number becomes a space, so that cell is no longer a whole number and keeps its comma.
    assert rows[2] == [(0, EXPECTED_ROW[:8] + ["1,156 .20", "1149.10"])]
    assert rows[3] == [(0, [PLACEHOLDER_TEXT] * 10)]
    assert rows[9] == [(0, ["06/01/2024"] + EXPECTED_ROW[1:])]
    assert [r[1][0] for r in rows[8]] == ["05/01/2024", "05/01/2024"]
    # The short second row: the spanning date, then '1' as close and '2' in the dropped adjusted-price slot.
    assert rows[8][1][1] == ["05/01/2024", "1"] + [None] * 8
    rejects = {r.page_id: r.reason for r in html_tables.page_rejects(parsed).collect()}
    assert rejects == {4: "no_table", 5: "no_html", 6: "bad_width", 7: "no_rows"}


def test_rows_and_rejects_cover_every_page(spark, data_root):
    pages = spark.read.parquet(os.path.join(data_root, "sf0.01", "quote_pages.parquet"))
    parsed = html_tables.read_pages(pages)
    with_rows = {r.page_id for r in html_tables.extract_rows(parsed).select("page_id").distinct().collect()}
    rejected = {r.page_id for r in html_tables.page_rejects(parsed).collect()}
    all_ids = {r.page_id for r in pages.select("page_id").collect()}
    assert with_rows | rejected == all_ids and not (with_rows & rejected)


def test_columns_are_dropped_by_header_and_named_by_position(spark):
    rows = html_tables.upper_table(html_tables.html_table_rows(html_tables.read_pages(_pages(spark))))
    dropped = html_tables.drop_by_header(rows)
    found = {(r["page_id"], r["row_idx"]): (r["width"], r["cells"]) for r in dropped.collect()}
    # The adjusted price (third) and the two blank-headed columns go; a column beyond them stays.
    assert found[1, 0] == (10, ["05/01/2024", "1,154.68", "4.25(0.38 %)", "750,000,000", "15,000", "40", "900", "1,150.43", "1,156.20", "1,149.10"])
    assert found[6, 0] == (11, [*found[1, 0][1], "EXTRA"])
    named, rejects = html_tables.name_by_position(dropped)
    good = {(r["page_id"], r["row_idx"]): list(r)[2:] for r in named.collect()}
    assert good[1, 0] == EXPECTED_ROW and {k for k, v in found.items() if v[0] == 10} == good.keys()
    assert [tuple(r) for r in rejects.collect()] == [(6, "bad_width")]


def test_upper_cells_keeps_each_text_once(spark):
    found = html_tables.upper_cells(html_tables.html_table_rows(html_tables.read_pages(_pages(spark)))).collect()
    texts = {r["text"]: r["upper_text"] for r in found}
    assert len(texts) == len(found) and all(v == k.upper() for k, v in texts.items())
    assert texts["Giá (nghìn VNĐ)"] == "GIÁ (NGHÌN VNĐ)" and texts["Không có kết quả phù hợp"] == PLACEHOLDER_TEXT


def test_rows_outside_the_requested_range_are_left_out(spark):
    ranges = {1: "05/01/2024 - 05/01/2024", 2: "06/01/2024 - 09/01/2024", 3: "09/01/2024 - 01/01/2024", 4: "no range", 5: None}
    body = row("05/01/2024") + row("06/01/2024") + row("31/02/2024")
    pages = spark.createDataFrame([(k, v, table(body)) for k, v in ranges.items()], "page_id long, range_text string, html string")
    rows = html_tables.extract_rows(html_tables.read_pages(pages), keep=["range_text"])
    found = [(r["page_id"], r["row_idx"], r["recorded_date"]) for r in html_tables.filter_date_range(rows).collect()]
    assert sorted(found) == [(1, 0, dt.date(2024, 1, 5)), (2, 1, dt.date(2024, 1, 6))]


def test_snapshots_are_named_for_the_requested_date(spark, tmp_path):
    nothing = '<tr><td colspan="13">Không có kết quả phù hợp</td></tr>'
    scrapes = [(1, 9, "07/10/2023", row("07/10/2023")), (2, 12, "07/10/2023", nothing), (3, 9, "09/10/2023", row("05/01/2024"))]
    rows = [(k, "IDX", dt.datetime(2023, 10, 9, hour), f"{day} - {day}", table(body)) for k, hour, day, body in scrapes]
    pages = spark.createDataFrame(rows, "page_id long, index_code string, fetched_at timestamp, range_text string, html string")
    for _ in range(2):
        saved = jobs.write_snapshot(spark, pages, f"{tmp_path}/snapshots").collect()
        # The later fetch of a date replaces the earlier one, even without data.
        assert sorted((r["request_stamp"], r["request_date"], r["page_id"], r["RECORDED_DATE"]) for r in saved) == [
            ("07102023", dt.date(2023, 10, 7), 2, PLACEHOLDER_TEXT), ("09102023", dt.date(2023, 10, 9), 3, "05/01/2024")]


def _batches(pages: int, **options):
    """What the page reader hands on for one batch of equal pages, made up for the test."""
    html = "<html>" + table("".join(row("05/01/2024") for _ in range(20))) + "</html>"
    batch = pa.RecordBatch.from_pydict({"page_id": list(range(pages)), "html": [html] * pages})
    return list(html_parser.read_page_batches([batch], "owner-contents-table", ["page_id"], **options))


def test_rows_are_handed_on_in_batches_of_limited_size():
    out = _batches(2_000)
    assert sum(b.num_rows for b in out) == 2_000 * 21
    assert max(b.nbytes for b in out) < 3 * html_parser.BATCH_CHARACTERS


def test_status_rows_alone_give_the_same_rejects(spark):
    pages = [(1, "A", "<html>" + table(row("05/01/2024")) + "</html>"), (2, "A", None), (3, "A", "<html></html>"), (4, "A", table(row("05/01/2024", blanks=False)))]
    df = spark.createDataFrame(pages, "page_id long, index_code string, html string")
    status = html_tables.read_pages(df, rows=False)
    rejects = [sorted(map(tuple, html_tables.page_rejects(parsed).collect())) for parsed in (status, html_tables.read_pages(df))]
    assert status.count() == 4 and rejects[0] == rejects[1] and len(rejects[0]) >= 2


def _columns_read(df):
    return {c for c in ("page_id", "index_code", "fetched_at", "range_text", "html") if f"{c}:" in df._jdf.queryExecution().executedPlan().toString().split("ReadSchema: ")[1]}


def test_dropping_columns_reads_ids_and_pages_only(spark, tmp_path):
    _pages_table(spark, tmp_path)
    assert _columns_read(queries.drop_by_header_query(spark, str(tmp_path))) == {"page_id", "html"}


def _pages_table(spark, folder):
    page = (1, "A", dt.datetime(2024, 1, 5), "05/01/2024 - 05/01/2024", "<html>" + table(row("05/01/2024")) + "</html>")
    spark.createDataFrame([page], "page_id long, index_code string, fetched_at timestamp, range_text string, html string").write.parquet(f"{folder}/quote_pages.parquet")


def test_found_tables_come_without_their_rows():
    out = _batches(2_000, markup=True, body_rows=False)
    assert sum(b.num_rows for b in out) == 2_000
    assert max(b.nbytes for b in out) < 3 * html_parser.BATCH_CHARACTERS


def test_named_rows_need_ids_and_pages_only(spark, tmp_path):
    _pages_table(spark, tmp_path)
    named = queries.name_by_position_query(spark, str(tmp_path))
    assert _columns_read(named) == {"page_id", "html"}
    assert [list(r)[2:] for r in named.collect()] == [EXPECTED_ROW]
