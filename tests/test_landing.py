"""Landing extracted rows: the latest fetch wins per (index, day), reruns give the same zone."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from quoteflow.plans import jobs
from quoteflow.schemas import RAW_COLUMNS

from .test_html_tables import row, table


def _pages(spark):
    # Markup made up for the test: two fetches of the same day, the later one corrected.
    early = "<html>" + table(row("05/01/2024", close="1,000.00") + row("04/01/2024", close="990.00")) + "</html>"
    late = "<html>" + table(row("05/01/2024", close="1,001.00")) + "</html>"
    empty = "<html>" + table('<tr><td colspan="13">Không có kết quả phù hợp</td></tr>') + "</html>"
    utc = dt.timezone.utc
    return spark.createDataFrame(
        [
            (1, "IDX", dt.datetime(2024, 1, 5, 9, tzinfo=utc), "04/01/2024 - 05/01/2024", early),
            (2, "IDX", dt.datetime(2024, 1, 5, 15, tzinfo=utc), "05/01/2024 - 05/01/2024", late),
            (3, "IDX", dt.datetime(2024, 1, 6, 9, tzinfo=utc), "06/01/2024 - 06/01/2024", empty),
        ],
        "page_id long, index_code string, fetched_at timestamp, range_text string, html string",
    )


def test_latest_fetch_wins_and_reruns_are_stable(spark):
    root = tempfile.mkdtemp(prefix="raw-") + "/zone"
    for _ in range(2):
        zone, row_rejects, page_rejects = jobs.extract_and_land(spark, _pages(spark), root)
        got = sorted((r.batch_date, r.page_id, r.row_idx, r.CLOSE_PRICE) for r in zone.collect())
        assert got == [(dt.date(2024, 1, 4), 1, 1, "990.00"), (dt.date(2024, 1, 5), 2, 0, "1001.00")]
        assert [r.page_id for r in row_rejects.collect()] == [3]
        assert page_rejects.count() == 0


def _driver_lists_no_files(df):
    """Whether the plan leaves listing the many small files of a zone to its tasks."""
    return not any(f.endswith(".csv") for f in df.inputFiles())


def test_landed_pages_are_read_by_tasks(spark, tmp_path):
    zone, _, _ = jobs.extract_and_land(spark, _pages(spark), f"{tmp_path}/zone")
    assert zone.count() == 2 and _driver_lists_no_files(zone)


def test_relanded_days_are_read_by_tasks(spark, tmp_path):
    columns = "object_key string, landed_at timestamp, line_no int, index_code string, " + ", ".join(f"{c} string" for c in RAW_COLUMNS)
    row = ("a/20240105.csv", dt.datetime(2024, 1, 6), 1, "A", "05/01/2024", *["1"] * 9)
    zone, _ = jobs.land_raw(spark, spark.createDataFrame([row], columns), f"{tmp_path}/zone")
    assert [tuple(r)[4:] for r in zone.collect()] == [row[4:]] and _driver_lists_no_files(zone)


def test_snapshots_are_read_by_tasks_and_keep_empty_stamps(spark, tmp_path):
    pages = _pages(spark).withColumn("range_text", F.when(F.col("page_id") == 2, "").otherwise(F.col("range_text")))
    snapshots = jobs.write_snapshot(spark, pages, f"{tmp_path}/snapshots")
    assert {(r.page_id, r.request_stamp) for r in snapshots.collect()} == {(1, "04012024"), (2, ""), (3, "06012024")}
    assert _driver_lists_no_files(snapshots)


def test_landed_payloads_are_read_by_tasks(spark, tmp_path):
    # A payload made up for the test.
    payload = '{"RECORDED_DATE": {"0": "05/01/2024"}, "CLOSE_PRICE": {"0": "7"}}'
    sent = spark.createDataFrame([(1, "A", dt.datetime(2024, 1, 6), 200, payload)], "payload_id long, index_code string, requested_at timestamp, http_status int, payload string")
    landed, _ = jobs.land_payloads(spark, sent, f"{tmp_path}/zone")
    assert [(r.object_key, r.CLOSE_PRICE) for r in landed.collect()] == [("stg_a_history/20240105.csv", "7")]
    assert _driver_lists_no_files(landed)
