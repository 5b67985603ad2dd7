"""Raw files read by day: missing days, wrong headers and text that CSV has to quote."""

import datetime as dt

import pytest

from quoteflow.operators.raw_zone import current_raw_zone
from quoteflow.plans import jobs
from quoteflow.schemas import RAW_COLUMNS
from quoteflow.sources import raw_files

D1, D2 = dt.date(2024, 1, 5), dt.date(2024, 1, 6)
HEADER = ",".join(RAW_COLUMNS)


@pytest.fixture
def catalog(spark):
    return spark.createDataFrame([("A", "stg_a/"), ("B", "stg b+ü/"), ("A2", "stg_a/")], "index_code string, raw_prefix string")


def _write(root, key, text):
    path = root / key
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(text.encode())


def test_text_survives_and_missing_days_are_listed(spark, catalog, tmp_path):
    _write(tmp_path, "stg_a/20240105.csv", f'{HEADER}\n"05/01/2024"," 1,5 ","a ""b""\r\nc\\",,"",x y ,7,8,9,10\n05/01/2024,2,,,,,,,,\n')
    _write(tmp_path, "stg b+ü/20240106.csv", f"{HEADER}\n")
    # Not asked for, so its header doesn't matter.
    _write(tmp_path, "stg_a/20240107.csv", "wrong\n")
    lines, missing = raw_files.scan_days(spark, str(tmp_path), catalog, D1, D2)
    first = ("05/01/2024", " 1,5 ", 'a "b"\r\nc\\', None, None, "x y ", "7", "8", "9", "10")
    second = ("05/01/2024", "2", *[None] * 8)
    found = sorted((tuple(r) for r in lines.collect()), key=str)
    assert found == sorted(((code, D1, *row) for code in ("A", "A2") for row in (first, second)), key=str)
    assert {tuple(r) for r in missing.collect()} == {("A", D2), ("A2", D2), ("B", D1)}
    with pytest.raises(raw_files.MissingFilesError, match="3 requested days .* A2? 2024-01|3 requested days .* B 2024-01-05"):
        raw_files.scan_days(spark, f"file://{tmp_path}", catalog, D1, D2, on_missing="fail")


@pytest.mark.parametrize("header", [
    HEADER.replace("CLOSE_PRICE", "CLOSE"), ",".join([RAW_COLUMNS[1], RAW_COLUMNS[0], *RAW_COLUMNS[2:]]), f"{HEADER},MORE", ",".join(RAW_COLUMNS[:-1])])
def test_wrong_headers_fail_the_job(spark, catalog, tmp_path, header):
    _write(tmp_path, "stg_a/20240105.csv", f"{HEADER}\n{',' * 9}\n")
    _write(tmp_path, "stg_a/20240106.csv", f"{header}\n{',' * header.count(',')}\n")
    lines, _ = raw_files.scan_days(spark, str(tmp_path), catalog, D1, D2)
    with pytest.raises(Exception, match="(?i)header|FAILED_READ_FILE"):
        lines.select("index_code").collect()


def test_empty_files_and_empty_windows(spark, catalog, tmp_path):
    _write(tmp_path, "stg_a/20240105.csv", "")
    for start, end in ((D1, D1), (D2, D1)):
        lines, missing = raw_files.scan_days(spark, str(tmp_path), catalog, start, end)
        assert lines.count() == 0 and missing.count() == (3 if start == end else 0)


def test_landed_text_keeps_line_breaks(spark, tmp_path):
    cells = ["05/01/2024", 'a\nb "c"\r\n', " x,", *["1"] * 7]
    columns = "object_key string, landed_at timestamp, line_no int, index_code string, " + ", ".join(f"{c} string" for c in RAW_COLUMNS)
    landed = spark.createDataFrame([("a/20240105.csv", dt.datetime(2024, 1, 6), 1, "A", *cells)], columns)
    out, _ = jobs.land_raw(spark, landed, f"{tmp_path}/raw")
    assert [tuple(r)[4:] for r in out.collect()] == [tuple(cells)] == [tuple(r)[4:] for r in current_raw_zone(landed).collect()]


def test_the_driver_holds_no_list_of_files(spark, catalog, tmp_path):
    days = [D1 + dt.timedelta(n) for n in range(60)]
    for day in days:
        _write(tmp_path, f"stg_a/{day:%Y%m%d}.csv", f"{HEADER}\n{day:%d/%m/%Y}{',' * 9}\n")
    lines, _ = raw_files.scan_days(spark, str(tmp_path), catalog.where("index_code = 'A'"), days[0], days[-1])
    assert lines.count() == 60 and not lines.inputFiles()
