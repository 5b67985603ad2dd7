"""The set-based replay of load requests equals applying the requests one by one."""

import datetime as dt
import os
import zoneinfo
from collections import defaultdict

import pytest

from quoteflow.operators import load_requests
from quoteflow.operators.clean import clean_quotes
from quoteflow.schemas import WAREHOUSE_COLUMNS

from .compare import diff, same_multiset


def _file_day(key):
    name = key.rsplit("/", 1)[-1]
    stem = name[:-4] if name.endswith(".csv") else name
    if len(stem) == 8 and stem.isdigit():
        try:
            return dt.datetime.strptime(stem, "%Y%m%d").date()
        except ValueError:
            return None
    return None


def sequential_replay(runs, lines, history, catalog_codes, refused=None):
    table = list(history)
    refused = refused if refused is not None else set()
    by_key = defaultdict(list)
    for ln in lines:
        by_key[ln["object_key"]].append(ln)
    utc = dt.timezone.utc
    for run in sorted(runs, key=lambda r: (r["requested_at"], r["run_id"])):
        try:
            bd = run["requested_at"].replace(tzinfo=utc).astimezone(zoneinfo.ZoneInfo(run["time_zone"])).date()
        except (zoneinfo.ZoneInfoNotFoundError, ValueError):
            bd = None
        s, e = run["start_date"] or bd, run["end_date"] or bd
        if s is None or e is None or s > e:
            continue
        days = [s + dt.timedelta(days=i) for i in range((e - s).days + 1)]
        indices = [run["index_code"]] if run["index_code"] is not None else list(catalog_codes)
        visible = defaultdict(list)  # (index, day) -> lines of visible versions
        for key, key_lines in by_key.items():
            day = _file_day(key)
            if day is None or day < s or day > e:
                continue
            seen = [ln["landed_at"] for ln in key_lines if ln["landed_at"] <= run["requested_at"]]
            if not seen:
                continue
            latest = max(seen)
            for ln in key_lines:
                if ln["landed_at"] == latest and ln["index_code"] in indices:
                    visible[(ln["index_code"], day)].append(ln)
        missing = [(i, d) for i in indices for d in days if (i, d) not in visible]
        if missing and run["on_missing"] == "fail":
            refused.add(run["run_id"])
            continue
        for (i, d), lns in visible.items():
            table = [r for r in table if not (r[0] == i and r[1] == d)]
            table += [tuple(ln[c] for c in WAREHOUSE_COLUMNS) for ln in lns if ln["RECORDED_DATE"] == d]
    return table




@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_replay_equals_sequential(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")

    def read(t):
        return spark.read.parquet(os.path.join(folder, f"{t}.parquet"))

    runs, landed, history, catalog = read("load_runs"), read("landed_quotes"), read("index_history"), read("index_catalog")
    final, outcome = load_requests.replay_load_runs(spark, runs, landed, history, catalog)
    got = [tuple(r) for r in final.collect()]
    refused = set()
    want = sequential_replay(
        [r.asDict() for r in runs.collect()],
        [r.asDict() for r in clean_quotes(landed).collect()],
        [tuple(r) for r in history.select(*WAREHOUSE_COLUMNS).collect()],
        [r.index_code for r in catalog.collect()],
        refused,
    )
    assert same_multiset(got, want), diff(got, want)
    outcomes = {r.run_id: r.outcome for r in outcome.collect()}
    assert len(outcomes) == runs.count()
    assert {k for k, v in outcomes.items() if v == "refused"} == refused


def test_requests_for_every_index_meet_each_catalogued_one_once(spark):
    catalog = spark.createDataFrame([(f"I{i}", "b", f"i{i}/") for i in range(100)], "index_code string, bucket string, raw_prefix string")
    runs = spark.createDataFrame([(1, None), (2, "I7"), (3, "unknown"), (4, ""), (5, None)], "run_id long, index_code string")
    found = [(r["run_id"], r["index_code"]) for r in load_requests.covered_catalog_indices(runs, catalog).collect()]
    assert sorted(found) == sorted([(n, f"I{i}") for n in (1, 5) for i in range(100)] + [(2, "I7")])


def test_requests_for_every_index_are_counted_by_day_not_by_index(spark):
    day, noon = dt.date(2024, 1, 5), dt.datetime(2024, 1, 5, 12)
    codes = [f"I{i}" for i in range(50)]
    # Half of the indices land at noon, the others later.
    landings = [(c, day, noon if i % 2 else noon + dt.timedelta(hours=1)) for i, c in enumerate(codes)]
    firsts = spark.createDataFrame([*landings, ("other", day, noon)], "index_code string, day date, first_landed timestamp")
    catalog = spark.createDataFrame([(c,) for c in codes], "index_code string")
    runs = [(1, None, noon), (2, "I1", noon), (3, "I2", noon), (4, "other", noon), (5, None, noon + dt.timedelta(hours=2))]
    resolved = spark.createDataFrame([(n, c, at, "skip", day, day) for n, c, at in runs],
                                     "run_id long, index_code string, requested_at timestamp, on_missing string, window_start date, window_end date")
    found = load_requests._run_days(resolved, catalog, firsts).collect()
    assert sorted((r.run_id, r.covered, r.seen) for r in found) == [(1, 50, 25), (2, 1, 1), (3, 1, 0), (4, 1, 1), (5, 50, 50)]
