"""The incremental load stream over a real landing folder (made-up files)."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from tests.golden import ROWS, RUN_TS
from vitrine.config import CleaningConfig
from vitrine.sources.raw import spread_lines
from vitrine.sources.store import ListingStore
from vitrine.streaming import landing as L

FIELDS = ("name", "brand", "seller", "reviews_rating_number", "sales_bucket", "old_money", "new_money")


def _write(folder, name, rows, start):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as out:
        for i, row in enumerate(rows):
            rec = dict(zip(FIELDS, row))
            rec["url"] = f"u{start + i}"
            out.write(json.dumps(rec, ensure_ascii=False) + "\n")


def _arrive(spark, folder, names, day):
    when = dt.datetime(2024, 1, day, 12)
    rows = [(n, 1, when, when, 0) for n in names]
    spark.createDataFrame(rows, L.ARRIVAL).coalesce(1).write.mode("append").parquet(folder)


def test_stream_loads_each_file_once_per_day(spark):
    base = tempfile.mkdtemp(prefix="landing-")
    raw, arrivals = f"{base}/raw", f"{base}/arrivals"
    os.makedirs(raw)
    store = ListingStore(spark, f"{base}/store")
    store.register(spark.createDataFrame([("notebooks_20231231_0000.jsonl",)], "source_file string"))
    stream = L.landing_stream(spark, arrivals, base, store)
    lines_of = L.lines_from_folder(spark, raw)
    config = CleaningConfig(run_ts=RUN_TS)

    _write(raw, "notebooks_20240101_0900.jsonl", ROWS[:10], 1)
    _write(raw, "notebooks_20231231_0000.jsonl", ROWS[:3], 100)  # already loaded earlier
    open(os.path.join(raw, "notebooks_20240101_1000.jsonl"), "w").close()  # empty file
    _arrive(spark, arrivals, ["notebooks_20240101_0900.jsonl", "notebooks_20240101_1000.jsonl",
                              "notebooks_20231231_0000.jsonl", "notebooks_20240101_1100.jsonl.tmp"], 1)
    L.run_landing_stream(spark, stream, lines_of, config=config)
    assert sorted(r._source for r in L.stream_output(spark, stream).collect()) == ["u1", "u2", "u3", "u4"]

    # a rerun with nothing new changes nothing
    L.run_landing_stream(spark, stream, lines_of, config=config)
    assert L.stream_output(spark, stream).count() == 4

    # the next day's file is cleaned on its own (its duplicates of day 1 stay)
    _write(raw, "notebooks_20240102_0900.jsonl", ROWS[10:], 11)
    _arrive(spark, arrivals, ["notebooks_20240102_0900.jsonl"], 2)
    L.run_landing_stream(spark, stream, lines_of, config=config)
    urls = sorted(r._source for r in L.stream_output(spark, stream).collect())
    assert urls == ["u1", "u11", "u12", "u13", "u14", "u2", "u3", "u4"]

    registered = sorted(r.source_file for r in store.read_manifest().collect())
    assert registered == ["notebooks_20231231_0000.jsonl", "notebooks_20240101_0900.jsonl",
                          "notebooks_20240101_1000.jsonl", "notebooks_20240102_0900.jsonl"]
    kpis = L.stream_kpis(spark, stream).first()
    assert kpis.total_listings == 8


def test_replayed_batch_writes_its_rows_once(spark):
    base = tempfile.mkdtemp(prefix="replay-")
    raw = f"{base}/raw"
    os.makedirs(raw)
    _write(raw, "notebooks_20240101_0900.jsonl", ROWS[:10], 1)
    stream = L.landing_stream(spark, f"{base}/arrivals", base, ListingStore(spark, f"{base}/store"))
    process = L.batch_processor(spark, stream, L.lines_from_folder(spark, raw), config=CleaningConfig(run_ts=RUN_TS))
    batch = spark.createDataFrame(
        [("notebooks_20240101_0900.jsonl", 1, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1), 10)], L.ARRIVAL)
    process(batch, 0)
    process(batch, 0)  # the same batch again, as after a failure
    assert sorted(r._source for r in L.stream_output(spark, stream).collect()) == ["u1", "u2", "u3", "u4"]
    assert L.stream_kpis(spark, stream).first().total_listings == 4


def test_batch_failing_midway_is_completed_by_its_replay(spark, monkeypatch):
    base = tempfile.mkdtemp(prefix="crash-")
    raw = f"{base}/raw"
    os.makedirs(raw)
    _write(raw, "notebooks_20240101_0900.jsonl", ROWS[:10], 1)
    store = ListingStore(spark, f"{base}/store")
    stream = L.landing_stream(spark, f"{base}/arrivals", base, store)
    process = L.batch_processor(spark, stream, L.lines_from_folder(spark, raw), config=CleaningConfig(run_ts=RUN_TS))
    batch = spark.createDataFrame(
        [("notebooks_20240101_0900.jsonl", 1, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1), 10)], L.ARRIVAL)
    real = L.batch_kpi_parts

    def fail(*args):
        raise OSError("executor lost")

    monkeypatch.setattr(L, "batch_kpi_parts", fail)
    try:
        process(batch, 3)
    except OSError:
        pass
    assert store.read_manifest().count() == 0
    monkeypatch.setattr(L, "batch_kpi_parts", real)
    process(batch, 3)
    assert sorted(r._source for r in L.stream_output(spark, stream).collect()) == ["u1", "u2", "u3", "u4"]
    assert [r.source_file for r in store.read_manifest().collect()] == ["notebooks_20240101_0900.jsonl"]


def test_backlog_split_into_batches(spark):
    base = tempfile.mkdtemp(prefix="backlog-")
    raw, arrivals = f"{base}/raw", f"{base}/arrivals"
    os.makedirs(raw)
    _write(raw, "notebooks_20240101_0900.jsonl", ROWS[:10], 1)
    _write(raw, "notebooks_20240102_0900.jsonl", ROWS[10:], 11)
    _arrive(spark, arrivals, ["notebooks_20240101_0900.jsonl"], 1)
    _arrive(spark, arrivals, ["notebooks_20240102_0900.jsonl"], 2)
    stream = L.landing_stream(spark, arrivals, base, ListingStore(spark, f"{base}/store"))
    L.run_landing_stream(spark, stream, L.lines_from_folder(spark, raw), config=CleaningConfig(run_ts=RUN_TS),
                         max_arrival_files_per_batch=1)
    # two batches, so row 1 is not deduplicated against row 11
    urls = sorted(r._source for r in L.stream_output(spark, stream).collect())
    assert urls == ["u1", "u11", "u12", "u13", "u14", "u2", "u3", "u4"]
    assert len(os.listdir(f"{base}/curated")) == 2


def test_one_batch_holds_the_loads_of_several_days(spark):
    base = tempfile.mkdtemp(prefix="days-")
    raw, arrivals = f"{base}/raw", f"{base}/arrivals"
    os.makedirs(raw)
    _write(raw, "notebooks_20240101_0900.jsonl", ROWS[:10], 1)
    _write(raw, "notebooks_20240102_0900.jsonl", ROWS[10:], 11)
    _arrive(spark, arrivals, ["notebooks_20240101_0900.jsonl"], 1)
    _arrive(spark, arrivals, ["notebooks_20240102_0900.jsonl"], 2)
    stream = L.landing_stream(spark, arrivals, base, ListingStore(spark, f"{base}/store"))
    L.run_landing_stream(spark, stream, L.lines_from_folder(spark, raw), config=CleaningConfig(run_ts=RUN_TS), load="to_date(landed_at)")
    # row 1 is not deduplicated against row 11 of the next day
    urls = sorted(r._source for r in L.stream_output(spark, stream).collect())
    assert urls == ["u1", "u11", "u12", "u13", "u14", "u2", "u3", "u4"]
    assert len(os.listdir(f"{base}/curated")) == 1


def test_lines_lying_side_by_side_are_cleaned_by_many_tasks(spark):
    side_by_side = spark.range(0, 200_000, 1, 1).selectExpr("'notebooks_20240101_0900.jsonl' AS source_file", "id AS line_no", "repeat('x', 100) AS name")
    kept = spread_lines(side_by_side).where("length(name) = 100")
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Filter") < plan.index("Exchange")
    assert "Filter" not in plan[plan.index("Exchange"):]
    assert kept.count() == 200_000
