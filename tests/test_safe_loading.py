"""Loads that must not lose rows, files or each other's work (made-up files)."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.golden import ROWS, RUN_TS
from tests.test_landing_stream import _arrive, _write
from vitrine.config import CleaningConfig
from vitrine.operators.cleaning import parse_prices
from vitrine.plans import etl
from vitrine.plans.recheck import recheck_listings
from vitrine.sources import pages, snapshots
from vitrine.sources.raw import read_raw_folder, union_snapshots
from vitrine.sources.store import ListingStore
from vitrine.streaming import landing as L

CONFIG = CleaningConfig(run_ts=RUN_TS)


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="loading-")


def test_lines_survive_a_change_of_file_splits(spark, folder):
    with open(f"{folder}/notebooks_20240101_0900.jsonl", "w", encoding="utf-8") as out:
        for k in range(60_000):
            out.write(json.dumps({"name": f"n{k + 1}"}) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "600k")
        lines = read_raw_folder(spark, folder)
        spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
        assert lines.where(F.col("name") == F.concat(F.lit("n"), "line_no")).count() == 60_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_two_loaders_at_once_keep_both_loads(spark, folder, monkeypatch):
    store, other = ListingStore(spark, folder), ListingStore(spark, folder)
    raw = f"{folder}/raw"
    os.makedirs(raw)
    _write(raw, "notebooks_20240101_0900.jsonl", ROWS[:10], 1)
    etl.load_landing_folder(raw, store, config=CONFIG)
    table = store.read_table()
    mine, theirs = (table.limit(1).withColumn("seller", F.lit(s)) for s in ("mine", "theirs"))
    merge = etl.merge_offers
    calls = []

    def slow_merge(stored, new):
        merged = merge(stored, new)
        if not calls:  # another loader finishes while this one is merging
            other.write_table(stored.unionByName(theirs))
        calls.append(1)
        return merged.unionByName(mine)

    monkeypatch.setattr(etl, "merge_offers", slow_merge)
    _write(raw, "notebooks_20240102_0900.jsonl", ROWS[10:], 11)
    etl.load_landing_folder(raw, store, config=CONFIG, mode=etl.ACCUMULATE)
    assert {"mine", "theirs"} <= {r.seller for r in store.read_table().collect()} and len(calls) == 2
    assert store.version() == 3
    assert not other.publish(other.stage(table), after=1)


def test_a_file_noticed_early_is_loaded_when_it_comes(spark, folder):
    raw, arrivals = f"{folder}/raw", f"{folder}/arrivals"
    os.makedirs(raw)
    stream = L.landing_stream(spark, arrivals, folder)
    _arrive(spark, arrivals, ["notebooks_20240101_0900.jsonl"], 1)
    with pytest.raises(Exception, match="(?i)path"):
        L.run_landing_stream(spark, stream, L.lines_from_folder(spark, raw), config=CONFIG)
    assert stream.store.read_manifest().count() == 0
    _write(raw, "notebooks_20240101_0900.jsonl", ROWS[:10], 1)
    L.run_landing_stream(spark, stream, L.lines_from_folder(spark, raw), config=CONFIG)
    assert L.stream_output(spark, stream).count() == 4
    stream.store.register(stream.store.read_manifest())
    assert stream.store.read_manifest().count() == 1


def test_folder_load_never_opens_old_files(spark, folder):
    raw = f"{folder}/raw"
    os.makedirs(raw)
    for name in ("notebooks_20230101_0000.jsonl", "notebooks_20240103_0000.jsonl.tmp"):
        with open(f"{raw}/{name}", "w", encoding="utf-8") as out:
            out.write("not JSON\n")
    open(f"{raw}/notebooks_20240102_0000.jsonl", "w").close()
    _write(raw, "notebooks_20240101_0900.jsonl", ROWS[:10], 1)
    store = ListingStore(spark, f"{folder}/store")
    store.register(spark.createDataFrame([("notebooks_20230101_0000.jsonl",)], "source_file string"))
    report = etl.load_landing_folder(raw, store, config=CONFIG)
    assert {(r.source_file[10:18], r.status, r.lines, r.listings) for r in report.collect()} == {
        ("20230101", "skipped", 0, 0), ("20240103", "ignored", 0, 0), ("20240102", "loaded", 0, 0), ("20240101", "loaded", 10, 4)}
    again = etl.load_landing_folder(raw, store, config=CONFIG)
    assert "loaded" not in {r.status for r in again.collect()} and store.version() == 1


def test_a_failed_output_leaves_files_unregistered(spark, folder, monkeypatch):
    os.makedirs(f"{folder}/raw")
    _write(f"{folder}/raw", "notebooks_20240101_0900.jsonl", ROWS[:10], 1)
    store = ListingStore(spark, f"{folder}/store")

    def fail(_):
        raise OSError("disk full")

    monkeypatch.setattr(store, "write_jsonl", fail)
    with pytest.raises(OSError):
        etl.load_landing_folder(f"{folder}/raw", store, config=CONFIG)
    assert store.read_manifest().count() == 0


def test_pages_are_parsed_once(spark, sf0001, folder, monkeypatch):
    parsed, parse = spark.sparkContext.accumulator(0), pages._parse_batches

    def counting(batches):
        def seen():
            for batch in batches:
                parsed.add(len(batch))
                yield batch
        yield from parse(seen())

    monkeypatch.setattr(pages, "_parse_batches", counting)
    stored = spark.read.parquet(f"{sf0001}/search_pages.parquet")
    snapshots.write_raw_snapshot(snapshots.crawl_cards(stored, spark.read.parquet(f"{sf0001}/crawl_files.parquet")), f"{folder}/raw")
    assert parsed.value == stored.count()


def test_columns_that_a_file_lacks_are_null(spark):
    one = spark.createDataFrame([("a", 1, "x")], "source_file string, line_no long, name string")
    two = spark.createDataFrame([("b", 1, "5")], "source_file string, line_no long, new_money string")
    rows = {r.source_file: (r.name, r.new_money, r.seller) for r in union_snapshots([one, two]).collect()}
    assert rows == {"a": ("x", None, None), "b": (None, "5", None)}


def test_numeric_prices_keep_their_size(spark):
    row = parse_prices(spark.createDataFrame([(2999.0, "2.999,50")], "old_money double, new_money string")).first()
    assert (row.old_money, row.new_money) == (2999.0, 2999.5)

def test_every_raw_file_name_is_read(spark, folder):
    """Hidden names and pattern characters, by the folder load and by the stream's reader."""
    raw = f"{folder}/raw"
    os.makedirs(raw)
    names = ["plain.jsonl", "_b.jsonl", ".c.jsonl", "c[1].jsonl", "d{2}.jsonl", "e*.jsonl", "f?.jsonl", "g h%20+.jsonl"]
    for k, name in enumerate(names):
        _write(raw, name, ROWS[: k + 1], 1)
    report = etl.load_landing_folder(raw, ListingStore(spark, f"{folder}/store"), config=CONFIG).collect()
    assert {r.source_file: (r.status, r.lines) for r in report} == {n: ("loaded", k + 1) for k, n in enumerate(names)}
    files = spark.createDataFrame([(n,) for n in names], "source_file string")
    read = L.lines_from_folder(spark, raw)(files).groupBy("source_file").agg(F.max("line_no").alias("n")).collect()
    assert {r.source_file: r.n for r in read} == {n: k + 1 for k, n in enumerate(names)}


def test_recheck_renews_the_json_copy(spark, folder):
    store = ListingStore(spark, folder)
    raw = f"{folder}/raw"
    os.makedirs(raw)
    _write(raw, "notebooks_20240101_0900.jsonl", ROWS[:10], 1)
    etl.load_landing_folder(raw, store, config=CONFIG)
    recheck_listings(store, config=CleaningConfig(price_min=3000.0, run_ts=RUN_TS))
    assert store.read_jsonl().exceptAll(store.read_table()).isEmpty() and store.read_jsonl().count() == store.read_table().count()
