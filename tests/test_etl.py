"""The load job over a store: reruns, modes and failures."""

from __future__ import annotations

import tempfile

import pytest

from tests.golden import FILE_1, FILE_2, ROWS, RUN_TS, golden_files, golden_lines
from vitrine.config import CleaningConfig
from vitrine.plans.etl import ACCUMULATE, REPLACE, run_etl
from vitrine.sources.raw import NoRawFilesError
from vitrine.sources.store import ListingStore, MissingColumnsError, TableNotFoundError, require_columns

CONFIG = CleaningConfig(run_ts=RUN_TS)


def _store(spark):
    return ListingStore(spark, tempfile.mkdtemp(prefix="store-"))


def _urls(store):
    return sorted(r._source for r in store.read_table().collect())


def test_no_raw_file_is_an_error(spark):
    with pytest.raises(NoRawFilesError):
        run_etl(golden_files(spark, ["x.jsonl.tmp"]), golden_lines(spark), _store(spark), config=CONFIG)


def test_one_run_loads_both_files_and_registers_them(spark):
    store = _store(spark)
    result = run_etl(golden_files(spark), golden_lines(spark), store, config=CONFIG)
    assert (result.new_files, result.rows_written) == (2, 7)
    assert len(_urls(store)) == 7
    assert sorted(r.source_file for r in store.read_manifest().collect()) == [FILE_1, FILE_2]
    assert store.read_jsonl().count() == 7
    assert spark.table("vw_brand_summary").count() == 6


def test_rerun_changes_nothing(spark):
    store = _store(spark)
    run_etl(golden_files(spark), golden_lines(spark), store, config=CONFIG)
    version = store.current_path()
    result = run_etl(golden_files(spark), golden_lines(spark), store, config=CONFIG)
    assert result.new_files == 0 and store.current_path() == version
    assert store.read_manifest().count() == 2


@pytest.mark.parametrize("mode, second", [
    (REPLACE, ["u11", "u12", "u13", "u14"]),
    (ACCUMULATE, ["u11", "u12", "u13", "u14", "u2", "u3", "u4"]),
])
def test_second_file_replaces_or_accumulates(spark, mode, second):
    store = _store(spark)
    lines = golden_lines(spark)
    run_etl(golden_files(spark, [FILE_1]), lines, store, config=CONFIG, mode=mode)
    assert _urls(store) == ["u1", "u2", "u3", "u4"]
    run_etl(golden_files(spark), lines, store, config=CONFIG, mode=mode)
    assert _urls(store) == second


def test_noise_only_file_keeps_outputs_but_registers(spark):
    store = _store(spark)
    run_etl(golden_files(spark, [FILE_1]), golden_lines(spark), store, config=CONFIG)
    before = _urls(store)
    noise_rows = [ROWS[4]] * 10 + [ROWS[5]] * 4  # capa / SSD titles only
    noisy = golden_lines(spark, noise_rows)
    run_etl(golden_files(spark), noisy, store, config=CONFIG)
    assert _urls(store) == before
    assert FILE_2 in {r.source_file for r in store.read_manifest().collect()}


def test_failed_sink_leaves_files_for_the_next_run(spark, monkeypatch):
    store = _store(spark)

    def broken(listings):
        raise OSError("disk full")

    monkeypatch.setattr(store, "write_jsonl", broken)
    with pytest.raises(OSError):
        run_etl(golden_files(spark), golden_lines(spark), store, config=CONFIG)
    assert store.read_manifest().count() == 0
    monkeypatch.undo()
    result = run_etl(golden_files(spark), golden_lines(spark), store, config=CONFIG)
    assert result.new_files == 2 and len(_urls(store)) == 7


def test_missing_table_and_columns(spark):
    with pytest.raises(TableNotFoundError):
        _store(spark).read_table()
    df = spark.createDataFrame([("x", 1.0)], "brand string, new_money double")
    with pytest.raises(MissingColumnsError) as err:
        require_columns(df)
    assert "old_money" in str(err.value) and "sales_bucket" in str(err.value)
    assert "reviews_rating_number" in str(err.value)


def test_json_copy_round_trips_exactly(spark):
    store = _store(spark)
    # a made-up row with non-ASCII text, NULLs, a trailing space and awkward doubles
    data = [("Notebook ção", None, "Loja ", 4.7, None, 0.1 + 0.2, 1234.5678901234567, "u", "f.jsonl",
             RUN_TS.replace(microsecond=123456))]
    from vitrine.schema import CURATED

    df = spark.createDataFrame(data, CURATED)
    store.write_jsonl(df)
    back = store.read_jsonl().collect()
    assert [tuple(r) for r in back] == [data[0]]
    text = spark.read.text(store.jsonl_path).first().value
    assert '"brand":null' in text and '"sales_bucket":null' in text
