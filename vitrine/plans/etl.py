"""The load job: new raw files -> cleaned listings -> table, views, JSON copy,
then the manifest.

Files are registered only after every sink succeeded, so a failed run leaves
them to be retried. With no new file, or when nothing survives cleaning, the
outputs stay as they were (the files are still registered).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.config import OFFER_KEY, CleaningConfig
from vitrine.functions.rules import BrandRules, NoiseTerms
from vitrine.operators.cleaning import clean_listings
from vitrine.operators.views import register_views
from vitrine.sources.raw import list_folder, raw_files, raw_lines, read_raw_files, require_raw_files, select_new_files
from vitrine.sources.store import ListingStore
from vitrine.schema import CURATED_COLUMNS

REPLACE = "replace"
ACCUMULATE = "accumulate"


@dataclass
class EtlResult:
    new_files: int
    rows_written: int
    table_replaced: bool


def merge_offers(stored: DataFrame, new: DataFrame, key=OFFER_KEY) -> DataFrame:
    """Stored rows whose offer key matches no new row, plus all new rows.

    Keys compare NULL-safely and exactly.
    """
    keys = new.select(*key)
    cond = None
    for k in key:
        c = stored[k].eqNullSafe(keys[k])
        cond = c if cond is None else cond & c
    kept = stored.join(keys, cond, "left_anti")
    return kept.select(*CURATED_COLUMNS).unionByName(new.select(*CURATED_COLUMNS))


def run_etl(
    files: DataFrame,
    lines: DataFrame,
    store: ListingStore,
    rules: BrandRules | DataFrame | None = None,
    noise: NoiseTerms | DataFrame | None = None,
    config: CleaningConfig | None = None,
    mode: str = REPLACE,
) -> EtlResult:
    """Load the raw files not loaded yet into the store.

    ``files`` lists the landing folder (``source_file`` per file) and
    ``lines`` holds the raw lines of those files. ``replace`` makes the table
    exactly this batch's listings; ``accumulate`` merges them into the stored
    table, new offers replacing matching stored ones.
    """
    if mode not in (REPLACE, ACCUMULATE):
        raise ValueError(f"unknown mode {mode!r}")
    spark = store.spark
    listed = require_raw_files(raw_files(files))
    new = select_new_files(listed, store.read_manifest()).select("source_file")
    # Fix the list of new files before the manifest changes.
    names_path = store.stage_frame(new)
    new_names = spark.read.parquet(names_path)
    n_new = new_names.count()
    if n_new == 0:
        store.discard(names_path)
        return EtlResult(0, 0, False)

    batch = clean_listings(raw_lines(lines, new_names), rules, noise, config)
    staged = store.stage(batch)
    written = spark.read.parquet(staged)
    n_rows = written.count()
    replaced = False
    if n_rows > 0:
        if mode == ACCUMULATE and store.has_table():
            # Another load may finish meanwhile; then its rows are merged too.
            while not store.publish(store.stage(merge_offers(store.read_version(version := store.version()), written)), after=version):
                pass
            store.discard(staged)
        else:
            store.publish(staged)
        replaced = True
        table = store.read_table()
        register_views(table)
        store.write_jsonl(table)
    else:
        store.discard(staged)
    store.register(new_names)
    store.discard(names_path)
    return EtlResult(n_new, n_rows, replaced)


def load_landing_folder(
    folder: str,
    store: ListingStore,
    rules: BrandRules | DataFrame | None = None,
    noise: NoiseTerms | DataFrame | None = None,
    config: CleaningConfig | None = None,
    mode: str = REPLACE,
) -> DataFrame:
    """Load the new files of a landing folder, and report on every file in it.

    Only files that the manifest lacks are opened. The report has the file's
    ``status`` (``ignored``: not a raw file, ``skipped``: loaded earlier,
    ``loaded``), the ``lines`` read from it and the ``listings`` kept.
    """
    spark = store.spark
    files = spark.read.parquet(store.stage_frame(list_folder(spark, folder)))
    new = spark.read.parquet(store.stage_frame(select_new_files(files, store.read_manifest())))
    lines = read_raw_files(spark, folder, [r.source_file for r in new.select("source_file").collect()])
    result = run_etl(files, lines, store, rules, noise, config, mode)

    read = lines.groupBy("source_file").agg(F.count("*").alias("lines"))
    kept = store.read_table() if result.table_replaced else spark.createDataFrame([], "source_file string")
    kept = kept.groupBy("source_file").agg(F.count("*").alias("listings"))
    loaded = new.select("source_file").join(read, "source_file", "left").join(kept, "source_file", "left").withColumn("_new", F.lit(True))
    status = F.when(F.col("_new"), "loaded").when(F.col("source_file").endswith(".jsonl"), "skipped").otherwise("ignored")
    return files.select("source_file").join(loaded, "source_file", "left").select(
        "source_file", status.alias("status"), F.coalesce("lines", F.lit(0)).alias("lines"), F.coalesce("listings", F.lit(0)).alias("listings")
    )
