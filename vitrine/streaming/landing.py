"""Incremental loading of raw files as they land, with Structured Streaming.

The stream is a file stream of *arrival notices*: small records
``(source_file, landed_at, ...)`` appended to a folder as raw files land
(one record per file, empty files included). Spark's file source hands each
notice over exactly once and keeps its progress in the checkpoint, so a
restarted stream neither repeats nor skips a file.

Every micro-batch is cleaned on its own, exactly like one load (or several,
told apart by an expression): its files' lines are read, cleaned and
deduplicated together, and the curated rows are written under the batch's id. Writing per batch id makes a replayed batch
overwrite its own output instead of adding to it. The file names are
registered in the manifest only after the rows are written. Additive market
figures of each batch are kept next to the rows, so the running market KPIs
cost one small aggregation over the batch sums.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.config import OFFER_KEY, CleaningConfig
from vitrine.functions.rules import BrandRules, NoiseTerms, noise_from, rules_from
from vitrine.operators.cleaning import clean_listings
from vitrine.operators.market import prepare_market
from vitrine.schema import CURATED, CURATED_COLUMNS
from vitrine.sources import fs
from vitrine.sources.raw import RAW_SUFFIX, read_raw_files, spread_lines
from vitrine.sources.store import ListingStore

ARRIVAL = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("crawl_id", T.LongType()),
    T.StructField("crawled_at", T.TimestampNTZType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("n_lines", T.LongType()),
])

# Additive sums of one batch from which the market KPIs are derived.
KPI_PARTS = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("rows", T.LongType()),
    T.StructField("priced", T.LongType()),
    T.StructField("price_sum", T.DoubleType()),
    T.StructField("rated", T.LongType()),
    T.StructField("rating_sum", T.DoubleType()),
    T.StructField("discounted", T.LongType()),
    T.StructField("high_traction", T.LongType()),
])


@dataclass
class LandingStream:
    """Folders of one incremental load stream."""

    arrivals: str
    store: ListingStore
    checkpoint: str
    output: str
    kpi_parts: str


def landing_stream(spark: SparkSession, arrivals: str, root: str, store: ListingStore | None = None) -> LandingStream:
    root = root.rstrip("/")
    return LandingStream(
        arrivals=arrivals,
        store=store or ListingStore(spark, f"{root}/store"),
        checkpoint=f"{root}/checkpoint",
        output=f"{root}/curated",
        kpi_parts=f"{root}/kpi_parts",
    )


def batch_kpi_parts(curated: DataFrame, batch_id: int) -> DataFrame:
    """Additive sums of the market KPIs over one batch of curated rows."""
    m = prepare_market(curated)
    return m.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("price") > 0).alias("priced"),
        F.coalesce(F.sum(F.when(F.col("price") > 0, F.col("price"))), F.lit(0.0)).alias("price_sum"),
        F.count_if(F.col("rating") > 0).alias("rated"),
        F.coalesce(F.sum(F.when(F.col("rating") > 0, F.col("rating"))), F.lit(0.0)).alias("rating_sum"),
        F.count_if(F.col("discount_pct") > 0).alias("discounted"),
        F.count_if(F.col("sales_estimate") >= 500).alias("high_traction"),
    ).select(F.lit(batch_id).cast("long").alias("batch_id"), "*")


def kpis_from_parts(parts: DataFrame) -> DataFrame:
    """The market KPI row over all batches so far, from their sums."""
    s = parts.agg(*[F.sum(c).alias(c) for c in KPI_PARTS.fieldNames()[1:]])
    rows = F.coalesce(F.col("rows"), F.lit(0))
    return s.select(
        rows.cast("long").alias("total_listings"),
        F.coalesce(F.try_divide("price_sum", "priced"), F.lit(0.0)).alias("avg_price"),
        F.coalesce(F.try_divide("rating_sum", "rated"), F.lit(0.0)).alias("avg_rating"),
        F.coalesce(F.try_divide(F.col("discounted") * 100.0, rows), F.lit(0.0)).alias("pct_discounted"),
        F.coalesce(F.col("high_traction"), F.lit(0)).cast("long").alias("high_traction_count"),
    )


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id:010d}"


def batch_processor(
    spark: SparkSession,
    stream: LandingStream,
    lines_of: Callable[[DataFrame], DataFrame],
    rules: BrandRules | DataFrame | None = None,
    noise: NoiseTerms | DataFrame | None = None,
    config: CleaningConfig | None = None,
    load: str | None = None,
) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function of the stream.

    ``load`` is as in :func:`run_landing_stream`.

    Running it again for the same batch id (as Spark does after a failure)
    leaves the same output: rows and sums are written under the batch id,
    and the batch's file names are fixed by its first attempt.
    """
    rules, noise = rules_from(rules), noise_from(noise)
    store = stream.store

    def process(batch: DataFrame, batch_id: int) -> None:
        out_path = _batch_path(stream.output, batch_id)
        kpi_path = _batch_path(stream.kpi_parts, batch_id)
        raw = batch.filter(F.col("source_file").endswith(RAW_SUFFIX))
        names = raw.groupBy("source_file").agg(F.min(F.expr(load or "0")).alias("_load"))
        if not fs.exists(spark, f"{kpi_path}/_SUCCESS"):
            # A replay may find its files registered already; it rebuilds
            # its rows from the names fixed by the first attempt instead.
            if not fs.exists(spark, f"{out_path}/names/_SUCCESS"):
                new = names.join(store.read_manifest(), "source_file", "left_anti")
                new.write.mode("overwrite").parquet(f"{out_path}/names")
            new = spark.read.parquet(f"{out_path}/names")
            lines = spread_lines(lines_of(new))
            if load:
                lines = lines.join(new, "source_file")
            curated = clean_listings(lines, rules, noise, config, key=("_load", *OFFER_KEY))
            curated.write.mode("overwrite").parquet(f"{out_path}/rows")
            written = spark.read.parquet(f"{out_path}/rows")
            batch_kpi_parts(written, batch_id).write.mode("overwrite").parquet(kpi_path)
        store.register(spark.read.parquet(f"{out_path}/names"))

    return process


def run_landing_stream(
    spark: SparkSession,
    stream: LandingStream,
    lines_of: Callable[[DataFrame], DataFrame],
    rules: BrandRules | DataFrame | None = None,
    noise: NoiseTerms | DataFrame | None = None,
    config: CleaningConfig | None = None,
    arrival_schema: T.StructType = ARRIVAL,
    max_arrival_files_per_batch: int = 1000,
    load: str | None = None,
) -> None:
    """Process every arrival notice not processed yet, then stop.

    ``lines_of(files)`` returns the raw lines ``(source_file, line_no,
    fields)`` of the files named in ``files``; for a landing folder this is
    :func:`lines_from_folder`. Run it on a schedule (or with another trigger)
    to keep the table current. ``max_arrival_files_per_batch`` splits a long
    backlog of arrival files into several micro-batches, which bounds the
    file list each batch reads.

    Offers are deduplicated within a load. That is a micro-batch, unless ``load``
    (a SQL expression of the notices, such as ``to_date(landed_at)``) tells the
    loads in it apart. So a backlog of many days needs no micro-batch for each.
    """
    process = batch_processor(spark, stream, lines_of, rules, noise, config, load)
    reader = spark.readStream.schema(arrival_schema).option("maxFileAge", "3650d")
    reader = reader.option("maxFilesPerTrigger", str(max_arrival_files_per_batch))
    arrivals = reader.parquet(stream.arrivals)
    query = (
        arrivals.writeStream.foreachBatch(process)
        .option("checkpointLocation", stream.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_output(spark: SparkSession, stream: LandingStream) -> DataFrame:
    """All curated rows appended by the stream so far."""
    if not fs.exists(spark, stream.output):
        return spark.createDataFrame([], CURATED)
    return spark.read.schema(CURATED).parquet(f"{stream.output}/batch=*/rows").select(*CURATED_COLUMNS)


def stream_kpis(spark: SparkSession, stream: LandingStream) -> DataFrame:
    """The market KPI row over everything the stream appended so far."""
    if not fs.exists(spark, stream.kpi_parts):
        parts = spark.createDataFrame([], KPI_PARTS)
    else:
        parts = spark.read.schema(KPI_PARTS).parquet(f"{stream.kpi_parts}/batch=*")
    return kpis_from_parts(parts)


def lines_from_folder(spark: SparkSession, folder: str) -> Callable[[DataFrame], DataFrame]:
    """``lines_of`` for a landing folder of ``.jsonl`` files.

    The names of one micro-batch's files (already listed by the stream's
    arrival notices, and bounded by its trigger) are turned into paths, and
    only those files are read. A file that is not there fails the batch, which
    the next run of the stream repeats, so no file is taken for loaded unread.
    """

    def lines_of(files: DataFrame) -> DataFrame:
        return read_raw_files(spark, folder, [r.source_file for r in files.select("source_file").distinct().collect()])

    return lines_of
