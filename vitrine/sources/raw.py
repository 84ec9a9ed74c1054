"""Raw crawl files: the file listing, their lines, and lineage.

Raw lines are ``(source_file, line_no, <eight text fields>)`` with every field
kept as scraped text. They come either from a table of lines with a table of
files (:func:`raw_lines`) or straight from a landing folder of JSON-lines files
(:func:`read_raw_folder`).
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.config import RAW_FIELDS
from vitrine.session import run_dir, work_dir
from vitrine.sources import fs
from vitrine.schema import RAW_LINE, RAW_RECORD

RAW_SUFFIX = ".jsonl"


class NoRawFilesError(FileNotFoundError):
    """The landing folder holds no raw file."""


def raw_files(files: DataFrame, suffix: str = RAW_SUFFIX) -> DataFrame:
    """Files of the landing folder that are raw crawl files.

    Only names ending in ``.jsonl`` count (case-sensitive); a file still
    being written (``.jsonl.tmp``) is not a raw file yet.
    """
    return files.filter(F.col("source_file").endswith(suffix))


def require_raw_files(files: DataFrame) -> DataFrame:
    """Fail when there is no raw file at all (a cheap ``LIMIT 1`` probe)."""
    if files.isEmpty():
        raise NoRawFilesError("no raw .jsonl file in the landing folder")
    return files


def raw_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The stored lines of the given files, fields as text, unchanged.

    ``files`` has one row per file.
    """
    names = files.select("source_file").distinct()
    cols = [c for c in RAW_LINE.fieldNames() if c in lines.columns]
    return lines.filter(F.col("source_file").endswith(RAW_SUFFIX)).join(names, "source_file", "left_semi").select(*cols)


def spread_lines(lines: DataFrame) -> DataFrame:
    """The same lines, dealt evenly over the tasks of the next step.

    The files of one load often lie side by side in one or two parts of a large
    table, so their texts would be cleaned by as many tasks. Spark moves filters
    below a shuffle, but not below an observed count, which keeps them behind it.
    """
    dealt = lines.repartition("source_file", "line_no")
    return dealt.observe(f"lines-{uuid.uuid4().hex}", F.count(F.lit(1)).alias("lines"))


def read_raw_listings(files: DataFrame, lines: DataFrame) -> DataFrame:
    """All lines of all raw files; an error when no raw file exists."""
    listed = require_raw_files(raw_files(files))
    return raw_lines(lines, listed)


def tag_lineage(lines: DataFrame) -> DataFrame:
    """Attach ``row_order``: 1..N by file name, then line number.

    This is the batch order that keep-last deduplication follows. The lines of
    a file are numbered from 1 without gaps, so only the files are counted and
    added up; the lines are neither shuffled nor sorted.
    """
    earlier = Window.orderBy("source_file").rowsBetween(Window.unboundedPreceding, -1)
    files = lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("_n"))
    offsets = files.select("source_file", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return lines.join(offsets, "source_file").withColumn("row_order", F.col("_before") + F.col("line_no")).drop("_before")


def union_snapshots(frames: list[DataFrame]) -> DataFrame:
    """Stack raw line frames by column name; absent columns become NULL."""
    if not frames:
        raise ValueError("no frame to stack")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    missing = [c for c in RAW_LINE.fieldNames() if c not in out.columns]
    for c in missing:
        out = out.withColumn(c, F.lit(None).cast(RAW_LINE[c].dataType))
    return out.select(*RAW_LINE.fieldNames(), *[c for c in out.columns if c not in RAW_LINE.fieldNames()])


def files_as_snapshots(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The lines of all raw files as one batch with every raw column."""
    return union_snapshots([raw_lines(lines, raw_files(files))])


def select_new_files(files: DataFrame, manifest: DataFrame | None) -> DataFrame:
    """Raw files whose base name is not in the processed-file manifest.

    Repeated manifest names and names of vanished files change nothing; a
    missing manifest means every raw file is new.
    """
    listed = raw_files(files)
    if manifest is None:
        return listed
    return listed.join(manifest.select("source_file").distinct(), "source_file", "left_anti")


def read_raw_folder(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read raw JSON-lines crawl files with an all-text schema.

    No type is inferred (``3.500`` stays text). Two layouts are accepted: a
    folder of ``notebooks_*.jsonl`` files, where ``source_file`` is the base
    name, and a snapshot folder written by Spark with one sub-folder
    ``source_file=<name>`` of ordered part files per crawl.

    ``line_no`` is the record's position in its crawl file. Positions come
    from the scan itself: inside one split, rows arrive in file order with
    consecutive ids, so a line's number is the rows of the earlier splits of
    its file plus its offset in its split. The scanned lines are checkpointed
    first, because another job could cut the files into other splits. Only the
    small per-split table is aggregated; the lines are never sorted.
    """
    reader = spark.read.schema(RAW_RECORD).option("mode", "FAILFAST").option("encoding", "UTF-8")
    loaded = reader.json(paths)
    # Spark gives file names as parts of a URI, where a plus sign stands for itself.
    file_name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    name = F.col("source_file") if "source_file" in loaded.columns else file_name
    scanned = loaded.select(
        *RAW_FIELDS,
        name.alias("source_file"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
    ).withColumn("_mid", F.monotonically_increasing_id())
    work_dir(spark)
    scanned = scanned.checkpoint()
    splits = scanned.groupBy("source_file", "_path", "_block").agg(
        F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy("source_file").orderBy("_path", "_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    offsets = splits.drop("_n")
    return scanned.join(offsets, ["source_file", "_path", "_block"]).select(
        "source_file",
        (F.col("_before") + F.col("_mid") - F.col("_first") + 1).cast("long").alias("line_no"),
        *RAW_FIELDS,
    )


def read_raw_files(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    """The lines of the named JSON-lines files of a folder, whatever their names.

    Spark takes paths as patterns, so these are escaped. It also skips names
    that start with ``_`` or ``.``; such files are read from a copy in the work
    folder. A file that does not exist is an error.
    """
    root, copies = folder.rstrip("/"), run_dir(spark, "raw-files")
    plain = [re.sub(r"([\\\[\]{}*?])", r"\\\1", f"{root}/{n}") for n in names if n[0] not in "._"]
    skipped = [n for n in names if n[0] in "._"]
    for i, name in enumerate(skipped):
        fs.copy_file(spark, f"{root}/{name}", f"{copies}/{i}/copy.jsonl")
    frames = [read_raw_folder(spark, plain)] if plain else []
    frames += [read_raw_folder(spark, f"{copies}/{i}").withColumn("source_file", F.lit(name)) for i, name in enumerate(skipped)]
    out = spark.createDataFrame([], RAW_LINE)
    for frame in frames:
        out = out.unionByName(frame)
    return out


def list_folder(spark: SparkSession, path: str) -> DataFrame:
    """All files of a landing folder (``source_file``, ``path``), empty ones too; none is opened."""
    root = path.rstrip("/")
    rows = [(name, f"{root}/{name}") for name in fs.list_files(spark, root)]
    return spark.createDataFrame(rows, "source_file string, path string")
