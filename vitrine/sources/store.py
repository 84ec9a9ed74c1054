"""The listing store: the curated listings table, its JSON-lines copy and
the manifest of raw files already loaded, all in one folder.

The table is kept as numbered versions (``listings/v00000001``, ...). A new
version is written to a staging folder and moved into place only once it is
complete and not empty, so readers always see the whole previous version
until the switch, never a half-written one; the current version is the
highest committed one. The manifest is append-only Parquet.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.config import REQUIRED_COLUMNS
from vitrine.schema import CURATED, CURATED_COLUMNS, MANIFEST
from vitrine.sources import fs

# Local date-time with microseconds, the ISO-8601 form of the JSON copy.
JSON_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


class TableNotFoundError(FileNotFoundError):
    """The listings table does not exist yet."""


class MissingColumnsError(ValueError):
    """The listings frame lacks columns the analysis needs."""


def require_columns(listings: DataFrame, required=REQUIRED_COLUMNS) -> DataFrame:
    """Return the frame unchanged if it has every required column, else fail
    naming all that are missing. Runs no job."""
    missing = [c for c in required if c not in listings.columns]
    if missing:
        raise MissingColumnsError(f"missing required columns: {', '.join(missing)}")
    return listings


def read_listings_table(spark: SparkSession, path: str) -> DataFrame:
    """The whole stored listings table at ``path``; an error when missing."""
    if not fs.exists(spark, path):
        raise TableNotFoundError(f"listings table not found: {path}")
    return spark.read.parquet(path)


def write_processed_jsonl(listings: DataFrame, path: str) -> None:
    """Overwrite the JSON-lines copy: UTF-8, one object per row, every field
    written (NULL as ``null``), local date-times in ISO-8601."""
    (
        listings.select(*CURATED_COLUMNS).write.mode("overwrite")
        .option("ignoreNullFields", "false")
        .option("timestampNTZFormat", JSON_TIMESTAMP)
        .option("encoding", "UTF-8")
        .json(path)
    )


def read_processed_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """Read the JSON-lines copy back with the curated schema."""
    return (
        spark.read.schema(CURATED)
        .option("timestampNTZFormat", JSON_TIMESTAMP)
        .option("mode", "FAILFAST")
        .json(path)
    )


class ListingStore:
    """The curated table, JSON copy and manifest under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.versions_root = f"{self.root}/listings"
        self.jsonl_path = f"{self.root}/listings_jsonl"
        self.manifest_path = f"{self.root}/manifest"
        self.staging_root = f"{self.root}/data"

    # -- table -------------------------------------------------------------
    def version(self) -> int:
        """The number of the current table version, 0 without a table."""
        return int(self._current()[0][1:])

    def _current(self) -> tuple[str, str]:
        """The name of the newest version and its data folder.

        A version file names its folder on one line. A loader that stopped
        before writing the line leaves a version that never counts.
        """
        for name in reversed(fs.list_files(self.spark, self.versions_root)):
            text = fs.read_small(self.spark, f"{self.versions_root}/{name}")
            if name.startswith("v") and text.endswith("\n"):
                return name, text.strip()
        return "v0", ""

    def current_path(self) -> str | None:
        folder = self._current()[1]
        return f"{self.staging_root}/{folder}" if folder else None

    def has_table(self) -> bool:
        return self.current_path() is not None

    def read_table(self) -> DataFrame:
        """The current version of the listings table."""
        path = self.current_path()
        if path is None:
            raise TableNotFoundError(f"no listings table in {self.root}")
        return self.spark.read.parquet(path)

    def read_version(self, number: int) -> DataFrame:
        """One version of the listings table."""
        folder = fs.read_small(self.spark, f"{self.versions_root}/v{number:08d}").strip()
        return self.spark.read.parquet(f"{self.staging_root}/{folder}")

    def stage_frame(self, frame: DataFrame) -> str:
        """Write any frame to a fresh staging folder and return its path.

        The written folder also cuts the lineage: later steps read the
        staged files instead of recomputing the plan.
        """
        path = f"{self.staging_root}/{uuid.uuid4().hex}"
        frame.write.parquet(path)
        return path

    def stage(self, listings: DataFrame) -> str:
        """Stage a listings frame in the table's column order."""
        return self.stage_frame(listings.select(*CURATED_COLUMNS))

    def discard(self, staged: str) -> None:
        """Remove a staging folder written by this store in this run."""
        if staged.startswith(self.staging_root + "/"):
            fs.delete_own(self.spark, staged)

    def publish(self, staged: str, after: int | None = None) -> bool:
        """Make a staged folder the next version of the table.

        Its data stays where it is. The version is a small file that must not
        exist yet, so of two loaders with the same number one has to try again:
        with the next number, or, if the data builds on version ``after``,
        not at all. The result then is False, and nothing has changed.
        """
        folder = staged.rsplit("/", 1)[1]
        number = (self._last_number() if after is None else after) + 1
        while not fs.create_new(self.spark, f"{self.versions_root}/v{number:08d}", f"{folder}\n"):
            if after is not None and self.version() != after:
                return False
            number += 1
        return True

    def _last_number(self) -> int:
        names = fs.list_files(self.spark, self.versions_root)
        return int(names[-1][1:]) if names else 0

    def write_table(self, listings: DataFrame) -> None:
        """Replace the table with ``listings`` (a new version, never an append)."""
        self.publish(self.stage(listings))

    # -- JSON copy ---------------------------------------------------------
    def write_jsonl(self, listings: DataFrame) -> None:
        write_processed_jsonl(listings, self.jsonl_path)

    def read_jsonl(self) -> DataFrame:
        return read_processed_jsonl(self.spark, self.jsonl_path)

    # -- manifest ----------------------------------------------------------
    def read_manifest(self) -> DataFrame:
        """File names already loaded; empty when there is no manifest yet."""
        if not fs.exists(self.spark, self.manifest_path):
            return self.spark.createDataFrame([], MANIFEST)
        return self.spark.read.schema(MANIFEST).parquet(self.manifest_path)

    def register(self, files: DataFrame) -> None:
        """Append the file names that the manifest lacks (existing rows are kept)."""
        names = files.select(F.col("source_file").cast("string"))
        if fs.exists(self.spark, self.manifest_path):
            names = names.join(self.read_manifest(), "source_file", "left_anti")
        names.write.mode("append").parquet(self.manifest_path)

    # -- setup -------------------------------------------------------------
    def bootstrap(self, table: DataFrame | None = None, manifest: DataFrame | None = None) -> ListingStore:
        """Seed an empty store from an existing table and manifest."""
        if table is not None and not self.has_table():
            self.write_table(table)
        if manifest is not None and not fs.exists(self.spark, self.manifest_path):
            self.register(manifest)
        return self
