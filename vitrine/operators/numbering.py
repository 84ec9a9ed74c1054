"""Gap-free row numbering that stays balanced under skew.

``row_number()`` over a whole table, or over a group that may hold a third of
all rows (one huge crawl file), would sort that share in one task. Here rows are
cut into buckets of at most ``bucket_size`` consecutive order values, numbered
inside their bucket, and shifted by the size of all earlier buckets. The bucket
table has one row per bucket, so its running sum is cheap, and every window
sorts at most one bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import work_dir

DEFAULT_BUCKET_SIZE = 1 << 20


def number_rows(
    df: DataFrame,
    group_col: str,
    seq_col: str,
    out_col: str = "row_order",
    bucket_size: int = DEFAULT_BUCKET_SIZE,
) -> DataFrame:
    """Number rows 1..N by ``(group_col, seq_col)``, both ascending.

    ``seq_col`` is an integral position inside the group (a line number);
    rows equal in both columns get consecutive numbers in any order.
    """
    bucket = F.floor(F.col(seq_col) / F.lit(bucket_size)).alias("_bucket")
    tagged = df.withColumn("_bucket", bucket)
    sizes = tagged.groupBy(group_col, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # One row per bucket: the running total is a single small sort.
    offsets = sizes.withColumn(
        "_offset",
        F.sum("_n").over(
            Window.orderBy(F.col(group_col).asc_nulls_first(), "_bucket")
            .rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).select(group_col, "_bucket", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    inner = F.row_number().over(Window.partitionBy(group_col, "_bucket").orderBy(seq_col))
    # The window already hash-partitions the rows on the join keys, so this
    # join moves only the small offsets table, never the rows.
    return (
        tagged.withColumn("_rank", inner)
        .join(offsets, [group_col, "_bucket"], "left")
        .withColumn(out_col, (F.col("_offset") + F.col("_rank")).cast("long"))
        .drop("_bucket", "_rank", "_offset")
    )


def positions_by_sort(df: DataFrame, order: list, out_col: str = "pos") -> DataFrame:
    """Number rows 1..N in a total order given by sort expressions.

    The frame is range-partitioned and sorted once, then checkpointed so that
    the per-partition counts and the numbered rows come from the same sorted
    data; each row's position is the rows of earlier partitions plus its own
    index in its partition. The checkpoint goes to the session's checkpoint
    directory, which must be shared storage on a cluster.
    """
    work_dir(df.sparkSession)
    # Rows equal in every sort key may take their positions in any order; a
    # row id as the last key lets the range partitioner split a block of
    # such rows (say a third of the table) over several partitions.
    sorted_df = (
        df.withColumn("_tie", F.monotonically_increasing_id())
        .orderBy(*order, "_tie")
        .drop("_tie")
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    firsts = sorted_df.groupBy("_pid").agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    offsets = firsts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    )
    return (
        sorted_df.join(F.broadcast(offsets), "_pid")
        .withColumn(out_col, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("long"))
        .drop("_pid", "_mid", "_first", "_n", "_offset")
    )


def running_totals(df: DataFrame, order: list[str], amount: str, out_col: str) -> DataFrame:
    """``df`` with the sum of ``amount`` over all rows before each, in a total order.

    ``order`` names columns that no two rows share all of. Rows are split into
    ranges of this order; each range is summed by itself and shifted by the
    totals of the ranges before it, of which there is one number per partition.
    """
    work_dir(df.sparkSession)
    ranges = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = ranges.groupBy("_range").agg(F.sum(amount).alias("_sum")).select("_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_shift"))
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = ranges.withColumn("_inside", F.coalesce(F.sum(amount).over(inside), F.lit(0)))
    return summed.join(F.broadcast(shifts), "_range").withColumn(out_col, F.col("_shift") + F.col("_inside")).drop("_range", "_shift", "_inside")
