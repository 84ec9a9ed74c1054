"""Mixing sources to target weights with nested hash thresholds.

Every document has a fixed hash. A source is taken a whole number of times, and
once more as far as the hashes below a threshold go, so a larger budget keeps
every document that a smaller one took. The threshold comes from sums per source
and hash bucket; only the bucket that the budget ends in is looked at again, in
finer buckets, until it holds a few hundred documents. Documents are never
sorted or numbered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from vitrine.session import run_dir

#: Words are what ASCII white space separates.
WORD = r"[^\x20\x09-\x0D]+"
#: Hashes lie below this number.
HASH_RANGE = 1 << 62
#: A bucket aims at this many documents, and a level has this many buckets a source at most.
BUCKET_DOCUMENTS, BUCKETS = 256, 4096
#: The last bucket is settled document by document when no source has more in it.
SETTLED = 2048


def _stored(rows: DataFrame, label: str) -> DataFrame:
    path = run_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3) -> DataFrame:
    """``sizes`` (``source``, ``source_size``) with the ``target`` of each source.

    Sources by code point, null last, take the ``weights`` in turn, over and
    over. Together they get as much as they hold. No target exceeds ``most``
    times its source's size; what is cut off goes to the others by weight,
    until none exceeds it. There is one row per source, so the running sums
    over all of them are small.
    """
    place = (F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (place + 1).cast("int"))
    room = sizes.withColumn("weight", weight).withColumn("most", F.lit(float(most)) * F.col("source_size"))

    # Sources with the least room for their weight fill up first. The others share the rest evenly,
    # at a rate that the first of them still has room for.
    by_room = W.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    filled = F.coalesce(F.sum("most").over(by_room.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    sharing = F.sum("weight").over(by_room.rowsBetween(W.currentRow, W.unboundedFollowing))
    everything = W.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    shared = room.withColumn("rate", (F.sum("source_size").over(everything) - filled) / sharing)
    fits = F.col("rate") * F.col("weight") <= F.col("most")
    rate = F.max(F.when(fits, F.col("rate"))).over(everything)
    return shared.select("source", "source_size", F.coalesce(F.least("most", rate * F.col("weight")), F.col("most")).alias("target"))


def budget_thresholds(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """Which hashes fill each source's budget: ``source``, ``below``, ``upto`` and ``picked``.

    ``rows`` has ``source``, ``hash`` and ``size``, ``budgets`` has ``source``,
    ``budget`` and ``documents``. All hashes under ``below`` belong to the mix.
    From there to ``upto`` those listed in ``picked`` do: in the order of their
    hashes, every one that still fits.
    """
    state = budgets.select(
        F.col("source").alias("_source"), F.col("budget").cast("double").alias("left"), F.col("documents").alias("inside"),
        F.lit(0).cast("long").alias("low"), F.lit(HASH_RANGE).alias("width"),
    )
    while True:
        parts = F.least(F.lit(BUCKETS), F.greatest(F.lit(1), F.expr(f"inside div {BUCKET_DOCUMENTS}")))
        state = _stored(state.withColumn("step", F.greatest(F.lit(1), F.ceil(F.col("width") / parts))), "budget-ranges")
        inside = rows.join(state, F.col("source").eqNullSafe(F.col("_source")) & F.expr("hash >= low and hash - low < width"))
        sums = inside.groupBy("_source", "left", "low", "width", "step", F.expr("(hash - low) div step").alias("bucket")).agg(
            F.sum("size").alias("words"), F.count("*").alias("inside")
        )
        before = F.coalesce(F.sum("words").over(W.partitionBy("_source").orderBy("bucket").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
        reached = sums.withColumn("before", before).where("before <= left")
        last = reached.groupBy("_source").agg(F.max_by(F.struct("left", "before", "low", "width", "step", "bucket", "inside"), "bucket").alias("b"))
        state = _stored(last.select(
            "_source", F.expr("b.left - b.before").alias("left"), F.col("b.inside").alias("inside"),
            F.expr("b.low + b.bucket * b.step").alias("low"), F.expr("least(b.step, b.width - b.bucket * b.step)").alias("width"),
        ), "budget-buckets")
        if state.where(f"inside > {SETTLED} and width > 1").isEmpty():
            break

    inside = rows.join(state, F.col("source").eqNullSafe(F.col("_source")) & F.expr("hash >= low and hash - low < width"))
    alike = inside.groupBy("_source", "left", "low", "width", "hash").agg(F.sum("size").alias("size"))
    listed = alike.groupBy("_source", "left", "low", "width").agg(F.array_sort(F.collect_list(F.struct("hash", "size"))).alias("documents"))
    picked = F.expr("""
        aggregate(documents, named_struct('left', left, 'hashes', cast(array() as array<bigint>)),
            (mix, d) -> if(d.size <= mix.left,
                named_struct('left', mix.left - d.size, 'hashes', array_append(mix.hashes, d.hash)), mix)).hashes
    """)
    return listed.select(F.col("_source").alias("source"), F.col("low").alias("below"), F.expr("low + width").alias("upto"), picked.alias("picked"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """How much of each document the mix takes: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are ignored.
    Sizes are numbers of words; a null or empty text has none. ``taken`` is the
    size times the number of copies in the mix, from 0 to ``most`` (a whole
    number). Targets are those of :func:`source_targets`. The copies of a source
    stay below its target by less than one document that was left out. Null is
    a source of its own. Rows that repeat both ``doc_id`` and text are taken
    alike. The same documents always give the same mix, in any order and
    partitioning; an empty table gives no rows.
    """
    rows = _stored(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2).alias("hash"),
    ), "document-sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    sources = _stored(sizes, "source-sizes")
    targets = source_targets(sources.select("source", "source_size"), weights, most)
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("copies", copies).withColumn("budget", F.col("target") - F.col("copies") * F.col("source_size"))
    targets = _stored(targets.join(sources.select(F.col("source").alias("_s"), "documents"), F.expr("source <=> _s")).drop("_s"), "source-targets")

    cuts = budget_thresholds(rows.select("source", "hash", "size"), targets.where("budget >= 1").select("source", "budget", "documents"))
    cuts = cuts.withColumnRenamed("source", "_s")
    plan = _stored(targets.join(cuts, F.expr("source <=> _s"), "left").select(F.col("source").alias("_source"), "source_size", "target", "copies", "below", "upto", "picked"), "source-cuts")
    once_more = F.expr("case when hash < below then 1 when hash < upto and array_contains(picked, hash) then 1 else 0 end")
    return rows.join(plan, F.expr("source <=> _source")).select("doc_id", "size", "source_size", "target", (F.col("size") * (F.col("copies") + once_more)).cast("long").alias("taken"))
