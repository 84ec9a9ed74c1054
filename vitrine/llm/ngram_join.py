"""N-gram Jaccard join: all groups of documents whose word shingles overlap.

Documents with the same shingle set are one set from the start. Two sets that
are similar enough must share one of their rarest shingles, so only those
("keys") are compared. The join works with a token-group matrix:

1. Sets that share a key are compared with the leader of that key, and
   similar ones form groups.
2. The matrix stores the union of the keys of each group. A set is a query
   to the larger groups; a group qualifies if it shares a key with the query
   and the sizes allow the similarity.
3. Only qualifying groups are opened, and the query is compared with their
   members exactly.

Each set has a parity sketch, which tells how many shingles two sets at least
do not share. It rules out most copies that are edited too much to link, before
they become pairs. Pairs are then compared by longer sketches, which grow with
the sets, and only what is left is compared shingle by shingle. Members of one group are never paired with each other, so a
large group of copies costs as much as it has members. No link between different
groups is lost, and every link is decided on the whole shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.batches import slices, text_bytes
from vitrine.operators.components import connected_components
from vitrine.llm.counters import add_segments, segments
from vitrine.llm.features import free_name
from vitrine.llm.shingles import running_shingles
from vitrine.session import run_dir

#: Counters that rank shingles by frequency; several shingles can share one.
COUNTERS = 1 << 20
#: Row numbers are sent to every task up to this many (some 16 bytes each).
BROADCAST_ROWS = 1_000_000
#: A parity sketch has this many columns of 64 bits.
SKETCH = [f"p{i}" for i in range(8)]


def _sets(batch: pa.RecordBatch, size: int) -> list[np.ndarray]:
    return [np.unique(s) for s in running_shingles(text_bytes(batch, "text"), size)]


def _set_id(shingles: np.ndarray) -> int | None:
    """A 64-bit number of a shingle set; None for an empty one."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63) if len(shingles) else None


def _sketches(sets: list[np.ndarray], width: int = 64 * len(SKETCH)) -> np.ndarray:
    """One row per set: for each bit, whether an odd number of its shingles fall on it."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    bits = (np.concatenate(sets) >> np.uint64(40)).astype(np.int64) % width
    odd = np.bincount(owner * width + bits, minlength=len(sets) * width).astype(np.uint8) & 1
    return np.packbits(odd.reshape(len(sets), width), axis=1).view(np.int64)


def _long_sketch(shingles: np.ndarray) -> bytes:
    """A parity sketch with at least one bit per shingle: a power of two of them, 512 or more."""
    return _sketches([shingles], max(512, 1 << (len(shingles) - 1).bit_length())).tobytes() if len(shingles) else b""


def _apart(x: bytes, y: bytes) -> int:
    """How many shingles at least only one of two sets has, given their long sketches.

    The second half of a sketch, laid over the first, gives the sketch of half the length.
    """
    a, b = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
    length = min(len(a), len(b))
    a, b = (np.bitwise_xor.reduce(v.reshape(-1, length), axis=0) for v in (a, b))
    return int(np.bitwise_count(a ^ b).sum())


def _stored(rows: DataFrame, label: str) -> DataFrame:
    path = run_dir(rows.sparkSession, label)
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _light(rows: DataFrame) -> DataFrame:
    """Stored ``rows`` of a few numbers, to be sent to every task if they are not many.

    Texts or sets joined with them then stay where they are. More rows than that are joined by a shuffle.
    """
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def profile_sets(docs: DataFrame, size: int) -> tuple[DataFrame, np.ndarray]:
    """Size, set number and sketch of every row, and how frequent shingles are.

    The frequencies are counters of fixed number over all documents.
    """
    spark = docs.sparkSession

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, dtype=np.int64)
        names = ["row", "doc_id", "n_shingles", "set_id", "sketch", *SKETCH, "segment", "counts"]
        for batch in slices(batches, "text", 1 << 20):
            sets = _sets(batch, size)
            counts += np.bincount((np.concatenate(sets) % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
            n = len(sets)
            yield pa.record_batch([
                batch.column("row"), batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(map(_set_id, sets), pa.int64()),
                pa.array(map(_long_sketch, sets), pa.binary()), *map(pa.array, _sketches(sets).T.copy()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary()),
            ], names=names)
        if counts.any():
            numbers, parts = segments(counts)
            yield pa.record_batch([pa.nulls(len(parts), pa.binary() if c == "sketch" else pa.int64()) for c in names[:-2]] + [numbers, parts], names=names)

    path = run_dir(spark, "shingle-profiles")
    sketch = "".join(f"{p} long, " for p in SKETCH)
    docs.mapInArrow(profile, f"row long, doc_id long, n_shingles long, set_id long, sketch binary, {sketch}segment int, counts binary").write.option("compression", "zstd").parquet(path)
    rows = spark.read.parquet(path)
    frequency = add_segments(rows.where("segment is not null"), COUNTERS)
    return rows.where("segment is null").drop("segment", "counts"), frequency


def rare_keys(docs: DataFrame, frequency: np.ndarray, size: int, percent: int) -> DataFrame:
    """The rarest shingles of every set that others have too: ``token``, ``set_id``, ``n``, ``near``.

    Of two sets with the wanted similarity, each holds at least ``percent``
    of the other's shingles. So they share one of the ``n - percent * n / 100
    + 1`` that come first in any common order; here the rarest come first.

    The first shingle that two sets share has all others that they share behind
    it in both. So the later it comes in a set, the smaller the other set must
    be; its greatest size is the key's ``reach``. A key is ``near`` if another set
    is within reach; no pair needs the other keys to be found.
    """
    shared = docs.sparkSession.sparkContext.broadcast(np.minimum(frequency, np.iinfo(np.uint32).max).astype(np.uint32))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in slices(batches, "text", 1 << 20):
            sets = {_set_id(s): s for s in _sets(batch, size) if len(s)}
            new = [k for k in sets if k not in seen]
            seen.update(new)
            first, reach = [], []
            for s in map(sets.get, new):
                order = np.lexsort((s, shared.value[(s % np.uint64(COUNTERS)).astype(np.int64)]))
                first.append(s[order[: len(s) + (-percent * len(s) // 100) + 1]].view(np.int64))
                reach.append((len(s) - np.arange(len(first[-1]))) * (100 + percent) // percent - len(s))
            if first:
                each = [len(f) for f in first]
                yield pa.record_batch([
                    pa.array(np.concatenate(first)), pa.array(np.repeat(new, each)),
                    pa.array(np.repeat(np.array([len(sets[k]) for k in new], dtype=np.int32), each)), pa.array(np.concatenate(reach).astype(np.int32)),
                ], names=["token", "set_id", "n", "reach"])

    # All that follows needs the rows of a token together, so they are shuffled once.
    rows = docs.mapInArrow(keys, "token long, set_id long, n int, reach int").repartition("token").distinct()
    by_size = Window.partitionBy("token").orderBy("n", "set_id")
    smaller = F.max("reach").over(by_size.rowsBetween(Window.unboundedPreceding, -1)) >= F.col("n")
    larger = F.lead("n").over(by_size) <= F.col("reach")
    near = F.coalesce(smaller, F.lit(False)) | F.coalesce(larger, F.lit(False))
    shared_keys = rows.select("token", "set_id", "n", near.alias("near"), F.coalesce(F.lag("n").over(by_size), F.lead("n").over(by_size)).alias("other"))
    return _stored(shared_keys.where("other is not null").drop("other"), "shared-keys")


def _possible(a: str, b: str, percent: int) -> str:
    """Whether sets of sizes ``a`` and ``b`` can be similar enough."""
    return f"100 * least({a}, {b}) >= {percent} * greatest({a}, {b})"


def _overlapping(x: str, y: str, percent: int) -> str:
    """Whether the sketches allow sets ``x`` and ``y`` the similarity.

    Each bit that differs stands for at least one shingle that only one of
    the sets has.
    """
    apart = " + ".join(f"bit_count({x}.{p} ^ {y}.{p})" for p in SKETCH)
    return f"{100 + percent} * ({apart}) <= {100 - percent} * ({x}.n + {y}.n)"


def _compare(pairs: DataFrame, sets: DataFrame, similar: Callable[[int, bytes, int, bytes], bool]) -> DataFrame:
    """The pairs (``a``, ``b``) of set numbers that are ``similar``, given both sizes and values.

    ``sets`` has ``set_id``, ``n`` and a binary ``value``. The rows of one ``a`` follow
    its own set, in parts of up to about 4096; a task holds two sets at a time.
    """
    counts = pairs.groupBy("a").agg(F.ceil(F.count("*") / 4096).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("b"), F.col("parts")).cast("int")
    others = pairs.join(counts, "a").select("a", part.alias("part"), "b")
    heads = counts.select("a", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(None).cast("long").alias("b"))
    wanted = _stored(heads.unionByName(others).withColumn("set_id", F.coalesce("b", "a")), "pair-sides")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head = (0, b"")
        for batch in batches:
            found = []
            for a, b, n, value in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "n")), batch.column("value")):
                if b is None:
                    head = n, value.as_py()
                elif similar(*head, n, value.as_py()):
                    found.append((a, b))
            if found:
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*found)], names=["a", "b"])

    rows = sets.join(_light(wanted), "set_id").select("a", "part", "b", "n", "value")
    return rows.repartition("a", "part").sortWithinPartitions("a", "part", F.col("b").asc_nulls_first()).mapInArrow(compare, "a long, b long")


def similar_pairs(pairs: DataFrame, sets: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) of set numbers whose Jaccard similarity is at least ``percent``.

    ``sets`` has ``set_id``, its size ``n``, its long ``sketch`` and the ``row`` of
    ``docs`` that has its text. Texts are read only for pairs that the sketches allow.
    """

    def possible(n: int, x: bytes, m: int, y: bytes) -> bool:
        return (100 + percent) * _apart(x, y) <= (100 - percent) * (n + m)

    def similar(n: int, x: bytes, m: int, y: bytes) -> bool:
        both = len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True))
        return 100 * both >= percent * (n + m - both)

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            yield pa.record_batch([batch.column("set_id"), batch.column("n"), pa.array([s.tobytes() for s in _sets(batch, size)], pa.binary())], names=["set_id", "n", "value"])

    left = _stored(_compare(pairs, sets.select("set_id", "n", F.col("sketch").alias("value")), possible), "possible-pairs")
    used = left.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    wanted = _stored(sets.select("set_id", "n", "row").join(used, "set_id"), "wanted-sets")
    texts = docs.join(_light(wanted), "row").select("set_id", "n", "text")
    return _compare(left, _stored(texts.mapInArrow(shingle, "set_id long, n long, value binary"), "shingle-sets"), similar)


def row_components(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per row of ``docs`` (``row``, ``doc_id``, ``text``): ``row``, ``doc_id``, ``n_shingles`` and ``first``.

    ``row`` is a stored number that no two rows share. ``first`` is the row
    that comes first of all that are reachable by links, itself included: its
    ``doc_id`` and ``row``. Rows are ordered by ``doc_id``, nulls last, then
    by ``row``.
    """
    profiles, frequency = profile_sets(docs, size)
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    classes = profiles.where("set_id is not null").groupBy("set_id").agg(F.min(place).alias("first"), *(F.min(p).alias(p) for p in SKETCH))

    shared_keys = rare_keys(docs, frequency, size, percent)
    keys = shared_keys.where("near").drop("near")

    # One row of every set that shares a key.
    chosen = keys.select("set_id").distinct().join(classes, "set_id").select("first.row")
    sets = _stored(profiles.join(chosen, "row").select("set_id", F.col("n_shingles").alias("n"), "row", "sketch"), "set-sketches")

    # Groups: every set against the leader of each of its keys.
    # The set with the largest share of common keys is the most central one of its near copies.
    shares = shared_keys.groupBy("set_id").agg((-F.count("*") / F.max("n")).alias("share"))
    leaders = keys.join(shares, "set_id").groupBy("token").agg(F.min_by(F.struct("set_id", "n"), F.struct("share", "set_id")).alias("leader"))
    led = keys.join(leaders, "token")
    tried = _stored(
        led.where("set_id <> leader.set_id").where(_possible("n", "leader.n", percent))
        .select(F.least("set_id", "leader.set_id").alias("a"), F.greatest("set_id", "leader.set_id").alias("b")).distinct(),
        "leader-pairs",
    )
    links = _stored(similar_pairs(tried, sets, docs, size, percent), "leader-links")
    groups = connected_components(links)

    # The matrix: only keys that several groups share can open a group.
    grouped = keys.join(groups, keys["set_id"] == groups["node"], "left").select("token", "set_id", "n", F.coalesce("component", "set_id").alias("grp"))
    matrix = grouped.groupBy("token", "grp").agg(F.min("n").alias("low"), F.max("n").alias("high"), F.count("*").alias("members"))
    several = matrix.groupBy("token").agg(F.min("grp").alias("one"), F.max("grp").alias("other")).where("one <> other").select("token")
    sketches = classes.select("set_id", *SKETCH)
    members = _stored(grouped.join(several, "token").join(matrix.drop("low", "high"), ["token", "grp"]).join(sketches, "set_id"), "matrix-members")

    # Single sets meet each other at once; larger groups are opened for the sets of smaller ones.
    alone = members.where("members = 1")
    singles = alone.alias("x").join(
        alone.alias("y"), F.expr(f"x.token = y.token and x.set_id < y.set_id and {_possible('x.n', 'y.n', percent)} and {_overlapping('x', 'y', percent)}")
    ).select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b"))
    fits = f"100 * g.high >= {percent} * q.n and 100 * q.n >= {percent} * g.low"
    opened = members.alias("q").join(
        matrix.where("members > 1").alias("g"), F.expr(f"q.token = g.token and (q.members, q.grp) < (g.members, g.grp) and {fits}")
    ).select("q.*", F.col("g.grp").alias("opens"))
    inside = opened.alias("x").join(
        members.alias("y"), F.expr(f"x.token = y.token and x.opens = y.grp and {_possible('x.n', 'y.n', percent)} and {_overlapping('x', 'y', percent)}")
    ).select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b"))
    pairs = singles.unionByName(inside).distinct().join(tried, ["a", "b"], "left_anti")
    more = _stored(similar_pairs(_stored(pairs, "member-pairs"), sets, docs, size, percent), "member-links")

    found = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))
    placed = classes.join(found, classes["set_id"] == found["node"], "left").select("set_id", "first", F.coalesce("component", "set_id").alias("component"))
    smallest = placed.groupBy("component").agg(F.min("first").alias("first"))
    numbered = placed.drop("first").join(smallest, "component").select("set_id", "first")
    return profiles.join(numbered, "set_id", "left").select("row", "doc_id", "n_shingles", F.coalesce("first", place).alias("first"))


def jaccard_components(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Two documents link when the Jaccard similarity of their sets of distinct
    ``size``-word shingles is at least ``percent``. ``component_id`` is the
    smallest ``doc_id`` reachable by links, itself included; it is null if all
    of them are. A document without words (also a null text) links with
    nothing. Every row counts as a document of its own: repeated rows link with
    each other, and different texts under one ``doc_id`` are compared apart.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = row_components(_stored(rows, "numbered-texts"), size, percent)
    return found.select("doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each component: the one with the smallest ``doc_id``.

    Of rows that repeat this ``doc_id`` within a component, one stays. A row
    with a null ``doc_id`` stays if nothing with a ``doc_id`` is similar, and
    no other such row was kept for its component. Rows without words all stay.
    """
    name = free_name(docs, "row")
    numbered = _stored(docs.withColumn(name, F.monotonically_increasing_id()), "numbered-documents")
    rows = numbered.select(F.col(name).alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    kept = row_components(rows, size, percent).where("row = first.row").select(F.col("row").alias(name))
    return numbered.join(_light(_stored(kept, "kept-rows")), name, "left_semi").select(docs.columns)
