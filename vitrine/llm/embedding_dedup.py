"""Embedding near duplicates by spherical-cap filters.

A filter is a random direction; a vector is in it if it points far enough that
way. Similar vectors are in common filters. The directions form a product
code: a vector is cut into blocks, each block has its own short list of random
codes, and every combination of codes is a direction. So there are very many
filters, while a vector's own are found from a few block products (list
decoding): combinations that can't reach the threshold are never formed.

Vectors meet in a join on filters. Sign bits of random projections leave out
pairs that are far apart, and exact cosines decide. The number of filters
follows from the number of vectors, so that a filter holds few of them and a
vector is in equally many at every size. Codes are added until simulated pairs,
just similar enough, all share a filter.

Vectors of few components leave no room for blocks. They meet in the cells of a
grid, where no pair can be missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.components import connected_components
from vitrine.session import run_dir

BLOCKS = 3
#: Fewest independent codes, and the common filters expected in each for a pair just similar enough.
CODES, COMMON = 20, 2.0
#: Simulated pairs that must all share a filter in half of the codes.
TRIALS = 2_000
#: Vectors of up to this many components use a grid.
GRID_COMPONENTS = 8
#: Vectors of one label that a filter holds on average.
PER_FILTER = 4.0
#: Sign bits of a sketch; unrelated vectors differ in half of them.
SKETCH_BITS = 128


@dataclass(frozen=True)
class ProductCode:
    """A rotation, the codes of each block and the threshold of a filter."""

    rotation: np.ndarray
    codes: list[np.ndarray]
    threshold: float

    def decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ``(vector, filter)`` whose score reaches the threshold."""
        turned, at, scores = vectors @ self.rotation, 0, []
        for code in self.codes:
            scores.append(turned[:, at : at + code.shape[1]] @ code.T)
            at += code.shape[1]
        rows, filters, reached = np.arange(len(vectors)), np.zeros(len(vectors), np.int64), np.zeros(len(vectors))
        best = np.stack([s.max(axis=1) for s in scores])
        for k, score in enumerate(scores):
            total = reached[:, None] + score[rows]
            kept, code = np.nonzero(total + best[k + 1 :].sum(axis=0)[rows][:, None] >= self.threshold)
            rows, filters, reached = rows[kept], filters[kept] * score.shape[1] + code, total[kept, code]
        return rows, filters


@dataclass(frozen=True)
class Grid:
    """Cells as wide as two unit vectors that are just similar enough lie apart."""

    width: float

    def decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ``(vector, cell)`` less than half a width apart.

        The middle between two similar vectors is that close to both, so they
        share its cell. Cells whose numbers clash only add pairs to compare.
        """
        rows, cells, far = np.arange(len(vectors)), np.zeros(len(vectors), np.int64), np.zeros(len(vectors))
        for column in vectors.T:
            at = column / self.width
            own = np.floor(at)
            side = np.where(at - own < 0.5, -1, 1)
            gap = np.minimum(at - own, own + 1 - at)
            near = far + gap[rows] ** 2 <= 0.2500001
            own, side = own.astype(np.int64)[rows], side[rows]
            cells = np.concatenate([cells * 1_000_003 + own, (cells * 1_000_003 + own + side)[near]])
            rows, far = np.concatenate([rows, rows[near]]), np.concatenate([far, (far + gap[rows] ** 2)[near]])
        return rows, cells


def _upper_tail(dimensions: int, at: np.ndarray) -> np.ndarray:
    """How likely a random unit vector's first coordinate is at least ``at``."""
    grid = np.linspace(-1, 1, 20_001)
    density = np.maximum(1 - grid**2, 1e-300) ** ((max(4, dimensions) - 3) / 2)
    tail = np.cumsum(density[::-1])[::-1]
    return np.interp(at, grid, tail / tail[0])


def product_code(dimensions: int, vectors: int, cosine: float, seed: int) -> ProductCode:
    """A code for ``vectors`` vectors of one label.

    The threshold makes a filter hold ``PER_FILTER`` of them if they point
    everywhere alike. The number of filters gives a pair at ``cosine`` its
    expected ``COMMON`` ones.
    """
    draw = np.random.default_rng(seed)
    share = min(0.001, PER_FILTER / max(1, vectors))
    grid = np.linspace(0, 0.9999, 10_000)
    tail = _upper_tail(dimensions, grid)
    first = min(int(np.searchsorted(-tail, -share)), len(grid) - 2)
    cut, above = grid[first], grid[first:]
    other = (cut - cosine * above) / np.sqrt((1 - cosine**2) * (1 - above**2))
    both = float((-np.diff(tail[first:], append=0) * _upper_tail(dimensions - 1, other)).sum())
    blocks = np.array_split(np.arange(dimensions), min(BLOCKS, dimensions))
    size = int(np.ceil((COMMON / both) ** (1 / len(blocks))))
    codes = [draw.normal(size=(size, len(b))) for b in blocks]
    codes = [c / np.linalg.norm(c, axis=1, keepdims=True) for c in codes]
    rotation = np.linalg.qr(draw.normal(size=(dimensions, dimensions)))[0]
    return ProductCode(rotation, codes, cut * np.sqrt(len(blocks)))


def filters_for(dimensions: int, vectors: int, cosine: float) -> list[Grid] | list[ProductCode]:
    """What brings together vectors of a length: a grid, or enough product codes."""
    if dimensions <= GRID_COMPONENTS:
        return [Grid(max(1e-6, np.sqrt(max(0.0, 2 - 2 * cosine))))]
    draw = np.random.default_rng(5)
    one, other = draw.normal(size=(2, TRIALS, dimensions))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(axis=1, keepdims=True) * one
    other *= np.sqrt(1 - cosine**2) / np.linalg.norm(other, axis=1, keepdims=True)
    other += cosine * one
    codes, missed = [], np.arange(TRIALS)
    while len(missed):
        codes.append(product_code(dimensions, vectors, cosine, len(codes)))
        found = []
        for at in range(0, len(missed), 512):
            part = missed[at : at + 512]
            (a, f), (b, g) = codes[-1].decode(one[part]), codes[-1].decode(other[part])
            both = set(zip(a.tolist(), f.tolist())) & set(zip(b.tolist(), g.tolist()))
            found += part[[row for row, _ in both]].tolist() if both else []
        missed = np.setdiff1d(missed, found)
    return codes + [product_code(dimensions, vectors, cosine, seed) for seed in range(len(codes), max(CODES, 2 * len(codes)))]


def most_different(cosine: float) -> int:
    """Sign bits in which vectors at ``cosine`` may differ: nine standard deviations above the mean."""
    share = np.arccos(np.clip(cosine, -1, 1)) / np.pi
    return int(np.ceil(SKETCH_BITS * share + 9 * np.sqrt(SKETCH_BITS * share * (1 - share))))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def embedding_components(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Vectors link if
    their labels are equal and their cosine is at least ``cosine``. Vectors
    that are null, empty or zero, hold a null or a non-finite number, or lack a
    label link with nothing; so do vectors of different lengths. ``n_links``
    counts the vectors linked directly, ``component_id`` is the smallest
    ``vec_id`` reachable by links, and a vector is ``kept`` if that is its own.
    """
    spark = vectors.sparkSession
    values = F.col("embedding").cast("array<double>")
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", values.alias("embedding"))
    usable = rows.where(F.col("label").isNotNull() & F.coalesce(fine, F.lit(False)))

    def stored(frame: DataFrame, label: str) -> DataFrame:
        path = run_dir(spark, label)
        frame.write.parquet(path)
        return spark.read.schema(frame.schema).parquet(path)

    # Equal vectors are one from here on.
    distinct = stored(usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    largest = {r.d: r.n for r in distinct.groupBy("label", F.size("embedding").alias("d")).count().groupBy("d").agg(F.max("count").alias("n")).collect()}
    codes = {d: filters_for(d, n, cosine) for d, n in largest.items()}
    signs = {d: np.random.default_rng(99).normal(size=(d, SKETCH_BITS)) for d in largest}
    shared = spark.sparkContext.broadcast((codes, signs))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, signs = shared.value
        for whole in batches:
            lengths = pa.compute.list_value_length(whole.column("embedding"))
            for d in pa.compute.unique(lengths).to_pylist():
                chosen = whole.filter(pa.compute.equal(lengths, d))
                for at in range(0, chosen.num_rows, 512):
                    batch = chosen.slice(at, 512)
                    unit = _matrix(batch.column("embedding"))
                    unit /= np.abs(unit).max(axis=1, keepdims=True)
                    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                    sketch = np.packbits(unit @ signs[d] > 0, axis=1).view(np.int64)
                    for number, code in enumerate(codes[d]):
                        row, filters = code.decode(unit)
                        yield pa.record_batch([
                            batch.column("label").take(pa.array(row)), pa.array(np.full(len(row), (d << 20) + number)), pa.array(filters),
                            batch.column("id").take(pa.array(row)), pa.array(sketch[row, 0]), pa.array(sketch[row, 1]),
                        ], names=["label", "code", "filter", "id", "s", "t"])

    kind = distinct.schema["label"].dataType.simpleString()
    caps = stored(distinct.select("label", "embedding", "id").mapInArrow(decode, f"label {kind}, code long, filter long, id long, s long, t long"), "vector-filters")
    near = F.expr(f"x.id < y.id and bit_count(x.s ^ y.s) + bit_count(x.t ^ y.t) <= {most_different(cosine)}")
    same = F.expr("x.label = y.label and x.code = y.code and x.filter = y.filter")
    pairs = caps.alias("x").join(caps.alias("y"), same & near).select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 2048):
                batch = whole.slice(at, 2048)
                found = []
                for a, b, p, q in zip(*(batch.column(c).to_pylist() for c in ("a", "b")), *(batch.column(c) for c in ("p", "q"))):
                    u, v = p.values.to_numpy(zero_copy_only=False), q.values.to_numpy(zero_copy_only=False)
                    u, v = u / np.abs(u).max(), v / np.abs(v).max()
                    if u @ v >= cosine * np.sqrt((u @ u) * (v @ v)):
                        found.append((a, b))
                if found:
                    yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*found)], names=["a", "b"])

    one = distinct.select(F.col("id").alias("a"), F.col("embedding").alias("p"))
    two = distinct.select(F.col("id").alias("b"), F.col("embedding").alias("q"))
    links = stored(pairs.join(one, "a").join(two, "b").select("a", "b", "p", "q").mapInArrow(verify, "a long, b long"), "vector-links")

    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    linked = both.join(distinct.select(F.col("id").alias("b"), "copies"), "b").groupBy("a").agg(F.sum("copies").alias("others"))
    found = connected_components(links)
    classes = (
        distinct.join(linked, distinct["id"] == linked["a"], "left").join(found, distinct["id"] == found["node"], "left")
        .select("label", "embedding", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    placed = rows.join(classes, ["label", "embedding"], "left")
    component = F.coalesce("component_id", "vec_id")
    return placed.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
