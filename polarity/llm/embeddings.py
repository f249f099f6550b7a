"""Near-duplicate vectors by cosine, with int8 tile products and exact rechecks.

Vectors with the same label are dealt over tiles of bounded size, those nearest
to the same pivot together.  A vector visits only tiles that can hold a vector
within the angle of the threshold: angles obey the triangle inequality, so the
angles to the pivots rule out the others without losing a link.

Where two tiles meet, each unit vector ``x`` has int8 codes ``q`` with a scale
``s`` and the length ``e`` of what rounding lost, so that

    | x.y - s_x s_y (q_x.q_y) |  <=  e_x + e_y + e_x e_y

holds for every pair.  Only pairs that this bound leaves possibly above the
threshold are computed again in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from polarity.operators.graphs import connected_components
from polarity.sources.tables import materialize

MIN_COSINE = 0.98
TILE = 4096
PIVOTS = 256  # vectors sent to every task; more of them rule out more tiles
_ROWS, _PAIRS, _DIMS = 512, 1 << 15, 1024
_ROUNDING = 1e-6


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1.  The largest component becomes 1 first, so that no square over- or underflows."""
    level = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return level / np.linalg.norm(level, axis=1, keepdims=True)


def quantise(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Int8 codes, scale and error length of each unit vector."""
    scale = np.abs(units).max(axis=1) / 127
    codes = np.rint(units / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(units - codes * scale[:, None], axis=1) + _ROUNDING


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products of int8 codes; single precision holds sums of up to 1,024 of them without rounding."""
    total = np.zeros((len(a), len(b)))
    for i in range(0, a.shape[1], _DIMS):
        total += a[:, i:i + _DIMS].astype(np.float32) @ b[:, i:i + _DIMS].astype(np.float32).T
    return total


def linked_blocks(a: np.ndarray, b: np.ndarray, min_cosine: float):
    """Yield ``(rows, links)`` for blocks of ``a``: which vectors of ``b`` have at least that cosine with each row."""
    a, b = unit_vectors(a), unit_vectors(b)
    (qa, sa, ea), (qb, sb, eb) = quantise(a), quantise(b)
    for i in range(0, len(a), _ROWS):
        rows = slice(i, min(len(a), i + _ROWS))
        most = _products(qa[rows], qb) * sa[rows, None] * sb + (ea[rows, None] + eb + ea[rows, None] * eb)
        links = most >= min_cosine
        x, y = np.nonzero(links)
        for k in range(0, len(x), _PAIRS):
            p, q = x[k:k + _PAIRS], y[k:k + _PAIRS]
            links[p, q] = np.einsum("ij,ij->i", a[rows][p], b[q]) >= min_cosine
        yield rows, links


def _tile_links(table: pa.Table, min_cosine: float) -> pa.Table:
    """Compare two tiles (or one with itself): per linked vector its number of links and the smallest id of its group."""
    ids, copies = (table[c].to_numpy() for c in ("vec_id", "copies"))
    vectors = table["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(ids), -1)
    first = table["tile"].to_numpy() == table["one"].to_numpy()
    same = table["one"][0].as_py() == table["two"][0].as_py()
    left = np.nonzero(first)[0]
    right = left if same else np.nonzero(~first)[0]
    count, group = np.zeros(len(ids), np.int64), np.arange(len(ids))
    if len(left) and len(right):
        for rows, links in linked_blocks(vectors[left], vectors[right], min_cosine):
            if same:
                links[np.arange(links.shape[0]), np.arange(rows.start, rows.stop)] = False
            count[left[rows]] += links @ copies[right]
            if not same:
                count[right] += copies[left[rows]] @ links
            for i in np.nonzero(links.any(axis=1))[0]:
                joined = np.unique(np.append(group[right[links[i]]], group[left[rows.start + i]]))
                if len(joined) > 1:
                    group[np.isin(group, joined)] = joined[0]
    smallest = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(smallest, group, ids)
    hit = count > 0
    return pa.table({"vec_id": ids[hit], "links": count[hit], "head": smallest[group][hit]})


def pivot_angles(vectors: list[np.ndarray], pivots: list[list[float]]) -> np.ndarray:
    """The angle between each vector and each pivot, which is cut or repeated to the vector's length."""
    angles = np.empty((len(vectors), len(pivots)))
    lengths = np.array([len(v) for v in vectors])
    for length in np.unique(lengths):
        fitted = np.stack([np.resize(p, length) for p in pivots])
        fitted[~fitted.any(axis=1)] = 1
        rows = np.nonzero(lengths == length)[0]
        cosines = unit_vectors(np.stack([vectors[i] for i in rows])) @ unit_vectors(fitted).T
        angles[rows] = np.arccos(np.clip(cosines, -1, 1))
    return angles


def line_up(pivots: list[list[float]]) -> list[list[float]]:
    """The pivots in an order in which each is followed by the nearest one left, so that close cells share tiles."""
    angles = pivot_angles([np.array(p) for p in pivots], pivots)
    order = [0]
    angles[:, 0] = np.inf
    while len(order) < len(pivots):
        order.append(int(angles[order[-1]].argmin()))
        angles[:, order[-1]] = np.inf
    return [pivots[i] for i in order]


def _with_cells(classes: DataFrame, pivots: list[list[float]], reach: float) -> DataFrame:
    """Add the nearest pivot as ``cell``, its ``angle``, and ``near``: the cells that can hold a vector within ``reach``.

    If x and y are within reach, y's own pivot is at most twice the reach further from x than x's own.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            angles = pivot_angles([v.values.to_numpy() for v in batch["embedding"]], pivots)
            least = angles.min(axis=1)
            near = angles <= least[:, None] + 2 * reach
            cells = pa.StructArray.from_arrays(
                [pa.array(np.nonzero(near)[1], pa.int32()), pa.array(angles[near])], ["cell", "angle"])
            ends = pa.array(np.append(0, near.sum(axis=1).cumsum()), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(angles.argmin(axis=1), pa.int32()), pa.array(least), pa.ListArray.from_arrays(ends, cells)],
                [*batch.schema.names, "cell", "angle", "near"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in classes.schema)
    return classes.mapInArrow(run, f"{schema}, cell int, angle double, near array<struct<cell:int,angle:double>>")


def meetings(classes: DataFrame, min_cosine: float, tile: int, pivots: int = PIVOTS) -> DataFrame:
    """Each vector once for every tile that it meets, its own included: ``one`` and ``two`` are the tiles, ``tile`` its own.

    ``classes`` has ``label, size, embedding, vec_id, copies``.  The cells of a label are laid end to end
    and cut into tiles, so small cells share a tile and a large one takes several.
    """
    sample = classes.orderBy(F.xxhash64("vec_id")).limit(pivots).select("embedding").collect()
    reach = float(np.arccos(np.clip(min_cosine, -1, 1))) + _ROUNDING
    dealt = _with_cells(classes, line_up([r.embedding for r in sample] or [[1.0]]), reach)
    before = Window.partitionBy("label", "size").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    # At most one row per label, length and pivot.
    cells = dealt.groupBy("label", "size", "cell").agg(F.count("*").alias("n"), F.max("angle").alias("widest")).withColumn(
        "begin", F.coalesce(F.sum("n").over(before), F.lit(0)))
    by_cell = F.map_from_entries(F.collect_list(F.struct("cell", F.struct("n", "widest", "begin"))))
    # Written first, so that its size decides the join: while it is small, no vector is shuffled for it.
    layout = materialize(cells.groupBy("label", "size").agg(by_cell.alias("known")).select("label", "size", F.transform(
        F.sequence(F.lit(0), F.lit(pivots - 1)), lambda c: F.col("known")[c]).alias("cells")), "vector-cells")

    def tile_at(position: Column) -> Column:
        return F.floor(position / tile).cast("long")

    def cell_tiles(near: Column) -> Column:
        cell = F.col("cells")[near["cell"]]
        return F.sequence(tile_at(cell["begin"]), tile_at(cell["begin"] + cell["n"] - 1))

    own = F.col("cells")[F.col("cell")]
    # A cell without vectors is null, which the filter drops.
    possible = F.filter("near", lambda x: x["angle"] <= F.col("cells")[x["cell"]]["widest"] + reach)
    return dealt.join(layout, ["label", "size"]).select(
        "label", "size", "vec_id", "copies", "embedding",
        tile_at(own["begin"] + F.pmod(F.xxhash64("vec_id"), own["n"])).alias("tile"),
        F.explode(F.array_distinct(F.flatten(F.transform(possible, cell_tiles)))).alias("other"),
    ).select("label", "size", F.least("tile", "other").alias("one"), F.greatest("tile", "other").alias("two"), "tile",
             "vec_id", "copies", "embedding")


def near_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, tile: int = TILE) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``min_cosine``.

    ``vectors`` has ``vec_id, embedding, label``.  Returns one row per row:
    ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (the smallest vec_id reachable) and ``kept`` (whether that is its own).

    Equal vectors are compared once and counted as often as they occur.  Rows
    with a null label, vec_id or vector, an empty or zero vector, or a null or
    non-finite component link with nothing; so do vectors of different length.
    Other columns are ignored, and a table without rows gives none.
    """
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.exists("embedding", lambda x: x != 0)
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    key = ["label", "embedding"]
    classes = materialize(
        rows.where("usable").groupBy(*key).agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
        .withColumn("size", F.size("embedding")), "vector-classes")
    found = materialize(meetings(classes, min_cosine, tile).groupBy("label", "size", "one", "two").applyInArrow(
        lambda table: _tile_links(table, min_cosine), "vec_id long, links long, head long"), "vector-links")
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("head").alias("b")))
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    known = classes.join(counts, "vec_id", "left").join(groups, F.col("vec_id") == F.col("node"), "left").select(
        *key, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"))
    linked = rows.where("usable").join(known, key).select("vec_id", "n_links", "component_id")
    alone = rows.where("NOT usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
