"""Near-duplicate embeddings by an epsilon grid order join.

Unit vectors with a cosine of at least t lie within eps = sqrt(2 - 2t). The
vectors are sorted by their grid cells of width eps on the leading principal
axes and cut into blocks of the sorted sequence. Intervals of the sequence are
joined recursively: a pair of intervals whose bounding boxes lie further apart
than eps cannot hold a link and is dropped with everything below it. Only the
surviving block pairs are compared, in tasks that each take two ranges of blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickrec.llm.common import stored
from clickrec.llm.components import connected_components

# Intervals that an interval of the sequence splits into on each level.
FANOUT = 8
# Blocks are compared in ranges of neighbours: each vector goes to one task for every
# range, so there are few, and a range's vectors take at most this many bytes.
RANGES = 8
RANGE_BYTES = 64 << 20


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def principal_axes(vectors: DataFrame, n_axes: int) -> np.ndarray:
    """Leading principal axes of the unit vectors, from products summed in each task."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(0))
            gram = x.T @ x
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(gram.size)), pa.array(gram.ravel())], names=["cell", "value"])

    cells = (vectors.select("unit").mapInArrow(products, "cell long, value double")
             .groupBy("cell").agg(F.sum("value").alias("value")).orderBy("cell").collect())
    size = math.isqrt(len(cells))
    gram = np.array([r["value"] for r in cells]).reshape(size, size)
    return np.linalg.eigh(gram)[1][:, ::-1][:, :n_axes]


def _block_pairs(blocks: DataFrame, n_blocks: int, n_axes: int, eps: float) -> DataFrame:
    """Pairs (a, b), a <= b, of blocks whose bounding boxes are within ``eps``."""

    def gap(k: int) -> Column:
        return F.greatest(F.col(f"low_b{k}") - F.col(f"high_a{k}"),
                          F.col(f"low_a{k}") - F.col(f"high_b{k}"), F.lit(0.0))

    def intervals(width: int, side: str) -> DataFrame:
        return (blocks.groupBy(F.floor(F.col("place") / width).alias(side))
                .agg(*[F.min(f"low{k}").alias(f"low_{side}{k}") for k in range(n_axes)],
                     *[F.max(f"high{k}").alias(f"high_{side}{k}") for k in range(n_axes)])
                .withColumn(f"up_{side}", F.floor(F.col(side) / FANOUT)))

    width = FANOUT ** max(1, math.ceil(math.log(max(n_blocks, 2), FANOUT)))
    pairs = blocks.sparkSession.sql("select 0L as up_a, 0L as up_b")
    while width > 1:
        width //= FANOUT
        near = reduce(lambda x, y: x + y, [gap(k) * gap(k) for k in range(n_axes)])
        pairs = (pairs.join(intervals(width, "a"), "up_a").join(intervals(width, "b"), "up_b")
                 .where((F.col("a") <= F.col("b")) & (near <= eps * eps))
                 .select(F.col("a").alias("up_a"), F.col("b").alias("up_b")))
    return pairs.select(F.col("up_a").alias("a"), F.col("up_b").alias("b"))


def _in_ranges(pairs: DataFrame, n_blocks: int, block_bytes: int) -> DataFrame:
    """Add to pairs (a, b) of blocks the ranges of neighbouring blocks that both lie in."""
    per_range = -(-n_blocks // max(RANGES, -(-n_blocks * block_bytes // RANGE_BYTES)))
    return pairs.select("a", "b", *[F.floor(F.col(c) / per_range).alias(f"range_{c}") for c in "ab"])


def _chains(n: int, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chains through the connected groups of ``n`` points with links i-j."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    order = np.argsort(label, kind="stable")
    same = label[order[1:]] == label[order[:-1]]
    return order[:-1][same], order[1:][same]


def _compare(threshold: float):
    """Links of one pair of block ranges: weighted counts per vector, and chains through the groups."""

    def compare(pairs: pa.Table, table: pa.Table) -> pa.Table:
        table = table.take(np.argsort(table["block"].to_numpy(), kind="stable")).combine_chunks()
        node, copies, size, block = (table[c].to_numpy() for c in ("node", "copies", "size", "block"))
        x = _matrix(table["unit"].chunk(0) if table["unit"].num_chunks else table["unit"])
        counts, chains = np.zeros(len(node), np.int64), []
        for a, b in zip(pairs["a"].to_numpy(), pairs["b"].to_numpy()):
            (left, left_end), (right, right_end) = (np.searchsorted(block, [c, c + 1]) for c in (a, b))
            links = []
            for at in range(left, left_end, 1024):
                rows = slice(at, min(at + 1024, left_end))
                i, j = np.nonzero((x[rows] @ x[right:right_end].T >= threshold)
                                  & (size[rows, None] == size[right:right_end]))
                i, j = i + at, j + right
                keep = i < j if a == b else slice(None)
                links.append((i[keep], j[keep]))
            if links:
                i, j = (np.concatenate(side) for side in zip(*links))
                np.add.at(counts, i, copies[j])
                np.add.at(counts, j, copies[i])
                # Chains are few, however many links a pair of blocks has.
                near, place = np.unique(np.concatenate([i, j]), return_inverse=True)
                start, stop = _chains(len(near), place[:len(i)], place[len(i):])
                chains.append((near[start], near[stop]))
        i, j = (np.concatenate(side) for side in zip(*chains)) if chains else (np.arange(0),) * 2
        start, stop = _chains(len(node), i, j)
        linked = np.flatnonzero(counts)
        following = pa.array(np.concatenate([node[stop], np.zeros(len(linked), np.int64)]),
                             mask=np.arange(len(stop) + len(linked)) >= len(stop))
        return pa.table({"node": np.concatenate([node[start], node[linked]]), "next": following,
                         "n_links": np.concatenate([np.zeros(len(start), np.int64),
                                                    counts[linked]])})

    return compare


def similar_vectors(table: DataFrame, threshold: float = 0.9, id_column: str = "vec_id",
                    vector_column: str = "embedding", block_rows: int = 2048,
                    n_axes: int = 4) -> DataFrame:
    """Link all vectors with a cosine of at least ``threshold`` and group them.

    Returns one row per input row: the id, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest id reachable over links, itself
    included) and ``kept`` (whether the row's id is that one). Equal vectors
    are compared once and counted as often as they occur. Vectors that are
    null, empty, zero or hold a null or non-finite component link with nothing,
    nor do vectors of different lengths with each other. A row with a null id
    counts as a link of others but never names a group that has an id.
    """
    values = F.transform(vector_column, lambda v: v.cast("double"))
    norm = F.sqrt(F.aggregate(values, F.lit(0.0), lambda s, v: s + v * v))
    sound = F.coalesce((norm > 0) & (norm < float("inf")), F.lit(False))
    rows = stored(table.select(F.col(id_column).cast("long").alias("id"), values.alias("vector"),
                               F.when(sound, norm).alias("norm")), "vectors")
    alone = rows.where("norm is null").select(
        F.col("id").alias(id_column), F.lit(0).cast("long").alias("n_links"),
        F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    # Padding with zeros changes no cosine, so lengths up to the same power of two go together.
    width = F.pow(F.lit(2), F.ceil(F.log2(F.size("vector")))).cast("int")
    sized = rows.where("norm is not null").withColumn("width", width)
    widths = sorted(r[0] for r in sized.select("width").distinct().collect())
    return reduce(DataFrame.unionAll, [
        _link_padded(sized.where(F.col("width") == w).drop("width"), w, threshold, id_column,
                     block_rows, min(n_axes, w)) for w in widths], alone)


def _link_padded(rows: DataFrame, width: int, threshold: float, id_column: str, block_rows: int,
                 n_axes: int) -> DataFrame:
    """Link vectors of up to ``width`` components, each with those of its own length."""
    distinct = rows.groupBy("vector").agg(F.count("*").alias("copies"), F.min("id").alias("first"),
                                          F.first("norm").alias("norm"))
    unit = F.transform("vector", lambda v: v / F.col("norm"))
    padding = F.array_repeat(F.lit(0.0), width - F.size("vector"))
    units = stored(distinct.select("vector", "copies", "first", F.concat(unit, padding).alias("unit")),
                   "unit-vectors")
    eps = math.sqrt(max(0.0, 2 - 2 * threshold)) + 1e-9
    axes = principal_axes(units, n_axes)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            on_axes = _matrix(batch.column(3)) @ axes
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(on_axes[:, k]) for k in range(n_axes))],
                names=[*batch.schema.names, *(f"p{k}" for k in range(n_axes))])

    n_blocks = -(-units.count() // block_rows)
    cells = [F.floor(F.col(f"p{k}") / eps) for k in range(n_axes)]
    ordered = units.mapInArrow(project, "vector array<double>, copies long, first long, "
                               "unit array<double>, " + ", ".join(
                                   f"p{k} double" for k in range(n_axes)))
    ordered = stored(ordered.repartitionByRange(n_blocks, *cells, F.xxhash64("vector"))
                     .withColumn("node", F.monotonically_increasing_id())
                     .withColumn("block", F.spark_partition_id().cast("long")), "ordered-vectors")
    boxes = ordered.groupBy(F.col("block").alias("place")).agg(
        *[F.min(f"p{k}").alias(f"low{k}") for k in range(n_axes)],
        *[F.max(f"p{k}").alias(f"high{k}") for k in range(n_axes)])
    last = boxes.agg(F.max("place")).first()[0]
    pairs = _block_pairs(stored(boxes, "vector-blocks"), last + 1, n_axes, eps)
    pairs = stored(_in_ranges(pairs, last + 1, 8 * width * block_rows), "block-pairs")
    sides = pairs.select(F.col("range_a").alias("side_a"), F.col("range_b").alias("side_b"),
                         F.explode(F.array("a", "b")).alias("block")).distinct()
    dealt = sides.join(ordered.select("block", "node", "copies", "unit", F.size("vector").alias("size")),
                       "block")
    found = stored(pairs.groupBy("range_a", "range_b").cogroup(dealt.groupBy("side_a", "side_b"))
                   .applyInArrow(_compare(threshold), "node long, next long, n_links long"),
                   "vector-links")
    counts = found.where("next is null").groupBy("node").agg(F.sum("n_links").alias("n_links"))
    labels = connected_components(found.where("next is not null").select(
        F.col("node").alias("a"), F.col("next").alias("b")))
    named = (ordered.select("vector", "node", "copies", "first").join(counts, "node", "left")
             .join(labels, "node", "left").withColumn("label", F.coalesce("label", "node")))
    smallest = named.groupBy("label").agg(F.min("first").alias("component_id"))
    groups = stored(named.join(smallest, "label").select(
        "vector", "component_id",
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "vector-groups")
    return rows.join(groups, "vector").select(
        F.col("id").alias(id_column), "n_links", "component_id",
        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
