"""Hard negatives by one-bit codes of rotated vectors.

A random rotation spreads a vector evenly over its axes; its signs then point
nearly the same way. Stored beside the signs are the vector's length and its
alignment, the part of it that lies along them. For an anchor, popcounts give its
product with the signs, and the Cauchy-Schwarz inequality bounds what the rest of
the vector can add. So every score has a certain interval: only vectors whose
interval reaches the wanted range are scored, exactly and in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickrec.llm.common import stored

# An anchor's rotated components are rounded to this many bits, and the error is bounded.
PLANES = 6
# Anchors that are broadcast at once, and anchors and pairs worked on in one numpy step.
ANCHOR_BLOCK, ANCHOR_STEP, PAIR_STEP = 16_384, 256, 100_000
INDEX = ("row long, id long, label long, vector array<bigint>, code array<bigint>, "
         "norm double, aligned double")


@cache
def rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(13).normal(size=(size, size)))[0]


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of unsigned 64-bit words."""
    padded = np.zeros((*bits.shape[:-1], -(-bits.shape[-1] // 64) * 64), np.uint8)
    padded[..., :bits.shape[-1]] = bits
    return np.packbits(padded, axis=-1).view(np.uint64)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sign codes, lengths and alignments of the vectors."""
    turned = vectors @ rotation(vectors.shape[1])
    return (_packed(turned >= 0), np.linalg.norm(vectors, axis=1),
            np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1]))


@dataclass
class Anchors:
    """Anchors of equal length, with the bit planes of their rotated components."""

    row: np.ndarray
    label: np.ndarray
    vector: np.ndarray

    def __post_init__(self) -> None:
        turned = self.vector @ rotation(self.vector.shape[1])
        self.norm = np.linalg.norm(self.vector, axis=1)
        self.low = turned.min(axis=1, keepdims=True)
        self.step = np.maximum(turned.max(axis=1, keepdims=True) - self.low, 1e-9) / (2 ** PLANES - 1)
        level = np.rint((turned - self.low) / self.step).astype(np.uint8)
        rounded = self.low + level * self.step
        self.total = rounded.sum(axis=1, keepdims=True)
        self.error = np.abs(turned - rounded).sum(axis=1, keepdims=True)
        self.planes = _packed(np.stack([level >> k & 1 for k in range(PLANES)], axis=1))

    def bounds(self, part: slice, code: np.ndarray, norm: np.ndarray, aligned: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest possible score of each anchor of ``part`` with each coded vector."""
        scale = 1 / np.sqrt(self.vector.shape[1])
        ones = sum(np.bitwise_count(self.planes[part, k, None, w] & code[None, :, w]).astype(np.float64)
                   * 2 ** k for k in range(PLANES) for w in range(code.shape[1]))
        n_set = np.bitwise_count(code).sum(axis=1)
        with_signs = (2 * (self.low[part] * n_set + self.step[part] * ones) - self.total[part]) * scale
        error = self.error[part] * scale
        across = np.maximum(np.abs(with_signs) - error, 0)
        rest = np.sqrt(np.maximum(self.norm[part, None] ** 2 - across ** 2, 0))
        size = self.norm[part, None] * norm
        radius = (aligned * error + rest * np.sqrt(np.maximum(norm ** 2 - aligned ** 2, 0))
                  + 1e-9 * size + 1e-6)
        centre = aligned * with_signs
        return centre - radius, centre + radius


def best_of(group: np.ndarray, score: np.ndarray, other: np.ndarray, k: int) -> tuple:
    """The ``k`` highest scores of each group, ties by the smaller id."""
    order = np.lexsort((other, -score, group))
    group = group[order]
    first = np.flatnonzero(np.diff(group, prepend=-1))
    place = np.arange(len(group)) - np.repeat(first, np.diff(np.append(first, len(group))))
    order = order[place < k]
    return group[place < k], score[order], other[order]


class Search:
    """Keeps the best vectors of each target while blocks of vectors stream past.

    A target belongs to one anchor and accepts scores from ``low`` to ``high``, of
    vectors with the anchor's label or, if ``same`` is false, of all others.
    """

    def __init__(self, anchors: Anchors, same: bool, owner: np.ndarray, low: np.ndarray,
                 high: np.ndarray, k: int) -> None:
        order = np.argsort(owner, kind="stable")
        self.anchors, self.same, self.k, self.original = anchors, same, k, order
        self.owner, self.low, self.high = owner[order], low[order].copy(), high[order]
        self.first = np.searchsorted(self.owner, np.arange(len(anchors.row) + 1))
        self.best = (np.zeros(0, int), np.zeros(0, np.int64), np.zeros(0, np.int64))

    def _reach(self, ufunc: np.ufunc, values: np.ndarray, none: float) -> np.ndarray:
        """The least or greatest value among each anchor's targets."""
        result = np.full(len(self.anchors.row), none)
        ufunc.at(result, self.owner, values)
        return result

    def add(self, row: np.ndarray, other: np.ndarray, label: np.ndarray, vector: np.ndarray,
            code: np.ndarray, norm: np.ndarray, aligned: np.ndarray) -> None:
        for at in range(0, len(self.anchors.row), ANCHOR_STEP):
            part = slice(at, at + ANCHOR_STEP)
            low, high = self.anchors.bounds(part, code, norm, aligned)
            fits = (self.anchors.label[part, None] == label) == self.same
            fits &= self.anchors.row[part, None] != row
            least = self._reach(np.minimum, self.low, np.inf)[part, None]
            if self.same and fits.shape[1] > self.k:
                # With one open range, k certain scores rule out all that stay below them.
                sure = np.partition(np.where(fits, low, -np.inf), -self.k, axis=1)[:, [-self.k]]
                least = np.maximum(least, sure)
            fits &= (high >= least) & (low <= self._reach(np.maximum, self.high, -np.inf)[part, None])
            anchor, candidate = np.nonzero(fits)
            for start in range(0, len(anchor), PAIR_STEP):
                self._score(anchor[start:start + PAIR_STEP] + at, candidate[start:start + PAIR_STEP],
                            other, vector)

    def _score(self, anchor: np.ndarray, candidate: np.ndarray, other: np.ndarray,
               vector: np.ndarray) -> None:
        score = np.einsum("ij,ij->i", self.anchors.vector[anchor], vector[candidate])
        n_targets = self.first[anchor + 1] - self.first[anchor]
        pair = np.repeat(np.arange(len(anchor)), n_targets)
        begins = np.cumsum(n_targets) - n_targets
        target = self.first[anchor][pair] + np.arange(len(pair)) - begins[pair]
        keep = (score[pair] >= self.low[target]) & (score[pair] <= self.high[target])
        pair, target = pair[keep], target[keep]
        new = (target, score[pair], other[candidate[pair]])
        self.best = best_of(*(np.concatenate(c) for c in zip(self.best, new)), self.k)
        last = np.flatnonzero(np.bincount(self.best[0], minlength=len(self.owner)) == self.k)
        ends = np.searchsorted(self.best[0], last, side="right") - 1
        self.low[last] = np.maximum(self.low[last], self.best[1][ends])

    def found(self) -> tuple:
        """(target, score, id) of everything kept."""
        return self.original[self.best[0]], self.best[1], self.best[2]


def _matrix(column: pa.Array, rows: np.ndarray) -> np.ndarray:
    return column.take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), -1)


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    sizes = batch.column("vector").value_lengths().to_numpy()
    for size in np.unique(sizes):
        yield int(size), np.flatnonzero(sizes == size)


def build_codes(vectors: DataFrame, label: Column, id_column: str, vector_column: str,
                scale: int) -> DataFrame:
    """Store whole-number vectors with their codes; equal rows are stored once."""
    values = F.transform(vector_column, lambda v: F.floor(v.cast("double") * scale))
    squares = F.aggregate(F.transform(vector_column, lambda v: F.floor(v.cast("double") * scale).cast("double")),
                          F.lit(0.0), lambda total, v: total + v * v)
    sound = F.forall(vector_column, lambda v: F.coalesce(
        F.abs(v.cast("double")) < F.lit(2.0 ** 31 / scale), F.lit(False)))
    rows = (vectors.select(F.col(id_column).cast("long").alias("id"), label.cast("long").alias("label"),
                           F.when(sound & (F.size(vector_column) > 0), values).alias("vector"),
                           squares.alias("squares"))
            .where(F.col("label").isNotNull() & F.col("vector").isNotNull() & (F.col("squares") < 2.0 ** 62))
            .select("id", "label", "vector").distinct())

    def add_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, own in _by_length(batch):
                code, norm, aligned = encode(_matrix(batch.column("vector"), own).astype(float))
                yield pa.RecordBatch.from_arrays(
                    [*batch.take(pa.array(own)).columns, pa.array(list(code.view(np.int64))),
                     pa.array(norm), pa.array(aligned)],
                    names=[*batch.schema.names, "code", "norm", "aligned"])

    return stored(rows.mapInArrow(add_codes, INDEX.removeprefix("row long, "))
                  .withColumn("row", F.monotonically_increasing_id()), "vector-codes")


def _search(index: DataFrame, anchors: DataFrame, k: int, same: bool) -> DataFrame:
    """Best ``k`` vectors per target: (row, target, other, score, rank).

    ``anchors`` has (row, label, vector, targets), targets being an array of
    (low, high). Anchors are stated queries: one block of them at a time meets the
    stored codes, wherever those lie.
    """
    n_blocks = 1 + anchors.count() // ANCHOR_BLOCK
    block_of = F.pmod(F.xxhash64("row"), F.lit(n_blocks))

    def compare(block: int) -> DataFrame:
        table = anchors.where(block_of == block).orderBy("row").toArrow().combine_chunks()
        shared = index.sparkSession.sparkContext.broadcast(table)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            searches = {}
            for own_batch in shared.value.to_batches():
                for size, own in _by_length(own_batch):
                    ranges = own_batch.column("targets").take(pa.array(own))
                    low, high = (f.to_numpy() for f in ranges.flatten().flatten())
                    owner = np.repeat(np.arange(len(own)), ranges.value_lengths().to_numpy())
                    starts = np.cumsum(np.bincount(owner, minlength=len(own)))
                    place = np.arange(len(owner)) - np.append(0, starts)[owner]
                    row, label = (own_batch.column(c).to_numpy()[own] for c in ("row", "label"))
                    searches[size] = (row[owner], place, Search(
                        Anchors(row, label, _matrix(own_batch.column("vector"), own)), same, owner,
                        low.astype(float), high.astype(float), k))
            for batch in batches:
                for size, own in _by_length(batch):
                    if size in searches:
                        searches[size][2].add(*(batch.column(c).to_numpy()[own] for c in ("row", "id", "label")),
                                              _matrix(batch.column("vector"), own),
                                              _matrix(batch.column("code"), own).view(np.uint64),
                                              *(batch.column(c).to_numpy()[own] for c in ("norm", "aligned")))
            for row, place, search_ in searches.values():
                target, score, other = search_.found()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row[target]), pa.array(place[target]), pa.array(other), pa.array(score)],
                    names=["row", "target", "other", "score"])

        return stored(index.mapInArrow(search, "row long, target long, other long, score long"),
                      "nearest-candidates")

    order = Window.partitionBy("row", "target").orderBy(F.desc("score"), F.asc("other"))
    found = reduce(DataFrame.unionAll, [compare(block) for block in range(n_blocks)])
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, label: Column | None = None,
                        id_column: str = "vec_id", vector_column: str = "embedding",
                        n_positives: int = 5, n_negatives: int = 5, lowest_percent: int = 80,
                        scale: int = 256) -> DataFrame:
    """Find vectors of other labels that score nearly as high as an anchor's positives.

    Components count as floor(``scale`` * x), and scores are inner products.
    ``is_anchor`` chooses the anchors by column ``id``. An anchor's positives are its
    ``n_positives`` best other rows of the same label; the negatives of a positive
    are the ``n_negatives`` best rows of other labels that score at most as high and
    at least ``lowest_percent`` of it. Ties go to the smaller id.

    Returns (anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score), rank from 1. Rows take no part if their label or vector is null,
    the vector is empty, or a component is null, not finite or too large for 64-bit
    scores. Equal rows count once; vectors of different lengths are never compared;
    an empty table gives an empty result.
    """
    index = build_codes(vectors, F.col("label") if label is None else label, id_column,
                        vector_column, scale)
    anchors = index.where(is_anchor).select("row", "id", "label", "vector")
    everything = F.array(F.struct(F.lit(-2.0 ** 62).alias("low"), F.lit(2.0 ** 62).alias("high")))
    positives = stored(_search(index, anchors.drop("id").withColumn("targets", everything),
                               n_positives, True), "positives")
    # Whole scores: the lowest that is at least the given share.
    low = F.ceil(F.col("score") * lowest_percent / 100)
    ranges = positives.groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
        "rank", low.cast("double").alias("low"), F.col("score").cast("double").alias("high")))).alias("t"))
    with_ranges = anchors.join(ranges, "row").select("row", "label", "vector", F.transform(
        "t", lambda t: F.struct(t["low"].alias("low"), t["high"].alias("high"))).alias("targets"))
    negatives = _search(index, with_ranges, n_negatives, False)
    return (negatives.select("row", (F.col("target") + 1).alias("place"), "rank",
                             F.col("other").alias("negative_id"), F.col("score").alias("negative_score"))
            .join(positives.select("row", F.col("rank").alias("place"), F.col("other").alias("positive_id"),
                                   F.col("score").alias("positive_score")), ["row", "place"])
            .join(anchors.select("row", F.col("id").alias("anchor_id")), "row")
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
