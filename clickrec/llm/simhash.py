"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

A fingerprint is the bitwise majority of the 64-bit hashes of a text's word
shingles; near copies differ in few bits. To find every pair within ``radius``
bits, each fingerprint enters 2^(radius+1)-1 tables, one per structured bit
mask. Bit position i carries the vector v(i) over GF(2)^(radius+1), and mask m
keeps the positions whose vector has an odd inner product with m. The vectors
of up to ``radius`` differing positions never span the whole space, so some
mask is orthogonal to all of them, keeps none of them, and puts the pair into
one bucket: no pair within the radius can be missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrec.llm.common import stored
from clickrec.llm.components import connected_components

BITS = 64


def fingerprint(text: str | None, shingle_words: int = 4, seed: int = 42) -> int:
    """SimHash of one text: A-Z lower-cased, ASCII white space splits words.

    Texts with fewer words than a shingle count as one shingle; texts without
    words, and null texts, have fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    ends = ends[min(shingle_words, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], seed) for s, e in zip(starts, ends)], dtype="<u8")
    set_bits = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        part = hashes[at:at + (1 << 14)].view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<u8")[0])


def covering_masks(radius: int, bits: int = BITS) -> list[int]:
    """Signed 64-bit masks; any ``radius`` bit positions are all outside at least one."""
    size = 1 << (radius + 1)
    vectors = [i % (size - 1) + 1 for i in range(bits)]
    masks = [sum(1 << i for i, v in enumerate(vectors) if (v & m).bit_count() & 1)
             for m in range(1, size)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def chain_within(points: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that join each group of points connected by steps of up to ``radius`` bits.

    A point leaves the pool when first reached, so a dense group costs one pass
    per point over what is left. Each point is linked with the one reached
    before it, which keeps every point's number of links at two or fewer.
    """
    links, rest = [], points.view(np.uint64)
    while rest.size > 1:
        last, rest, frontier = rest[0], rest[1:], [rest[0]]
        while frontier and rest.size:
            near = np.bitwise_count(rest ^ frontier.pop()) <= radius
            if near.any():
                for found in rest[near]:
                    links.append((last, found))
                    last = found
                    frontier.append(found)
                rest = rest[~near]
    return links


def _bucket_links(radius: int, largest: int):
    """Read rows sorted by bucket and link the fingerprints of each bucket.

    Buckets above ``largest`` rows stream through with ``b`` null, to be linked
    without holding them.
    """
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def table(links, crowded=()):
        pairs = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
        crowd = [np.asarray(x, np.int64) for x in crowded]
        a = np.concatenate([pairs[:, 0], *crowd])
        b = pa.array(np.concatenate([pairs[:, 1], *(np.zeros_like(x) for x in crowd)]),
                     mask=np.arange(len(a)) >= len(pairs))
        return pa.RecordBatch.from_arrays([pa.array(a), b], schema=schema)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, point, crowded = np.empty(0, np.int64), np.empty(0, np.int64), None
        for batch in batches:
            if not batch.num_rows:
                continue
            bucket = np.concatenate([bucket, batch.column(0).to_numpy()])
            point = np.concatenate([point, batch.column(1).to_numpy()])
            links, crowd = [], []
            edges = np.flatnonzero(np.diff(bucket)) + 1
            bounds = np.concatenate(([0], edges, [len(bucket)]))
            sizes = np.diff(bounds)
            for k in np.flatnonzero((sizes > 1) | (bucket[bounds[:-1]] == crowded)):
                run = slice(bounds[k], bounds[k + 1])
                unfinished = k == len(sizes) - 1
                if sizes[k] > largest or bucket[run][0] == crowded:
                    crowded = bucket[run][0]
                    crowd.append(point[run])
                elif not unfinished:
                    links += chain_within(point[run], radius)
            keep = 0 if bucket[-1] == crowded else sizes[-1]
            bucket, point = bucket[len(bucket) - keep:], point[len(point) - keep:]
            yield table(links, crowd)
        if len(point) > 1:
            yield table(chain_within(point, radius))

    return runs


def _ball_links(points: DataFrame, radius: int) -> DataFrame:
    """Link crowded fingerprints through the values around them.

    Two fingerprints are within ``radius`` bits exactly if some value lies
    within half the radius (rounded up) of one and half (rounded down) of the
    other, so the values within the larger half around each point meet. A value
    has a fixed number of such neighbours, so no group is large. The distance
    is checked again for odd radii.
    """
    half = (radius + 1) // 2
    around = [0]
    for _ in range(half):
        around = sorted({v ^ (1 << i) for v in around for i in range(BITS)} | set(around))
    offsets = F.array(*[F.lit(v - (1 << 64) if v >> 63 else v) for v in around])
    near = points.select("a", F.explode(F.transform(offsets, lambda o: F.col("a").bitwiseXOR(o)))
                         .alias("bucket"))
    buckets = near.select("bucket", "a").repartition("bucket").sortWithinPartitions("bucket", "a")
    return buckets.mapInArrow(_bucket_links(radius, len(around)), "a long, b long")


def similar_fingerprints(points: DataFrame, radius: int = 4, largest: int = 8192) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``radius`` bits of each other.

    ``points`` holds distinct longs in column ``fingerprint``. The links keep
    connectivity, not every pair: a group of near copies gets a chain.
    """
    masks = covering_masks(radius)
    buckets = points.select(
        F.explode(F.array(*[F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(m)))
                            for k, m in enumerate(masks)])).alias("bucket"), "fingerprint")
    found = stored(buckets.repartition("bucket").sortWithinPartitions("bucket", "fingerprint")
                   .mapInArrow(_bucket_links(radius, largest), "a long, b long").distinct(),
                   "simhash-links")
    crowded = found.where("b is null").select("a")
    links = found.where("b is not null")
    return links if crowded.isEmpty() else links.union(_ball_links(crowded, radius))


def simhash_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """Fingerprint every document and group those linked by near-equal fingerprints.

    Returns one row per input row: the id, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest id reachable over links of at
    most ``radius`` differing bits. Null, empty and blank texts have fingerprint
    zero and are linked like any other; a repeated row is repeated in the
    result; null ids never become a ``component_id`` unless a group has no
    other. An empty table gives an empty result, and further input columns are
    ignored.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(prints, np.uint64).view(np.int64))],
                names=["id", "fingerprint"])

    slim = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    prints = stored(slim.mapInArrow(read, "id long, fingerprint long"), "simhash-prints")
    points = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("first")),
                    "simhash-points")
    labels = connected_components(similar_fingerprints(points, radius))
    labelled = (points.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                .select("fingerprint", "first",
                        F.coalesce("label", "fingerprint").alias("label")))
    smallest = labelled.groupBy("label").agg(F.min("first").alias("component_id"))
    groups = stored(labelled.join(smallest, "label").select("fingerprint", "component_id"),
                    "simhash-groups")
    return prints.join(groups, "fingerprint").select(
        F.col("id").alias(id_column),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
