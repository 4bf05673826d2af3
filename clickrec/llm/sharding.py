"""Equal shards that each match the source mixture, by proportional stratified interleaving."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickrec.llm.common import group_key, running_total

# Slices of the interleaved order; each is ranked by itself.
SLICES = 1024


def interleave_shards(docs: DataFrame, n_shards: int = 8, id_column: str = "doc_id",
                      text_column: str = "text", source_column: str = "source",
                      seed: int = 29) -> DataFrame:
    """Cut the documents into shards of equal row counts with equal source shares.

    Rows are shuffled by a seeded hash and ranked within their source; the rank
    as a fraction of the source's size spreads every source evenly over one
    global order, and consecutive cuts of that order form the shards. Row
    counts differ by at most one, and each shard holds each source's share of
    rows to within a row or two.

    The place of a row in the global order is counted, not sorted for: the
    source sizes tell how many rows lie before each slice of the order, and only
    slices are ranked. Returns one row per input row: the id, ``size`` (UTF-8
    bytes plus one), ``text_crc32``, ``shard``, ``slot`` (place in the shard, from
    0) and the input row as struct ``row``. Null texts count as empty, a null
    source is a source of its own, repeated rows take neighbouring places, and
    an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(
        F.col(id_column).alias("id"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        group_key(F.col(source_column)).alias("key"),
        (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(F.lit(seed), id_column, text_column).alias("turn"))
    ranked = running_total(rows, "key", "turn", ["id", "text_crc32"], F.lit(1))
    # floor(SLICES * (rank - 1/2) / n) in whole numbers, so that the counts below agree.
    placed = ranked.withColumn("slice", F.expr(
        f"((2 * up_to - 1) * {SLICES}) div (2 * group_total)"))
    slices = (rows.groupBy("key").agg(F.count("*").alias("n"))
              .select("n", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))).alias("slice"))
              .groupBy("slice").agg(
                  F.sum(F.expr(f"(2 * n * slice + {SLICES - 1}) div {2 * SLICES}")).alias("before"),
                  F.sum("n").alias("total")))
    order = Window.partitionBy("slice").orderBy(
        (F.col("up_to") - 0.5) / F.col("group_total"), "turn", "key", "id", "text_crc32")
    at = placed.join(slices, "slice").withColumn(
        "place", F.col("before") + F.row_number().over(order) - 1)
    shard = F.expr(f"(place * {n_shards}) div total")
    return (at.withColumn("shard", shard.cast("int"))
            .select(F.col("id").alias(id_column), "size", "text_crc32", "shard",
                    F.expr(f"place - (shard * total + {n_shards - 1}) div {n_shards}").alias("slot"),
                    "row"))
