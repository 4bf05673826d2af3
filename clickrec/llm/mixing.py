"""Mixing sources to target weights by weighted fair queueing, in DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickrec.llm.common import WORD, group_key, running_total

WEIGHTS = (5.0, 2.0, 1.0)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float,
                   repeats: int) -> DataFrame:
    """Token targets of the sources: weighted shares, none above ``repeats`` times its size.

    ``sizes`` has one row per source (key, source, source_size). Sources sorted
    by the level at which they would fill up are full as long as filling all to
    that level fits the budget; the others share what the full ones leave, by
    weight. This is the fixed point of handing on the excess again and again.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * F.lit(float(repeats))
    filled = Window.orderBy("level", "key").rowsBetween(Window.unboundedPreceding, 0)
    full = F.col("level") <= F.col("rest") / F.greatest(F.col("open_weight"), F.lit(1e-300))
    return (sizes.withColumn("weight", weight)
            .withColumns({"cap": cap, "level": cap / F.col("weight"),
                          "budget": F.sum("source_size").over(everything) * F.lit(float(share))})
            .withColumns({"rest": F.col("budget") - F.sum("cap").over(filled) + F.col("cap"),
                          "open_weight": F.sum("weight").over(everything)
                          - F.sum("weight").over(filled) + F.col("weight")})
            .withColumn("full", full)
            .withColumn("shared", F.col("budget") - F.coalesce(
                F.sum(F.when(F.col("full"), F.col("cap"))).over(everything), F.lit(0.0)))
            .withColumn("sharing", F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything))
            .select("key", F.when(F.col("full"), F.col("cap")).otherwise(
                F.col("shared") * F.col("weight") / F.col("sharing")).alias("target")))


def mix_sources(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source", weights: tuple[float, ...] = WEIGHTS,
                share: float = 1.5, repeats: int = 2, seed: int = 17) -> DataFrame:
    """Decide how often a weighted mixture takes each document.

    Every source queues its documents in a seeded shuffle, over and over. A
    document's virtual finish time is the words its source has queued up to and
    including it, divided by the source's target. Serving all queues in order
    of finish time keeps the sources at their targets all along, and at time
    one the budget (``share`` of all words) is spent: later copies are cut off,
    but for the copy on the edge, which stays if at least half of it fits.

    ``weights`` go to the sources by name, null last, repeating. Returns one row
    per input row: the id, ``size`` (words; 0 for null), ``source_size``,
    ``target`` (words, of its source), ``finish`` (of the first copy),
    ``copies`` and ``taken`` (words taken, repeats counted), and the input row
    as struct ``row``, so that no input column can clash. Documents without
    words are taken once in a source that gets words, as they cost nothing.
    Null ids, repeated rows and empty tables are allowed; the choice depends on
    the id and text alone, so reruns agree.
    """
    sized = docs.select(
        F.col(id_column).alias("id"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.col(source_column).alias("source"), group_key(F.col(source_column)).alias("key"),
        F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), id_column, text_column).alias("turn"))
    queued = running_total(sized, "key", "turn", ["id", "size"], F.col("size"))
    sizes = sized.groupBy("key").agg(F.first("source").alias("source"),
                                     F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, repeats)
    served = F.when(F.col("size") == 0, (F.col("target") > 0).cast("int")).otherwise(sum(
        (F.col("up_to") - F.col("size") / 2 + k * F.col("group_total") <= F.col("target")).cast("int")
        for k in range(repeats)))
    return (queued.join(targets, "key")
            .withColumn("copies", served)
            .select(F.col("id").alias(id_column), "size",
                    F.col("group_total").alias("source_size"), "target",
                    F.try_divide("up_to", "target").alias("finish"), "copies",
                    (F.col("size") * F.col("copies")).alias("taken"), "row"))


def repeated_as_taken(mixed: DataFrame) -> DataFrame:
    """The mixture's rows in no order, each as often as it is taken, with the input's columns."""
    return mixed.where("copies > 0").select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
                                            ).select("row.*")


def in_training_order(mixed: DataFrame) -> DataFrame:
    """The mixture itself: the taken rows with their repeats, range-sorted by finish time.

    ``mixed`` comes from ``mix_sources``; the columns are those of its input.
    """
    copies = mixed.where("copies > 0").withColumn(
        "turn", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
    later = F.try_divide(F.col("turn") * F.col("source_size"), F.col("target"))
    return copies.orderBy(F.col("finish") + later).select("row.*")
