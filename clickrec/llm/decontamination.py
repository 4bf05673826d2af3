"""Benchmark passages in training texts, found through a positional inverted index.

The index stores a posting (term, text, position) for every training token that
any benchmark item could match. A search never reads the long lists of common
words: it starts from the two rarest terms of each ten-word window, shifts their
lists by the terms' places in the item, and intersects them. Where both meet, the
item would have to begin at the same place of the text, and the words there decide.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickrec.llm.common import stored

# Whatever is neither a digit, a small letter nor beyond ASCII separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# No word holds a space, so this term can stand behind the last word of a text.
END = " "


def index_words(text: Column) -> Column:
    """The words of a text, A-Z lower-cased, as an array; null for null."""
    lowered = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def text_key(text: Column) -> Column:
    """Equal texts share one key, and with it their postings and matches."""
    return F.unhex(F.md5(text))


def build_index(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Store the postings (term, key, position) of all tokens in ``terms`` (word, term).

    ``texts`` has a column ``text``. The posting of ``END`` holds a text's length in
    words. Files hold the postings of their own share of the texts, so building the
    index shuffles nothing while the terms fit Spark's broadcast limit.
    """
    # The key is computed below the generator, once a text; the words inside it,
    # so that they never form a row of their own.
    keyed = texts.where("text is not null").select(text_key(F.col("text")).alias("key"), "text")
    tokens = keyed.select("key", F.posexplode(F.array_append(index_words(F.col("text")), END))
                          .alias("position", "word"))
    return stored(tokens.join(terms, "word").select("term", "key", "position"), "token-postings")


def plan_searches(items: DataFrame, frequencies: DataFrame, window: int) -> DataFrame:
    """Which terms to look up for each item: (term, item, n_words, at), ``at`` their places.

    ``items`` has (item, terms), ``frequencies`` (term, count). Each window of an item
    names its two rarest terms; a window with a term that no text holds is left out.
    """
    placed = (items.select("item", F.size("terms").alias("n_words"),
                           F.posexplode("terms").alias("at", "term"))
              .join(frequencies, "term", "left").groupBy("item", "n_words")
              .agg(F.sort_array(F.collect_list(F.struct(
                  "at", F.coalesce("count", F.lit(0)).alias("count"), "term"))).alias("places")))
    width = F.least(F.col("n_words"), F.lit(window))
    by_rarity = F.transform(
        F.sequence(F.lit(1), F.col("n_words") - width + 1),
        lambda start: F.sort_array(F.transform(
            F.slice("places", start, width), lambda p: F.struct(p["count"], p["at"], p["term"]))))
    rarest = F.flatten(F.transform(F.filter(by_rarity, lambda w: w[0]["count"] > 0),
                                   lambda w: F.slice(w, 1, 2)))
    return (placed.select("item", "n_words", F.explode(F.array_distinct(rarest)).alias("p"))
            .select("p.term", "item", "n_words", "p.at"))


def _covered_words(spans: DataFrame) -> DataFrame:
    """Words of each text inside any of its spans (key, begin, width)."""
    earlier = Window.partitionBy("key").orderBy("begin", "width").rowsBetween(
        Window.unboundedPreceding, -1)
    end = F.col("begin") + F.col("width")
    fresh = end - F.greatest("begin", F.coalesce(F.max(end).over(earlier), F.lit(0)))
    return (spans.withColumn("fresh", F.greatest(fresh, F.lit(0)))
            .groupBy("key").agg(F.sum("fresh").alias("n_hit")))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                      text_column: str = "text", item_column: str = "item_id",
                      item_text_column: str = "text", window: int = 10, reach: int = 8,
                      near_share: float = 0.8) -> DataFrame:
    """Find the benchmark items that occur in each text, exactly or nearly.

    An exact match is a run of ``window`` consecutive words of an item (the whole
    item if it is shorter). A near match has at least ``near_share`` of an item's
    looked-up words at most ``reach`` words out of step with each other, so words
    may be changed, added or left out between them.

    Returns one row per input row: the id, ``n_words``, ``n_hit`` (words inside an
    exact match), ``items`` (sorted ids, as strings, of the items matched exactly),
    ``near_items`` (the same for near matches, which exact ones mostly are too) and
    the input row without its text as struct ``row``. Null and empty texts have no
    words and match nothing, nor do null and empty items. Items that share an id
    count as one; a null id reads as the empty string. Repeated rows, null ids and
    empty tables are allowed.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_column]
    texts = docs.select(F.col(text_column).alias("text"))
    items = stored(benchmark.select(
        F.coalesce(F.col(item_column).cast("string"), F.lit("")).alias("id"),
        index_words(F.col(item_text_column)).alias("words")).where(F.size("words") > 0)
        .withColumn("item", F.monotonically_increasing_id()), "benchmark-items")
    terms = stored(items.select(F.explode("words").alias("word"))
                   .union(docs.sparkSession.range(1).select(F.lit(END)))
                   .distinct().withColumn("term", F.monotonically_increasing_id()), "index-terms")
    postings = build_index(texts, terms)
    end = terms.where(F.col("word") == END).select("term")

    in_terms = (items.select("item", F.posexplode("words").alias("at", "word")).join(terms, "word")
                .groupBy("item").agg(F.sort_array(F.collect_list(F.struct("at", "term"))).alias("t"))
                .select("item", F.col("t.term").alias("terms")))
    searches = stored(plan_searches(in_terms, postings.groupBy("term").count(), window),
                      "index-searches")
    # Offset-adjusted lists: where the item would begin, given this term's place in it.
    lists = stored(postings.join(searches, "term").select(
        "key", "item", "n_words", (F.col("position") - F.col("at")).alias("begin"), "at"),
        "adjusted-lists")
    met = (lists.groupBy("key", "item", "n_words", "begin")
           .agg(F.min("at").alias("low"), F.max("at").alias("high"))
           .where("low < high or n_words = 1"))

    places = met.groupBy("key").agg(F.collect_list(F.struct("item", "n_words", "begin")).alias("places"))
    there = (texts.select(text_key(F.col("text")).alias("key"), "text").join(places, "key")
             .select("key", index_words(F.col("text")).alias("words"), "places")
             .select("key", "words", F.explode("places").alias("p"))
             .select("key", "p.item", "p.begin", F.transform(
                 F.sequence(F.lit(0), F.col("p.n_words") - 1),
                 lambda at: F.get("words", F.col("p.begin") + at)).alias("found")))
    width = F.least(F.size("words"), F.lit(window))
    same = F.zip_with("found", "words", lambda a, b: a.eqNullSafe(b))
    runs = F.filter(F.sequence(F.lit(0), F.size("words") - width),
                    lambda at: F.forall(F.slice("same", at + 1, F.col("width")), lambda s: s))
    exact = stored(there.join(items, "item")
                   .select("key", "id", "begin", width.alias("width"), same.alias("same"), "words")
                   .select("key", "id", "width", F.explode(runs).alias("at"), "begin")
                   .select("key", "id", "width", (F.col("begin") + F.col("at")).alias("begin"))
                   .distinct(), "exact-matches")

    # Two overlapping rows of bands, each twice as wide as ``reach``: one holds every close group.
    band = F.explode(F.array(F.floor(F.col("begin") / reach), F.floor(F.col("begin") / reach) + 1))
    wanted = searches.groupBy("item").agg(F.count("*").alias("wanted"))
    near = (lists.select("key", "item", "at", band.alias("band")).distinct()
            .groupBy("key", "item", "band").count().join(wanted, "item")
            .where(F.col("count") >= near_share * F.col("wanted"))
            .join(items.select("item", "id"), "item")
            .groupBy("key").agg(F.sort_array(F.collect_set("id")).alias("near_items")))

    lengths = postings.join(end, "term", "left_semi").groupBy("key").agg(
        F.max("position").alias("n_words"))
    found = (lengths.join(_covered_words(exact.select("key", "begin", "width").distinct()), "key", "left")
             .join(exact.groupBy("key").agg(F.sort_array(F.collect_set("id")).alias("items")),
                   "key", "left").join(near, "key", "left"))
    none = F.array().cast("array<string>")
    return (docs.select(F.struct(*others).alias("row"), text_key(F.col(text_column)).alias("key"))
            .join(found, "key", "left")
            .select(F.col(f"row.`{id_column}`").alias(id_column),
                    F.coalesce("n_words", F.lit(0)).cast("long").alias("n_words"),
                    F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", none).alias("items"),
                    F.coalesce("near_items", none).alias("near_items"), "row"))
