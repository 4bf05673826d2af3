"""Catalog change log: current attributes, validity intervals and as-of lookups.

The change log holds one row per property value seen in a weekly scan. The
current value of a property is its newest row; on equal timestamps the
greater value wins, NULL lowest. These picks are written as ``max`` over a
``(timestamp, value)`` struct, which Spark combines on the map side, so no
per-key sort of the log is needed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickrec.functions import epoch_ms_to_timestamp
from clickrec.operators.prepare import CLEANED_EVENTS_SQL
from clickrec.sources.tables import PROPERTY_COLUMNS

# The three catalog properties the features use: price ("790"), availability
# and category, in the column order of the attributes table.
ATTRIBUTE_PROPERTIES = ["790", "available", "categoryid"]


def union_parts(*parts: DataFrame) -> DataFrame:
    """Bag union of change-log parts, aligned by column name."""
    out = parts[0].select(*PROPERTY_COLUMNS)
    for p in parts[1:]:
        out = out.unionByName(p.select(*PROPERTY_COLUMNS), allowMissingColumns=True)
    return out


def merged_change_log(*parts: DataFrame, source_col: str = "source_file") -> DataFrame:
    """One row per distinct change over all landed files, contradictions marked.

    Columns are matched by name, and NULL equals NULL. ``copies`` counts a change's
    input rows, ``files`` the files they stood in. ``conflicting`` says whether the
    log holds another value for the same item, property and time.
    """
    rows = reduce(DataFrame.unionByName, [p.select(*PROPERTY_COLUMNS, source_col) for p in parts])
    distinct = rows.groupBy(*PROPERTY_COLUMNS).agg(
        F.count("*").alias("copies"), F.count_distinct(source_col).alias("files"))
    same_change = Window.partitionBy("itemid", "property", "timestamp")
    return distinct.select(*PROPERTY_COLUMNS, "copies", "files",
                           (F.count("*").over(same_change) > 1).alias("conflicting"))


def _newest(ts: str = "timestamp", value: str = "value"):
    return F.max(F.struct(F.col(ts).alias("timestamp"), F.col(value).alias("value")))


def latest_properties(props: DataFrame) -> DataFrame:
    """Newest row per (itemid, property), even when its value is NULL."""
    return (props.groupBy("itemid", "property").agg(_newest().alias("n"))
            .select("itemid", "property", "n.timestamp", "n.value"))


def pivot_latest(latest: DataFrame, keep: list[str] = ATTRIBUTE_PROPERTIES) -> DataFrame:
    """One row per item from (itemid, property, timestamp, value) newest rows.

    Every requested column exists; items whose kept values are all NULL are
    left out.
    """
    p = F.col("property")
    wide = latest.where(p.isin(keep)).groupBy("itemid").agg(
        *[F.max(F.when(p == k, F.struct("timestamp", "value"))).alias(f"__{k}") for k in keep])
    cols = [F.col(f"__{k}.value").alias(k) for k in keep]
    any_value = F.coalesce(*[F.col(f"__{k}.value") for k in keep]).isNotNull()
    return wide.where(any_value).select("itemid", *cols)


def item_attributes(props: DataFrame, keep: list[str] = ATTRIBUTE_PROPERTIES) -> DataFrame:
    """Current catalog row per item: newest value of each kept property, as text.

    The property filter runs before the aggregate (and is pushed into the
    scan); one map-side combined aggregate keyed by item does the rest.
    """
    p = F.col("property")
    wide = props.where(p.isin(keep)).groupBy("itemid").agg(
        *[F.max(F.when(p == k, F.struct("timestamp", "value"))).alias(f"__{k}") for k in keep])
    any_value = F.coalesce(*[F.col(f"__{k}.value") for k in keep]).isNotNull()
    return wide.where(any_value).select(
        "itemid", *[F.col(f"__{k}.value").alias(k) for k in keep])


def property_intervals(props: DataFrame, properties: list[str]) -> DataFrame:
    """Validity intervals ``[from_ms, to_ms)`` of each item's property values.

    One value per (item, property, timestamp) (the greater wins, NULL
    lowest); consecutive equal values, NULL equal to NULL, merge. ``to_ms`` is
    NULL for the interval still open. The windows are partitioned by
    (item, property), whose size is bounded by the number of scans.
    """
    per_ts = (props.where(F.col("property").isin(properties))
              .groupBy("itemid", "property", "timestamp")
              .agg(F.max("value").alias("value")))
    w = Window.partitionBy("itemid", "property").orderBy("timestamp")
    prev = F.lag("value").over(w)
    first = F.lag("timestamp").over(w).isNull()
    starts = per_ts.withColumn("__start", first | ~prev.eqNullSafe(F.col("value"))) \
        .where("__start")
    return starts.select(
        "itemid", "property", F.col("timestamp").alias("from_ms"),
        F.lead("timestamp").over(w).alias("to_ms"), "value")


def item_property_history(props: DataFrame,
                          properties: list[str] = ATTRIBUTE_PROPERTIES) -> DataFrame:
    """Validity intervals of category, availability and price values over time."""
    iv = property_intervals(props, properties)
    return iv.select("itemid", "property",
                     epoch_ms_to_timestamp("from_ms").alias("valid_from"),
                     epoch_ms_to_timestamp("to_ms").alias("valid_to"), "value")


def value_as_of(rows: DataFrame, intervals: DataFrame, ts_col: str, out_col: str) -> DataFrame:
    """Attach the interval value in effect at ``ts_col`` (epoch ms) for the row's item.

    An equi-join on item with a range condition: each row matches at most one
    interval, and the number of intervals per item is bounded by the number
    of catalog scans, so the join never fans out. A hot item's rows are split
    over several tasks by adaptive skew-join handling.
    """
    iv = intervals.select(F.col("itemid").alias("__iid"), "from_ms", "to_ms",
                          F.col("value").alias(out_col))
    cond = ((F.col("itemid") == F.col("__iid")) & (F.col(ts_col) >= F.col("from_ms"))
            & (F.col("to_ms").isNull() | (F.col(ts_col) < F.col("to_ms"))))
    return rows.join(iv, cond, "left").drop("__iid", "from_ms", "to_ms")


def parse_price(text: str | Column) -> Column:
    """Price text such as ``n15360.000`` as a number; NULL when it does not parse."""
    t = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.trim(t), "^n", "").try_cast("double")


def transaction_price_asof(cleaned: DataFrame, props: DataFrame) -> DataFrame:
    """Each purchase with the item's price value in effect at purchase time."""
    purchases = cleaned.where((F.col("event") == "transaction") & F.col("itemid").isNotNull()) \
        .select("timestamp", "visitorid", "event", "itemid", "transactionid")
    priced = value_as_of(purchases, property_intervals(props, ["790"]), "timestamp", "price_text")
    return priced.select("timestamp", "visitorid", "event", "itemid", "transactionid",
                         "price_text", parse_price("price_text").alias("price"))


def views_while_unavailable(cleaned: DataFrame, props: DataFrame) -> DataFrame:
    """Per viewed item: all views, views while marked unavailable, views of unknown state."""
    views = cleaned.where((F.col("event") == "view") & F.col("itemid").isNotNull()) \
        .select("itemid", "timestamp")
    tagged = value_as_of(views, property_intervals(props, ["available"]), "timestamp", "avail")
    a = F.trim(F.col("avail"))
    return tagged.groupBy("itemid").agg(
        F.count(F.lit(1)).alias("views"),
        F.count_if(a == "0").alias("unavailable_views"),
        F.count_if(a.isNull() | ~a.isin("0", "1")).alias("unknown_views"))


# Incremental maintenance -------------------------------------------------

def attribute_state(props: DataFrame, keep: list[str] = ATTRIBUTE_PROPERTIES) -> DataFrame:
    """Newest (timestamp, value) per (item, kept property): the merge state."""
    return latest_properties(props.where(F.col("property").isin(keep)))


def merge_attribute_state(state: DataFrame, batch: DataFrame,
                          keep: list[str] = ATTRIBUTE_PROPERTIES) -> DataFrame:
    """State after applying a batch of change-log rows.

    Only keys present in the batch can change; merging is a max over the
    (timestamp, value) struct, so replaying a batch leaves the state as is.
    """
    delta = attribute_state(batch, keep)
    return latest_properties(state.unionByName(delta))


def attributes_from_state(state: DataFrame, keep: list[str] = ATTRIBUTE_PROPERTIES) -> DataFrame:
    return pivot_latest(state, keep)


# Reference SQL (DuckDB) over the raw tables.
LATEST_PROPERTIES_SQL = """
SELECT itemid, property, "timestamp", value FROM (
  SELECT *, row_number() OVER (PARTITION BY itemid, property
                               ORDER BY "timestamp" DESC, value DESC NULLS LAST) AS rn
  FROM item_properties) WHERE rn = 1
"""

ITEM_ATTRIBUTES_SQL = f"""
WITH l AS (SELECT * FROM ({LATEST_PROPERTIES_SQL})
           WHERE property IN ('790', 'available', 'categoryid'))
SELECT * FROM (
  SELECT itemid, max(CASE WHEN property = '790' THEN value END) AS "790",
         max(CASE WHEN property = 'available' THEN value END) AS available,
         max(CASE WHEN property = 'categoryid' THEN value END) AS categoryid
  FROM l GROUP BY itemid)
WHERE coalesce("790", available, categoryid) IS NOT NULL
"""

PROPERTY_INTERVALS_SQL = """
WITH t AS (SELECT itemid, property, "timestamp", max(value) AS value FROM item_properties
           WHERE property IN ({props}) GROUP BY 1, 2, 3),
s AS (SELECT *, lag(value) OVER w AS prev, lag("timestamp") OVER w AS prev_ts FROM t
      WINDOW w AS (PARTITION BY itemid, property ORDER BY "timestamp")),
k AS (SELECT * FROM s WHERE prev_ts IS NULL OR prev IS DISTINCT FROM value)
SELECT itemid, property, "timestamp" AS from_ms,
       lead("timestamp") OVER (PARTITION BY itemid, property ORDER BY "timestamp") AS to_ms, value
FROM k
"""

ITEM_PROPERTY_HISTORY_SQL = f"""
SELECT itemid, property, make_timestamp(from_ms * 1000) AS valid_from,
       make_timestamp(to_ms * 1000) AS valid_to, value
FROM ({PROPERTY_INTERVALS_SQL.format(props="'790', 'available', 'categoryid'")})
"""

TRANSACTION_PRICE_ASOF_SQL = f"""
WITH c AS ({CLEANED_EVENTS_SQL}),
p AS ({PROPERTY_INTERVALS_SQL.format(props="'790'")})
SELECT c."timestamp", c.visitorid, c.event, c.itemid, c.transactionid, p.value AS price_text,
       TRY_CAST(regexp_replace(trim(p.value), '^n', '') AS DOUBLE) AS price
FROM c LEFT JOIN p ON c.itemid = p.itemid AND c."timestamp" >= p.from_ms
                  AND (p.to_ms IS NULL OR c."timestamp" < p.to_ms)
WHERE c.event = 'transaction' AND c.itemid IS NOT NULL
"""

VIEWS_WHILE_UNAVAILABLE_SQL = f"""
WITH c AS ({CLEANED_EVENTS_SQL}),
p AS ({PROPERTY_INTERVALS_SQL.format(props="'available'")}),
j AS (SELECT c.itemid, trim(p.value) AS a
      FROM c LEFT JOIN p ON c.itemid = p.itemid AND c."timestamp" >= p.from_ms
                        AND (p.to_ms IS NULL OR c."timestamp" < p.to_ms)
      WHERE c.event = 'view' AND c.itemid IS NOT NULL)
SELECT itemid, count(*) AS views, count(*) FILTER (WHERE a = '0') AS unavailable_views,
       count(*) FILTER (WHERE a IS NULL OR a NOT IN ('0', '1')) AS unknown_views
FROM j GROUP BY itemid
"""

MERGED_CHANGE_LOG_SQL = """
SELECT "timestamp", itemid, property, value, copies, files,
       count(*) OVER (PARTITION BY itemid, property, "timestamp") > 1 AS conflicting
FROM (SELECT "timestamp", itemid, property, value, count(*) AS copies,
             count(DISTINCT source_file) AS files FROM item_properties GROUP BY ALL)
"""
