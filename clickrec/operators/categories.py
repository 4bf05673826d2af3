"""Category tree: ancestry by walking parent links, and event roll-ups over subtrees.

The tree is an adjacency list of about 1,700 categories whose size does not
grow with traffic. Walks are pointer-doubling rounds of DataFrame joins, a
logarithmic number of them in the tree size.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrec.functions import epoch_ms_date
from clickrec.operators.catalog import ITEM_ATTRIBUTES_SQL, TRANSACTION_PRICE_ASOF_SQL
from clickrec.operators.features import CART, PURCHASE, VIEW
from clickrec.operators.prepare import CLEANED_EVENTS_SQL
from clickrec.session import stored

OK, ORPHAN, CYCLE = "ok", "orphan", "cycle"


def category_ancestry(tree: DataFrame) -> DataFrame:
    """Root, depth and root-to-category path of every category.

    ``status`` is ok when the walk up the parent links reaches a root, orphan
    when it meets a parent missing from the table, cycle when it revisits a
    category. Non-ok rows have NULL root, depth and path.

    Pointer doubling: every category holds a pointer up the tree and the path
    segment below it; each round replaces the pointer by the pointer's pointer
    and prepends that category's segment, so within log2(depth) + 1 rounds a
    chain has reached a root (pointer NULL), stopped at a missing parent, or
    repeated a category (a cycle). The tree is a fixed-size dimension table,
    so a round is a small join; each is stored.
    """
    nodes = tree.select("categoryid", "parentid").dropDuplicates(["categoryid"])
    state = nodes.select("categoryid", F.col("parentid").alias("ptr"),
                         F.array(F.col("categoryid")).alias("seg"))
    n = state.count()
    for i in range(int(math.ceil(math.log2(n + 1))) + 1):
        up = state.select(F.col("categoryid").alias("u_id"), F.col("ptr").alias("u_ptr"),
                          F.col("seg").alias("u_seg"))
        joined = state.join(up, F.col("ptr") == F.col("u_id"), "left")
        # A chain stops at a root (NULL pointer), at a missing parent, or as
        # soon as its segment repeats a category (it has entered a cycle).
        looped = F.size(F.array_distinct("seg")) < F.size("seg")
        moving = F.col("u_id").isNotNull() & ~looped
        nxt = joined.select(
            "categoryid",
            F.when(moving, F.col("u_ptr")).otherwise(F.col("ptr")).alias("ptr"),
            F.when(moving, F.concat(F.col("u_seg"), F.col("seg"))).otherwise(F.col("seg"))
            .alias("seg"), moving.alias("moved"))
        # Each round reads the previous one twice, so it is stored.
        nxt = stored(nxt, "category-paths")
        done = nxt.where("moved").isEmpty()
        state = nxt.drop("moved")
        if done:
            break
    known = nodes.select(F.col("categoryid").alias("k"))
    tagged = state.join(known, F.col("ptr") == F.col("k"), "left")
    ok = F.col("ptr").isNull()
    status = (F.when(ok, F.lit(OK)).when(F.col("k").isNull(), F.lit(ORPHAN))
              .otherwise(F.lit(CYCLE)))
    return tagged.select(
        "categoryid", status.alias("status"),
        F.when(ok, F.col("seg")[0]).cast("long").alias("root_id"),
        F.when(ok, F.size("seg") - 1).cast("int").alias("depth"),
        F.when(ok, F.col("seg")).cast("array<bigint>").alias("path"))


def item_categories(attributes: DataFrame) -> DataFrame:
    """(itemid, categoryid) from the attributes' category text, trimmed, as an integer."""
    cat = F.trim(F.col("categoryid")).try_cast("long")
    return attributes.select("itemid", cat.alias("categoryid")).where(F.col("categoryid").isNotNull())


def category_event_rollup(cleaned: DataFrame, attributes: DataFrame,
                          ancestry: DataFrame) -> DataFrame:
    """Views, carts, purchases and distinct visitors per category over its subtree.

    Events are first reduced per (item, visitor), then per (category, visitor),
    so the fan-out to every ancestor on the category's path multiplies that
    reduced table, not the raw events.
    """
    ok = ancestry.where(F.col("status") == OK)
    ancestors = ok.select("categoryid", F.explode("path").alias("ancestor"))
    e = F.col("event")
    per_pair = (cleaned.where(F.col("itemid").isNotNull())
                .groupBy("itemid", "visitorid")
                .agg(F.count_if(e == VIEW).alias("v"), F.count_if(e == CART).alias("c"),
                     F.count_if(e == PURCHASE).alias("p")))
    per_category = (per_pair.join(item_categories(attributes), "itemid")
                    .groupBy("categoryid", "visitorid")
                    .agg(*[F.sum(c).alias(c) for c in "vcp"]))
    rolled = per_category.join(ancestors, "categoryid").groupBy("ancestor").agg(
        F.sum("v").alias("views"), F.sum("c").alias("carts"), F.sum("p").alias("purchases"),
        F.count_distinct("visitorid").alias("visitors"))
    out = ok.select("categoryid").join(
        rolled.withColumnRenamed("ancestor", "categoryid"), "categoryid", "left")
    return out.select("categoryid", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                      for c in ["views", "carts", "purchases", "visitors"]])


def daily_category_revenue(priced: DataFrame, attributes: DataFrame,
                           ancestry: DataFrame) -> DataFrame:
    """Purchases and revenue per UTC date and top-level category.

    ``priced`` holds one row per unit sold, with its price at that time. Sales without
    a date, a category or a price stay in the counts, under NULL or as ``unpriced``.
    """
    roots = item_categories(attributes).join(
        ancestry.where(F.col("status") == OK), "categoryid").select("itemid", "root_id")
    per_item = priced.groupBy(epoch_ms_date("timestamp").alias("date"), "itemid").agg(
        F.count("*").alias("purchases"), F.count_if(F.col("price").isNull()).alias("unpriced"),
        F.sum("price").alias("revenue"))
    return per_item.join(roots, "itemid", "left").groupBy("date", "root_id").agg(
        F.sum("purchases").alias("purchases"), F.sum("unpriced").alias("unpriced"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))


# Reference SQL (DuckDB) over the raw tables: a recursive walk from the roots.
CATEGORY_ANCESTRY_SQL = """
WITH RECURSIVE walk(categoryid, root_id, depth, path) AS (
  SELECT categoryid, categoryid, 0, [categoryid] FROM category_tree WHERE parentid IS NULL
  UNION ALL
  SELECT t.categoryid, w.root_id, w.depth + 1, list_append(w.path, t.categoryid)
  FROM category_tree t JOIN walk w ON t.parentid = w.categoryid
),
up(categoryid, cur, steps) AS (
  SELECT categoryid, parentid, 1 FROM category_tree
  WHERE categoryid NOT IN (SELECT categoryid FROM walk)
  UNION ALL
  SELECT u.categoryid, t.parentid, u.steps + 1 FROM up u JOIN category_tree t ON t.categoryid = u.cur
  WHERE u.steps <= (SELECT count(*) FROM category_tree)
),
bad AS (
  SELECT categoryid,
         CASE WHEN bool_or(cur NOT IN (SELECT categoryid FROM category_tree)) THEN 'orphan'
              ELSE 'cycle' END AS status
  FROM up GROUP BY categoryid
)
SELECT categoryid, 'ok' AS status, root_id, CAST(depth AS INTEGER) AS depth, path FROM walk
UNION ALL
SELECT categoryid, status, NULL, NULL, NULL FROM bad
"""

CATEGORY_EVENT_ROLLUP_SQL = f"""
WITH c AS ({CLEANED_EVENTS_SQL}),
a AS ({ITEM_ATTRIBUTES_SQL}),
anc AS (SELECT * FROM ({CATEGORY_ANCESTRY_SQL}) WHERE status = 'ok'),
ic AS (SELECT itemid, TRY_CAST(trim(categoryid) AS BIGINT) AS cat FROM a),
ia AS (SELECT ic.itemid, unnest(anc.path) AS ancestor FROM ic JOIN anc ON ic.cat = anc.categoryid),
r AS (SELECT ia.ancestor, count(*) FILTER (WHERE c.event = 'view') AS views,
             count(*) FILTER (WHERE c.event = 'addtocart') AS carts,
             count(*) FILTER (WHERE c.event = 'transaction') AS purchases,
             count(DISTINCT c.visitorid) AS visitors
      FROM c JOIN ia ON c.itemid = ia.itemid GROUP BY ia.ancestor)
SELECT anc.categoryid, coalesce(r.views, 0) AS views, coalesce(r.carts, 0) AS carts,
       coalesce(r.purchases, 0) AS purchases, coalesce(r.visitors, 0) AS visitors
FROM anc LEFT JOIN r ON r.ancestor = anc.categoryid
"""

DAILY_CATEGORY_REVENUE_SQL = f"""
SELECT CASE WHEN t."timestamp" BETWEEN -9223372036854 AND 9223372036854
            THEN CAST(make_timestamp(t."timestamp" * 1000) AS DATE) END AS date,
       r.root_id, count(*) AS purchases, count(*) FILTER (WHERE t.price IS NULL) AS unpriced,
       coalesce(sum(t.price), 0) AS revenue
FROM ({TRANSACTION_PRICE_ASOF_SQL}) t
LEFT JOIN ({ITEM_ATTRIBUTES_SQL}) a USING (itemid)
LEFT JOIN ({CATEGORY_ANCESTRY_SQL}) r ON r.categoryid = TRY_CAST(trim(a.categoryid) AS BIGINT)
GROUP BY ALL
"""
