"""Data-quality checks over the raw event log, catalog change log and category tree.

Each check returns rows with a PASS, WARN or FAIL status. A FAIL is advisory:
it is reported, never raised, so an audit always completes. Checks that share
a table are computed from one aggregate pass over it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, StringType, StructField, StructType,
)

from clickrec.functions import epoch_ms_date, round_half_even, snapshot_date, valid_epoch_ms
from clickrec.sources.tables import CATEGORY_COLUMNS, EVENT_COLUMNS, PROPERTY_COLUMNS

PASS, WARN, FAIL = "PASS", "WARN", "FAIL"
# Allowed event values, compared exactly (case and spaces matter).
ALLOWED_EVENTS = ["view", "addtocart", "transaction"]
# Column names each raw table must carry for the jobs that read it.
EXPECTED_COLUMNS = {
    "click_events": EVENT_COLUMNS,
    "item_properties": PROPERTY_COLUMNS,
    "category_tree": CATEGORY_COLUMNS,
}
DEFAULT_AS_OF = dt.datetime(2024, 7, 21, tzinfo=dt.timezone.utc)


def _status(bad: F.Column, level: str) -> F.Column:
    return F.when(bad, F.lit(level)).otherwise(F.lit(PASS))


def schema_diff(columns: list[str], expected: list[str]) -> tuple[list[str], list[str]]:
    """(missing, extra) column names, each sorted; names compare exactly."""
    missing = sorted(set(expected) - set(columns))
    extra = sorted(set(columns) - set(expected))
    return missing, extra


def check_schema(spark: SparkSession, tables: dict[str, DataFrame],
                 expected: dict[str, list[str]] = EXPECTED_COLUMNS) -> DataFrame:
    """One row per table: PASS when the column-name sets are equal, else FAIL."""
    rows = []
    for name, df in tables.items():
        missing, extra = schema_diff(df.columns, expected[name])
        rows.append((name, PASS if not (missing or extra) else FAIL, missing, extra))
    schema = StructType([StructField("table_name", StringType()), StructField("status", StringType()),
                         StructField("missing", ArrayType(StringType())),
                         StructField("extra", ArrayType(StringType()))])
    return spark.createDataFrame(rows, schema)


def null_counts(df: DataFrame, table_name: str, columns: list[str],
                only_problems: bool = False) -> DataFrame:
    """NULL count and percentage (2 decimals, halves to even) per column."""
    agg = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    out = agg.select("__rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in columns
    ])).alias("s")).select(
        F.lit(table_name).alias("table_name"), "s.column_name", "s.null_count",
        F.when(F.col("__rows") > 0, round_half_even(F.col("s.null_count") * 100.0 / F.col("__rows"), 2))
        .otherwise(F.lit(0.0)).alias("null_pct"),
        _status(F.col("s.null_count") > 0, WARN).alias("status"))
    return out.where(F.col("status") == WARN) if only_problems else out


def check_nulls(events: DataFrame, props: DataFrame) -> DataFrame:
    """Per-column NULLs of events (all columns) and properties (WARN rows only)."""
    return null_counts(events, "click_events", EVENT_COLUMNS).unionByName(
        null_counts(props, "item_properties", PROPERTY_COLUMNS, only_problems=True))


def duplicate_rows(events: DataFrame) -> DataFrame:
    """One row: rows minus distinct rows over the five event columns."""
    per = events.select(*EVENT_COLUMNS).groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return per.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("duplicate_rows"))


def check_duplicates(events: DataFrame) -> DataFrame:
    d = duplicate_rows(events)
    return d.select("duplicate_rows", _status(F.col("duplicate_rows") > 0, WARN).alias("status"))


def _outside_domain(events: DataFrame, allowed: list[str]) -> F.Column:
    e = F.col("event")
    return e.isNull() | ~e.isin(allowed)


def check_event_domain(events: DataFrame, allowed: list[str] = ALLOWED_EVENTS) -> DataFrame:
    """Each event value outside the allowed set (NULL included) with its row count."""
    return (events.where(_outside_domain(events, allowed))
            .groupBy("event").agg(F.count(F.lit(1)).alias("rows")))


def timestamp_range(events: DataFrame) -> DataFrame:
    """First and last UTC date and whole elapsed days; out-of-range epochs ignored."""
    v = valid_epoch_ms("timestamp")
    agg = events.agg(F.min(v).alias("lo"), F.max(v).alias("hi"))
    return agg.select(epoch_ms_date("lo").alias("first_date"), epoch_ms_date("hi").alias("last_date"),
                      F.floor((F.col("hi") - F.col("lo")) / F.lit(86_400_000)).cast("long").alias("days"),
                      F.lit(PASS).alias("status"))


def check_transaction_ids(events: DataFrame) -> DataFrame:
    """Purchases (event exactly ``transaction``) without a transaction id."""
    agg = events.agg(F.count_if((F.col("event") == "transaction")
                                & F.col("transactionid").isNull()).alias("missing_ids"))
    return agg.select("missing_ids", _status(F.col("missing_ids") > 0, FAIL).alias("status"))


def check_future_timestamps(events: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Rows whose epoch-ms timestamp is after ``as_of``."""
    as_of_ms = int(as_of.timestamp() * 1000)
    agg = events.agg(F.count_if(F.col("timestamp") > F.lit(as_of_ms)).alias("future_rows"))
    return agg.select(F.timestamp_millis(F.lit(as_of_ms)).alias("as_of"), "future_rows",
                      _status(F.col("future_rows") > 0, WARN).alias("status"))


def events_summary(events: DataFrame) -> DataFrame:
    """Size, distinct visitors and items, per-event counts and date range."""
    v = valid_epoch_ms("timestamp")
    per_event = (events.where(F.col("event").isNotNull()).groupBy("event")
                 .agg(F.count(F.lit(1)).alias("n")))
    dist = per_event.agg(F.map_from_entries(F.collect_list(F.struct("event", "n")))).scalar()
    agg = events.agg(F.count(F.lit(1)).alias("total_events"),
                     F.count_distinct("visitorid").alias("unique_visitors"),
                     F.count_distinct("itemid").alias("unique_items"),
                     F.min(v).alias("lo"), F.max(v).alias("hi"))
    return agg.select("total_events", F.lit(len(EVENT_COLUMNS)).alias("columns"),
                      "unique_visitors", "unique_items", dist.alias("event_distribution"),
                      epoch_ms_date("lo").alias("first_date"), epoch_ms_date("hi").alias("last_date"))


def item_coverage(props: DataFrame) -> DataFrame:
    """Records, distinct items and distinct property names of the change log."""
    return props.agg(F.count(F.lit(1)).alias("total_records"),
                     F.count_distinct("itemid").alias("unique_items"),
                     F.count_distinct("property").alias("unique_properties")) \
        .withColumn("status", F.lit(PASS))


def category_summary(tree: DataFrame) -> DataFrame:
    """Category rows and root rows (NULL parent)."""
    return tree.agg(F.count(F.lit(1)).alias("total_categories"),
                    F.count_if(F.col("parentid").isNull()).alias("root_categories")) \
        .withColumn("status", F.lit(PASS))


def late_arrivals_report(click_events: DataFrame) -> DataFrame:
    """Per landing batch: rows, rows later than the next morning, future rows, worst lag."""
    lag = F.datediff(snapshot_date("snapshot"), epoch_ms_date("timestamp")).cast("long")
    return click_events.groupBy("snapshot").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(lag > 1).alias("late_rows"),
        F.count_if(lag < 0).alias("future_rows"), F.max(lag).alias("max_lag_days"))


# The ordered audit -------------------------------------------------------

def _check(ordinal, name, status, observed, details) -> F.Column:
    return F.struct(F.lit(ordinal).cast("int").alias("ordinal"), F.lit(name).alias("check"),
                    status.alias("status"), observed.cast("long").alias("observed"),
                    details.alias("details"))


def quality_report(events: DataFrame, props: DataFrame, tree: DataFrame,
                   event_names: list[str] | None = None,
                   property_names: list[str] | None = None) -> DataFrame:
    """All checks in their fixed order with ordinal, status, observed value and details.

    ``events`` are the five event columns, ``props`` the four change-log
    columns; ``event_names`` and ``property_names`` are the columns that the
    stored files have, where these differ. One aggregate pass per table plus one for duplicates.
    """
    e_missing, e_extra = schema_diff(event_names or events.columns, EVENT_COLUMNS)
    p_missing, p_extra = schema_diff(property_names or props.columns, PROPERTY_COLUMNS)
    ev_cols = [c for c in EVENT_COLUMNS if c in events.columns]
    v = valid_epoch_ms("timestamp")
    ev = events.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in ev_cols],
        F.count_if(_outside_domain(events, ALLOWED_EVENTS)).alias("outside"),
        F.count_if((F.col("event") == "transaction") & F.col("transactionid").isNull()).alias("no_txn"),
        F.min(v).alias("lo"), F.max(v).alias("hi"))
    dup = duplicate_rows(events)
    pr = props.agg(F.count(F.lit(1)).alias("records"),
                   *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in PROPERTY_COLUMNS
                     if c in props.columns])
    tr = tree.agg(F.count(F.lit(1)).alias("rows"),
                  F.count_if(F.col("parentid").isNull()).alias("roots"))

    def schema_status(missing, extra):
        return F.lit(PASS if not (missing or extra) else FAIL)

    def schema_details(missing, extra):
        return F.lit(f"missing={missing} extra={extra}")

    days = F.floor((F.col("hi") - F.col("lo")) / F.lit(86_400_000))
    ev_checks = [
        _check(1, "Schema Match", schema_status(e_missing, e_extra), F.lit(len(events.columns)),
               schema_details(e_missing, e_extra)),
        *[_check(2 + i, f"Missing Values — {c}", _status(F.col(f"null_{c}") > 0, WARN),
                 F.col(f"null_{c}"),
                 F.format_string("%d nulls (%.2f%%)", F.col(f"null_{c}"),
                                 round_half_even(F.col(f"null_{c}") * 100.0
                                                 / F.greatest(F.col("rows"), F.lit(1)), 2)))
          for i, c in enumerate(ev_cols)],
    ]
    n = 2 + len(ev_cols)
    ev_checks2 = [
        _check(n + 1, "Event Types", _status(F.col("outside") > 0, FAIL), F.col("outside"),
               F.format_string("%d rows outside %s", F.col("outside"), F.lit(", ".join(ALLOWED_EVENTS)))),
        _check(n + 2, "Timestamp Range", F.lit(PASS), days,
               F.format_string("%s to %s", epoch_ms_date("lo").cast("string"),
                               epoch_ms_date("hi").cast("string"))),
        _check(n + 3, "Transaction ID Consistency", _status(F.col("no_txn") > 0, FAIL),
               F.col("no_txn"), F.format_string("%d transactions without id", F.col("no_txn"))),
    ]
    dup_check = _check(n, "Duplicate Rows", _status(F.col("duplicate_rows") > 0, WARN),
                       F.col("duplicate_rows"),
                       F.format_string("%d duplicate rows", F.col("duplicate_rows")))
    m = n + 4
    p_null_cols = [c for c in PROPERTY_COLUMNS if c in props.columns]
    schema_items = _check(m, "Schema Match (items)", schema_status(p_missing, p_extra),
                          F.lit(len(props.columns)), schema_details(p_missing, p_extra))
    # Missing-value rows for properties appear only for columns that have NULLs.
    prop_missing = [F.when(F.col(f"null_{c}") > 0, _check(
        0, f"Missing — {c}", F.lit(WARN), F.col(f"null_{c}"),
        F.format_string("%d nulls", F.col(f"null_{c}")))) for c in p_null_cols]
    coverage = _check(0, "Item Coverage", F.lit(PASS), F.col("records"),
                      F.format_string("%d records", F.col("records")))

    fields = ["check", "status", "observed", "details"]
    ev_rows = ev.select(F.explode(F.array(*ev_checks, *ev_checks2)).alias("c")).select("c.*")
    dup_rows = dup.select(dup_check.alias("c")).select("c.*")
    pr_arr = F.filter(F.array(schema_items, *prop_missing, coverage), lambda c: c.isNotNull())
    pr_rows = pr.select(F.posexplode(pr_arr).alias("i", "c")).select(
        (F.lit(m) + F.col("i")).cast("int").alias("ordinal"), *[F.col(f"c.{f}") for f in fields])
    # The number of property rows depends on which columns hold NULLs; it is
    # read as a scalar subquery so the category rows can be numbered after them.
    n_props = pr.select(F.size(pr_arr)).scalar()
    tr_rows = tr.select(F.posexplode(F.array(
        _check(0, "Schema Match (categories)", F.lit(PASS), F.col("rows"),
               F.format_string("%d categories", F.col("rows"))),
        _check(0, "Root Categories", F.lit(PASS), F.col("roots"),
               F.format_string("%d roots", F.col("roots"))))).alias("i", "c")).select(
        (F.lit(m) + n_props + F.col("i")).cast("int").alias("ordinal"),
        *[F.col(f"c.{f}") for f in fields])
    return ev_rows.unionByName(dup_rows).unionByName(pr_rows).unionByName(tr_rows)


def write_quality_report(checks: DataFrame, summaries: dict[str, DataFrame], path: str,
                         run_time: dt.datetime) -> None:
    """Write run time, ordered checks and one-row summaries as one JSON document."""
    doc = checks.agg(F.sort_array(F.collect_list(F.struct(*checks.columns))).alias("checks"))
    cols = [F.lit(run_time.isoformat()).alias("run_time"), F.col("checks")]
    for name, frame in summaries.items():
        cols.append(frame.select(F.struct(*frame.columns)).scalar().alias(name))
    doc.select(*cols).coalesce(1).write.mode("overwrite").json(path)


# Reference SQL (DuckDB) over the raw tables.
_VALID_TS = ('CASE WHEN "timestamp" BETWEEN -9223372036854 AND 9223372036854 '
             'THEN "timestamp" END')

_EXPECTED_SQL = ", ".join(f"('{t}', '{c}')" for t, cols in EXPECTED_COLUMNS.items() for c in cols)

CHECK_SCHEMA_SQL = f"""
WITH t(table_name) AS (VALUES ('click_events'), ('item_properties'), ('category_tree')),
have AS (SELECT table_name, column_name FROM information_schema.columns
         WHERE table_name IN (SELECT table_name FROM t)),
want(table_name, column_name) AS (VALUES {_EXPECTED_SQL}),
missing AS (SELECT table_name, list_sort(list(column_name)) AS l
            FROM (SELECT * FROM want EXCEPT SELECT * FROM have) GROUP BY 1),
extra AS (SELECT table_name, list_sort(list(column_name)) AS l
          FROM (SELECT * FROM have EXCEPT SELECT * FROM want) GROUP BY 1)
SELECT t.table_name,
       CASE WHEN m.l IS NULL AND x.l IS NULL THEN 'PASS' ELSE 'FAIL' END AS status,
       coalesce(m.l, []::VARCHAR[]) AS missing, coalesce(x.l, []::VARCHAR[]) AS extra
FROM t LEFT JOIN missing m USING (table_name) LEFT JOIN extra x USING (table_name)
"""

_NULLS = """
SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE "{c}" IS NULL) AS null_count,
       CASE WHEN count(*) > 0 THEN round_even(count(*) FILTER (WHERE "{c}" IS NULL) * 100.0
            / count(*) * 100, 0) / 100 ELSE 0.0 END AS null_pct,
       CASE WHEN count(*) FILTER (WHERE "{c}" IS NULL) > 0 THEN 'WARN' ELSE 'PASS' END AS status
FROM {t}
"""

CHECK_NULLS_SQL = (
    " UNION ALL ".join(_NULLS.format(t="click_events", c=c) for c in EVENT_COLUMNS)
    + " UNION ALL SELECT * FROM ("
    + " UNION ALL ".join(_NULLS.format(t="item_properties", c=c) for c in PROPERTY_COLUMNS)
    + ") WHERE status = 'WARN'")

CHECK_DUPLICATES_SQL = """
SELECT d AS duplicate_rows, CASE WHEN d > 0 THEN 'WARN' ELSE 'PASS' END AS status FROM (
  SELECT CAST((SELECT count(*) FROM click_events)
              - (SELECT count(*) FROM (SELECT DISTINCT "timestamp", visitorid, event, itemid,
                                       transactionid FROM click_events)) AS BIGINT) AS d)
"""

CHECK_EVENT_DOMAIN_SQL = """
SELECT event, count(*) AS rows FROM click_events
WHERE event IS NULL OR event NOT IN ('view', 'addtocart', 'transaction') GROUP BY event
"""

TIMESTAMP_RANGE_SQL = f"""
SELECT CAST(make_timestamp(lo * 1000) AS DATE) AS first_date,
       CAST(make_timestamp(hi * 1000) AS DATE) AS last_date,
       CAST(floor((hi - lo) / 86400000) AS BIGINT) AS days, 'PASS' AS status
FROM (SELECT min({_VALID_TS}) AS lo, max({_VALID_TS}) AS hi FROM click_events)
"""

CHECK_TRANSACTION_IDS_SQL = """
SELECT m AS missing_ids, CASE WHEN m > 0 THEN 'FAIL' ELSE 'PASS' END AS status FROM (
  SELECT count(*) FILTER (WHERE event = 'transaction' AND transactionid IS NULL) AS m
  FROM click_events)
"""

CHECK_FUTURE_TIMESTAMPS_SQL = """
SELECT TIMESTAMP '2024-07-21 00:00:00' AS as_of, f AS future_rows,
       CASE WHEN f > 0 THEN 'WARN' ELSE 'PASS' END AS status
FROM (SELECT count(*) FILTER (WHERE "timestamp" > 1721520000000) AS f FROM click_events)
"""

EVENTS_SUMMARY_SQL = f"""
SELECT count(*) AS total_events, 5 AS columns, count(DISTINCT visitorid) AS unique_visitors,
       count(DISTINCT itemid) AS unique_items,
       (SELECT map_from_entries(list(struct_pack(k := event, v := n))) FROM
          (SELECT event, count(*) AS n FROM click_events WHERE event IS NOT NULL GROUP BY event))
         AS event_distribution,
       CAST(make_timestamp(min({_VALID_TS}) * 1000) AS DATE) AS first_date,
       CAST(make_timestamp(max({_VALID_TS}) * 1000) AS DATE) AS last_date
FROM click_events
"""

ITEM_COVERAGE_SQL = """
SELECT count(*) AS total_records, count(DISTINCT itemid) AS unique_items,
       count(DISTINCT property) AS unique_properties, 'PASS' AS status
FROM item_properties
"""

CATEGORY_SUMMARY_SQL = """
SELECT count(*) AS total_categories, count(*) FILTER (WHERE parentid IS NULL) AS root_categories,
       'PASS' AS status FROM category_tree
"""

LATE_ARRIVALS_REPORT_SQL = f"""
WITH x AS (SELECT snapshot,
                  CAST(strptime(substr(snapshot, 1, 8), '%Y%m%d') AS DATE)
                  - CAST(make_timestamp({_VALID_TS} * 1000) AS DATE) AS lag
           FROM click_events)
SELECT snapshot, count(*) AS rows, count(*) FILTER (WHERE lag > 1) AS late_rows,
       count(*) FILTER (WHERE lag < 0) AS future_rows, CAST(max(lag) AS BIGINT) AS max_lag_days
FROM x GROUP BY snapshot
"""
