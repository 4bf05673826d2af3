"""The feature stage: cleaned events once, four feature tables, files and warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickrec.operators import catalog, features, prepare
from clickrec.session import new_work_dir, stored
from clickrec.sources import warehouse
from clickrec.sources.tables import read_click_events, read_item_properties

FEATURE_TABLES = ["user_features", "item_features", "user_item_interactions", "item_cooccurrence"]


def feature_tables(cleaned: DataFrame, attributes: DataFrame) -> dict[str, DataFrame]:
    return {
        "user_features": features.user_features(cleaned),
        "item_features": features.item_features(cleaned, attributes),
        "user_item_interactions": features.implicit_ratings(cleaned),
        "item_cooccurrence": features.item_cooccurrence(cleaned),
    }


def build_feature_tables(spark: SparkSession, events: DataFrame, props: DataFrame, out: str,
                         database: str = "clickrec_warehouse", jdbc_url: str | None = None,
                         jdbc_properties: dict | None = None) -> DataFrame:
    """Clean once, build the four tables, store them as files and warehouse tables.

    Cleaned events and attributes are written first and read back, so the four
    aggregates share one computation and a lost executor recomputes from the
    written table, not from the raw log. Reruns replace every output. A table
    that the warehouse rejects is an error.
    """
    prepare.write_cleaned_events(prepare.prepare_events(events), f"{out}/events_cleaned")
    catalog.item_attributes(props).write.mode("overwrite").parquet(f"{out}/item_attributes")
    cleaned = spark.read.parquet(f"{out}/events_cleaned")
    attributes = spark.read.parquet(f"{out}/item_attributes")
    counts = []
    tables = {}
    for name, df in feature_tables(cleaned, attributes).items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
        tables[name] = spark.read.parquet(f"{out}/{name}")
        counts.append((name, tables[name].count()))
    loaded = warehouse.store(spark, tables, database, url=jdbc_url, properties=jdbc_properties,
                             location=None if jdbc_url else f"{out}/warehouse")
    rejected = [name for name, rows in loaded.items() if rows < 0]
    if rejected:
        raise ValueError(f"not loaded for NULL, repeated or overflowing values: {rejected}")
    return spark.createDataFrame(counts, "table_name string, rows long")


def build_features(spark: SparkSession, root: str, out: str | None = None,
                   database: str = "clickrec_warehouse") -> DataFrame:
    """Build the feature tables below ``out`` and in ``database``, replacing earlier ones.

    Without ``out`` the run gets a folder and a database of its own.
    """
    if out is None:
        out = new_work_dir(spark, "build_features")
        database = f"clickrec_{out.rsplit('/', 1)[-1][:12]}"
    return build_feature_tables(spark, read_click_events(spark, root),
                                read_item_properties(spark, root), out, database=database)


def conform_to_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Key and overflow report of the four tables against the warehouse definitions.

    Events are cleaned once for all four; only the columns they use are stored.
    """
    cleaned = stored(prepare.prepare_events(read_click_events(spark, root))
                     .select("visitorid", "itemid", "event", "datetime"), "cleaned-events")
    attributes = catalog.item_attributes(read_item_properties(spark, root))
    reports = [warehouse.conform_report(df, name)
               for name, df in feature_tables(cleaned, attributes).items()]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


# Reference SQL (DuckDB) over the raw tables.
def _feature_table_sql() -> dict[str, str]:
    return {
        "user_features": features.USER_FEATURES_SQL,
        "item_features": features.ITEM_FEATURES_SQL,
        "user_item_interactions": features.IMPLICIT_RATINGS_SQL,
        "item_cooccurrence": features.ITEM_COOCCURRENCE_SQL,
    }


BUILD_FEATURES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows FROM ({sql})"
    for name, sql in _feature_table_sql().items())


def _conform_sql(name: str, sql: str) -> str:
    spec = warehouse.WAREHOUSE_TABLES[name]
    keys = spec["keys"]
    ints = [c for c, t in spec["columns"] if t == "int"]
    null_keys = " OR ".join(f"{k} IS NULL" for k in keys)
    overflow = " OR ".join(f"{c} NOT BETWEEN {warehouse.INT_MIN} AND {warehouse.INT_MAX}"
                           for c in ints)
    key_list = ", ".join(keys)
    return f"""
SELECT '{name}' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE {null_keys}) AS null_keys,
       (SELECT count(*) FROM (SELECT {key_list} FROM t GROUP BY {key_list} HAVING count(*) > 1))
         AS duplicate_keys,
       count(*) FILTER (WHERE coalesce({overflow}, false)) AS int_overflows
FROM t"""


CONFORM_TO_WAREHOUSE_SQL = " UNION ALL ".join(
    f"SELECT * FROM (WITH t AS ({sql}) {_conform_sql(name, sql)})"
    for name, sql in _feature_table_sql().items())
