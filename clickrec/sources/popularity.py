"""Product popularity service responses: one typed row per returned record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrec.functions import parse_integral

# Every record field is read as text first: ids arrive as numbers or strings.
RECORD_SCHEMA = ("array<struct<itemid:string, view_count:string, popularity_score:string, "
                 "avg_sentiment:string>>")


def popularity_records(responses: DataFrame) -> DataFrame:
    """Records of successful, non-empty fetches with their 0-based position."""
    ok = responses.where((F.col("status") == 200) & F.col("body").isNotNull())
    exploded = ok.select("response_id", "snapshot", "fetched_at",
                         F.posexplode(F.from_json("body", RECORD_SCHEMA)).alias("position", "r"))
    return exploded.select(
        "response_id", F.col("position").cast("int").alias("position"), "snapshot",
        parse_integral(F.col("r.itemid")).alias("itemid"),
        parse_integral(F.col("r.view_count")).alias("view_count"),
        F.col("r.popularity_score").try_cast("double").alias("popularity_score"),
        F.col("r.avg_sentiment").try_cast("double").alias("avg_sentiment"),
        "fetched_at")


def failed_fetches(responses: DataFrame) -> DataFrame:
    """Per snapshot: fetches, failed fetches (non-200 or no body) and empty pages."""
    failed = (F.col("status") != 200) | F.col("body").isNull()
    empty = ~failed & (F.size(F.from_json("body", RECORD_SCHEMA)) == 0)
    return responses.groupBy("snapshot").agg(F.count(F.lit(1)).alias("fetches"),
                                             F.count_if(failed).alias("failed"),
                                             F.count_if(empty).alias("empty"))


def latest_popularity(records: DataFrame) -> DataFrame:
    """Each item's latest record: greatest snapshot, fetched_at, response_id, position."""
    packed = F.struct("snapshot", "fetched_at", "response_id", "position",
                      "view_count", "popularity_score", "avg_sentiment")
    return (records.where(F.col("itemid").isNotNull()).groupBy("itemid")
            .agg(F.max(packed).alias("p"))
            .select("itemid", F.col("p.view_count").alias("api_view_count"),
                    F.col("p.popularity_score").alias("popularity_score"),
                    F.col("p.avg_sentiment").alias("avg_sentiment")))


def with_popularity(item_features: DataFrame, records: DataFrame) -> DataFrame:
    """Item features plus the item's latest popularity figures (NULL if none)."""
    return item_features.join(latest_popularity(records), "itemid", "left")


PAYLOAD_COLUMNS = ["response_id", "position", "snapshot", "itemid", "view_count",
                   "popularity_score", "avg_sentiment"]

_NUM = "TRY_CAST(TRY_CAST(json_extract_string(body, '$[' || position || '].{f}') AS DECIMAL(38, 9)) AS BIGINT)"
_DBL = "TRY_CAST(json_extract_string(body, '$[' || position || '].{f}') AS DOUBLE)"

# Reference SQL (DuckDB) over ``api_responses``.
POPULARITY_RECORDS_SQL = f"""
WITH e AS (SELECT response_id, snapshot, fetched_at, body,
                  unnest(range(CAST(json_array_length(body) AS BIGINT))) AS position
           FROM api_responses WHERE status = 200 AND body IS NOT NULL)
SELECT response_id, CAST(position AS INTEGER) AS position, snapshot,
       {_NUM.format(f="itemid")} AS itemid, {_NUM.format(f="view_count")} AS view_count,
       {_DBL.format(f="popularity_score")} AS popularity_score,
       {_DBL.format(f="avg_sentiment")} AS avg_sentiment
FROM e
"""


def read_json_records(spark, path: str) -> DataFrame:
    """A landed JSON array of product records (one file may hold the whole array)."""
    schema = "itemid string, view_count string, popularity_score string, avg_sentiment string"
    raw = spark.read.schema(schema).option("multiLine", True).json(path)
    return raw.select(parse_integral(F.col("itemid")).alias("itemid"),
                      parse_integral(F.col("view_count")).alias("view_count"),
                      F.col("popularity_score").try_cast("double").alias("popularity_score"),
                      F.col("avg_sentiment").try_cast("double").alias("avg_sentiment"))
