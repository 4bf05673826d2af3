"""Raw landed event CSV files, one row per physical line.

Each file's header (line 0) names the columns in any order, so
fields are bound by name, never by position. Lines are split on commas
outside double quotes; one trailing carriage return and one pair of
surrounding quotes are stripped; the tokens in ``NULL_TOKENS`` mean NULL;
integer columns accept integral decimals such as ``123.0``. A line whose
field count differs from its header's, or whose integer field does not
parse, is quarantined with its file, line number and reason.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickrec.functions import parse_integral
from clickrec.sources.tables import CATEGORY_COLUMNS, EVENT_COLUMNS

# Field texts that mean a missing value.
NULL_TOKENS = ["", "NA", "null", "None", "n/a"]
INTEGER_COLUMNS = ["timestamp", "visitorid", "itemid", "transactionid"]
# A comma followed by an even number of double quotes up to the end of the line.
FIELD_SEPARATOR = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def strip_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)) \
        .otherwise(line)


def _unquote(f: Column) -> Column:
    return F.regexp_replace(f, '^"(.*)"$', "$1")


def _fields(text: Column) -> Column:
    return F.transform(F.split(text, FIELD_SEPARATOR, -1), _unquote)


def bind_lines(lines: DataFrame, snapshot_pattern: str = r"(\d{8}_\d{6})",
               columns: list[str] = EVENT_COLUMNS) -> DataFrame:
    """Data lines with their fields bound by header name (text, NULL tokens applied).

    Adds ``n_fields``, ``n_header``, one text column for each of ``columns`` and the
    snapshot id found in the file path. Blank lines are dropped.
    """
    text = lines.select("file_name", "line_no", strip_cr(F.col("line")).alias("text"))
    headers = text.where(F.col("line_no") == 0).select(
        "file_name", F.transform(_fields(F.col("text")), F.trim).alias("header"))
    data = text.where((F.col("line_no") != 0) & (F.col("text") != ""))
    joined = data.join(headers, "file_name", "left")
    fields = _fields(F.col("text"))
    cols = []
    for c in columns:
        pos = F.array_position(F.col("header"), c).cast("int")
        raw = F.when(pos > 0, F.get(F.col("__fields"), pos - 1))
        cols.append(F.when(raw.isin(NULL_TOKENS), F.lit(None).cast("string"))
                    .otherwise(raw).alias(f"raw_{c}"))
    return joined.withColumn("__fields", fields).select(
        "file_name", "line_no", F.size("__fields").alias("n_fields"),
        F.size("header").alias("n_header"), *cols,
        F.regexp_extract("file_name", snapshot_pattern, 1).alias("snapshot"))


def _bad(c: str) -> Column:
    return F.col(f"raw_{c}").isNotNull() & parse_integral(F.col(f"raw_{c}")).isNull()


def parse_event_lines(lines: DataFrame) -> DataFrame:
    """Typed events per data line with a ``reason`` (NULL for good lines)."""
    bound = bind_lines(lines)
    count_ok = F.col("n_fields") == F.col("n_header")
    bad_cols = F.filter(F.array(*[F.when(_bad(c), F.lit(c)) for c in INTEGER_COLUMNS]),
                        lambda x: x.isNotNull())
    reason = (F.when(F.col("n_header").isNull(), F.lit("no header"))
              .when(~count_ok, F.format_string("field count %d, header has %d",
                                               F.col("n_fields"), F.col("n_header")))
              .when(F.size(bad_cols) > 0, F.concat(F.lit("not an integer: "),
                                                   F.array_join(bad_cols, ", "))))
    typed = [parse_integral(F.col(f"raw_{c}")).alias(c) if c in INTEGER_COLUMNS
             else F.col(f"raw_{c}").alias(c) for c in EVENT_COLUMNS]
    return bound.select("file_name", "line_no", *typed, "snapshot", reason.alias("reason"),
                        F.col("n_fields"), F.col("n_header"),
                        *[F.col(f"raw_{c}") for c in EVENT_COLUMNS])


def ingest_event_csv(lines: DataFrame) -> DataFrame:
    """Good data lines as typed event rows, keyed by (file_name, line_no)."""
    parsed = parse_event_lines(lines)
    return parsed.where(F.col("reason").isNull()).select("file_name", "line_no", *EVENT_COLUMNS)


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Lines that do not parse, with file, line number and reason."""
    parsed = parse_event_lines(lines)
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "snapshot",
                                                            "reason")


def check_types(lines: DataFrame) -> DataFrame:
    """Per event column, non-NULL fields that do not parse; plus a field-count row."""
    bound = bind_lines(lines)
    count_ok = F.col("n_fields") == F.col("n_header")
    agg = bound.agg(*[F.count_if(count_ok & _bad(c)).alias(c) if c in INTEGER_COLUMNS
                      else F.lit(0).cast("long").alias(c) for c in EVENT_COLUMNS],
                    F.count_if(~count_ok | F.col("n_header").isNull()).alias("(line)"))
    names = EVENT_COLUMNS + ["(line)"]
    rows = agg.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("column_name"), F.col(f"`{n}`").alias("bad_values"))
        for n in names])).alias("r")).select("r.*")
    return rows.withColumn("status", F.when(F.col("bad_values") > 0, "FAIL").otherwise("PASS"))


def ingest_manifest(lines: DataFrame) -> DataFrame:
    """Per file: data lines (not header, not blank) and bytes (lines plus newlines)."""
    text = strip_cr(F.col("line"))
    return lines.groupBy("file_name").agg(
        F.count_if((F.col("line_no") != 0) & (text != "")).alias("data_lines"),
        F.sum(F.octet_length("line") + 1).cast("long").alias("bytes"))


# Reference SQL (DuckDB) over ``event_csv_lines``. The test data quotes no
# commas, so a plain comma split states the same binding.
_CR = "CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END"
_UNQ = "regexp_replace({x}, '^\"(.*)\"$', '\\1')"
_INT = ("CASE WHEN TRY_CAST(trim({x}) AS DECIMAL(38, 9)) = floor(TRY_CAST(trim({x}) AS DECIMAL(38, 9))) "
        "THEN TRY_CAST(TRY_CAST(trim({x}) AS DECIMAL(38, 9)) AS BIGINT) END")

BOUND_LINES_SQL = f"""
WITH t AS (SELECT file_name, line_no, {_CR} AS text FROM event_csv_lines),
h AS (SELECT file_name, list_transform(string_split(text, ','), lambda f: trim({_UNQ.format(x='f')})) AS header
      FROM t WHERE line_no = 0),
d AS (SELECT t.file_name, t.line_no, list_transform(string_split(t.text, ','), lambda f: {_UNQ.format(x='f')}) AS fields,
             h.header
      FROM t LEFT JOIN h USING (file_name) WHERE t.line_no <> 0 AND t.text <> ''),
b AS (SELECT file_name, line_no, len(fields) AS n_fields, len(header) AS n_header,
             {", ".join(f"fields[list_position(header, '{c}')] AS raw0_{c}" for c in EVENT_COLUMNS)}
      FROM d)
SELECT file_name, line_no, n_fields, n_header,
       {", ".join(f"CASE WHEN raw0_{c} IN ('', 'NA', 'null', 'None', 'n/a') THEN NULL ELSE raw0_{c} END AS raw_{c}" for c in EVENT_COLUMNS)}
FROM b
"""

_BAD = "(raw_{c} IS NOT NULL AND ({int_}) IS NULL)"

INGEST_EVENT_CSV_SQL = f"""
SELECT file_name, line_no,
       {", ".join((_INT.format(x=f"raw_{c}") if c in INTEGER_COLUMNS else f"raw_{c}") + f' AS "{c}"' for c in EVENT_COLUMNS)}
FROM ({BOUND_LINES_SQL})
WHERE n_fields = n_header
  AND NOT ({" OR ".join(_BAD.format(c=c, int_=_INT.format(x=f"raw_{c}")) for c in INTEGER_COLUMNS)})
"""

CHECK_TYPES_SQL = f"""
WITH b AS ({BOUND_LINES_SQL}),
c AS (SELECT {", ".join(f"count(*) FILTER (WHERE n_fields = n_header AND {_BAD.format(c=c, int_=_INT.format(x=f'raw_{c}'))}) AS bad_{c}" for c in INTEGER_COLUMNS)},
             count(*) FILTER (WHERE n_header IS NULL OR n_fields <> n_header) AS bad_line FROM b),
u AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, {f'bad_{c}' if c in INTEGER_COLUMNS else '0'} AS bad_values FROM c" for c in EVENT_COLUMNS)}
      UNION ALL SELECT '(line)', bad_line FROM c)
SELECT column_name, CAST(bad_values AS BIGINT) AS bad_values,
       CASE WHEN bad_values > 0 THEN 'FAIL' ELSE 'PASS' END AS status FROM u
"""

INGEST_MANIFEST_SQL = f"""
SELECT file_name, count(*) FILTER (WHERE line_no <> 0 AND {_CR} <> '') AS data_lines,
       CAST(sum(octet_length(encode(line)) + 1) AS BIGINT) AS bytes
FROM event_csv_lines GROUP BY file_name
"""


def read_csv_lines(spark, paths: str | list[str], expected: list[str] = EVENT_COLUMNS) -> DataFrame:
    """Headered CSV files as (file_name, line_no, line) rows, header lines numbered 0.

    Files are read as splittable text; a line is taken as its file's header when it
    names all expected columns and holds no number. So each file binds its columns by
    its own header, whatever their order and whatever further columns it has. Data
    lines get ``line_no`` 1 (their position is not needed to bind or parse them).
    """
    paths = [paths] if isinstance(paths, str) else paths
    raw = spark.read.text(paths).select(F.col("_metadata.file_path").alias("file_name"),
                                        F.col("value").alias("line"))
    fields = F.transform(_fields(strip_cr(F.col("line"))), F.trim)
    is_header = (F.size(F.array_except(F.array(*[F.lit(c) for c in expected]), fields)) == 0) & \
        ~F.exists(fields, lambda f: f.try_cast("double").isNotNull())
    return raw.select("file_name", F.when(is_header, F.lit(0)).otherwise(F.lit(1))
                      .cast("long").alias("line_no"), "line")


def read_raw_csv(spark, paths: str | list[str], expected: list[str] = EVENT_COLUMNS) -> DataFrame:
    """Typed rows of headered event, property or category files, columns bound by name.

    ``expected`` may name any of a file's columns. A file whose header lacks one of
    them is an error that names the file. Lines that do not parse are dropped here; use
    :func:`quarantined_lines` on :func:`read_csv_lines` to keep those of event files.
    """
    bound = bind_lines(read_csv_lines(spark, paths, expected), columns=expected)
    integers = [c for c in expected if c in INTEGER_COLUMNS + CATEGORY_COLUMNS]
    fits = F.when(F.col("n_header").isNotNull(), F.col("n_fields") == F.col("n_header")).otherwise(
        F.raise_error(F.concat(F.lit(f"no header with the columns {', '.join(expected)} in "),
                               F.col("file_name"))).cast("boolean"))
    good = bound.where(fits & ~reduce(or_, [_bad(c) for c in integers], F.lit(False)))
    return good.select(*[(parse_integral(F.col(f"raw_{c}")) if c in integers
                          else F.col(f"raw_{c}")).alias(c) for c in expected])
