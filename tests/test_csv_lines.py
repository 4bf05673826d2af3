"""Raw CSV line parsing: binding by header name, NULL tokens, quarantine."""

from __future__ import annotations

import pytest

from clickrec.sources import csv_lines
from clickrec.sources.tables import PROPERTY_COLUMNS, read_event_csv_lines
from tests.oracle import assert_same


@pytest.mark.parametrize("fn,sql", [
    (csv_lines.ingest_event_csv, csv_lines.INGEST_EVENT_CSV_SQL),
    (csv_lines.check_types, csv_lines.CHECK_TYPES_SQL),
    (csv_lines.ingest_manifest, csv_lines.INGEST_MANIFEST_SQL),
])
def test_against_sql(spark, sf001, fn, sql):
    assert_same(fn(read_event_csv_lines(spark, sf001)), sql, sf001)


def test_reordered_header_quotes_and_bad_lines(spark):
    # Made-up lines: a reordered header, a quoted comma, NULL tokens, a decimal id,
    # an ISO date, a short line, a blank line and a trailing carriage return.
    f = "clickstream/20240708_020000/events_c001.csv"
    lines = [(f, 0, "event,itemid,timestamp,visitorid,transactionid\r"),
             (f, 1, '"view",12.0,1720367712153,7,NA'),
             (f, 2, '"a,b",3,1720367712154,8,'),
             (f, 3, "view,5,2024-05-06T10:00:00,9,"),
             (f, 4, "view,5"),
             (f, 5, ""),
             (f, 6, "transaction,6,1720367712155,10,99\r")]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    good = {r.line_no: r for r in csv_lines.ingest_event_csv(df).collect()}
    assert sorted(good) == [1, 2, 6]
    assert good[1].itemid == 12 and good[1].transactionid is None and good[1].event == "view"
    assert good[2].event == "a,b" and good[2].visitorid == 8
    assert good[6].transactionid == 99
    bad = {r.line_no: r.reason for r in csv_lines.quarantined_lines(df).collect()}
    assert set(bad) == {3, 4}
    assert "timestamp" in bad[3] and "field count" in bad[4]
    manifest = csv_lines.ingest_manifest(df).first()
    assert manifest.data_lines == 5
    assert manifest.bytes == sum(len(x[2].encode()) + 1 for x in lines)


def test_read_raw_csv_binds_each_file_by_its_header(spark, scratch):
    # Made-up files: the second lists the columns in another order.
    import os
    folder = f"{scratch}/raw-csv"
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/a.csv", "w") as f:
        f.write("timestamp,visitorid,event,itemid,transactionid\n1000,1,view,10,\n2000,2,transaction,20,7\n")
    with open(f"{folder}/b.csv", "w") as f:
        f.write("itemid,event,visitorid,transactionid,timestamp\r\n30,addtocart,3,NA,3000\r\n\r\n")
    rows = sorted(tuple(r) for r in csv_lines.read_raw_csv(spark, folder).collect())
    assert rows == [(1000, 1, "view", 10, None), (2000, 2, "transaction", 20, 7),
                    (3000, 3, "addtocart", 30, None)]


def test_read_raw_csv_reads_any_columns_of_any_source(spark, tmp_path):
    # Made-up files: one with a further column, properties that name a column, categories.
    (tmp_path / "events.csv").write_text("itemid,source,event,timestamp,visitorid,transactionid\n"
                                         "30,app,view,3000,3,\n31,app,view,x,3,\n")
    (tmp_path / "properties.csv").write_text("timestamp,itemid,property,value\n5,460429,categoryid,1338\n"
                                             "6,460429,property,n9.000 \n")
    (tmp_path / "tree.csv").write_text("categoryid,parentid\n1016,213\n231,\n")

    def read(name, *columns):
        found = csv_lines.read_raw_csv(spark, f"{tmp_path}/{name}.csv", *columns)
        return sorted(map(tuple, found.collect()))

    assert read("events") == [(3000, 3, "view", 30, None)]
    assert read("properties", ["property", "itemid"]) == [("categoryid", 460429), ("property", 460429)]
    assert read("properties", PROPERTY_COLUMNS)[1] == (6, 460429, "property", "n9.000 ")
    assert read("tree", ["categoryid", "parentid"]) == [(231, None), (1016, 213)]
    with pytest.raises(Exception, match="no header with the columns .*tree.csv"):
        read("tree")


def test_read_json_records(spark, scratch):
    from clickrec.sources.popularity import read_json_records
    path = f"{scratch}/payload.json"
    # A made-up service payload: one id as a string, one NULL score, one missing field.
    with open(path, "w") as f:
        f.write('[{"itemid": 5, "view_count": 3, "popularity_score": 0.5},\n'
                ' {"itemid": "6", "view_count": 1, "popularity_score": null, "avg_sentiment": 0.4}]')
    rows = sorted(tuple(r) for r in read_json_records(spark, path).collect())
    assert rows == [(5, 3, 0.5, None), (6, 1, None, 0.4)]
