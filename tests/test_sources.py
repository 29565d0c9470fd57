"""Loading, exporting, id assignment and file cataloguing."""

import json
import os
import tempfile


from tillroll.plans.catalog import ingest_image_files
from tillroll.plans.sales import export_order_documents
from tillroll.sources.export import append_with_identity, export_table
from tillroll.sources.tables import TEXT_TIMESTAMP, load_tables

from .conftest import data_dir


def test_export_round_trip_keeps_nested_items(spark):
    t = load_tables(spark, data_dir("sf0.001"))
    docs = export_order_documents(t)
    out = tempfile.mkdtemp(prefix="docs-", dir="/tmp")
    export_table(docs, out + "/json", fmt="json")
    back = spark.read.schema(docs.schema).option("timestampFormat", TEXT_TIMESTAMP).json(out + "/json")
    assert back.exceptAll(docs).count() == 0 and docs.exceptAll(back).count() == 0
    first = open([os.path.join(out + "/json", f) for f in os.listdir(out + "/json") if f.endswith(".json")][0]).readline()
    assert isinstance(json.loads(first)["items"], list)


def test_csv_tables_load_with_declared_types(spark):
    t = load_tables(spark, data_dir("sf0.001"))
    out = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    export_table(t.products, out + "/products.csv", fmt="csv")
    back = load_tables(spark, out, fmt="csv").products
    assert back.schema == t.products.schema
    assert back.count() == t.products.count()


def test_append_with_identity(spark):
    base = spark.createDataFrame([(5, "a"), (9, "b")], "id bigint, v string")
    new = spark.createDataFrame([(None, "c", 30), (12, "d", 10), (None, "e", 20)], "id bigint, v string, o bigint")
    table, inserted = append_with_identity(base, new, "id", "o")
    assert sorted((r.id, r.v) for r in inserted.collect()) == [(12, "d"), (13, "e"), (14, "c")]
    assert table.count() == 5


def test_image_files(spark):
    folder = tempfile.mkdtemp(prefix="imgs-", dir="/tmp")
    for name, size in [("Shelf Photo.JPG", 10), ("big.png", 5 * 1024 * 1024 + 1), ("notes.txt", 3),
                       ("edge.gif", 5 * 1024 * 1024)]:
        with open(os.path.join(folder, name), "wb") as f:
            f.write(b"\0" * size)  # made-up bytes, never decoded
    got = {r.label: (r.accepted, r.reason, r.file_name) for r in ingest_image_files(spark, folder).collect()}
    assert got["Shelf Photo"][0] and got["Shelf Photo"][2].endswith("-shelf-photo.jpg")
    assert got["big"][:2] == (False, "too_large")
    assert got["notes"][:2] == (False, "unsupported_type")
    assert got["edge"][0]
    assert all(len(v[2].split("-")[0]) == 32 for v in got.values() if v[0])


def test_integrity_details_and_summary_agree(spark):
    from tillroll.plans.integrity import integrity_report, write_integrity
    t = load_tables(spark, data_dir("odd"))
    out = tempfile.mkdtemp(prefix="health-", dir="/tmp")
    write_integrity(t, out)
    summary = {(r.table_name, r.check_kind): r.violations for r in spark.read.parquet(out + "/summary").collect()}
    assert summary == {(r.table_name, r.check_kind): r.violations for r in integrity_report(t).collect()}
    assert summary.get(("audit_logs", "unique"), 0) == spark.read.parquet(out + "/unique_keys") \
        .filter("table_name = 'audit_logs'").count()


def test_ingest_adds_each_request_once(spark):
    from tillroll.sources.requests import write_ingested
    t = load_tables(spark, data_dir("sf0.001"))
    out = tempfile.mkdtemp(prefix="ingest-", dir="/tmp")
    first = write_ingested(t, out)
    again = write_ingested(t, out)
    commands = spark.read.parquet(out + "/commands")
    assert again == {"added": 0, "quarantined": 0}
    assert commands.count() == commands.select("request_id").distinct().count() == first["added"]
    assert spark.read.parquet(out + "/quarantine").count() == first["quarantined"]


def test_ingest_completes_a_stopped_run(spark):
    """The run stopped after the command table was written, before the quarantine was."""
    from tillroll.sources.requests import ingest_request_log, write_ingested
    t = load_tables(spark, data_dir("sf0.01"))
    out = tempfile.mkdtemp(prefix="ingest-", dir="/tmp")
    ingest_request_log(t).write.parquet(out + "/commands")
    bad = ingest_request_log(t).where("not body_ok").count()
    assert bad and write_ingested(t, out) == {"added": 0, "quarantined": bad}
    assert write_ingested(t, out) == {"added": 0, "quarantined": 0}
