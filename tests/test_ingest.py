"""Feed ingest on small hand-made landing folders.

All file contents here are made up for the tests.
"""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F
from lakestar.streaming.ingest import FeedIngest, IngestStateError, read_landed_feed, read_malformed_records
from lakestar.streaming.repair import repair_double_load


def write(folder: str, name: str, text: str, mtime: int) -> None:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    os.utime(path, (mtime, mtime))


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="lakestar-ingest-test-")


def ingest(spark, work, prefix="notes_dataset"):
    return FeedIngest(spark, prefix, f"{work}/landing", f"{work}/bronze/{prefix}", f"{work}/ckpt/{prefix}")


def test_quoted_line_breaks_commas_and_quotes_survive(spark, work):
    os.makedirs(f"{work}/landing")
    write(
        f"{work}/landing",
        "notes_dataset_201701_000.csv",
        'id,text,extra\n1,"two\r\nlines, and ""quotes""",\n2,,"x"\n',
        1_483_228_800,
    )
    rows = {r.id: (r.text, r.extra) for r in read_landed_feed(spark, f"{work}/landing", "notes_dataset").collect()}
    assert rows == {"1": ('two\r\nlines, and "quotes"', None), "2": (None, "x")}


def test_feeds_are_told_apart_and_reruns_add_only_new_files(spark, work):
    os.makedirs(f"{work}/landing")
    write(f"{work}/landing", "notes_dataset_201701_000.csv", "id,text\n1,a\n2,b\n", 1_483_228_800)
    write(f"{work}/landing", "other_notes_dataset_201701_000.csv", "id,text\n9,z\n", 1_483_228_800)
    first = ingest(spark, work).run()
    assert (first.files_read, first.rows_added) == (1, 2)
    again = ingest(spark, work).run()
    assert (again.files_read, again.rows_added) == (0, 0)
    write(f"{work}/landing", "notes_dataset_201702_000.csv", "id,text\n3,c\n", 1_485_907_200)
    third = ingest(spark, work).run()
    assert (third.files_read, third.rows_added) == (1, 1)
    table = ingest(spark, work).table()
    assert sorted(r.id for r in table.collect()) == ["1", "2", "3"]
    assert table.select(F.col("landed_file.file_name")).distinct().count() == 2


def test_new_column_widens_table_and_reordered_header_keeps_values(spark, work):
    os.makedirs(f"{work}/landing")
    write(f"{work}/landing", "notes_dataset_201701_000.csv", "id,text\n1,a\n", 1_483_228_800)
    ingest(spark, work).run()
    write(f"{work}/landing", "notes_dataset_201702_000.csv", "text,id,answer\nb,2,yes\n", 1_485_907_200)
    ingest(spark, work).run()
    got = ingest(spark, work)
    assert got.stored_columns() == ["id", "text", "answer"]
    rows = Counter((r.id, r.text, r.answer) for r in got.table().collect())
    assert rows == Counter({("1", "a", None): 1, ("2", "b", "yes"): 1})


def test_table_without_checkpoint_is_refused(spark, work):
    os.makedirs(f"{work}/landing")
    write(f"{work}/landing", "notes_dataset_201701_000.csv", "id,text\n1,a\n", 1_483_228_800)
    ingest(spark, work).run()
    orphan = FeedIngest(spark, "notes_dataset", f"{work}/landing", f"{work}/bronze/notes_dataset", f"{work}/other_ckpt")
    with pytest.raises(IngestStateError):
        orphan.run()


def test_json_feed_binds_by_name(spark, work):
    os.makedirs(f"{work}/landing")
    # Made-up records for the test.
    write(f"{work}/landing", "notes_dataset_201701_000.json", '{"id": 1, "text": "a"}\n{"id": 2}\n', 1_483_228_800)
    write(f"{work}/landing", "notes_dataset_201702_000.json", '{"text": "c", "id": 3, "extra": true}\n', 1_485_907_200)
    ingest = FeedIngest(
        spark, "notes_dataset", f"{work}/landing", f"{work}/bronze/json", f"{work}/ckpt/json", file_format="json"
    )
    run = ingest.run()
    assert (run.files_read, run.rows_added) == (2, 3)
    rows = Counter((r.id, r.text) for r in ingest.table().collect())
    assert rows == Counter({("1", "a"): 1, ("2", None): 1, ("3", "c"): 1})


def test_records_with_wrong_field_counts_are_kept_aside(spark, work):
    """Made-up records that are a field short or long, with line breaks, commas and quotes inside quotes."""
    os.makedirs(f"{work}/landing")
    bad = ["1", '2,"two\nlines, ""quoted""",z,more', '"","",,', "3,", ',"""",x,"a,b",c']
    good = ['4,"a,b",c', ",,x", '5,"""",']
    text = "id,text,extra\n" + "\n".join(x for pair in zip(bad, [*good, "", ""]) for x in pair) + "\n"
    write(f"{work}/landing", "notes_dataset_201701_000.csv", text, 1_483_228_800)
    write(f"{work}/landing", "notes_dataset_201702_000.csv", "text,id\r\na,6\r\nb,7,8\r\n", 1_485_907_200)
    write(f"{work}/landing", "notes_dataset_201703_000.csv", "id,text,extra\n9,a,b\n", 1_488_326_400)
    got = ingest(spark, work)
    run = got.run()
    assert (run.rows_added, run.records_quarantined) == (5, 6)
    kept = {r.raw_record: (r.file_name[14:20], r.header_fields, r.record_fields) for r in got.quarantine().collect()}
    fields = [1, 4, 4, 2, 5]
    assert kept == {**{r: ("201701", 3, n) for r, n in zip(bad, fields, strict=True)}, "b,7,8": ("201702", 2, 3)}
    assert Counter((r.id, r.text, r.extra) for r in got.table().collect()) == Counter(
        [("4", "a,b", "c"), (None, None, "x"), ("5", '"', None), ("6", "a", None), ("9", "a", "b")]
    )
    log = {r.file_name[14:20]: (r.rows, r.malformed) for r in got.file_log().collect()}
    assert log == {"201701": (3, 5), "201702": (1, 1), "201703": (1, 0)}
    assert got.run().files_read == 0 and got.quarantine().count() == 6
    assert read_malformed_records(spark, f"{work}/landing", "notes_dataset").count() == 6
    assert read_landed_feed(spark, f"{work}/landing", "notes_dataset").count() == 5


@pytest.mark.parametrize("lost", [True, False])
def test_files_loaded_twice_are_repaired(spark, work, lost):
    """One file repeats a row itself, one was loaded in part, one is no longer in the landing folder."""
    os.makedirs(f"{work}/landing")
    for month, text in enumerate(["id,text\n1,a\n1,a\n2,\n", "id,text\n3,c\n,3\nbad\n", "id,text,extra\n4,d,e\n"], 1):
        write(f"{work}/landing", f"notes_dataset_20170{month}_000.csv", text, 1_483_228_800 + month)
    first = ingest(spark, work)
    first.run()
    rows = first.table_with_file_metadata()
    rows.where("landed_file.file_name like '%201701%' or id = '3'").write.parquet(f"{first.table_path}/batch_id=7")
    rows.where("id = '4'").withColumn("landed_file", F.col("landed_file").withField("file_name", F.lit("old.csv"))).write.parquet(f"{first.table_path}/batch_id=8")
    again = FeedIngest(spark, "notes_dataset", f"{work}/landing", first.table_path, f"{work}/new_ckpt") if lost else first
    report = {r.file_name[14:20]: tuple(r)[2:] for r in repair_double_load(again).collect()}
    assert report == {"201701": (6, 3, 3), "201702": (3, 1, 2), "201703": (1, 0, 1)}
    wanted = Counter([("1", "a"), ("1", "a"), ("2", None), ("3", "c"), (None, "3"), ("4", "d"), ("4", "d")])
    assert Counter((r.id, r.text) for r in again.table().collect()) == wanted
    assert again.run().rows_added == 0
    write(f"{work}/landing", "notes_dataset_201704_000.csv", "id,text\n8,h\n", 1_500_000_000)
    assert ingest(spark, work).run().rows_added == 1 if not lost else again.run().rows_added == 1
    assert {r.rows_removed for r in repair_double_load(again).collect()} == {0}
    assert again.table().count() == 8 and again.run().rows_added == 0
    assert again.file_log().count() == 5
