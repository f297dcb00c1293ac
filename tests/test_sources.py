"""Readers and writers: what is written comes back, and loads do not harm each other."""

import glob
import os

from pyspark.sql import functions as F

from logtally import cli
from logtally.operators.relational import explode_categories
from logtally.plans import clickstream, reviews
from logtally.sources import readers, writers


def lines_of(path):
    return [line for f in sorted(glob.glob(f"{path}/part-*")) for line in open(f, encoding="utf-8").read().splitlines()]


def test_documents_keep_their_keys_and_empty_files_a_row(spark, scratch):
    root = f"{scratch}/in box"
    files = {"a+b.txt": "one\ntwo", "day 1/é%41.txt": "three", "day 1/empty.txt": ""}
    for name, text in files.items():
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        open(f"{root}/{name}", "w", encoding="utf-8").write(text)
    assert dict(readers.scan_documents(spark, root).collect()) == files


def test_logs_lines_and_collections_are_read(spark, scratch):
    # Made-up log lines; fields after the known ones are ignored.
    for name, text in {
        "clicks.txt": "1,2022-04-01T10:00:00.000Z,214,0,more\n\n2,2022-04-02T10:00:00.000Z,215,S\n",
        "buys.txt": "1,2022-04-01T10:05:00.000Z,214,500,2\n3,bad,216,x,1\n",
        "reviews.json": '{"asin": "A1", "overall": 5.0, "reviewText": "fine"}\n{"asin": "A2"}\n',
    }.items():
        open(f"{scratch}/{name}", "w").write(text)
    clicks = readers.scan_clicks(spark, f"{scratch}/clicks.txt")
    assert [(r.session_id, r.item_id, r.category) for r in clicks.collect()] == [(1, "214", "0"), (2, "215", "S")]
    buys = readers.scan_buys(spark, f"{scratch}/buys.txt", mode="drop")
    assert [(r.session_id, r.price, r.quantity) for r in buys.collect()] == [(1, 500, 2), (3, None, 1)]
    assert [r.text for r in readers.scan_text_lines(spark, f"{scratch}/clicks.txt").collect()][1] == ""
    found = readers.scan_collection(spark, f"{scratch}/reviews.json", schema="asin string, overall double, reviewText string")
    assert [tuple(r) for r in found.collect()] == [("A1", 5.0, "fine"), ("A2", None, None)]


def test_reports_are_ordered_and_print_nulls_as_none(spark, scratch):
    df = spark.createDataFrame([(2, "b", None, 1), (1, "a", 0.5, 1), (3, None, 2.0, 2)], "n int, w string, x double, g int")
    writers.write_report(df, f"{scratch}/report", ["n"], ["w", "x"], decimals=6)
    assert lines_of(f"{scratch}/report") == ["a\t0.500000", "b\tNone", "None\t2.000000"]
    writers.write_ranked(df, f"{scratch}/ranked", [F.desc("n")], ["n", "w"])
    assert lines_of(f"{scratch}/ranked") == ["3\tNone", "2\tb", "1\ta"]
    writers.write_delimited(df, f"{scratch}/plain", ["n", "g"], sep="\x01")
    assert sorted(lines_of(f"{scratch}/plain")) == ["1\x011", "2\x011", "3\x012"]
    writers.write_per_group(df, f"{scratch}/groups", "g", ["n"], ["n"])
    assert lines_of(f"{scratch}/groups/g=1") == ["1", "2"] and lines_of(f"{scratch}/groups/g=2") == ["3"]


def test_a_later_load_keeps_the_rows_of_earlier_ones(spark, scratch):
    columns = "session_id bigint, ts string, item_id string, category string, received_at timestamp_ntz"
    # Made-up clicks: the second load brings a late click of the first day and another bad row.
    loads = {
        "first": [(i, "2022-01-01T10:00:00.000Z", "a", "0", None) for i in range(10)] + [(1, None, "a", "0", None)],
        "second": [(99, "2022-01-01T11:00:00.000Z", "b", "0", None), (2, "2022-01-02T11:00:00.000Z", "b", "0", None), (2, "N/A", "b", "0", None)],
    }
    table, bad = f"{scratch}/clicks", f"{scratch}/bad"
    for name in ("first", "second", "second", "first"):
        typed, refused = clickstream.typed_clicks(spark.createDataFrame(loads[name], columns))
        clickstream.store_typed(typed, refused, table, bad, name)
        if name == "second":
            assert spark.read.parquet(table).count() == 12 and spark.read.parquet(bad).count() == 2
    assert spark.read.parquet(table).count() == 12 and spark.read.parquet(bad).count() == 2


def test_upserts_keep_the_latest_row(spark, scratch):
    path = f"{scratch}/documents"
    rows = [[("a", 1, "old"), ("b", 5, "b")], [("a", 2, "new"), ("b", 4, "older")], [("a", 2, "new")]]
    for part in rows:
        writers.upsert_table(spark.createDataFrame(part, "key string, at int, text string"), path, ["key"], ["at"])
    assert sorted((r.key, r.text) for r in spark.read.parquet(path).collect()) == [("a", "new"), ("b", "b")]


def test_jobs_run_on_imported_raw_files(spark, scratch):
    # Made-up corpus, stop list and click log.
    raw = {"books/one.txt": "The red fox\n\nred hen", "books/two.txt": "a fox", "stop.txt": "the\na\n", "clicks.csv": "1,2022-04-01T10:00:00.000Z,214,0\n2,bad,214,0\n"}
    for name, text in raw.items():
        os.makedirs(os.path.dirname(f"{scratch}/raw/{name}"), exist_ok=True)
        open(f"{scratch}/raw/{name}", "w").write(text)
    tables = f"{scratch}/tables"
    for job, source in (("import_text_lines", "books"), ("import_stop_words", "stop.txt"), ("import_click_log", "clicks.csv"), ("import_tweet_files", "books")):
        cli.run(spark, job, f"{scratch}/raw/{source}", tables)
    cli.run(spark, "top_words", tables, f"{scratch}/top")
    assert lines_of(f"{scratch}/top") == ["fox\t2", "red\t2", "hen\t1"]
    cli.run(spark, "top_clicked_items", tables, f"{scratch}/items")
    assert lines_of(f"{scratch}/items") == ["214\t1"]
    cli.run(spark, "cleaned_word_count", tables, f"{scratch}/words")
    assert lines_of(f"{scratch}/words") == ["fox\t2", "red\t2", "hen\t1"]


def test_missing_categories_give_a_null_row(spark):
    df = spark.createDataFrame([("a", ["x", "y"]), ("b", []), ("c", None)], "asin string, categories array<string>")
    assert sorted(map(tuple, explode_categories(df).collect()), key=repr) == [("a", "x"), ("a", "y"), ("b", None), ("c", None)]


def test_sample_does_not_depend_on_the_number_of_tasks(spark, data_root):
    path, found = f"{data_root}/sf0.1/reviews.parquet", []
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for size in ("128m", "200k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        found.append(sorted(map(repr, reviews.stratified_sample(spark.read.parquet(path)).collect())))
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found[0] == found[1] and found[0]
