"""Log deliveries: late, repeated and unordered ones, and what happens to bad lines."""

import os

from logtally import cli
from logtally.streaming import deliveries as D

# Made-up log lines.
CLICKS = {
    "2024-05-02/a.csv": "1,2024-05-02T10:00:00.000Z,i1,0\n1,2024-05-01T23:59:59Z,i1,S,more,fields\n\n  \n2,N/A,i1,0\n",
    "2024-05-01/a.csv": "3,2024-05-01T08:00:00.5Z,i1,\n3,2024-05-01T08:00:00.5Z,i1,\n4,2024-05-01T08:00:00Z,,1\nshort\n",
}
BUYS = {"2024-05-02/b c+d.csv": "1,2024-05-02T11:00:00Z,i1,500,2\n1,2024-05-02T11:00:00Z,i2,0,0\n1,2024-05-02T11:00:00Z,i2,x,1\n9,2024-02-30T00:00:00Z,i3,1,1\n"}


def deliver(folder, files):
    for name, text in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as out:
            out.write(text)


def figures(spark, store):
    return sorted((str(r.day), *tuple(r)[1:]) for r in D.daily_item_figures(spark, store).collect())


def test_daily_figures_follow_every_delivery(spark, scratch):
    clicks, buys, store = (os.path.join(scratch, n) for n in ("clicks", "buys", "store"))
    late, early = ({name: CLICKS[name]} for name in CLICKS)
    deliver(buys, BUYS)
    D.load_deliveries(spark, "buys", buys, store)
    deliver(clicks, late)
    D.load_deliveries(spark, "clicks", clicks, store)
    assert figures(spark, store) == [("2024-05-01", "i1", 1, 0, 0), ("2024-05-02", "i1", 1, 1, 1000), ("2024-05-02", "i2", 0, 1, 0)]
    deliver(clicks, early)
    for spelling in (clicks, clicks + "/", os.path.join(clicks, "..", "clicks")):
        D.load_deliveries(spark, "clicks", spelling, store)
        assert figures(spark, store) == [("2024-05-01", "i1", 3, 0, 0), ("2024-05-02", "i1", 1, 1, 1000), ("2024-05-02", "i2", 0, 1, 0)]

    refused = {(r.line, r.reason, r.file) for r in D.quarantined_lines(spark, "clicks", store).collect()}
    assert refused == {
        ("2,N/A,i1,0", "malformed ts", "2024-05-02/a.csv"),
        ("4,2024-05-01T08:00:00Z,,1", "missing item_id", "2024-05-01/a.csv"),
        ("short", "missing item_id", "2024-05-01/a.csv"),
    }
    assert {(r.line.split(",")[2], r.reason, r.file) for r in D.quarantined_lines(spark, "buys", store).collect()} == {
        ("i2", "missing price", "2024-05-02/b c+d.csv"),
        ("i3", "malformed ts", "2024-05-02/b c+d.csv"),
    }
    rows = D.stored_log(spark, "clicks", store)
    assert rows.count() == 4 and rows.where("category IS NULL").count() == 2
    assert rows.where("event_date = '2024-05-01'").count() == 3


def test_lines_of_a_load_are_parsed_once(spark, scratch, monkeypatch):
    clicks, store = (os.path.join(scratch, n) for n in ("clicks", "store"))
    written = []
    write_table = D.write_table

    def watched(rows, path, *args):
        plan = rows._jdf.queryExecution().withCachedData().toString()
        written.append((os.path.basename(path), plan.count("InMemoryRelation"), "split(line" in plan.split("InMemoryRelation")[0]))
        write_table(rows, path, *args)

    monkeypatch.setattr(D, "write_table", watched)
    deliver(clicks, CLICKS)
    D.load_deliveries(spark, "clicks", clicks, store)
    assert written == [("clicks", 1, False), ("clicks_quarantine", 1, False), ("clicks_figures", 0, False)]


def test_refused_lines_are_not_computed_with(spark, scratch):
    """Neither a product that is too large nor a load without any valid line stops a load."""
    buys, store = (os.path.join(scratch, n) for n in ("buys", "store"))
    # made-up buys
    deliver(buys, {"a.csv": f"1,N/A,i1,{2**62},{2**62}\n2,,,,\n"})
    D.load_deliveries(spark, "buys", buys, store)
    assert D.stored_log(spark, "buys", store).count() == 0
    assert sorted((r.line, r.reason, r.file) for r in D.quarantined_lines(spark, "buys", store).collect()) == [
        (f"1,N/A,i1,{2**62},{2**62}", "malformed ts", "a.csv"), ("2,,,,", "missing item_id", "a.csv")
    ]


def test_ingest_loses_and_doubles_no_rows(spark, scratch):
    """Both logs share an output; another spelling of the path and a new file in the folder change nothing that is stored."""
    base, out = os.path.join(scratch, "tables"), os.path.join(scratch, "out")
    clicks = "session_id bigint, ts string, item_id string, category string, received_at timestamp_ntz"
    buys = "session_id bigint, ts string, item_id string, price bigint, quantity bigint, received_at timestamp_ntz"
    day = "2024-05-01T10:00:00Z"

    def deliver_rows(table, columns, rows):
        spark.createDataFrame(rows, columns).coalesce(1).write.mode("append").parquet(os.path.join(base, f"{table}.parquet"))

    def stored(name):
        return spark.read.parquet(os.path.join(out, name)).count()

    deliver_rows("click_log", clicks, [(1, day, "a", "0", None), (1, "N/A", "a", "0", None)])
    deliver_rows("buy_log", buys, [(1, day, "a", 1, 1, None), (1, day, None, 1, 1, None), (1, day, "a", None, 1, None)])
    cli.run(spark, "ingest_click_log", base, out)
    cli.run(spark, "ingest_buy_log", base, out)
    cli.run(spark, "ingest_click_log", base + "/", out)
    assert [stored(n) for n in ("clicks", "clicks_quarantine", "buys", "buys_quarantine")] == [1, 1, 1, 2]
    deliver_rows("click_log", clicks, [(2, day, "b", "0", None), (2, None, "b", "0", None)])
    cli.run(spark, "ingest_click_log", base, out)
    assert [stored(n) for n in ("clicks", "clicks_quarantine")] == [2, 2]
