"""Streaming building blocks against brute force, and a restart of a
streaming job between arrivals."""

import os
import random
import re

import numpy as np
from pyspark.sql import functions as F

from logtally.streaming import jobs as S


def _brute_bursts(times, gap):
    times = sorted(times)
    bursts = []
    for t in times:
        if bursts and t - bursts[-1][1] <= gap:
            bursts[-1] = (bursts[-1][0], t, bursts[-1][2] + 1)
        else:
            bursts.append((t, t, 1))
    return bursts


def test_merge_bursts_in_any_arrival_order():
    rnd = random.Random(2)
    gap = 30
    for _ in range(200):
        times = [rnd.randrange(0, 400) for _ in range(rnd.randrange(1, 25))]
        # arrive in two parts; the first part's bursts are kept as state,
        # the second part's clicks may bridge two stored bursts
        cut = rnd.randrange(0, len(times) + 1)
        first, second = times[:cut], times[cut:]
        if first:
            one = np.array(first, dtype=np.int64)
            s, l, c = S.merge_bursts(one, one, np.ones(len(one), dtype=np.int64), gap)
        else:
            s = l = c = np.empty(0, dtype=np.int64)
        two = np.array(second, dtype=np.int64)
        s, l, c = S.merge_bursts(
            np.concatenate([s, two]), np.concatenate([l, two]), np.concatenate([c, np.ones(len(two), dtype=np.int64)]), gap
        )
        assert list(zip(s.tolist(), l.tolist(), c.tolist())) == _brute_bursts(times, gap)


def test_session_bursts_survive_restart(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, n) for n in ("src", "out", "ckpt"))
    cols = "session_id bigint, ts string, item_id string, category string, received_at timestamp_ntz"
    # made-up clicks: session 1 has two bursts that a late click joins,
    # session 2 a single click, and one row has an invalid time
    first = [
        (1, "2024-01-01T10:00:00.000Z", "a", "0", None),
        (1, "2024-01-01T11:00:00.000Z", "a", "0", None),
        (2, "2024-01-01T10:00:00.000Z", "b", "0", None),
        (3, "not a time", "c", "0", None),
    ]
    second = [(1, "2024-01-01T10:30:00.000Z", "a", "0", None), (1, "2024-01-01T10:30:00.000Z", "a", "0", None)]
    for rows in (first, second):
        spark.createDataFrame(rows, cols).coalesce(1).write.mode("append").parquet(src)
        S.run_to_end(S.start_session_windows(spark, src, out, ckpt))
    got = sorted((r.session_id, str(r.window_start), str(r.window_end), r.clicks) for r in S.read_session_windows(spark, out).collect())
    assert got == [
        (1, "2024-01-01 10:00:00", "2024-01-01 11:30:00", 4),
        (2, "2024-01-01 10:00:00", "2024-01-01 10:30:00", 1),
    ]


def test_bursts_are_joined_from_parts_without_state(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, n) for n in ("src", "out", "ckpt"))
    # made-up clicks: gaps of exactly half an hour keep a burst, and the second arrival closes a longer one
    for minutes in ((0, 30, 91), (60, 122)):
        rows = [_click(1, f"2024-01-01 {10 + m // 60}:{m % 60:02}:00", "2024-01-01 13:00:00") for m in minutes]
        spark.createDataFrame(rows, CLICKS).coalesce(1).write.mode("append").parquet(src)
        S.run_to_end(S.start_session_windows(spark, src, out, ckpt))
    got = sorted((str(r.window_start)[11:], str(r.window_end)[11:], r.clicks) for r in S.read_session_windows(spark, out).collect())
    assert got == [("10:00:00", "11:30:00", 3), ("11:31:00", "12:01:00", 1), ("12:02:00", "12:32:00", 1)]
    assert not os.path.exists(os.path.join(ckpt, "state"))


def test_click_buy_join_counts_late_clicks_after_restart(spark, scratch):
    csrc, bsrc, out, ckpt = (os.path.join(scratch, n) for n in ("clicks", "buys", "out", "ckpt"))
    ccols = "session_id bigint, ts string, item_id string, category string, received_at timestamp_ntz"
    bcols = "session_id bigint, ts string, item_id string, price bigint, quantity bigint, received_at timestamp_ntz"
    # made-up logs: the first arrival holds a buy, one click inside its hour
    # and one before it; the second holds a click on the same item that
    # arrives after the buy, a repeated buy row and a buy with no clicks
    clicks = [
        [
            (1, "2024-01-01T10:00:00.000Z", "a", "0", None),
            (1, "2024-01-01T09:00:00.000Z", "a", "0", None),
            (1, "2024-01-01T10:10:00.000Z", "b", "0", None),
        ],
        [(1, "2024-01-01T10:20:00.000Z", "a", "0", None)],
    ]
    buys = [
        [(1, "2024-01-01T10:30:00.000Z", "a", 5, 1, None)],
        [(1, "2024-01-01T10:30:00.000Z", "a", 5, 1, None), (2, "2024-01-01T11:00:00.000Z", "c", 1, 1, None)],
    ]
    for c, b in zip(clicks, buys):
        spark.createDataFrame(c, ccols).coalesce(1).write.mode("append").parquet(csrc)
        spark.createDataFrame(b, bcols).coalesce(1).write.mode("append").parquet(bsrc)
        S.run_to_end(S.start_click_buy_join(spark, csrc, bsrc, out, ckpt))
    got = sorted((r.session_id, r.item_id, str(r.buy_time), r.clicks) for r in S.read_click_buy_join(spark, out).collect())
    assert got == [
        (1, "a", "2024-01-01 10:30:00", 2),
        (1, "a", "2024-01-01 10:30:00", 2),
        (2, "c", "2024-01-01 11:00:00", 0),
    ]


def test_raw_text_files_are_cleaned_and_counted_as_they_arrive(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, n) for n in ("in box", "out", "ckpt"))
    os.makedirs(os.path.join(src, "day 1"))
    # made-up uploads in two arrivals
    for files in ({"day 1/a.txt": "The red fox", "b.txt": "red hen"}, {"day 1/c+d.txt": "one\nfox's fox"}):
        for name, text in files.items():
            open(os.path.join(src, name), "w").write(text)
        S.run_to_end(S.start_word_count(spark, src, out, ckpt, ["the"], buckets=4, raw_text=True))
    assert {r.key: r.text for r in S.read_clean_documents(spark, out).collect()} == {
        "day 1/a.txt": "red fox", "b.txt": "red hen", "day 1/c+d.txt": "one foxs fox"
    }
    assert {r.word: r.cnt for r in S.read_word_count(spark, out).collect()} == {"red": 2, "fox": 2, "hen": 1, "one": 1, "foxs": 1}


def test_any_past_state_of_the_texts_can_be_read(spark, scratch):
    from datetime import datetime

    src, out, ckpt = (os.path.join(scratch, n) for n in ("src", "out", "ckpt"))
    # made-up uploads: the second arrival holds one from between the others, a repeated delivery and an unchanged text
    for rows in ([("a", "red fox", 1, "p"), ("a", "red cat", 5, "q")], [("a", "the hen", 3, "r"), ("a", "red cat", 5, "q"), ("a", "red cat", 5, "s"), ("b", "the", 4, "t")]):
        df = spark.createDataFrame([(k, body, datetime(2024, 1, at), n) for k, body, at, n in rows], "key string, body string, arrived_at timestamp_ntz, sequencer string")
        df.coalesce(1).write.mode("append").parquet(src)
        S.run_to_end(S.start_clean_documents(spark, src, out, ckpt, ["the"], buckets=4))
    got = [(r.key, r.version, r.sequencer, r.valid_from.day, r.valid_to and r.valid_to.day, r.text) for r in S.read_document_history(spark, out).orderBy("key", "version").collect()]
    assert got == [("a", 1, "p", 1, 3, "red fox"), ("a", 2, "r", 3, 5, "hen"), ("a", 3, "q", 5, 5, "red cat"), ("a", 4, "s", 5, None, "red cat"), ("b", 1, "t", 4, None, "")]
    assert {r.key: r.text for r in S.read_documents_at(spark, out, datetime(2024, 1, 4)).collect()} == {"a": "hen", "b": ""}


def test_word_counts_follow_replaced_uploads(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, n) for n in ("src", "out", "ckpt"))
    # made-up uploads: a new text, an old one that comes late, a repeated delivery and a null key
    arrivals = [[("a", "red fox", 2), ("b", "red", 1), (None, "hen", 1)], [("a", "red cat", 3), ("b", "late", 0)], [("a", "red cat", 3), (None, "", 2)]]
    for rows in arrivals:
        df = spark.createDataFrame(rows, "key string, body string, at int")
        df = df.select("key", "body", F.timestamp_seconds("at").cast("timestamp_ntz").alias("arrived_at"), F.lit("1").alias("sequencer"))
        df.coalesce(1).write.mode("append").parquet(src)
        S.run_to_end(S.start_word_count(spark, src, out, ckpt, ["the"], buckets=4))
    assert {r.word: r.cnt for r in S.read_word_count(spark, out).collect()} == {"red": 2, "cat": 1}


def test_only_batches_with_replaced_texts_are_read_for_word_counts(spark):
    texts = "key string, arrived_at timestamp_ntz, sequencer string, text string"
    day = "2024-01-0{} 00:00:00".format

    def rows(values, columns):
        return spark.createDataFrame(values, columns.replace("timestamp_ntz", "string")).withColumn("arrived_at", F.col("arrived_at").cast("timestamp_ntz"))

    # made-up texts: "a" was changed twice, "b" comes again late, twice and unchanged, and two keys are new
    stored = rows([("a", day(1), "", "red", 0), ("b", day(5), "", "hen", 1), ("a", day(2), "", "cat", 2), ("z", day(1), "", "owl", 3), (None, day(1), "", "fox", 2)], f"{texts}, _batch bigint")
    uploads = rows([("a", day(3), "", "dog"), ("a", day(2), "x", "ape"), ("b", day(4), "", "old"), ("b", day(5), "", "hen"), ("b", day(5), "", "hen"), ("c", day(1), "", ""), (None, day(1), "", "gnu")], texts)
    known = S._last_changes(uploads, stored)
    assert {(r["_key"], r["_last"]) for r in known.collect()} == {("a", 2), ("b", 1), (None, 2)}
    replaced = S._replace_text(uploads, stored, known)
    assert sorted((r.key or "", r.text, r.sign) for r in replaced.collect()) == [("", "fox", -1), ("", "gnu", 1), ("a", "cat", -1), ("a", "dog", 1), ("c", "", 1)]
    plan = replaced._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"_batch#\d+L IN \((1,2|2,1)\)", plan) and "Pandas" not in plan


CLICKS = "session_id bigint, ts string, item_id string, category string, received_at timestamp_ntz"


def _click(session, at, received, item="a"):
    from datetime import datetime

    return (session, at.replace(" ", "T") + ".000Z", item, "0", datetime.fromisoformat(received))


def test_hours_are_written_once_closed_and_a_wrong_clock_does_no_harm(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, n) for n in ("src", "out", "ckpt"))
    # made-up clicks: one claims to come from next year, one is too late
    arrivals = [
        [_click(1, "2024-01-01 10:10:00", "2024-01-01 10:11:00"), _click(1, "2025-01-01 00:10:00", "2024-01-01 10:12:00")],
        [_click(2, "2024-01-01 10:50:00", "2024-01-01 11:55:00"), _click(2, "2024-01-01 09:00:00", "2024-01-01 11:56:00")],
        [_click(3, f"2024-01-01 {h}:30:00", f"2024-01-01 {h}:31:00") for h in (14, 16, 18)],
        [_click(3, "2024-01-01 22:30:00", "2024-01-01 22:31:00")],
        [_click(3, "2024-01-01 23:30:00", "2024-01-01 23:31:00")],
    ]
    closed = []
    for rows in arrivals:
        spark.createDataFrame(rows, CLICKS).coalesce(1).write.mode("append").parquet(src)
        S.run_to_end(S.start_hourly_clicks(spark, src, out, ckpt))
        closed.append(sorted((r.window_start.hour, r.clicks) for r in S.read_closed_hours(spark, out).collect()))
    assert closed == [[], [], [(10, 2), (14, 1), (16, 1)], [(10, 2), (14, 1), (16, 1), (18, 1)], [(10, 2), (14, 1), (16, 1), (18, 1)]]
    got = {str(r.window_start): r.clicks for r in S.read_hourly_clicks(spark, out).collect()}
    hours = {f"2024-01-01 {h}:00:00": 1 for h in (14, 16, 18, 22, 23)}
    assert got == hours | {"2024-01-01 10:00:00": 2, "2025-01-01 00:00:00": 1}
    assert [r.late_clicks for r in S.read_late_click_report(spark, out).collect()] == [1]


def test_hours_are_counted_without_parsing_full_times(spark, scratch, monkeypatch):
    src, out, ckpt = (os.path.join(scratch, n) for n in ("src", "out", "ckpt"))
    plans = []
    add_counts = S._add_counts

    def watched(clicks, *args):
        plans.append(clicks.select("window_start")._jdf.queryExecution().optimizedPlan().toString())
        add_counts(clicks, *args)

    monkeypatch.setattr(S, "_add_counts", watched)
    # made-up times: two at the edges of an hour, one with a strange end, one too late, one that never was and one without arrival
    times = ["10:00:00", "10:59:59.999999999Z", "10:20:00.5 or so", "08:59:59.5Z"]
    rows = [(1, f"2024-01-01T{t}", "a", "0", "2024-01-01 11:00:00") for t in times]
    rows += [(1, "2024-02-30T10:00:00Z", "a", "0", "2024-01-01 11:00:00"), (1, "2024-01-01T10:00:00Z", "a", "0", None)]
    clicks = spark.createDataFrame(rows, CLICKS.replace("timestamp_ntz", "string"))
    clicks.withColumn("received_at", F.col("received_at").cast("timestamp_ntz")).coalesce(1).write.parquet(src)
    S.run_to_end(S.start_hourly_clicks(spark, src, out, ckpt))
    assert [(str(r.window_start), r.clicks) for r in S.read_hourly_clicks(spark, out).collect()] == [("2024-01-01 10:00:00", 3)]
    late = spark.read.parquet(os.path.join(out, "late")).orderBy("event_time").collect()
    assert [str(r.event_time) for r in late] == ["2024-01-01 08:59:59.500000", "2024-01-01 10:00:00"]
    assert len(plans) == 1 and "regexp_replace(" not in plans[0]


def test_times_of_a_batch_are_parsed_once(spark):
    batch = spark.createDataFrame([_click(1, "2024-01-01 10:10:00", "2024-01-01 10:11:00")], CLICKS)
    parsed = S._parsed_clicks(batch)
    late = S._windowed_clicks(parsed, "1 hour", "1 hour").where("NOT on_time")
    assert late._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace(") == 1
    parsed.unpersist()


def test_sliding_windows_add_only_what_a_batch_brings(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, n) for n in ("src", "out", "ckpt"))
    # made-up clicks: the last one of the second arrival is in time for its later windows only
    arrivals = [
        [_click(1, "2024-01-01 10:05:00", "2024-01-01 10:06:00"), _click(1, "2024-01-02 10:05:00", "2024-01-02 10:06:00", "b")],
        [_click(2, "2024-01-02 10:10:00", "2024-01-02 10:11:00"), _click(2, "2024-01-02 10:01:00", "2024-01-02 11:40:00", "b")],
    ]
    written = []
    for rows in arrivals:
        spark.createDataFrame(rows, CLICKS).coalesce(1).write.mode("append").parquet(src)
        S.run_to_end(S.start_top_items_sliding(spark, src, out, ckpt))
        written.append({os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, fs in os.walk(os.path.join(out, "window_items")) for f in fs if f.endswith(".parquet")})
    assert written[0].items() <= written[1].items()
    assert all("window_date=2024-01-02" in f for f in written[1].keys() - written[0].keys())
    got = sorted((str(r.window_start)[8:16], r["rank"], r.item_id, r.clicks) for r in S.read_top_items(spark, out).collect())
    first = [(f"01 {t}", 1, "a", 1) for t in ("09:15", "09:30", "09:45", "10:00")]
    second = [x for t, b in (("09:15", 1), ("09:30", 1), ("09:45", 2), ("10:00", 2)) for x in ((f"02 {t}", 1, *(("b", 2) if b == 2 else ("a", 1))), (f"02 {t}", 2, *(("a", 1) if b == 2 else ("b", 1))))]
    assert got == first + second


def test_a_click_is_stored_once_for_all_its_windows(spark, scratch):
    from datetime import datetime, timedelta

    rnd = random.Random(5)
    start = datetime(2024, 1, 1, 10)
    # made-up clicks: on the edges of windows and of lateness, between them, and without a time of arrival
    ages = [timedelta(minutes=5 * rnd.randrange(30), microseconds=rnd.choice([0, 0, 1, 999_999])) for _ in range(120)]
    waits = [timedelta(minutes=5 * rnd.randrange(-2, 32), microseconds=rnd.choice([0, 0, 1])) for _ in ages]
    clicks = [(i, (start + a).isoformat(), rnd.choice("ab"), "0", start + a + w) for i, (a, w) in enumerate(zip(ages, waits))]
    rows = spark.createDataFrame([*clicks, (0, start.isoformat(), "a", "0", None)], CLICKS)
    for length, slide in ((60, 15), (50, 20), (15, 15)):  # whole and broken numbers of slides
        src, out, ckpt = (os.path.join(scratch, f"{n}{length}") for n in ("src", "out", "ckpt"))
        rows.coalesce(1).write.parquet(src)
        S.run_to_end(S.start_top_items_sliding(spark, src, out, ckpt, length, slide))
        counts = {}
        for _, ts, item, _, received in clicks:
            at = datetime.fromisoformat(ts)
            first = datetime(2024, 1, 1) + timedelta(minutes=slide) * ((at - datetime(2024, 1, 1)) // timedelta(minutes=slide))
            for window in (first - timedelta(minutes=slide * n) for n in range(10)):
                if at < window + timedelta(minutes=length) and received <= window + timedelta(minutes=length + 60):
                    counts[window, item] = counts.get((window, item), 0) + 1
        assert {(r.window_start, r.item_id): r.clicks for r in S.read_top_items(spark, out).collect()} == counts
        assert spark.read.parquet(os.path.join(out, "window_items")).agg(F.sum("clicks")).first()[0] <= len(clicks)


def test_counts_stored_for_each_window_can_still_be_read(spark, scratch):
    old = spark.sql("SELECT timestamp_ntz'2024-01-01 10:00:00' AS window_start, 'a' AS item_id, 2L AS clicks, date'2024-01-01' AS window_date, 0L AS _batch")
    old.write.partitionBy("window_date", "_batch").parquet(os.path.join(scratch, "window_items"))
    assert [(str(r.window_start), r.clicks) for r in S.read_top_items(spark, scratch).collect()] == [("2024-01-01 10:00:00", 2)]


def test_more_clicks_are_grouped_by_more_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(S, "ROWS_PER_TASK", 50)
    src, out, ckpt = (os.path.join(scratch, n) for n in ("src", "out", "ckpt"))
    clicks = [_click(i, "2024-01-01 10:05:00", "2024-01-01 10:06:00", f"item {i:03}") for i in range(400)]
    spark.createDataFrame(clicks, CLICKS).coalesce(1).write.parquet(src)
    S.run_to_end(S.start_top_items_sliding(spark, src, out, ckpt))
    top = S.read_top_items(spark, out)
    assert "hashpartitioning(window_start#" in (plan := top._jdf.queryExecution().executedPlan().toString())
    assert ", 32), REPARTITION_BY_NUM" in plan  # 400 clicks in four windows each
    assert sorted({(r["rank"], r.item_id, r.clicks) for r in top.collect()}) == [(1, "item 000", 1), (2, "item 001", 1), (3, "item 002", 1)]


def test_rows_that_are_weeks_late_are_matched_and_kept_once(spark, scratch):
    csrc, bsrc, out, ckpt = (os.path.join(scratch, n) for n in ("clicks", "buys", "out", "ckpt"))
    bcols = "session_id bigint, ts string, item_id string, price bigint, quantity bigint, received_at timestamp_ntz"
    # made-up logs: clicks and buys on either side of midnight, each once far behind the other log
    clicks = [
        [_click(1, "2024-01-01 23:50:00", "2024-01-01 23:50:00"), _click(9, "2024-02-01 10:00:00", "2024-02-01 10:00:00")],
        [_click(2, "2024-01-05 10:00:00", "2024-03-01 10:00:00"), _click(1, "2024-01-01 23:50:00", "2024-01-01 23:50:00")],
    ]
    buys = [[(2, "2024-01-05T10:30:00.000Z", "a", 5, 1, None)], [(1, "2024-01-02T00:10:00.000Z", "a", 5, 1, None)]]
    for c, b in zip(clicks, buys):
        spark.createDataFrame(c, CLICKS).coalesce(1).write.mode("append").parquet(csrc)
        spark.createDataFrame(b, bcols).coalesce(1).write.mode("append").parquet(bsrc)
        S.run_to_end(S.start_click_buy_join(spark, csrc, bsrc, out, ckpt))
        S.run_to_end(S.start_dedupe_clicks(spark, csrc, out + "-once", ckpt + "-once"))
    assert sorted((r.session_id, r.clicks) for r in S.read_click_buy_join(spark, out).collect()) == [(1, 2), (2, 1)]
    assert sorted(r.session_id for r in S.read_dedupe_clicks(spark, out + "-once").collect()) == [1, 2, 9]
