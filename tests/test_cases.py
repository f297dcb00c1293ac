"""Hand-built rows with known answers; every row here is made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logtally.plans import clickstream as C
from logtally.plans import corpus as K
from logtally.plans import documents as D
from logtally.plans import platforms as P
from logtally.plans import reviews as RV

CLICKS = [
    (1, "2014-04-01T09:00:00.000Z", "10", "0"),
    (1, "2014-04-01T09:05:00.000Z", "10", "0"),
    (2, "2014-04-02T18:00:00.000Z", "9", "0"),
    (3, "2015-04-30T23:30:00.000Z", "9", "0"),
    (4, "2014-05-01T00:00:00.000Z", "10", "0"),
    (5, "2014-04-03T07:00:00.000Z", "30", None),
    (6, "2014-04-03 07:00:00", "30", None),
    (7, "2014-02-30T07:00:00.000Z", "30", None),
    (8, None, "30", None),
    (9, "N/A", "30", None),
    (10, "2014-04-03T07:00:00.000Z", None, None),
]
BUYS = [
    (1, "2014-04-01T09:10:00.000Z", "10", 100, 2),
    (2, "2014-04-02T18:10:00.000Z", "9", 50, 1),
    (2, "2014-04-02T18:11:00.000Z", "9", 50, 1),
    (3, "2014-06-02T18:12:00.000Z", "9", 50, 2),
    (6, "2014-04-05T00:00:00.000Z", "40", 0, 0),
    (7, "2014-04-06T23:30:00.000Z", "10", 50000, 50000),
    (8, "2014-04-06T23:30:00.000Z", "10", None, 1),
]


@pytest.fixture(params=["UTC", "America/Los_Angeles"])
def logs(spark, request):
    spark.conf.set("spark.sql.session.timeZone", request.param)
    received = dt.datetime(2014, 7, 1)
    clicks = spark.createDataFrame(
        [(*r, received) for r in CLICKS],
        "session_id bigint, ts string, item_id string, category string, received_at timestamp_ntz",
    )
    buys = spark.createDataFrame(
        [(*r, received) for r in BUYS],
        "session_id bigint, ts string, item_id string, price bigint, quantity bigint, received_at timestamp_ntz",
    )
    yield clicks, buys
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_top_clicked_items(logs):
    clicks, _ = logs
    rows = [tuple(r) for r in C.month_top_items(clicks).orderBy("rank").collect()]
    assert rows == [(1, "10", 2), (2, "9", 2), (3, "30", 1)]


def test_revenue_by_hour_no_wrap_and_zero_kept(logs):
    _, buys = logs
    rows = {r.hour: r.revenue for r in C.hourly_revenue(buys).collect()}
    assert rows == {"23": 2_500_000_000, "09": 200, "18": 200, "00": 0}


def test_success_rate_outer_and_infinity(logs):
    clicks, buys = logs
    rows = [tuple(r) for r in C.success_rates(clicks, buys).orderBy("rank").collect()]
    assert rows == [
        (1, "40", 1, 0, float("inf")),
        (2, "9", 3, 2, 1.5),
        (3, "10", 3, 3, 1.0),
        (4, "30", 0, 5, 0.0),
    ]


def test_ingest_splits_all_rows(logs):
    clicks, buys = logs
    good, bad = C.typed_clicks(clicks)
    assert good.count() + bad.count() == len(CLICKS)
    assert {r.reason for r in bad.collect()} == {"missing item_id", "missing ts", "malformed ts"}
    times = sorted(r.event_time for r in good.where("session_id = 1").collect())
    assert times == [dt.datetime(2014, 4, 1, 9, 0), dt.datetime(2014, 4, 1, 9, 5)]
    g, b = C.typed_buys(buys)
    assert g.count() + b.count() == len(BUYS)
    assert {r.session_id: r.revenue for r in g.collect()}[7] == 2_500_000_000


def test_sessions_and_latency(logs):
    clicks, buys = logs
    summary = {r.session_id: r for r in C.session_totals(clicks, buys).collect()}
    assert summary[1].clicks == 2 and summary[1].items == 1 and summary[1].revenue == 200
    assert summary[6].clicks == 0 and summary[6].first_click is None and summary[6].buys == 1
    latency = {(r.session_id, r.item_id): r.seconds for r in C.first_click_to_buy(clicks, buys).collect()}
    assert latency[(1, "10")] == 600.0 and latency[(2, "9")] == 600.0
    assert latency[(3, "9")] == (dt.datetime(2014, 6, 2, 18, 12) - dt.datetime(2015, 4, 30, 23, 30)).total_seconds()


def test_buys_without_click(logs):
    clicks, buys = logs
    rows = {(r.session_id, r.item_id): r.buys for r in C.unclicked_buys(clicks, buys).collect()}
    assert rows == {(6, "40"): 1, (7, "10"): 1, (8, "10"): 1}


REVIEWS = [
    ("u1", "A", 5.0, "Great game, great fun"),
    ("u2", "A", 5.0, "Fun!"),
    ("u3", "B", 5.0, "We'll play"),
    ("u4", "B", 4.0, "Works well"),
    ("u5", "C", 5.0, "great"),
    ("u6", "D", 5.0, "The"),
    ("u7", "D", 5.0, None),
    ("u8", "E", 1.0, "bad BAD toy"),
    ("u9", "E", 3.5, "fractional"),
    ("u10", "F", 4.0, "well"),
    ("u11", "F", None, "unrated"),
]
META = [
    ("A", None, ["Games"]),
    ("B", "Bolt &amp; Nut", ["Games", "Toys"]),
    ("C", "Too few reviews", ["Toys"]),
    ("E", "No category", []),
    ("F", "Half rated", ["Music"]),
]


@pytest.fixture
def review_tables(spark):
    reviews = spark.createDataFrame(REVIEWS, "reviewerID string, asin string, overall double, reviewText string")
    meta = spark.createDataFrame(META, "asin string, title string, categories array<string>")
    return reviews, meta


def test_best_items(review_tables):
    reviews, meta = review_tables
    rows = sorted(tuple(r) for r in RV.best_items(reviews, meta, None, 2).collect())
    assert rows == [
        ("Games", "A", None, 2, 5.0),
        ("Music", "F", "Half rated", 2, 2.0),
        ("Toys", "B", "Bolt &amp; Nut", 2, 4.5),
    ]
    assert RV.best_items(reviews, meta, ["Toys & Games"], 2).count() == 0


def test_top_words_per_rating(review_tables, spark, data_root):
    from logtally.functions.text import stop_words_from

    reviews, _ = review_tables
    stop = stop_words_from(spark.read.parquet(f"{data_root}/sf0.001/stop_words.parquet"))
    rows = sorted(tuple(r) for r in RV.top_words_per_rating(reviews, stop, 2).collect())
    assert rows == [
        (1, 1, "bad", 2), (1, 2, "toy", 1),
        (4, 1, "well", 2), (4, 2, "works", 1),
        (5, 1, "great", 3), (5, 2, "fun", 2),
    ]


def test_documents_latest_upload_wins(spark, data_root):
    from logtally.functions.text import stop_words_from

    stop = stop_words_from(spark.read.parquet(f"{data_root}/sf0.001/stop_words.parquet"))
    t0 = dt.datetime(2022, 5, 1)
    rows = [
        ("a.txt", "The cat\nsat!", t0, "s1"),
        ("a.txt", "The cat\nsat!", t0, "s1"),
        ("b c+d.txt", "the", t0, "s2"),
        ("e.txt", "old text", t0, "s3"),
        ("e.txt", "Cat's cat", t0 + dt.timedelta(hours=1), "s4"),
        ("f.txt", "first", t0, "s5"),
        ("f.txt", "second", t0, "s6"),
    ]
    objects = spark.createDataFrame(rows, "key string, body string, arrived_at timestamp_ntz, sequencer string")
    cleaned = {r.key: r.text for r in D.clean_objects(objects, stop).collect()}
    assert cleaned == {"a.txt": "cat sat", "b c+d.txt": "", "e.txt": "cats cat", "f.txt": "second"}
    counts = {r.word: r.cnt for r in D.stored_word_counts(D.clean_objects(objects, stop)).collect()}
    assert counts == {"cat": 2, "sat": 1, "cats": 1, "second": 1}
    stats = {r.key: (r.chars, r.lines, r.tokens, r.words) for r in D.object_profile(objects, stop).collect()}
    assert stats["a.txt"] == (12, 2, 3, 2)
    assert stats["b c+d.txt"] == (3, 1, 1, 0)


def test_platform_byte_order(spark):
    records = spark.createDataFrame(
        [(1, 1, "iOS"), (2, 1, "Linux"), (3, 2, "iOS"), (4, 3, "Android"), (5, 3, None), (6, 4, ""), (7, 4, " iOS")],
        "event_id bigint, user_id bigint, platform string",
    )
    rows = [tuple(r) for r in P.platform_counts(records).orderBy("rank").collect()]
    assert rows == [(1, None, 1), (2, "", 1), (3, " iOS", 1), (4, "Android", 1), (5, "Linux", 1), (6, "iOS", 2)]


def test_rating_trend_matches_least_squares(spark):
    import numpy as np

    from logtally.plans import reviews as RV

    # made-up reviews: one reviewer rates lower over time, one reviews on a
    # single day, one has too few reviews, and one row has no rating
    day = 86400
    rows = [("down", f"i{j}", 5.0 - (j % 5) * 0.5 if j < 10 else 2.0, 1_600_000_000 + j * 7 * day) for j in range(25)]
    rows += [("same", f"i{j}", float(1 + j % 5), 1_600_000_000 + 3600 * (j % 3)) for j in range(20)]
    rows += [("few", "i1", 4.0, 1_600_000_000), ("down", "i99", None, 1_600_000_000)]
    df = spark.createDataFrame(rows, "reviewerID string, asin string, overall double, unixReviewTime bigint")
    got = {r.reviewerID: r for r in RV.rating_trends(df, min_reviews=20).collect()}
    assert set(got) == {"down", "same"}
    pts = [(t // day, y) for u, _, y, t in rows if u == "down" and y is not None]
    slope = np.polyfit([p[0] for p in pts], [p[1] for p in pts], 1)[0] * 365
    assert got["down"].reviews == 25 and abs(got["down"].stars_per_year - slope) < 1e-9
    assert got["same"].stars_per_year is None


def test_frequent_words_need_more_than_ten_occurrences(spark, scratch):
    words = {"ten": 10, "eleven": 11, "twelve": 12, "also": 11}
    lines = [("c", "f", i, " ".join([w] * n)) for i, (w, n) in enumerate(words.items())]
    spark.createDataFrame(lines, "corpus string, file_name string, line_no bigint, text string").write.parquet(f"{scratch}/text_lines.parquet")
    spark.createDataFrame([("the",)], "word string").write.parquet(f"{scratch}/stop_words.parquet")
    assert sorted(map(tuple, K.frequent_words(spark, scratch).collect())) == [(1, "twelve", 12), (2, "also", 11), (3, "eleven", 11)]
    assert {(r.word, r.cnt) for r in K.word_count(spark, scratch).collect()} == set(words.items())


def test_counts_of_raw_tokens_merge_after_cleaning(spark):
    raw = spark.createDataFrame([("Fox", 2), ("fox,", 3), ("the", 9), ("'the'", 1), ("f-ox", 1), ("12", 4), ("hen", 1)], "token string, cnt bigint")
    assert {tuple(r) for r in K.merge_token_counts(raw, ["the"]).collect()} == {("fox", 6), ("hen", 1)}


def test_categories_by_sessions_that_buy_what_they_clicked(spark):
    received, cat = None, "S"
    clicks = [
        (1, "2024-01-01T10:00:00Z", "a", cat, received), (1, "2024-01-01T12:00:00Z", "a", cat, received),
        (2, "2024-01-01T10:00:00Z", "a", cat, received), (3, "2024-01-01T10:00:00Z", "b", cat, received),
        (3, "2024-01-01T10:00:00Z", "b", None, received), (4, "bad", "b", cat, received),
    ]
    buys = [
        (1, "2024-01-01T11:00:00Z", "a", 1, 1, received), (2, "2024-01-01T10:00:00Z", "a", 1, 1, received),
        (3, "2024-01-01T11:00:00Z", "a", 1, 1, received), (3, "2024-01-01T11:00:00Z", "b", 1, None, received),
    ]
    c = spark.createDataFrame(clicks, "session_id bigint, ts string, item_id string, category string, received_at timestamp_ntz")
    b = spark.createDataFrame(buys, "session_id bigint, ts string, item_id string, price bigint, quantity bigint, received_at timestamp_ntz")
    got = {r.category: (r.sessions, r.buying) for r in C.category_conversion(c, b).collect()}
    assert got == {"S": (3, 1), None: (1, 0)}  # session 2 buys at the very moment of its click
    pairs = [tuple(r) for r in C.viewers_also_buy(c, b).collect()]
    assert pairs == [("b", 1, "a", 1, 1, 1.0)]


def test_the_latest_review_of_a_reviewer_and_item_stays(spark, scratch):
    columns = "reviewerID string, asin string, reviewerName string, helpful array<bigint>, reviewText string, overall double, summary string, unixReviewTime bigint, reviewTime string"

    def review(reviewer, time, overall, text):
        return (reviewer, "item", None, [0, 0], text, overall, "s", time, "day")

    parts = [
        [review("ann", 2, 3.0, "new"), review("ann", 1, 5.0, "old"), review("bob", 1, None, "none")],
        [review("bob", 1, 1.0, "a"), review("bob", 1, 1.0, "b"), review("ann", 1, 5.0, "old")],
    ]
    for rows in [*parts, *parts]:
        RV.merge_latest_reviews(spark.createDataFrame(rows, columns), f"{scratch}/current")
    found = spark.read.parquet(f"{scratch}/current").select("reviewerID", "overall", "reviewText").collect()
    assert sorted(map(tuple, found)) == [("ann", 3.0, "new"), ("bob", 1.0, "b")]


def test_users_come_back_in_later_weeks(spark):
    # Sunday the 3rd and Monday the 4th of March 2024 are different weeks.
    seen = [(1, "2024-03-03 23:59:59"), (1, "2024-03-04 00:00:00"), (1, "2024-03-20 10:00:00"), (2, "2024-02-26 00:00:00"), (3, "2024-03-10 12:00:00"), (3, "2024-03-10 12:00:00")]
    records = spark.createDataFrame(seen, "user_id bigint, ts string").select("user_id", F.col("ts").cast("timestamp_ntz"))
    found = sorted((str(r.cohort_week), *tuple(r)[1:]) for r in P.weekly_retention(records).collect())
    assert found == [("2024-02-26", 0, 2, 2, 1.0), ("2024-02-26", 1, 1, 2, 0.5), ("2024-02-26", 3, 1, 2, 0.5), ("2024-03-04", 0, 1, 1, 1.0)]
