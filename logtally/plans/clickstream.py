"""Clickstream jobs over the click log (session_id, ts, item_id, category,
received_at) and the buy log (session_id, ts, item_id, price, quantity,
received_at).

Event times are text; a row is *valid* when its item is present and its time
starts with a real ``YYYY-MM-DDTHH:MM:SS`` (buys also need price and
quantity).  Month, hour and day are cut from the text as written, so no
report depends on the session time zone.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.functions import timeparse as TP
from logtally.operators import relational as R
from logtally.sources.readers import load_table
from logtally.session import checkpoint_dir
from logtally.sources.writers import split_valid, write_table

def item_order() -> list:
    """Count descending, then key ascending in byte order."""
    return [F.desc("clicks"), F.asc("item_id")]


# ---------------------------------------------------------------- validation


def click_problem(df: DataFrame) -> Column:
    """Why a click row is unusable, or null when it is valid."""
    return (
        F.when(F.col("item_id").isNull(), F.lit("missing item_id"))
        .when(F.col("ts").isNull(), F.lit("missing ts"))
        .when(~TP.is_valid_ts("ts"), F.lit("malformed ts"))
    )


def buy_problem(df: DataFrame) -> Column:
    """Why a buy row is unusable, or null when it is valid."""
    return (
        F.when(F.col("item_id").isNull(), F.lit("missing item_id"))
        .when(F.col("price").isNull(), F.lit("missing price"))
        .when(F.col("quantity").isNull(), F.lit("missing quantity"))
        .when(F.col("ts").isNull(), F.lit("missing ts"))
        .when(~TP.is_valid_ts("ts"), F.lit("malformed ts"))
    )


def valid_clicks(clicks: DataFrame) -> DataFrame:
    """Valid click rows with ``event_time`` added."""
    ok = clicks.where(F.col("item_id").isNotNull() & TP.is_valid_ts("ts"))
    return ok.withColumn("event_time", TP.event_time("ts"))


def valid_buys(buys: DataFrame) -> DataFrame:
    """Valid buy rows with ``event_time`` and ``revenue`` (exact 64-bit) added."""
    ok = buys.where(
        F.col("item_id").isNotNull()
        & F.col("price").isNotNull()
        & F.col("quantity").isNotNull()
        & TP.is_valid_ts("ts")
    )
    return ok.withColumn("event_time", TP.event_time("ts")).withColumn(
        "revenue", F.col("price").cast("bigint") * F.col("quantity").cast("bigint")
    )


def typed_clicks(clicks: DataFrame, keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """(valid typed clicks with the columns ``keep`` as well, quarantined raw rows with a reason)."""
    good, bad = split_valid(clicks, click_problem(clicks))
    typed = good.select(
        "session_id",
        TP.event_time("ts").alias("event_time"),
        "item_id",
        "category",
        "received_at",
        *keep,
    )
    return typed, bad


def typed_buys(buys: DataFrame, keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """(valid typed buys with the columns ``keep`` as well, quarantined raw rows with a reason)."""
    good, bad = split_valid(buys, buy_problem(buys))
    typed = good.select(
        "session_id",
        TP.event_time("ts").alias("event_time"),
        "item_id",
        "price",
        "quantity",
        (F.col("price") * F.col("quantity")).alias("revenue"),
        "received_at",
        *keep,
    )
    return typed, bad


def store_typed(typed: DataFrame, quarantined: DataFrame, table_path: str, quarantine_path: str, load_id: str | None = None) -> None:
    """Write valid rows partitioned by event date and the quarantine beside them.

    A log arrives in parts, and late rows belong to days that an earlier part
    already holds. Both tables are therefore partitioned by ``load_id`` first:
    a load replaces only what it wrote itself, so a rerun leaves the same
    tables and no other load loses a row. Without a given ``load_id`` both
    inputs have a column of that name, such as ``readers.source_file()``. Each
    log needs a quarantine of its own.
    """
    if load_id is not None:
        typed, quarantined = (rows.withColumn("load_id", F.lit(load_id)) for rows in (typed, quarantined))
    write_table(typed.withColumn("event_date", F.to_date("event_time")), table_path, ["load_id", "event_date"])
    write_table(quarantined, quarantine_path, ["load_id"])


# ---------------------------------------------------------------- DataFrame layer


def month_top_items(clicks: DataFrame, month: int = 4, k: int = 10) -> DataFrame:
    """The ``k`` most-clicked items in one calendar month of any year."""
    in_month = valid_clicks(clicks).where(TP.month_text("ts") == F.lit(f"{month:02d}"))
    counts = R.count_by(in_month, ["item_id"], "clicks")
    return R.top_k(counts, item_order(), k).select(F.col("rank").cast("int"), "item_id", "clicks")


def category_conversion(clicks: DataFrame, buys: DataFrame) -> DataFrame:
    """Sessions per click category, and those that bought an item after clicking it there.

    Only the first click and the last buy of an item matter, so both logs
    shrink to one row per session and item before they are joined.
    """
    clicked = valid_clicks(clicks).groupBy("category", "session_id", "item_id").agg(F.min("event_time").alias("clicked"))
    bought = valid_buys(buys).groupBy("session_id", "item_id").agg(F.max("event_time").alias("bought"))
    later = F.coalesce(F.col("bought") > F.col("clicked"), F.lit(False))
    sessions = clicked.join(bought, ["session_id", "item_id"], "left").groupBy("category", "session_id").agg(F.max(later).alias("buys"))
    counts = sessions.where("session_id IS NOT NULL").groupBy("category").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if("buys").alias("buying")
    )
    return counts.withColumn("rate", F.col("buying") / F.col("sessions"))


def credit_viewed_items(clicks: DataFrame, buys: DataFrame) -> DataFrame:
    """Revenue of each buy, shared equally by all items that its session had clicked before.

    Returns per credited item its parts from buys of itself and of other items,
    and the number of the latter. A session is read once in order of time: the
    items clicked so far give the parts of a buy, and the buys after an item's
    first click give what the item gets. So items and buys are never paired.
    Parts are decimals of twelve places, which add up without rounding errors.
    """
    time = F.unix_micros(TP.as_instant("event_time")).alias("at")
    part = "decimal(38,12)"
    seen = valid_clicks(clicks).groupBy("session_id", "item_id").agg(F.min("event_time").alias("event_time"))
    viewed = seen.select("session_id", "item_id", time, F.lit(1).alias("items"), F.lit(0).cast("bigint").alias("revenue"), F.lit(0).cast("bigint").alias("buys"))
    bought = valid_buys(buys).groupBy("session_id", "item_id", "event_time").agg(F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("buys"))
    events = viewed.unionByName(bought.select("session_id", "item_id", time, F.lit(0).alias("items"), "revenue", "buys")).where("session_id IS NOT NULL")

    session = Window.partitionBy("session_id").orderBy("at")
    shared = events.withColumn("before", F.coalesce(F.sum("items").over(session.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))).select(
        "session_id",
        "item_id",
        "at",
        "items",
        F.when(F.col("before") > 0, F.col("revenue").cast("decimal(20,0)") / F.col("before")).otherwise(0).cast(part).alias("part"),
        F.when(F.col("before") > 0, F.col("buys")).otherwise(0).alias("buys"),
    )
    after = session.rangeBetween(1, Window.unboundedFollowing)
    clicked = F.min(F.when(F.col("items") == 1, F.col("at"))).over(Window.partitionBy("session_id", "item_id"))
    own = (F.col("items") == 0) & (F.col("at") > F.col("clicked"))
    gained = shared.select(
        "*", F.sum("part").over(after).cast(part).alias("part_after"), F.sum("buys").over(after).alias("buys_after"), clicked.alias("clicked")
    ).groupBy("item_id").agg(
        F.sum(F.when(own, F.col("part")).otherwise(0)).alias("own"),
        F.sum(F.when(own, F.col("buys")).otherwise(0)).alias("own_buys"),
        F.sum(F.when(F.col("items") == 1, F.col("part_after"))).alias("all"),
        F.sum(F.when(F.col("items") == 1, F.col("buys_after"))).alias("all_buys"),
    )
    return gained.where("all_buys > 0").select(
        "item_id",
        F.col("own").cast("double").alias("own_revenue"),
        (F.col("all") - F.col("own")).cast("double").alias("assisted_revenue"),
        (F.col("all_buys") - F.col("own_buys")).alias("assisted_buys"),
    )


def viewers_also_buy(clicks: DataFrame, buys: DataFrame, k: int = 5) -> DataFrame:
    """Per clicked item the ``k`` other items that most of the sessions viewing it buy.

    Both logs shrink to one row per session and item first. Only sessions that
    buy are paired, and pairs are counted inside each task before they move, so
    neither a long session nor an item that everybody clicks meets in one task.
    """
    viewed = valid_clicks(clicks).select("session_id", "item_id").distinct()
    bought = valid_buys(buys).select("session_id", F.col("item_id").alias("bought_item")).distinct()
    viewers = R.count_by(viewed, ["item_id"], "viewers")
    pairs = viewed.join(bought, "session_id").where("item_id != bought_item")
    counts = R.count_by(pairs, ["item_id", "bought_item"], "sessions")
    best = R.top_k_per_group(counts, ["item_id"], [F.desc("sessions"), "bought_item"], k)
    return best.join(viewers, "item_id").select(
        "item_id", F.col("rank").cast("int"), "bought_item", "sessions", "viewers", (F.col("sessions") / F.col("viewers")).alias("share")
    )


def hourly_revenue(buys: DataFrame) -> DataFrame:
    """Revenue per two-digit hour of day across all dates."""
    valid = valid_buys(buys).withColumn("hour", TP.hour_text("ts"))
    return valid.groupBy("hour").agg(F.sum("revenue").alias("revenue"))


def click_buy_counts(clicks: DataFrame, buys: DataFrame) -> DataFrame:
    """Click rows and buy rows per item of either log, 0 for a missing side."""
    return R.cogroup_counts(
        {
            "clicks": clicks.where(F.col("item_id").isNotNull()),
            "buys": buys.where(F.col("item_id").isNotNull()),
        },
        "item_id",
    )


def success_rates(clicks: DataFrame, buys: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` items by buy rows / click rows (+Infinity without clicks)."""
    rated = R.with_ratio(click_buy_counts(clicks, buys), "buys", "clicks")
    top = R.top_k(rated, [F.desc("rate"), F.asc("item_id")], k)
    return top.select(F.col("rank").cast("int"), "item_id", "buys", "clicks", "rate")


def daily_totals(clicks: DataFrame, buys: DataFrame) -> DataFrame:
    """Per day: valid clicks, distinct clicking sessions, buys and revenue."""
    c = valid_clicks(clicks).withColumn("day", TP.day_of("ts"))
    per_session = c.groupBy("day", "session_id").agg(F.count(F.lit(1)).alias("_n"))
    click_days = per_session.groupBy("day").agg(
        F.sum("_n").alias("clicks"), F.count(F.lit(1)).alias("sessions")
    )
    b = valid_buys(buys).withColumn("day", TP.day_of("ts"))
    buy_days = b.groupBy("day").agg(F.count(F.lit(1)).alias("buys"), F.sum("revenue").alias("revenue"))
    joined = click_days.join(buy_days, "day", "full_outer")
    return joined.select(
        "day",
        F.coalesce("clicks", F.lit(0)).cast("bigint").alias("clicks"),
        F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"),
        F.coalesce("buys", F.lit(0)).cast("bigint").alias("buys"),
        F.coalesce("revenue", F.lit(0)).cast("bigint").alias("revenue"),
    )


def session_totals(clicks: DataFrame, buys: DataFrame) -> DataFrame:
    """One row per session with valid activity: clicks, items, click span, buys, revenue.

    Both sides are aggregated by session before the outer join, so the join
    meets one row per session on each side.
    """
    c = valid_clicks(clicks)
    per_item = c.groupBy("session_id", "item_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min("event_time").alias("_first"), F.max("event_time").alias("_last")
    )
    click_side = per_item.groupBy("session_id").agg(
        F.sum("_n").alias("clicks"),
        F.count(F.lit(1)).alias("items"),
        F.min("_first").alias("first_click"),
        F.max("_last").alias("last_click"),
    )
    buy_side = valid_buys(buys).groupBy("session_id").agg(
        F.count(F.lit(1)).alias("buys"), F.sum("revenue").alias("revenue")
    )
    joined = click_side.join(buy_side, "session_id", "full_outer")
    return joined.select(
        "session_id",
        F.coalesce("clicks", F.lit(0)).cast("bigint").alias("clicks"),
        F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
        "first_click",
        "last_click",
        F.coalesce("buys", F.lit(0)).cast("bigint").alias("buys"),
        F.coalesce("revenue", F.lit(0)).cast("bigint").alias("revenue"),
    )


def conversion_by_start_day(clicks: DataFrame, buys: DataFrame) -> DataFrame:
    """Per start day: sessions starting then and the share that bought anything."""
    starts = valid_clicks(clicks).groupBy("session_id").agg(F.min("event_time").alias("_start"))
    buyers = valid_buys(buys).select("session_id").distinct().withColumn("_bought", F.lit(True))
    flagged = starts.join(buyers, "session_id", "left")
    per_day = flagged.groupBy(F.to_date("_start").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("_bought").isNotNull()).alias("buying")
    )
    return per_day.withColumn("rate", R.safe_divide("buying", "sessions"))


def top_items_in_groups(clicks: DataFrame, group: Column, name: str, k: int) -> DataFrame:
    """The ``k`` most-clicked items within each value of ``group``."""
    counts = R.count_by(valid_clicks(clicks).withColumn(name, group), [name, "item_id"], "clicks")
    top = R.top_k_per_group(counts, [name], item_order(), k)
    return top.select(name, F.col("rank").cast("int"), "item_id", "clicks")


def unclicked_buys(clicks: DataFrame, buys: DataFrame) -> DataFrame:
    """(session, item) pairs bought but never clicked, with their buy rows."""
    bought = R.count_by(buys.where(F.col("item_id").isNotNull()), ["session_id", "item_id"], "buys")
    clicked = clicks.where(F.col("item_id").isNotNull()).select("session_id", "item_id")
    return bought.join(clicked, ["session_id", "item_id"], "left_anti")


def first_click_to_buy(clicks: DataFrame, buys: DataFrame) -> DataFrame:
    """Seconds from the first click of an item to its first buy in a session."""
    first_click = valid_clicks(clicks).groupBy("session_id", "item_id").agg(
        F.min("event_time").alias("first_click")
    )
    first_buy = valid_buys(buys).groupBy("session_id", "item_id").agg(F.min("event_time").alias("first_buy"))
    both = first_click.join(first_buy, ["session_id", "item_id"])
    return both.withColumn("seconds", TP.seconds_between(F.col("first_buy"), F.col("first_click")))


def late_arrivals(clicks: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per event day: valid clicks, clicks logged over an hour late, worst delay."""
    v = valid_clicks(clicks).withColumn("_delay", TP.seconds_between(F.col("received_at"), F.col("event_time")))
    return v.groupBy(F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count_if(F.col("_delay") > late_after_seconds).alias("late"),
        F.max("_delay").alias("max_delay"),
    )


def monday_of(day: Column) -> Column:
    """The Monday on or before ``day``."""
    return F.date_sub(day, ((F.dayofweek(day) + 5) % 7).cast("int"))


def weekly_rank_change(clicks: DataFrame, k: int = 20) -> DataFrame:
    """Weekly top-``k`` items with their rank in the week before.

    The previous rank may lie far below ``k``, so every item is ranked within
    its week.  That ranking is a distributed sort (``rank_within``), so a week
    holding most of the items is still spread over many tasks.
    """
    v = valid_clicks(clicks).withColumn("week", monday_of(TP.day_of("ts")))
    counts = R.count_by(v, ["week", "item_id"], "clicks")
    ranked = R.rank_within(counts, ["week"], item_order())
    top = ranked.where(F.col("rank") <= k)
    prev = ranked.select(
        F.date_add("week", 7).alias("week"), "item_id", F.col("rank").alias("prev_rank")
    )
    out = top.join(prev, ["week", "item_id"], "left")
    return out.select("week", "item_id", "clicks", F.col("rank").cast("int"), F.col("prev_rank").cast("int"))


def heavy_items(clicks: DataFrame, share: float = 0.01) -> DataFrame:
    """Items holding at least ``share`` of all valid clicks, with their clicks.

    A bounded frequent-items summary finds the candidates and one more pass
    counts them exactly (``sketches.heavy_hitters``).
    """
    from logtally.operators.sketches import heavy_hitters

    return heavy_hitters(valid_clicks(clicks), "item_id", share, "est_clicks")


def item_session_estimates(clicks: DataFrame, lg_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct sessions clicking each item."""
    from logtally.operators.sketches import distinct_estimate

    with_item = clicks.where(F.col("item_id").isNotNull())
    return distinct_estimate(with_item, ["item_id"], "session_id", "est_sessions", lg_k)


def duration_quantiles(
    clicks: DataFrame, probabilities: tuple = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Quantiles of session duration (last minus first valid click, seconds).

    ``percentile_approx`` keeps a bounded sketch per task and merges them,
    with rank error at most 1 / ``accuracy`` of the sessions.
    """
    spans = valid_clicks(clicks).groupBy("session_id").agg(
        F.min("event_time").alias("_first"), F.max("event_time").alias("_last")
    )
    seconds = spans.select(TP.seconds_between(F.col("_last"), F.col("_first")).alias("seconds"))
    picked = seconds.agg(F.percentile_approx("seconds", list(probabilities), accuracy).alias("q"))
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    pairs = picked.select(F.arrays_zip(probs.alias("quantile"), F.col("q").alias("seconds")).alias("z"))
    return pairs.select(F.explode("z").alias("p")).select(
        F.col("p.quantile").alias("quantile"), F.col("p.seconds").cast("double").alias("seconds")
    )


def item_transitions(clicks: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most common moves from one item to a different next item.

    Each session's valid clicks are ordered by event time (then item id);
    every click followed by a click on a different item is one move, and
    clicks repeating the previous item are not.  The next click comes from
    ``with_next``, so a session of any size is spread over many tasks.
    """
    v = valid_clicks(clicks).select("session_id", "item_id", "event_time")
    steps = R.with_next(v, ["session_id"], [F.asc("event_time"), F.asc("item_id")], ["item_id"])
    moves = steps.where(F.col("next_item_id").isNotNull() & (F.col("next_item_id") != F.col("item_id"))).select(
        F.col("item_id").alias("from_item"), F.col("next_item_id").alias("to_item")
    )
    counts = R.count_by(moves, ["from_item", "to_item"], "transitions")
    top = R.top_k(counts, [F.desc("transitions"), F.asc("from_item"), F.asc("to_item")], k)
    return top.select(F.col("rank").cast("int"), "from_item", "to_item", "transitions")


def item_dwell(clicks: DataFrame) -> DataFrame:
    """Per item: clicks on it followed by a later click in the same session,
    and the mean and longest seconds until that next click.

    Clicks are ordered by event time, then item id, as in ``item_transitions``;
    the last click of a session has no next click and is left out.  The
    aggregates combine map-side, so an item clicked in most sessions is
    still one partial row per task.
    """
    v = valid_clicks(clicks).select("session_id", "item_id", "event_time")
    steps = R.with_next(v, ["session_id"], [F.asc("event_time"), F.asc("item_id")], ["event_time"])
    waits = steps.where(F.col("next_event_time").isNotNull()).select(
        "item_id", F.timestamp_diff("MICROSECOND", F.col("event_time"), F.col("next_event_time")).alias("_us")
    )
    # integer microseconds sum exactly in any order; one division at the end
    per_item = waits.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("followed_clicks"), F.sum("_us").alias("_sum"), F.max("_us").alias("_max")
    )
    return per_item.select(
        "item_id",
        "followed_clicks",
        (F.col("_sum").cast("double") / F.col("followed_clicks") / F.lit(1e6)).alias("mean_seconds"),
        (F.col("_max").cast("double") / F.lit(1e6)).alias("max_seconds"),
    )


def category_hour_share(clicks: DataFrame) -> DataFrame:
    """Valid clicks per (category, hour of day as written) and the share of
    the category's clicks falling in that hour; a null category is a value
    of its own.

    Counts combine map-side first, so the per-category total is a window
    over at most 24 aggregated rows per category, however many clicks a
    category holds.
    """
    counts = R.count_by(
        valid_clicks(clicks).select("category", TP.hour_text("ts").alias("hour")), ["category", "hour"], "clicks"
    )
    total = F.sum("clicks").over(Window.partitionBy("category"))
    return counts.select("category", "hour", "clicks", (F.col("clicks") / total).alias("share"))


def session_depths(clicks: DataFrame, buys: DataFrame) -> DataFrame:
    """Sessions per number of valid clicks, and how many and what share of
    them have a valid buy.

    Both logs are reduced to one row per session before they meet, so the
    join sees each session once on each side whatever its size.
    """
    depth = valid_clicks(clicks).groupBy("session_id").agg(F.count(F.lit(1)).alias("clicks"))
    buyers = valid_buys(buys).select("session_id").distinct().withColumn("_bought", F.lit(1))
    flagged = depth.join(buyers, "session_id", "left")
    per_depth = flagged.groupBy("clicks").agg(
        F.count(F.lit(1)).alias("sessions"), F.count("_bought").alias("buying")
    )
    return per_depth.withColumn("buy_share", F.col("buying") / F.col("sessions"))


def price_band_sales(buys: DataFrame) -> DataFrame:
    """Valid buy rows, units and revenue per (price band, hour of day as written).

    The band of a unit price is its number of decimal digits (1 for 1-9,
    2 for 10-99, ...); zero and negative prices form band 0.  Revenue is
    exact 64-bit.
    """
    v = valid_buys(buys)
    band = F.when(F.col("price") > 0, F.length(F.col("price").cast("string"))).otherwise(F.lit(0))
    return v.groupBy(band.cast("int").alias("band"), TP.hour_text("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("buys"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("revenue").cast("bigint").alias("revenue"),
    )


def category_concentration(clicks: DataFrame, k: int = 10) -> DataFrame:
    """Per category value (null as its own value): valid clicks, the clicks
    of its ``k`` most-clicked items and their share of the category.

    Counts per (category, item) combine map-side; the top ``k`` per category
    is a ``WindowGroupLimit`` that also runs before the shuffle, so a large
    category sends at most ``k`` rows per task.
    """
    counts = R.count_by(valid_clicks(clicks), ["category", "item_id"], "clicks")
    totals = counts.groupBy("category").agg(F.sum("clicks").alias("clicks"))
    top = R.top_k_per_group(counts, ["category"], [F.desc("clicks"), F.asc("item_id")], k)
    top_sum = top.groupBy("category").agg(F.sum("clicks").alias("top_clicks"))
    joined = totals.join(top_sum, totals["category"].eqNullSafe(top_sum["category"])).select(
        totals["category"], "clicks", "top_clicks"
    )
    return joined.withColumn("top_share", F.col("top_clicks") / F.col("clicks"))


def conversion_by_start_hour(clicks: DataFrame, buys: DataFrame) -> DataFrame:
    """Per hour of day of a session's first valid click: sessions starting
    then, how many have a valid buy, and that share.

    As in ``conversion_by_start_day``, both logs are reduced to one row per
    session before they meet.
    """
    starts = valid_clicks(clicks).groupBy("session_id").agg(F.min("event_time").alias("_start"))
    buyers = valid_buys(buys).select("session_id").distinct().withColumn("_bought", F.lit(True))
    flagged = starts.join(buyers, "session_id", "left")
    hour = F.lpad(F.hour("_start").cast("string"), 2, "0")
    per_hour = flagged.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("sessions"), F.count("_bought").alias("buying")
    )
    return per_hour.withColumn("rate", F.col("buying") / F.col("sessions"))


def repeat_buys(buys: DataFrame) -> DataFrame:
    """Per bought item: sessions with a valid buy of it, how many of them
    have more than one such buy row, and that share.

    Buy rows are counted per (session, item) first, combining map-side,
    then per item, so a hot item or session is partial rows per task.
    """
    per_session = valid_buys(buys).groupBy("session_id", "item_id").agg(F.count(F.lit(1)).alias("_n"))
    per_item = per_session.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("buying_sessions"), F.count_if(F.col("_n") > 1).alias("repeat_sessions")
    )
    return per_item.withColumn("repeat_share", F.col("repeat_sessions") / F.col("buying_sessions"))


def session_baskets(clicks: DataFrame) -> DataFrame:
    """Distinct (session_id, item_id) pairs of clicks with an item."""
    return clicks.where(F.col("item_id").isNotNull()).select("session_id", "item_id").distinct()


def _pair_counts(baskets: DataFrame, items: DataFrame) -> DataFrame:
    """Sessions per unordered pair of different items, among ``items`` only."""
    kept = baskets.join(items, "item_id", "left_semi")
    a = kept.select("session_id", F.col("item_id").alias("item_a"))
    b = kept.select("session_id", F.col("item_id").alias("item_b"))
    pairs = a.join(b, "session_id").where(F.col("item_a") < F.col("item_b"))
    return R.count_by(pairs, ["item_a", "item_b"], "sessions")


def co_clicked_pairs(clicks: DataFrame, k: int = 100, seed_items: int = 1000) -> DataFrame:
    """The ``k`` pairs of different items clicked together in the most sessions.

    A pair is seen in at most as many sessions as its rarer item.  A first
    pass counts pairs among the ``seed_items`` items in most sessions; its
    ``k``-th count ``t`` is a lower bound of the true ``k``-th count, so every
    pair of the answer is made of items in at least ``t`` sessions.  The
    second pass counts pairs among exactly those items and is exact; it is
    skipped when the first pass already held all of them.  No pass counts
    pairs of items that cannot reach the answer.
    """
    baskets = session_baskets(clicks).persist()
    support = R.count_by(baskets, ["item_id"], "_support").persist()
    order = [F.desc("sessions"), F.asc("item_a"), F.asc("item_b")]
    checkpoint_dir(clicks.sparkSession)

    def ranked(items: DataFrame) -> DataFrame:
        top = R.top_k(_pair_counts(baskets, items), order, k)
        return top.select(F.col("rank").cast("int"), "item_a", "item_b", "sessions").checkpoint(eager=True)

    seeds = support.orderBy(F.desc("_support"), F.asc("item_id")).limit(seed_items)
    first = ranked(F.broadcast(seeds.select("item_id")))
    kth = first.agg(F.count(F.lit(1)).alias("n"), F.min("sessions").alias("t")).first()
    threshold = kth["t"] if kth["n"] == k else 1
    needed = support.where(F.col("_support") >= threshold)
    # Seeds are the items of highest support, so they hold every item of
    # support >= threshold exactly when there are no more such items than seeds.
    result = first if needed.count() <= seeds.count() else ranked(needed.select("item_id"))
    baskets.unpersist()
    support.unpersist()
    return result


def frequent_sets(clicks: DataFrame, min_share: float = 0.002, min_sessions: int = 2) -> DataFrame:
    """Every item set clicked together in at least ``min_share`` of sessions.

    FP-growth (Spark ML, parallel by item) runs on baskets trimmed to items
    that are frequent on their own: no set can be more frequent than its
    rarest item, so the trim changes nothing but bounds every basket.
    """
    from pyspark.ml.fpm import FPGrowth

    baskets = session_baskets(clicks)
    n = baskets.select("session_id").distinct().count()
    if n == 0:
        return baskets.sparkSession.createDataFrame([], "items array<string>, sessions bigint, support double")
    min_count = max(min_sessions, math.ceil(min_share * n))
    support = R.count_by(baskets, ["item_id"], "_support").where(F.col("_support") >= min_count)
    trimmed = baskets.join(support.select("item_id"), "item_id", "left_semi")
    transactions = trimmed.groupBy("session_id").agg(F.collect_set("item_id").alias("items"))
    kept = max(1, trimmed.select("session_id").distinct().count())  # FPGrowth takes the support as a share of these
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, (min_count - 0.5) / kept), minConfidence=1.0).fit(transactions)
    sets = model.freqItemsets.where(F.col("freq") >= min_count)
    return sets.select(
        F.array_sort("items").alias("items"),
        F.col("freq").cast("bigint").alias("sessions"),
        (F.col("freq") / F.lit(float(n))).alias("support"),
    )


# ---------------------------------------------------------------- job layer


def _clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "click_log")


def _buys(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "buy_log")


def ingest_click_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed valid clicks (quarantine through ``typed_clicks``/``store_typed``)."""
    return typed_clicks(_clicks(spark, base_dir))[0]


def ingest_buy_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed valid purchases with exact revenue."""
    return typed_buys(_buys(spark, base_dir))[0]


def top_clicked_items(spark: SparkSession, base_dir: str, month: int = 4, k: int = 10) -> DataFrame:
    """The ``k`` most-clicked items in April (``month``) of any year."""
    return month_top_items(_clicks(spark, base_dir), month, k)


def revenue_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per hour of day, highest first, with rank."""
    per_hour = hourly_revenue(_buys(spark, base_dir))
    top = R.top_k(per_hour, [F.desc("revenue"), F.asc("hour")], 24)
    return top.select(F.col("rank").cast("int"), "hour", "revenue")


def item_success_rate(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` items with the highest buy-to-click row ratio."""
    return success_rates(_clicks(spark, base_dir), _buys(spark, base_dir), k)


def item_click_buy_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Click and buy rows of every item in either log."""
    return click_buy_counts(_clicks(spark, base_dir), _buys(spark, base_dir)).select("item_id", "clicks", "buys")


def clicks_by_month_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid clicks per (month, hour) as written."""
    v = valid_clicks(_clicks(spark, base_dir))
    return v.groupBy(TP.month_text("ts").alias("month"), TP.hour_text("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("clicks")
    )


def daily_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day: clicks, distinct sessions, buys and revenue."""
    return daily_totals(_clicks(spark, base_dir), _buys(spark, base_dir))


def session_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One summary row per session."""
    return session_totals(_clicks(spark, base_dir), _buys(spark, base_dir))


def session_conversion_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per start day: sessions and the share that bought."""
    return conversion_by_start_day(_clicks(spark, base_dir), _buys(spark, base_dir))


def top_items_per_month(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most-clicked items of each calendar month."""
    return top_items_in_groups(_clicks(spark, base_dir), TP.month_text("ts"), "month", k)


def top_items_per_category(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most-clicked items of each category value."""
    return top_items_in_groups(_clicks(spark, base_dir), F.col("category"), "category", k)


def revenue_by_item(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buy rows, units and revenue per bought item."""
    v = valid_buys(_buys(spark, base_dir))
    return v.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("buys"), F.sum("quantity").alias("units"), F.sum("revenue").alias("revenue")
    )


def buys_without_click(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bought (session, item) pairs that were never clicked in that session."""
    return unclicked_buys(_clicks(spark, base_dir), _buys(spark, base_dir))


def click_to_buy_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seconds from first click to first buy per (session, item)."""
    return first_click_to_buy(_clicks(spark, base_dir), _buys(spark, base_dir))


def late_click_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per event day: clicks, late clicks and the worst delay."""
    return late_arrivals(_clicks(spark, base_dir))


def weekly_item_rank_change(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """Weekly top items with their previous-week rank."""
    return weekly_rank_change(_clicks(spark, base_dir), k)


def session_item_paths(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most common moves between consecutive different items in a session."""
    return item_transitions(_clicks(spark, base_dir), k)


def item_dwell_seconds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per item: how long sessions stay on it before their next click."""
    return item_dwell(_clicks(spark, base_dir))


def category_hour_click_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each click category is browsed: its clicks and share per hour of day."""
    return category_hour_share(_clicks(spark, base_dir))


def session_depth_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """How deep visits go: sessions and their buying share per click count."""
    return session_depths(_clicks(spark, base_dir), _buys(spark, base_dir))


def price_band_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which price levels sell when: buys, units and revenue per price band and hour."""
    return price_band_sales(_buys(spark, base_dir))


def category_item_concentration(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """How much each click category depends on its ten most-clicked items."""
    return category_concentration(_clicks(spark, base_dir), k)


def hourly_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per starting hour of day: sessions and the share that bought."""
    return conversion_by_start_hour(_clicks(spark, base_dir), _buys(spark, base_dir))


def repeat_buy_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items bought again within a visit: repeat sessions and their share."""
    return repeat_buys(_buys(spark, base_dir))


def heavy_hitter_items(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    """Items with at least ``share`` of all valid clicks."""
    return heavy_items(_clicks(spark, base_dir), share)


def approx_item_distinct_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct sessions per clicked item."""
    return item_session_estimates(_clicks(spark, base_dir))


def approx_session_duration_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of session duration."""
    return duration_quantiles(_clicks(spark, base_dir))


def co_clicked_item_pairs(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` item pairs clicked together in the most sessions."""
    return co_clicked_pairs(_clicks(spark, base_dir), k)


def frequent_item_sets(spark: SparkSession, base_dir: str, min_share: float = 0.002) -> DataFrame:
    """Item sets clicked together in at least ``min_share`` of sessions."""
    return frequent_sets(_clicks(spark, base_dir), min_share)


def category_buy_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per click category, the sessions that clicked in it and later bought what they had clicked."""
    return category_conversion(load_table(spark, base_dir, "click_log"), load_table(spark, base_dir, "buy_log"))


def also_bought_items(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """For each clicked item, the ``k`` other items that its viewers buy most."""
    return viewers_also_buy(_clicks(spark, base_dir), _buys(spark, base_dir), k)


def assisted_item_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items by the revenue of purchases that followed a click on them, to find those that help to sell others."""
    return credit_viewed_items(_clicks(spark, base_dir), _buys(spark, base_dir))
