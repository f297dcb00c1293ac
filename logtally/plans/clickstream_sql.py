"""The clickstream jobs restated as DuckDB SQL over the same tables."""

_VALID_TS = (
    "regexp_matches(ts, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "AND try_strptime(substr(ts, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL"
)
_EVENT_TIME = (
    "coalesce(try_cast(regexp_replace(ts, 'Z$', '') AS TIMESTAMP), "
    "try_strptime(substr(ts, 1, 19), '%Y-%m-%dT%H:%M:%S'))"
)

_VALID = f"""
WITH vc AS (SELECT *, {_EVENT_TIME} AS event_time FROM click_log
            WHERE item_id IS NOT NULL AND coalesce({_VALID_TS}, false)),
vb AS (SELECT *, {_EVENT_TIME} AS event_time, price * quantity AS revenue FROM buy_log
       WHERE item_id IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL AND coalesce({_VALID_TS}, false))
"""

INGEST_CLICK_LOG_SQL = _VALID + "SELECT session_id, event_time, item_id, category, received_at FROM vc"

INGEST_BUY_LOG_SQL = _VALID + "SELECT session_id, event_time, item_id, price, quantity, revenue, received_at FROM vb"

TOP_CLICKED_ITEMS_SQL = _VALID + """,
c AS (SELECT item_id, count(*) AS clicks FROM vc WHERE substr(ts, 6, 2) = '04' GROUP BY item_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY clicks DESC, item_id) AS INTEGER) AS rank, item_id, clicks FROM c)
SELECT * FROM r WHERE rank <= 10"""

REVENUE_BY_HOUR_SQL = _VALID + """,
h AS (SELECT substr(ts, 12, 2) AS hour, CAST(sum(revenue) AS BIGINT) AS revenue FROM vb GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, hour) AS INTEGER) AS rank, hour, revenue FROM h"""

_COUNTS = """
cc AS (SELECT item_id, count(*) AS clicks FROM click_log WHERE item_id IS NOT NULL GROUP BY item_id),
bc AS (SELECT item_id, count(*) AS buys FROM buy_log WHERE item_id IS NOT NULL GROUP BY item_id),
both_ AS (SELECT coalesce(cc.item_id, bc.item_id) AS item_id, coalesce(clicks, 0) AS clicks, coalesce(buys, 0) AS buys
          FROM cc FULL OUTER JOIN bc ON cc.item_id = bc.item_id)
"""

ITEM_CLICK_BUY_COUNTS_SQL = "WITH " + _COUNTS + "SELECT item_id, clicks, buys FROM both_"

ITEM_SUCCESS_RATE_SQL = "WITH " + _COUNTS + """,
rated AS (SELECT item_id, buys, clicks,
                 CASE WHEN clicks = 0 THEN 'Infinity'::DOUBLE ELSE buys / clicks END AS rate FROM both_),
r AS (SELECT CAST(row_number() OVER (ORDER BY rate DESC, item_id) AS INTEGER) AS rank, * FROM rated)
SELECT rank, item_id, buys, clicks, rate FROM r WHERE rank <= 10"""

CLICKS_BY_MONTH_HOUR_SQL = _VALID + """
SELECT substr(ts, 6, 2) AS month, substr(ts, 12, 2) AS hour, count(*) AS clicks FROM vc GROUP BY 1, 2"""

DAILY_ACTIVITY_SQL = _VALID + """,
cd AS (SELECT CAST(substr(ts, 1, 10) AS DATE) AS day, count(*) AS clicks, count(DISTINCT session_id) AS sessions
       FROM vc GROUP BY 1),
bd AS (SELECT CAST(substr(ts, 1, 10) AS DATE) AS day, count(*) AS buys, sum(revenue) AS revenue FROM vb GROUP BY 1)
SELECT coalesce(cd.day, bd.day) AS day, coalesce(clicks, 0) AS clicks, coalesce(sessions, 0) AS sessions,
       coalesce(buys, 0) AS buys, CAST(coalesce(revenue, 0) AS BIGINT) AS revenue
FROM cd FULL OUTER JOIN bd ON cd.day = bd.day"""

SESSION_SUMMARY_SQL = _VALID + """,
cs AS (SELECT session_id, count(*) AS clicks, count(DISTINCT item_id) AS items,
              min(event_time) AS first_click, max(event_time) AS last_click FROM vc GROUP BY 1),
bs AS (SELECT session_id, count(*) AS buys, sum(revenue) AS revenue FROM vb GROUP BY 1)
SELECT coalesce(cs.session_id, bs.session_id) AS session_id, coalesce(clicks, 0) AS clicks, coalesce(items, 0) AS items,
       first_click, last_click, coalesce(buys, 0) AS buys, CAST(coalesce(revenue, 0) AS BIGINT) AS revenue
FROM cs FULL OUTER JOIN bs ON cs.session_id = bs.session_id"""

SESSION_CONVERSION_BY_DAY_SQL = _VALID + """,
st AS (SELECT session_id, CAST(min(event_time) AS DATE) AS day FROM vc GROUP BY 1),
f AS (SELECT day, session_id IN (SELECT session_id FROM vb) AS bought FROM st)
SELECT day, count(*) AS sessions, count(*) FILTER (WHERE bought) AS buying,
       count(*) FILTER (WHERE bought) / count(*) AS rate
FROM f GROUP BY day"""

TOP_ITEMS_PER_MONTH_SQL = _VALID + """,
c AS (SELECT substr(ts, 6, 2) AS month, item_id, count(*) AS clicks FROM vc GROUP BY 1, 2),
r AS (SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY clicks DESC, item_id) AS INTEGER) AS rank,
             item_id, clicks FROM c)
SELECT * FROM r WHERE rank <= 10"""

TOP_ITEMS_PER_CATEGORY_SQL = _VALID + """,
c AS (SELECT category, item_id, count(*) AS clicks FROM vc GROUP BY 1, 2),
r AS (SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY clicks DESC, item_id) AS INTEGER) AS rank,
             item_id, clicks FROM c)
SELECT * FROM r WHERE rank <= 5"""

REVENUE_BY_ITEM_SQL = _VALID + """
SELECT item_id, count(*) AS buys, CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(revenue) AS BIGINT) AS revenue
FROM vb GROUP BY item_id"""

BUYS_WITHOUT_CLICK_SQL = """
SELECT b.session_id, b.item_id, count(*) AS buys
FROM buy_log b
WHERE b.item_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM click_log c WHERE c.session_id = b.session_id AND c.item_id = b.item_id)
GROUP BY 1, 2"""

CLICK_TO_BUY_LATENCY_SQL = _VALID + """,
fc AS (SELECT session_id, item_id, min(event_time) AS first_click FROM vc GROUP BY 1, 2),
fb AS (SELECT session_id, item_id, min(event_time) AS first_buy FROM vb GROUP BY 1, 2)
SELECT session_id, item_id, first_click, first_buy,
       (epoch_us(first_buy) - epoch_us(first_click)) / 1e6 AS seconds
FROM fc JOIN fb USING (session_id, item_id)"""

LATE_CLICK_COUNTS_SQL = _VALID + """,
d AS (SELECT CAST(event_time AS DATE) AS day, (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS delay FROM vc)
SELECT day, count(*) AS clicks, count(*) FILTER (WHERE delay > 3600) AS late, max(delay) AS max_delay
FROM d GROUP BY day"""

WEEKLY_ITEM_RANK_CHANGE_SQL = _VALID + """,
w AS (SELECT CAST(date_trunc('week', CAST(substr(ts, 1, 10) AS DATE)) AS DATE) AS week, item_id FROM vc),
c AS (SELECT week, item_id, count(*) AS clicks FROM w GROUP BY 1, 2),
r AS (SELECT week, item_id, clicks, row_number() OVER (PARTITION BY week ORDER BY clicks DESC, item_id) AS rank FROM c)
SELECT cur.week, cur.item_id, cur.clicks, CAST(cur.rank AS INTEGER) AS rank, CAST(prev.rank AS INTEGER) AS prev_rank
FROM r cur LEFT JOIN r prev ON prev.item_id = cur.item_id AND prev.week = cur.week - INTERVAL 7 DAY
WHERE cur.rank <= 20"""

CO_CLICKED_ITEM_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT session_id, item_id FROM click_log WHERE item_id IS NOT NULL),
p AS (SELECT x.item_id AS item_a, y.item_id AS item_b, count(*) AS sessions
      FROM b x JOIN b y ON x.session_id = y.session_id AND x.item_id < y.item_id GROUP BY 1, 2),
r AS (SELECT CAST(row_number() OVER (ORDER BY sessions DESC, item_a, item_b) AS INTEGER) AS rank, * FROM p)
SELECT rank, item_a, item_b, sessions FROM r WHERE rank <= 100"""

HEAVY_HITTER_ITEMS_SQL = _VALID + """,
c AS (SELECT item_id, count(*) AS clicks FROM vc GROUP BY 1)
SELECT item_id, CAST(clicks AS DOUBLE) AS est_clicks FROM c WHERE clicks >= 0.01 * (SELECT count(*) FROM vc)"""

SESSION_ITEM_PATHS_SQL = _VALID + """,
s AS (SELECT item_id AS from_item,
             lead(item_id) OVER (PARTITION BY session_id ORDER BY event_time, item_id) AS to_item FROM vc),
c AS (SELECT from_item, to_item, count(*) AS transitions FROM s
      WHERE to_item IS NOT NULL AND to_item <> from_item GROUP BY 1, 2),
r AS (SELECT CAST(row_number() OVER (ORDER BY transitions DESC, from_item, to_item) AS INTEGER) AS rank,
             from_item, to_item, transitions FROM c)
SELECT * FROM r WHERE rank <= 100"""

ITEM_DWELL_SECONDS_SQL = _VALID + """,
s AS (SELECT item_id, event_time,
             lead(event_time) OVER (PARTITION BY session_id ORDER BY event_time, item_id) AS next_time FROM vc),
w AS (SELECT item_id, epoch_us(next_time) - epoch_us(event_time) AS us FROM s WHERE next_time IS NOT NULL)
SELECT item_id, count(*) AS followed_clicks, CAST(sum(us) AS DOUBLE) / count(*) / 1e6 AS mean_seconds,
       CAST(max(us) AS DOUBLE) / 1e6 AS max_seconds
FROM w GROUP BY item_id"""

CATEGORY_HOUR_CLICK_SHARE_SQL = _VALID + """,
c AS (SELECT category, substr(ts, 12, 2) AS hour, count(*) AS clicks FROM vc GROUP BY 1, 2)
SELECT category, hour, clicks, clicks / sum(clicks) OVER (PARTITION BY category) AS share FROM c"""

SESSION_DEPTH_DISTRIBUTION_SQL = _VALID + """,
s AS (SELECT session_id, count(*) AS clicks FROM vc GROUP BY session_id),
b AS (SELECT DISTINCT session_id FROM vb)
SELECT s.clicks, count(*) AS sessions, count(b.session_id) AS buying, count(b.session_id) / count(*) AS buy_share
FROM s LEFT JOIN b ON s.session_id = b.session_id GROUP BY s.clicks"""

PRICE_BAND_REVENUE_SQL = _VALID + """
SELECT CAST(CASE WHEN price > 0 THEN length(CAST(price AS VARCHAR)) ELSE 0 END AS INTEGER) AS band,
       substr(ts, 12, 2) AS hour, count(*) AS buys, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(revenue) AS BIGINT) AS revenue
FROM vb GROUP BY 1, 2"""

CATEGORY_ITEM_CONCENTRATION_SQL = _VALID + """,
c AS (SELECT category, item_id, count(*) AS clicks FROM vc GROUP BY 1, 2),
r AS (SELECT category, clicks, row_number() OVER (PARTITION BY category ORDER BY clicks DESC, item_id) AS rn FROM c)
SELECT category, CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(clicks) FILTER (WHERE rn <= 10) AS BIGINT) AS top_clicks,
       sum(clicks) FILTER (WHERE rn <= 10) / sum(clicks) AS top_share
FROM r GROUP BY category"""

HOURLY_CONVERSION_SQL = _VALID + """,
s AS (SELECT session_id, min(event_time) AS start FROM vc GROUP BY session_id),
b AS (SELECT DISTINCT session_id FROM vb)
SELECT lpad(CAST(hour(s.start) AS VARCHAR), 2, '0') AS hour, count(*) AS sessions, count(b.session_id) AS buying,
       count(b.session_id) / count(*) AS rate
FROM s LEFT JOIN b ON s.session_id = b.session_id GROUP BY 1"""

REPEAT_BUY_ITEMS_SQL = _VALID + """,
p AS (SELECT session_id, item_id, count(*) AS n FROM vb GROUP BY 1, 2)
SELECT item_id, count(*) AS buying_sessions, count(*) FILTER (WHERE n > 1) AS repeat_sessions,
       count(*) FILTER (WHERE n > 1) / count(*) AS repeat_share
FROM p GROUP BY item_id"""

CATEGORY_BUY_RATE_SQL = _VALID + """
SELECT category, count(DISTINCT session_id) AS sessions,
       count(DISTINCT session_id) FILTER (WHERE later) AS buying,
       count(DISTINCT session_id) FILTER (WHERE later) / count(DISTINCT session_id) AS rate
FROM (SELECT category, session_id, EXISTS (SELECT 1 FROM vb WHERE vb.session_id = vc.session_id AND vb.item_id = vc.item_id
                                                           AND vb.event_time > vc.event_time) AS later FROM vc)
GROUP BY category"""

ALSO_BOUGHT_ITEMS_SQL = _VALID + """,
v AS (SELECT item_id, count(DISTINCT session_id) AS viewers FROM vc GROUP BY item_id),
p AS (SELECT c.item_id, b.item_id AS bought_item, count(DISTINCT c.session_id) AS sessions
      FROM vc c JOIN vb b ON c.session_id = b.session_id AND c.item_id <> b.item_id GROUP BY 1, 2),
r AS (SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY sessions DESC, bought_item) AS INTEGER) AS rank,
             bought_item, sessions FROM p)
SELECT item_id, rank, bought_item, sessions, viewers, sessions / viewers AS share FROM r JOIN v USING (item_id) WHERE rank <= 5"""

ASSISTED_ITEM_REVENUE_SQL = _VALID + """,
b AS (SELECT row_number() OVER () AS buy, session_id, item_id, event_time, revenue FROM vb),
c AS (SELECT DISTINCT b.buy, b.item_id AS bought, b.revenue, vc.item_id
      FROM b JOIN vc ON vc.session_id = b.session_id AND vc.event_time < b.event_time),
s AS (SELECT *, revenue / count(*) OVER (PARTITION BY buy) AS part FROM c)
SELECT item_id,
       coalesce(sum(part) FILTER (item_id = bought), 0) AS own_revenue,
       coalesce(sum(part) FILTER (item_id <> bought), 0) AS assisted_revenue,
       count(*) FILTER (item_id <> bought) AS assisted_buys
FROM s GROUP BY item_id"""
