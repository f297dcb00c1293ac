"""The platform jobs restated as DuckDB SQL over the same tables."""

COUNT_BY_PLATFORM_SQL = """
WITH c AS (SELECT platform, count(*) AS cnt FROM device_log GROUP BY platform)
SELECT CAST(row_number() OVER (ORDER BY platform ASC NULLS FIRST) AS INTEGER) AS rank, platform, cnt FROM c"""

DAILY_USERS_BY_PLATFORM_SQL = """
SELECT CAST(ts AS DATE) AS day, platform, count(DISTINCT user_id) AS users, count(DISTINCT event_id) AS records
FROM device_log GROUP BY 1, 2"""

PLATFORM_VERSION_COUNTS_SQL = """
SELECT platform, os_version, count(DISTINCT event_id) AS records, count(DISTINCT user_id) AS users
FROM device_log GROUP BY 1, 2"""

WEEKLY_USER_RETENTION_SQL = """
WITH w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', ts) AS DATE) AS week FROM device_log),
f AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY user_id),
n AS (SELECT cohort_week, count(*) AS cohort_users FROM f GROUP BY cohort_week),
u AS (SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, count(DISTINCT user_id) AS users
      FROM w JOIN f USING (user_id) GROUP BY 1, 2)
SELECT cohort_week, weeks_later, users, cohort_users, users / cohort_users AS share FROM u JOIN n USING (cohort_week)"""
