"""The review jobs restated as DuckDB SQL over the same tables."""

from logtally.plans.corpus_sql import clean_words_sql

_WHOLE = "overall IN (1.0, 2.0, 3.0, 4.0, 5.0)"
_MEMBERS = "members AS (SELECT DISTINCT asin, unnest(categories) AS category FROM product_meta)"

LOAD_REVIEWS_SQL = f"""
SELECT reviewerID, asin, reviewerName, helpful, reviewText, overall, summary, unixReviewTime, reviewTime
FROM reviews WHERE {_WHOLE}"""


def _best_items(category_filter: str) -> str:
    return f"""
WITH stats AS (
  SELECT asin, count(*) AS review_count, coalesce(sum(overall), 0) / count(*) AS avg_rating
  FROM reviews GROUP BY asin HAVING count(*) >= 100),
rows_ AS (
  SELECT unnest(m.categories) AS category, m.asin, m.title, s.review_count, s.avg_rating
  FROM product_meta m JOIN stats s ON m.asin = s.asin),
r AS (
  SELECT *, row_number() OVER (PARTITION BY category
                               ORDER BY avg_rating DESC, review_count DESC, asin, title ASC NULLS FIRST) AS rn
  FROM rows_ WHERE category IS NOT NULL {category_filter})
SELECT category, asin, title, review_count, avg_rating FROM r WHERE rn = 1"""


BEST_ITEM_PER_CATEGORY_SQL = _best_items(
    "AND category IN ('CDs & Vinyl', 'Movies & TV', 'Toys & Games', 'Video Games')"
)

BEST_ITEM_ALL_CATEGORIES_SQL = _best_items("")

def _top_words_by_rating_sql(text_col: str, k: int) -> str:
    return f"""
WITH sw AS (SELECT list(word) AS l FROM stop_words),
w AS (SELECT CAST(overall AS INTEGER) AS rating, unnest({clean_words_sql(text_col)}) AS word
      FROM reviews, sw WHERE {_WHOLE}),
c AS (SELECT rating, word, count(*) AS cnt FROM w GROUP BY 1, 2),
r AS (SELECT rating, CAST(row_number() OVER (PARTITION BY rating ORDER BY cnt DESC, word) AS INTEGER) AS rank,
             word, cnt FROM c)
SELECT * FROM r WHERE rank <= {k}"""


TOP_WORDS_BY_RATING_SQL = _top_words_by_rating_sql("reviewText", 500)

REVIEW_SUMMARY_TOP_WORDS_SQL = _top_words_by_rating_sql("summary", 500)

RATING_STATS_SQL = """
SELECT asin, count(*) AS review_count, coalesce(sum(overall), 0) / count(*) AS avg_rating FROM reviews GROUP BY asin"""

CATEGORY_RATING_SUMMARY_SQL = f"""
WITH {_MEMBERS},
per_item AS (SELECT asin, count(*) AS n, coalesce(sum(overall), 0) AS s FROM reviews GROUP BY asin)
SELECT category, count(*) AS items, CAST(sum(n) AS BIGINT) AS reviews, sum(s) / sum(n) AS avg_rating
FROM members JOIN per_item USING (asin) WHERE category IS NOT NULL GROUP BY category"""

RATING_DISTRIBUTION_BY_CATEGORY_SQL = f"""
WITH {_MEMBERS}
SELECT category, overall, count(*) AS reviews
FROM members JOIN reviews USING (asin) WHERE category IS NOT NULL GROUP BY 1, 2"""

REVIEWER_ACTIVITY_SQL = """
SELECT reviewerID, count(*) AS reviews, count(DISTINCT asin) AS items, avg(overall) AS avg_rating,
       CAST(epoch_ms(min(unixReviewTime) * 1000) AS DATE) AS first_day,
       CAST(epoch_ms(max(unixReviewTime) * 1000) AS DATE) AS last_day
FROM reviews GROUP BY reviewerID"""

UPSERT_LATEST_REVIEWS_SQL = """
SELECT reviewerID, asin, reviewerName, helpful, reviewText, overall, summary, unixReviewTime, reviewTime
FROM (
  SELECT *, row_number() OVER (PARTITION BY reviewerID, asin
        ORDER BY unixReviewTime DESC, overall DESC NULLS LAST, reviewText DESC NULLS LAST,
                 summary DESC NULLS LAST, reviewerName DESC NULLS LAST, reviewTime DESC NULLS LAST) AS rn
  FROM reviews)
WHERE rn = 1"""

DUPLICATE_PRODUCT_META_SQL = """
SELECT asin, count(*) AS meta_rows, count(DISTINCT title) AS titles FROM product_meta GROUP BY asin HAVING count(*) > 1"""

HELPFULNESS_BY_RATING_SQL = """
WITH g AS (SELECT overall, count(*) AS reviews, CAST(coalesce(sum(helpful[1]), 0) AS BIGINT) AS helpful_votes,
                  CAST(coalesce(sum(helpful[2]), 0) AS BIGINT) AS total_votes FROM reviews GROUP BY overall)
SELECT *, CASE WHEN total_votes = 0 THEN NULL ELSE helpful_votes / total_votes END AS ratio FROM g"""

REVIEW_LENGTH_BY_RATING_SQL = f"""
WITH sw AS (SELECT list(word) AS l FROM stop_words),
w AS (SELECT CAST(overall AS INTEGER) AS rating, len({clean_words_sql('reviewText')}) AS words
      FROM reviews, sw WHERE {_WHOLE})
SELECT rating, count(*) AS reviews, avg(words) AS avg_words, CAST(max(words) AS BIGINT) AS max_words
FROM w GROUP BY rating"""

TOP_WORDS_BY_CATEGORY_SQL = f"""
WITH sw AS (SELECT list(word) AS l FROM stop_words),
{_MEMBERS},
w AS (SELECT asin, unnest({clean_words_sql('reviewText')}) AS word FROM reviews, sw),
c AS (SELECT category, word, count(*) AS cnt FROM members JOIN w USING (asin)
      WHERE category IS NOT NULL GROUP BY 1, 2),
r AS (SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY cnt DESC, word) AS INTEGER) AS rank,
             word, cnt FROM c)
SELECT * FROM r WHERE rank <= 50"""

WORD_RATING_ASSOCIATION_SQL = f"""
WITH sw AS (SELECT list(word) AS l FROM stop_words),
w AS (SELECT overall, unnest({clean_words_sql('reviewText')}) AS word FROM reviews, sw WHERE {_WHOLE})
SELECT word, count(*) AS occurrences, avg(overall) AS avg_rating FROM w GROUP BY word HAVING count(*) >= 100"""

REVIEWED_ITEMS_WITHOUT_META_SQL = """
SELECT asin, count(*) AS reviews FROM reviews
WHERE asin NOT IN (SELECT asin FROM product_meta) GROUP BY asin"""

CLEAN_REVIEW_TEXTS_SQL = f"""
WITH sw AS (SELECT list(word) AS l FROM stop_words)
SELECT reviewerID, asin, overall, unixReviewTime, array_to_string({clean_words_sql('reviewText')}, ' ') AS clean_text
FROM reviews, sw"""

REVIEWER_RATING_TREND_SQL = """
WITH r AS (SELECT reviewerID, CAST(floor(unixReviewTime / 86400) AS BIGINT) AS x, overall AS y
           FROM reviews WHERE overall IS NOT NULL),
s AS (SELECT reviewerID, count(*) AS reviews, CAST(sum(x) AS DOUBLE) AS sx, CAST(sum(x * x) AS DOUBLE) AS sxx,
             sum(y) AS sy, sum(x * y) AS sxy, min(x) AS first_x, max(x) AS last_x
      FROM r GROUP BY reviewerID HAVING count(*) >= 20)
SELECT reviewerID, reviews,
       CAST(DATE '1970-01-01' + CAST(first_x AS INTEGER) AS DATE) AS first_day,
       CAST(DATE '1970-01-01' + CAST(last_x AS INTEGER) AS DATE) AS last_day,
       sy / CAST(reviews AS DOUBLE) AS mean_rating,
       CASE WHEN CAST(reviews AS DOUBLE) * sxx - sx * sx <> 0
            THEN (CAST(reviews AS DOUBLE) * sxy - sx * sy) / (CAST(reviews AS DOUBLE) * sxx - sx * sx) * 365.0 END
         AS stars_per_year
FROM s"""
