"""The jobs on posts restated as DuckDB SQL over the same tables."""

from logtally.plans.corpus_sql import clean_words_sql

_POSTS = "p AS (SELECT post_id, any_value(author) AS author, any_value(text) AS text, CAST(any_value(posted_at) AS DATE) AS day FROM posts GROUP BY post_id)"


def _name(column: str) -> str:
    return f"array_to_string(regexp_extract_all(translate({column}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z0-9_]+'), ' ')"


BRAND_MENTIONS_SQL = f"""
WITH {_POSTS},
b AS (SELECT DISTINCT {_name('brand')} AS brand FROM product_meta WHERE brand IS NOT NULL),
t AS (SELECT day, translate(author, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS author, {_name('text')} AS text FROM p)
SELECT brand, day, count(*) AS posts, count(DISTINCT author) AS authors
FROM t JOIN b ON b.brand <> '' AND contains(' ' || t.text || ' ', ' ' || b.brand || ' ')
GROUP BY brand, day"""

TRENDING_WORDS_SQL = f"""
WITH sw AS (SELECT list(word) AS l FROM stop_words), {_POSTS},
w AS (SELECT DISTINCT post_id, day, unnest({clean_words_sql('text')}) AS word FROM p, sw),
c AS (SELECT day, word, count(*) AS posts FROM w GROUP BY ALL),
d AS (SELECT day, count(*) AS n FROM p GROUP BY day),
t AS (SELECT d.day, d.n, sum(o.n) AS n_before FROM d JOIN d AS o ON o.day BETWEEN d.day - 7 AND d.day - 1 GROUP BY ALL),
x AS (SELECT c.day, c.word, c.posts, t.n, t.n_before, coalesce(sum(o.posts), 0) AS posts_before
      FROM c JOIN t ON t.day = c.day LEFT JOIN c AS o ON o.word = c.word AND o.day BETWEEN c.day - 7 AND c.day - 1 GROUP BY ALL),
e AS (SELECT *, CAST(posts_before * n AS DOUBLE) / n_before AS expected FROM x WHERE posts * n_before > posts_before * n),
s AS (SELECT *, round((posts - expected) / sqrt(expected + 1), 6) AS score FROM e),
r AS (SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY score DESC, word) AS INTEGER) AS rank, word, posts, expected, score FROM s)
SELECT * FROM r WHERE rank <= 10"""
