"""The corpus word jobs restated as DuckDB SQL over the same tables.

Each statement is an independent, literal reading of what its job returns:
it splits first and cleans every token on its own, where the Spark jobs clean
the whole text before splitting.  The tests compare the two.
"""

# Python's str.split() whitespace and java.util.StringTokenizer's, as RE2 classes.
UNICODE_SPLIT = r"[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"
ASCII_SPLIT = r"[ \t\n\r\f]+"


def clean_words_sql(expr: str, split: str = UNICODE_SPLIT) -> str:
    """DuckDB list expression of the clean words of ``expr``; needs ``sw.l``."""
    tokens = f"string_split_regex(coalesce({expr}, ''), '{split}')"
    letters = f"list_transform({tokens}, lambda x: lower(regexp_replace(x, '[^a-zA-Z'']', '', 'g')))"
    first = f"list_filter({letters}, lambda x: x <> '' AND NOT list_contains(sw.l, x))"
    stripped = f"list_transform({first}, lambda x: replace(x, '''', ''))"
    return f"list_filter({stripped}, lambda x: x <> '' AND NOT list_contains(sw.l, x))"


def _words_of_lines(split: str = UNICODE_SPLIT) -> str:
    return f"""
WITH sw AS (SELECT list(word) AS l FROM stop_words),
lines AS (SELECT corpus, file_name, {clean_words_sql('text', split)} AS words FROM text_lines, sw),
w AS (SELECT corpus, file_name, unnest(words) AS word FROM lines)
"""


WORD_COUNT_SQL = _words_of_lines(ASCII_SPLIT) + "SELECT word, count(*) AS cnt FROM w GROUP BY word"

FREQUENT_WORDS_SQL = _words_of_lines(ASCII_SPLIT) + """,
c AS (SELECT word, count(*) AS cnt FROM w GROUP BY word HAVING count(*) >= 11),
r AS (SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS rank, word, cnt FROM c)
SELECT rank, word, cnt FROM r WHERE rank <= 2000"""

TOP_WORDS_SQL = _words_of_lines() + """,
c AS (SELECT word, count(*) AS cnt FROM w GROUP BY word),
r AS (SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS rank, word, cnt FROM c)
SELECT rank, word, cnt FROM r WHERE rank <= 2000"""

WORD_COUNT_FROM_TOKENS_SQL = _words_of_lines() + "SELECT word, count(*) AS cnt FROM w GROUP BY word"

WORD_COUNT_BY_CORPUS_SQL = _words_of_lines() + "SELECT corpus, word, count(*) AS cnt FROM w GROUP BY corpus, word"

RAW_TOKEN_COUNTS_SQL = f"""
WITH t AS (SELECT unnest(string_split_regex(text, '{UNICODE_SPLIT}')) AS token FROM text_lines)
SELECT token, count(*) AS cnt FROM t WHERE token <> '' GROUP BY token"""

WORD_BIGRAM_COUNTS_SQL = f"""
WITH sw AS (SELECT list(word) AS l FROM stop_words),
lines AS (SELECT {clean_words_sql('text')} AS words FROM text_lines, sw),
p AS (SELECT unnest(list_transform(range(1, len(words)), lambda i: {{'first': words[i], 'second': words[i + 1]}})) AS p FROM lines),
c AS (SELECT p['first'] AS first, p['second'] AS second, count(*) AS cnt FROM p GROUP BY 1, 2),
r AS (SELECT CAST(row_number() OVER (ORDER BY cnt DESC, first, second) AS INTEGER) AS rank, first, second, cnt FROM c)
SELECT rank, first, second, cnt FROM r WHERE rank <= 1000"""

WORD_DOCUMENT_FREQUENCY_SQL = _words_of_lines() + """
SELECT word, count(DISTINCT file_name) AS files, count(*) AS cnt FROM w GROUP BY word"""

CORPUS_TOP_TERMS_TFIDF_SQL = _words_of_lines() + """,
c AS (SELECT corpus, word, count(*) AS cnt FROM w GROUP BY corpus, word),
tot AS (SELECT corpus, sum(cnt) AS total FROM c GROUP BY corpus),
n AS (SELECT count(*) AS n FROM tot),
df AS (SELECT word, count(*) AS df FROM c GROUP BY word),
s AS (
  SELECT c.corpus, c.word, (c.cnt / tot.total) * ln(n.n / df.df) AS score
  FROM c JOIN tot USING (corpus) JOIN df USING (word), n
  WHERE df.df < n.n),
r AS (SELECT corpus, CAST(row_number() OVER (PARTITION BY corpus ORDER BY score DESC, word) AS INTEGER) AS rank, word, score
      FROM s WHERE score > 0)
SELECT corpus, rank, word, score FROM r WHERE rank <= 20"""

STOP_WORD_SHARE_BY_CORPUS_SQL = f"""
WITH sw AS (SELECT list(word) AS l FROM stop_words),
t AS (SELECT corpus, unnest(string_split_regex(text, '{UNICODE_SPLIT}')) AS token FROM text_lines),
k AS (SELECT corpus, lower(regexp_replace(token, '[^a-zA-Z'']', '', 'g')) AS letters FROM t WHERE token <> ''),
f AS (SELECT corpus, list_contains(sw.l, letters) OR list_contains(sw.l, replace(letters, '''', '')) AS is_stop FROM k, sw),
g AS (SELECT corpus, count(*) AS tokens, count(*) FILTER (WHERE is_stop) AS stop_tokens FROM f GROUP BY corpus)
SELECT corpus, tokens, stop_tokens, CASE WHEN tokens = 0 THEN NULL ELSE stop_tokens / tokens END AS share FROM g"""

LINE_STATS_BY_FILE_SQL = f"""
WITH sw AS (SELECT list(word) AS l FROM stop_words),
lines AS (
  SELECT file_name, corpus, text,
         regexp_full_match(text, '{UNICODE_SPLIT[:-1]}*') AS blank,
         len({clean_words_sql('text')}) AS words
  FROM text_lines, sw)
SELECT file_name, max(corpus) AS corpus, count(*) AS lines, count(*) FILTER (WHERE blank) AS blank_lines,
       CAST(sum(words) AS BIGINT) AS words, CAST(max(length(text)) AS INTEGER) AS max_chars
FROM lines GROUP BY file_name"""

CORPUS_VOCABULARY_GROWTH_SQL = f"""
WITH sw AS (SELECT list(word) AS l FROM stop_words),
pos AS (SELECT corpus, text, row_number() OVER (PARTITION BY corpus ORDER BY file_name, line_no) AS p,
               count(*) OVER (PARTITION BY corpus) AS n FROM text_lines),
w AS (SELECT corpus, p, n, unnest({clean_words_sql('text')}) AS word FROM pos, sw),
f AS (SELECT corpus, word, min(p) AS p, any_value(n) AS n FROM w GROUP BY 1, 2),
s AS (SELECT corpus, (10 * p + n - 1) // n AS step, count(*) AS c FROM f GROUP BY 1, 2),
g AS (SELECT corpus, n, unnest(range(1, 11)) AS step FROM (SELECT DISTINCT corpus, n FROM pos))
SELECT g.corpus, CAST(g.step AS INTEGER) AS step, CAST((g.n * g.step) // 10 AS BIGINT) AS lines,
       CAST(sum(coalesce(s.c, 0)) OVER (PARTITION BY g.corpus ORDER BY g.step) AS BIGINT) AS distinct_words
FROM g LEFT JOIN s ON g.corpus = s.corpus AND g.step = s.step"""

SPELLING_SUGGESTIONS_SQL = _words_of_lines() + """,
c AS (SELECT word, count(*) AS cnt FROM w GROUP BY word),
s AS (SELECT c.word, c.cnt, v.word AS suggestion, v.cnt AS suggestion_cnt,
             row_number() OVER (PARTITION BY c.word ORDER BY v.cnt DESC, v.word) AS place
      FROM c JOIN c AS v ON v.cnt >= 50 * c.cnt AND length(c.word) >= 5 AND damerau_levenshtein(c.word, v.word) = 1)
SELECT word, cnt, suggestion, suggestion_cnt FROM s WHERE place = 1"""
