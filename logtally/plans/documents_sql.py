"""The text-object jobs restated as DuckDB SQL over the same tables."""

from logtally.plans.corpus_sql import UNICODE_SPLIT, clean_words_sql

_CURRENT = """
WITH sw AS (SELECT list(word) AS l FROM stop_words),
cur AS (
  SELECT key, body FROM (
    SELECT key, body, row_number() OVER (PARTITION BY key ORDER BY arrived_at DESC, sequencer DESC) AS rn
    FROM tweet_files)
  WHERE rn = 1)
"""

CLEAN_DOCUMENTS_SQL = _CURRENT + f"SELECT key, array_to_string({clean_words_sql('body')}, ' ') AS text FROM cur, sw"

CLEANED_WORD_COUNT_SQL = _CURRENT + f""",
d AS (SELECT array_to_string({clean_words_sql('body')}, ' ') AS text FROM cur, sw),
w AS (SELECT unnest(string_split(text, ' ')) AS word FROM d),
c AS (SELECT word, count(*) AS cnt FROM w WHERE word <> '' GROUP BY word)
SELECT row_number() OVER (ORDER BY cnt DESC, word) AS rank, word, cnt FROM c"""

DOCUMENT_STATS_SQL = _CURRENT + f""",
f AS (SELECT key, body, length(body) - length(replace(body, chr(10), '')) AS feeds FROM cur)
SELECT key,
       CAST(length(body) AS BIGINT) AS chars,
       CAST(CASE WHEN body = '' THEN 0 WHEN suffix(body, chr(10)) THEN feeds ELSE feeds + 1 END AS BIGINT) AS lines,
       CAST(len(list_filter(string_split_regex(body, '{UNICODE_SPLIT}'), lambda x: x <> '')) AS BIGINT) AS tokens,
       CAST(len({clean_words_sql('body')}) AS BIGINT) AS words
FROM f, sw"""

MERGED_CORPUS_WORD_COUNT_SQL = _CURRENT + f""",
m AS (SELECT text FROM text_lines UNION ALL SELECT body FROM cur UNION ALL SELECT reviewText FROM reviews),
w AS (SELECT unnest({clean_words_sql('text')}) AS word FROM m, sw)
SELECT word, count(*) AS cnt FROM w GROUP BY word"""
