"""Plain-SQL statements of what the word queries return (DuckDB dialect).

Words are split with the same rule as the Spark operators (split at every
U+0020, trailing empty pieces dropped), written independently in SQL.  Tests
run these in DuckDB over ``text_lines`` and compare.  The approximate queries
have no exact statement; their tests check the stated error bounds instead.
"""

WORDS = """
w AS (
  SELECT "timestamp",
         unnest(CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(value, ' '), ' ') END) AS word
  FROM text_lines
)
"""


def _bucket(seconds: int) -> str:
    us = seconds * 1_000_000
    return f'CAST(floor(epoch_us("timestamp") / {us}) AS BIGINT) * {seconds}'


WORD_COUNT = "WITH " + WORDS + 'SELECT word, count(*) AS "count" FROM w GROUP BY word'

TOP_WORDS = "WITH " + WORDS + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, word) AS INTEGER) AS "rank", word, count(*) AS "count"
FROM w GROUP BY word ORDER BY count(*) DESC, word LIMIT 20
"""

SOCKET_WORD_COUNT_STREAM = "WITH " + WORDS + f"""
SELECT make_timestamp(s * 1000000) AS batch_start, '(' || word || ',' || n || ')' AS line
FROM (SELECT {_bucket(60)} AS s, word, count(*) AS n FROM w GROUP BY 1, 2)
"""

TOP_WORDS_PER_MINUTE = "WITH " + WORDS + f"""
SELECT make_timestamp(s * 1000000) AS batch_start, "rank", word, n AS "count" FROM (
  SELECT s, word, n, CAST(row_number() OVER (PARTITION BY s ORDER BY n DESC, word) AS INTEGER) AS "rank"
  FROM (SELECT {_bucket(60)} AS s, word, count(*) AS n FROM w GROUP BY 1, 2)) WHERE "rank" <= 3
"""

STREAM_TUMBLING_WORD_COUNT = "WITH " + WORDS + f"""
SELECT make_timestamp(s * 1000000) AS window_start, make_timestamp((s + 60) * 1000000) AS window_end,
       word, n AS "count"
FROM (SELECT {_bucket(60)} AS s, word, count(*) AS n FROM w GROUP BY 1, 2)
"""

STREAM_SLIDING_WORD_COUNT = "WITH " + WORDS + f"""
, panes AS (SELECT {_bucket(2)} AS p, word, count(*) AS n FROM w GROUP BY 1, 2)
SELECT make_timestamp(s * 1000000) AS window_start, make_timestamp((s + 600) * 1000000) AS window_end,
       word, sum(n) AS "count"
FROM (SELECT p - 2 * k AS s, word, n FROM panes, range(300) AS r(k))
GROUP BY s, word
"""

# Runs of sliding windows in which a word is frequent and has tripled within ten minutes.
STREAM_WORD_SURGES = """
WITH c AS (""" + STREAM_SLIDING_WORD_COUNT + """),
hot AS (
  SELECT c.word, c.window_start AS s, c.count AS n FROM c
  LEFT JOIN c b ON b.word = c.word AND b.window_start = c.window_start - INTERVAL 10 MINUTE
  WHERE c.count >= 10 AND c.count >= 3 * coalesce(b.count, 0)),
runs AS (SELECT *, epoch(s) - 2 * row_number() OVER (PARTITION BY word ORDER BY s) AS run FROM hot)
SELECT word, min(s) AS first_start, max(s) AS last_start, max(n) AS peak FROM runs GROUP BY word, run
"""
