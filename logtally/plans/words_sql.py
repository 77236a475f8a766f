"""Independent statements, in DuckDB SQL, of the word-count and queue reports."""

TOKENS_CTE = r"""
sp AS (
  SELECT line_id, arrival_ts,
         CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS t
  FROM word_lines
),
tok AS (
  SELECT line_id, arrival_ts, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS pos, unnest(t) AS word FROM sp
)
"""


def _with(body: str) -> str:
    return "WITH " + TOKENS_CTE + body


TOKENS_SQL = _with("SELECT line_id, pos, word FROM tok")

SOCKET_WORD_COUNT_SQL = _with("""
SELECT make_timestamp((epoch_us(arrival_ts) // 5000000) * 5000000) AS batch_start, word,
       count(*)::BIGINT AS count
FROM tok GROUP BY ALL""")

BLACKLIST_WORD_COUNT_SQL = _with("""
SELECT make_timestamp((epoch_us(arrival_ts) // 5000000) * 5000000) AS batch_start, word,
       count(*)::BIGINT AS count
FROM tok WHERE word NOT IN (SELECT word FROM blocked_words) GROUP BY ALL""")

RUNNING_WORD_TOTALS_SQL = _with("SELECT word, count(*)::BIGINT AS total FROM tok GROUP BY word")

TOP_WORDS_SQL = _with("""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY total DESC, word COLLATE "binary")::INTEGER AS rank, word, total
  FROM (SELECT word, count(*)::BIGINT AS total FROM tok GROUP BY word)) WHERE rank <= 10""")

RUNNING_TOTAL_PER_RECORD_SQL = _with("""
SELECT line_id, pos, word,
       count(*) OVER (PARTITION BY word ORDER BY arrival_ts, line_id, pos
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS total
FROM tok""")

WINDOWED_WORD_COUNT_SQL = _with("""
SELECT make_timestamp((epoch_us(arrival_ts) // 10000000) * 10000000) AS window_start,
       make_timestamp((epoch_us(arrival_ts) // 10000000) * 10000000 + 10000000) AS window_end,
       word, count(*)::BIGINT AS count
FROM tok GROUP BY ALL""")

SLIDING_WORD_COUNT_SQL = _with("""
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end,
       word, count(*)::BIGINT AS count
FROM (SELECT word, (epoch_us(arrival_ts) // 2000000) * 2000000 - k * 2000000 AS ws
      FROM tok, range(0, 5) r(k))
GROUP BY ALL""")

QUEUE_NUMBER_COUNT_SQL = """
SELECT make_timestamp((epoch_us(queued_at) // 5000000) * 5000000) AS batch_start, value,
       count(*)::BIGINT AS count
FROM queued_numbers GROUP BY ALL"""

QUEUE_SLICE_COUNT_SQL = """
SELECT slice_id, value, count(*)::BIGINT AS count FROM queued_numbers GROUP BY ALL"""
