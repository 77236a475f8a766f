"""Independent statements, in DuckDB SQL, of the ad-click and order reports."""

CLICKS_CTE = r"""
rec AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp",
         CASE WHEN "value" IS NULL THEN NULL ELSE decode("value") END AS txt
  FROM click_topic
),
tok AS (
  SELECT *, CASE WHEN txt IS NULL THEN NULL
                 WHEN txt = '' THEN ['']
                 WHEN rtrim(txt, ' ') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(txt, ' '), ' ') END AS t
  FROM rec
),
clk AS (
  SELECT topic, "partition", "offset", "timestamp", CAST(t[1] AS BIGINT) AS ts_ms,
         CAST(DATE '1970-01-01' + CAST(floor(CAST(t[1] AS BIGINT) / 86400000.0) AS INTEGER) AS VARCHAR) AS date,
         t[2] AS province, t[3] AS city, t[4] AS user_id, t[5] AS ad
  FROM tok
  WHERE len(t) >= 5 AND regexp_matches(t[1], '^-?[0-9]+$') AND try_cast(t[1] AS BIGINT) IS NOT NULL
)
"""


def _with(body: str) -> str:
    return "WITH " + CLICKS_CTE + body


PARSED_CLICKS_SQL = _with("""
SELECT topic, "partition", "offset", ts_ms, date, province, city, user_id, ad FROM clk""")

RUNNING_CLICKS_SQL = _with("""
SELECT date, province, city, ad, count(*)::BIGINT AS clicks FROM clk GROUP BY ALL""")

TOP_ADS_SQL = _with("""
SELECT date, province, ad, clicks, rank FROM (
  SELECT date, province, ad, clicks,
         row_number() OVER (PARTITION BY date, province ORDER BY clicks DESC, ad COLLATE "binary")::INTEGER AS rank
  FROM (SELECT date, province, ad, count(*)::BIGINT AS clicks FROM clk GROUP BY ALL))
WHERE rank <= 3""")

TOP_ADS_LIST_SQL = _with("""
SELECT date, province, list({'ad': ad, 'clicks': clicks} ORDER BY rank) AS top_ads FROM (
  SELECT date, province, ad, clicks,
         row_number() OVER (PARTITION BY date, province ORDER BY clicks DESC, ad COLLATE "binary") AS rank
  FROM (SELECT date, province, ad, count(*)::BIGINT AS clicks FROM clk GROUP BY ALL))
WHERE rank <= 3 GROUP BY date, province""")

BATCH_AD_COUNTS_SQL = _with("""
SELECT make_timestamp((epoch_us("timestamp") // 5000000) * 5000000) AS batch_start, date, province, ad,
       count(*)::BIGINT AS clicks
FROM clk GROUP BY ALL""")

DAILY_UNIQUE_USERS_SQL = _with("""
SELECT date, ad, count(*)::BIGINT AS clicks, count(DISTINCT user_id)::BIGINT AS users FROM clk GROUP BY ALL""")

USER_BLACKLIST_SQL = _with("""
SELECT date, user_id, ad, count(*)::BIGINT AS clicks FROM clk GROUP BY ALL HAVING count(*) > 20""")

CLICKS_WITHOUT_BLACKLISTED_SQL = _with("""
SELECT date, province, city, ad, count(*)::BIGINT AS clicks FROM clk c
WHERE NOT EXISTS (
  SELECT 1 FROM (SELECT date, user_id FROM clk GROUP BY date, user_id, ad HAVING count(*) > 20) b
  WHERE b.date = c.date AND b.user_id = c.user_id)
GROUP BY ALL""")

WINDOWED_CLICKS_SQL = _with("""
SELECT make_timestamp((ts_ms // 600000) * 600000 * 1000) AS window_start,
       make_timestamp(((ts_ms // 600000) * 600000 + 600000) * 1000) AS window_end,
       ad, count(*)::BIGINT AS clicks
FROM clk GROUP BY ALL""")

AUDIENCE_OVERLAP_SQL = _with(""", seen AS (
  SELECT DISTINCT user_id, ad FROM clk
), sizes AS (
  SELECT ad, count(*)::BIGINT AS users FROM seen GROUP BY ad HAVING count(*) >= 10
), pairs AS (
  SELECT a.ad AS ad_a, b.ad AS ad_b, count(*)::BIGINT AS shared
  FROM seen a JOIN seen b ON a.user_id = b.user_id AND a.ad COLLATE "binary" < b.ad COLLATE "binary" GROUP BY ALL
)
SELECT ad_a, ad_b, a.users AS users_a, b.users AS users_b, shared, shared / (a.users + b.users - shared)::DOUBLE AS overlap
FROM pairs JOIN sizes a ON a.ad = ad_a JOIN sizes b ON b.ad = ad_b""")

STREAM_REPORTS_SQL = _with(""", kept AS (
  SELECT clk.* FROM clk LEFT JOIN (SELECT topic, partid, max("offset") AS saved FROM saved_offsets GROUP BY ALL) s
    ON clk.topic = s.topic AND clk."partition" = s.partid
  WHERE s.saved IS NULL OR clk."offset" >= s.saved
), city AS (
  SELECT date, province, city, ad, count(*)::BIGINT AS clicks FROM kept GROUP BY ALL
), prov AS (
  SELECT date, province, ad, sum(clicks)::BIGINT AS province_clicks FROM city GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY date, province ORDER BY province_clicks DESC, ad COLLATE "binary")::INTEGER AS r FROM prov
)
SELECT c.date, c.province, c.city, c.ad, c.clicks, r.province_clicks, CASE WHEN r.r <= 3 THEN r.r END AS top_rank
FROM city c JOIN ranked r ON c.date IS NOT DISTINCT FROM r.date AND c.province = r.province AND c.ad = r.ad""")

ORDER_UPSERT_SQL = r"""
WITH tok AS (
  SELECT "timestamp", "partition", "offset", decode("value") AS txt FROM order_topic
), sp AS (
  SELECT *, CASE WHEN txt = '' THEN [''] WHEN rtrim(txt, ' ') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(txt, ' '), ' ') END AS t FROM tok
)
SELECT CAST(t[2] AS BIGINT) AS id, arg_max(t[1], ("timestamp", "partition", "offset")) AS name
FROM sp
WHERE len(t) >= 2 AND regexp_matches(t[2], '^[0-9]+$') AND try_cast(t[2] AS BIGINT) IS NOT NULL
GROUP BY 1
"""
