"""Independent statements, in DuckDB SQL, of the topic-position jobs."""

RESUME_FROM_OFFSETS_SQL = """
WITH rec AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "key", "value", "timestamp"
  FROM (SELECT * FROM recharge_topic UNION ALL SELECT * FROM click_topic)
), sv AS (SELECT topic, partid, max("offset") AS so FROM saved_offsets GROUP BY ALL)
SELECT r.topic, r."partition", r."offset", r."key", r."value", r."timestamp"
FROM rec r LEFT JOIN sv ON sv.topic = r.topic AND sv.partid = r."partition"
WHERE sv.so IS NULL OR r."offset" >= sv.so
"""

OFFSET_RANGES_SQL = """
SELECT make_timestamp((epoch_us("timestamp") // 5000000000) * 5000000000) AS batch_start, topic, "partition",
       min("offset") AS from_offset, max("offset") + 1 AS until_offset, count(DISTINCT "offset")::BIGINT AS records
FROM recharge_topic GROUP BY ALL
"""

OFFSET_STORE_MERGE_SQL = """
WITH nx AS (SELECT topic, "partition" AS partid, max("offset") + 1 AS nxt FROM recharge_topic GROUP BY ALL),
sv AS (SELECT topic, partid, max("offset") AS so FROM saved_offsets WHERE topic = 'recharge' GROUP BY ALL)
SELECT DISTINCT topic, partid, "offset" FROM saved_offsets WHERE topic <> 'recharge'
UNION ALL
SELECT coalesce(sv.topic, nx.topic) AS topic, coalesce(sv.partid, nx.partid) AS partid,
       greatest(sv.so, nx.nxt) AS "offset"
FROM sv FULL JOIN nx ON sv.topic = nx.topic AND sv.partid = nx.partid
"""

DECODE_TOPIC_RECORDS_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset",
       CASE WHEN "key" IS NULL THEN NULL ELSE decode("key") END AS "key",
       CASE WHEN "value" IS NULL THEN NULL ELSE decode("value") END AS "value", "timestamp"
FROM (SELECT * FROM recharge_topic UNION ALL SELECT * FROM click_topic UNION ALL SELECT * FROM order_topic)
"""
