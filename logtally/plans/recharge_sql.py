"""Independent statements, in DuckDB SQL, of the top-up reports.

Each constant states, over the raw tables, what one report returns; the
test suite runs it in DuckDB and compares with the Spark job. The shared
prefix parses the payloads with DuckDB's JSON functions, independently of
the Spark parser.
"""

RECHARGE_PARSED_CTE = r"""
rec AS (
  SELECT DISTINCT ON (topic, "partition", "offset")
         topic, "partition", "offset", "timestamp",
         CASE WHEN "value" IS NULL THEN NULL ELSE decode("value") END AS raw
  FROM recharge_topic
),
chk AS (
  SELECT *, CASE WHEN coalesce(json_valid(raw), false) THEN raw END AS jraw FROM rec
),
obj0 AS (
  SELECT *, coalesce(json_type(jraw) = 'OBJECT', false) AS is_obj FROM chk
),
obj AS (
  SELECT * REPLACE (CASE WHEN is_obj THEN jraw END AS jraw) FROM obj0
),
fld AS (
  SELECT *,
    CASE WHEN is_obj AND json_type(jraw, '$.serviceName') = 'VARCHAR' THEN json_extract_string(jraw, '$.serviceName') END AS sn,
    CASE WHEN is_obj AND json_type(jraw, '$.bussinessRst') = 'VARCHAR' THEN json_extract_string(jraw, '$.bussinessRst') END AS rst,
    CASE WHEN is_obj AND json_type(jraw, '$.requestId') = 'VARCHAR' THEN json_extract_string(jraw, '$.requestId') END AS rid,
    CASE WHEN is_obj AND json_type(jraw, '$.receiveNotifyTime') = 'VARCHAR' THEN json_extract_string(jraw, '$.receiveNotifyTime') END AS nt,
    CASE WHEN is_obj THEN json_type(jraw, '$.chargefee') END AS fee_t,
    CASE WHEN is_obj THEN json_extract_string(jraw, '$.chargefee') END AS fee_s,
    CASE WHEN is_obj THEN json_extract_string(jraw, '$.provinceCode') END AS pc
  FROM obj
),
tim AS (
  SELECT *,
    CASE WHEN regexp_matches(rid, '^[0-9]{17}')
         THEN epoch_ms(try_strptime(substr(rid, 1, 17), '%Y%m%d%H%M%S%g')) END AS req_ms,
    CASE WHEN regexp_matches(nt, '^[0-9]{17}$')
         THEN epoch_ms(try_strptime(nt, '%Y%m%d%H%M%S%g')) END AS note_ms,
    CASE WHEN fee_t = 'VARCHAR' AND regexp_matches(fee_s, '^-?[0-9]+(\.[0-9]+)?$') THEN try_cast(fee_s AS DECIMAL(18,2))
         WHEN fee_t IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN try_cast(fee_s AS DECIMAL(18,2)) END AS fee_v
  FROM fld
),
parsed AS (
  SELECT *,
    CASE WHEN NOT is_obj THEN 'not_json'
         WHEN sn IS NULL OR rst IS NULL THEN 'missing_field'
         WHEN req_ms IS NULL THEN 'bad_request_id'
         WHEN rst = '0000' AND fee_v IS NULL THEN 'bad_fee'
         WHEN rst = '0000' AND lower(sn) = 'rechargenotifyreq' AND note_ms IS NULL THEN 'bad_notify_time'
    END AS reason
  FROM tim
),
valid AS (SELECT * FROM parsed WHERE reason IS NULL),
prov AS (
  SELECT t[1] AS code, arg_max(t[2], line_no) AS name
  FROM (SELECT line_no, string_split(rtrim(line, ' '), ' ') AS t FROM province_lines
        WHERE rtrim(line, ' ') <> '')
  WHERE len(t) >= 2 GROUP BY 1
),
meas AS (
  SELECT v.topic, v."partition", v."offset", v."timestamp", v.rid AS request_id, v.req_ms,
         substr(v.rid, 1, 8) AS day, substr(v.rid, 1, 10) AS hour, substr(v.rid, 1, 12) AS minute,
         coalesce(p.name, '未知') AS province,
         CASE WHEN v.rst = '0000' THEN 1 ELSE 0 END AS success,
         CASE WHEN v.rst = '0000' THEN v.fee_v ELSE 0 END::DECIMAL(18,2) AS fee,
         CASE WHEN v.rst = '0000' THEN v.note_ms - v.req_ms ELSE 0 END::BIGINT AS latency_ms,
         CASE WHEN (CASE WHEN v.rst = '0000' THEN v.fee_v ELSE 0 END) <> 0 THEN 1 ELSE 0 END AS paid
  FROM valid v LEFT JOIN prov p ON v.pc = p.code
  WHERE lower(v.sn) = 'rechargenotifyreq'
),
reqs AS (
  SELECT v.*, substr(v.rid, 1, 8) AS day, coalesce(p.name, '未知') AS province
  FROM valid v LEFT JOIN prov p ON v.pc = p.code
  WHERE lower(v.sn) = 'sendrechargereq'
)
"""


def _with(body: str) -> str:
    return "WITH " + RECHARGE_PARSED_CTE + body


PARSED_RECHARGE_SQL = _with("""
SELECT topic, "partition", "offset", sn AS service_name, rst AS result,
       CASE WHEN rst = '0000' THEN fee_v END AS charge_fee, rid AS request_id,
       nt AS notify_time, pc AS province_code
FROM valid""")

RECHARGE_MEASURES_SQL = _with("""
SELECT topic, "partition", "offset", day, hour, minute, province, success, fee, latency_ms, paid FROM meas""")

PROVINCE_NAMES_SQL = _with("SELECT code, name FROM prov")

REJECTS_BY_DAY_SQL = _with("""
SELECT (DATE '1970-01-01' + CAST(epoch_us("timestamp") // 86400000000 AS INTEGER)) AS day,
       reason, count(*)::BIGINT AS records
FROM parsed WHERE reason IS NOT NULL GROUP BY 1, 2""")

DAILY_OVERVIEW_SQL = _with("""
SELECT day, count(*)::BIGINT AS total, sum(fee)::DECIMAL(18,2) AS money,
       sum(success)::BIGINT AS success, sum(latency_ms)::BIGINT AS time_ms
FROM meas GROUP BY day""")

DAILY_PROVINCE_OVERVIEW_SQL = _with("""
SELECT day, province, count(*)::BIGINT AS total, sum(success)::BIGINT AS success,
       sum(fee)::DECIMAL(18,2) AS money, sum(paid)::BIGINT AS paid_count,
       sum(latency_ms)::BIGINT AS time_ms
FROM meas GROUP BY day, province""")

HOURLY_PROVINCE_FAILURES_SQL = _with("""
SELECT hour, province, (count(*) - sum(success))::BIGINT AS failures FROM meas GROUP BY hour, province""")

PROVINCE_SUCCESS_RATE_SQL = _with("""
SELECT province, count(*)::BIGINT AS total,
       round(sum(success)::DOUBLE / count(*)::DOUBLE * 100, 1) AS success_rate
FROM meas GROUP BY province""")

TOP_PROVINCES_SQL = _with("""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY total DESC, province COLLATE "binary" ASC)::INTEGER AS rank,
         province, total, success_rate
  FROM (SELECT province, count(*)::BIGINT AS total,
               round(sum(success)::DOUBLE / count(*)::DOUBLE * 100, 1) AS success_rate
        FROM meas GROUP BY province)
) WHERE rank <= 10""")

MINUTE_RECHARGE_SQL = _with("""
SELECT minute, sum(paid)::BIGINT AS paid_count, sum(fee)::DECIMAL(18,2) AS money FROM meas GROUP BY minute""")

HOURLY_RECHARGE_SQL = _with("""
SELECT hour, sum(paid)::BIGINT AS paid_count, sum(fee)::DECIMAL(18,2) AS money FROM meas GROUP BY hour""")

BATCH_PROVINCE_SUCCESS_LOG_SQL = _with("""
SELECT make_timestamp((epoch_us("timestamp") // 5000000000) * 5000000000) AS batch_start, province,
       count(*)::BIGINT AS total, round(sum(success)::DOUBLE / count(*)::DOUBLE * 100, 1) AS success_rate
FROM meas GROUP BY 1, 2""")

BATCH_HOURLY_RECHARGE_LOG_SQL = _with("""
SELECT make_timestamp((epoch_us("timestamp") // 5000000000) * 5000000000) AS batch_start, hour,
       sum(paid)::BIGINT AS paid_count, sum(fee)::DECIMAL(18,2) AS money
FROM meas GROUP BY 1, 2""")

DAILY_REQUEST_FAILURES_SQL = _with("""
SELECT '20260315' AS day, province, count(*) FILTER (WHERE rst <> '0000')::BIGINT AS failures,
       round((count(*) FILTER (WHERE rst <> '0000'))::DOUBLE / count(*)::DOUBLE * 100, 2) AS fail_rate
FROM reqs WHERE starts_with(rid, '20260315') GROUP BY province""")

ALL_DAYS_REQUEST_FAILURES_SQL = _with("""
SELECT day, province, count(*) FILTER (WHERE rst <> '0000')::BIGINT AS failures,
       round((count(*) FILTER (WHERE rst <> '0000'))::DOUBLE / count(*)::DOUBLE * 100, 2) AS fail_rate
FROM reqs GROUP BY day, province""")

LATE_RECHARGE_RECORDS_SQL = _with("""
SELECT day, count(*)::BIGINT AS total,
       count(*) FILTER (WHERE epoch_us("timestamp") // 1000 - req_ms > 3600000)::BIGINT AS late,
       max(epoch_us("timestamp") // 1000 - req_ms)::BIGINT AS max_lateness_ms
FROM meas GROUP BY day""")

SLIDING_RECHARGE_MONEY_SQL = _with("""
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 3600000) * 1000) AS window_end,
       count(*)::BIGINT AS total, sum(paid)::BIGINT AS paid_count, sum(fee)::DECIMAL(18,2) AS money
FROM (SELECT m.*, (m.req_ms // 300000) * 300000 - k * 300000 AS ws
      FROM meas m, range(0, 12) r(k))
GROUP BY ws""")

DAILY_OVERVIEW_DEDUP_SQL = _with("""
SELECT day, count(*)::BIGINT AS total, sum(fee)::DECIMAL(18,2) AS money,
       sum(success)::BIGINT AS success, sum(latency_ms)::BIGINT AS time_ms
FROM (SELECT DISTINCT ON (request_id) * FROM meas
      ORDER BY request_id, "timestamp", "partition", "offset")
GROUP BY day""")

PROVINCE_OUTAGES_SQL = _with(""", requests AS (
  SELECT DISTINCT ON (request_id) province, request_id, req_ms, success FROM meas
  ORDER BY request_id, "timestamp", "partition", "offset"
), placed AS (
  SELECT *, sum(success) OVER (PARTITION BY province ORDER BY request_id ROWS UNBOUNDED PRECEDING) AS run,
         lead(success) OVER (PARTITION BY province ORDER BY request_id) AS next_success,
         lead(req_ms) OVER (PARTITION BY province ORDER BY request_id) AS next_ms
  FROM requests
)
SELECT province, min(request_id) AS first_request_id, make_timestamp(min(req_ms) * 1000) AS started_at,
       make_timestamp(max(req_ms) * 1000) AS last_failed_at,
       make_timestamp(max(next_ms) FILTER (WHERE next_success = 1) * 1000) AS recovered_at,
       count(*)::BIGINT AS failures
FROM placed WHERE success = 0 GROUP BY province, run HAVING count(*) >= 3""")

REPORT_REVISIONS_SQL = _with(""", arrived AS (
  SELECT day, DATE '1970-01-01' + CAST(epoch_us("timestamp") // 86400000000 AS INTEGER) AS as_of, fee, success, latency_ms FROM meas
)
SELECT r.day, r.as_of, count(*)::BIGINT AS total, sum(a.fee)::DECIMAL(18,2) AS money,
       sum(a.success)::BIGINT AS success, sum(a.latency_ms)::BIGINT AS time_ms
FROM (SELECT DISTINCT day, as_of FROM arrived) r JOIN arrived a ON a.day = r.day AND a.as_of <= r.as_of
GROUP BY r.day, r.as_of""")

UNKNOWN_PROVINCE_CODES_SQL = _with("""
SELECT v.pc AS province_code, count(*)::BIGINT AS records
FROM valid v
WHERE lower(v.sn) IN ('rechargenotifyreq', 'sendrechargereq')
  AND (v.pc IS NULL OR v.pc NOT IN (SELECT code FROM prov))
GROUP BY v.pc""")

DUPLICATE_REQUEST_IDS_SQL = _with("""
SELECT rid AS request_id, count(*)::BIGINT AS records, min("timestamp") AS first_seen,
       max("timestamp") AS last_seen
FROM fld WHERE is_obj AND rid IS NOT NULL GROUP BY rid HAVING count(*) >= 2""")

_RESUMED_SOURCE = """(SELECT r.* FROM recharge_topic r
   LEFT JOIN (SELECT topic, partid, max("offset") AS so FROM saved_offsets GROUP BY ALL) s
     ON s.topic = r.topic AND s.partid = r."partition"
   WHERE s.so IS NULL OR r."offset" >= s.so)"""

RECHARGE_STREAM_COUNTERS_SQL = "WITH " + RECHARGE_PARSED_CTE.replace(
    "FROM recharge_topic", "FROM " + _RESUMED_SOURCE) + """
SELECT day AS key, 'total' AS field, count(*)::DOUBLE AS value FROM meas GROUP BY day
UNION ALL SELECT day, 'money', sum(fee)::DOUBLE FROM meas GROUP BY day
UNION ALL SELECT day, 'success', sum(success)::DOUBLE FROM meas GROUP BY day
UNION ALL SELECT day, 'time', sum(latency_ms)::DOUBLE FROM meas GROUP BY day
UNION ALL SELECT hour, province, (count(*) - sum(success))::DOUBLE FROM meas GROUP BY hour, province
"""
