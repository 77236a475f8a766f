"""Top-up (recharge) records: parsing, quarantine and per-record measures.

Payloads are JSON objects. Each of the six fields the reports use is read as
a VARIANT, which keeps its JSON type, so the checks below can require a
string where the reports need text and accept either a JSON number or a
numeric string for the fee. Bad records are never fatal: each gets the first
failing check as its reason and goes to the quarantine output.

Validity, in check order (the first failure is the reject reason):

  not_json         value null, empty, not UTF-8, or not one JSON object
  missing_field    serviceName or bussinessRst absent or not a JSON string
  bad_request_id   first 17 characters of requestId missing, not digits,
                   or not a real time yyyyMMddHHmmssSSS
  bad_fee          success ("0000") without a usable chargefee: a JSON
                   number or a string holding a plain decimal number
  bad_notify_time  successful notification without a receiveNotifyTime of
                   exactly 17 digits forming a real time
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.functions.timecodes import compact_time_millis
from logtally.schemas import RECHARGE_PAYLOADS
from logtally.sources.topics import distinct_copies
from logtally.session import UNKNOWN_PROVINCE

NOTIFY_SERVICE = "reChargeNotifyReq"   # top-up notification (result of a top-up)
REQUEST_SERVICE = "sendRechargeReq"    # top-up request
SUCCESS_CODE = "0000"                  # bussinessRst value meaning success

REJECT_REASONS = ["not_json", "missing_field", "bad_request_id", "bad_fee", "bad_notify_time"]

_PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"
_NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def _payload_text(value: Column) -> Column:
    """The payload as text; binary payloads are cast without copying."""
    return value.cast("string")


def parse_recharge_records(records: DataFrame, value_col: str = "value") -> DataFrame:
    """Parse every record; keep position, broker time, typed fields and a reason.

    Output columns: the input columns except the payload, plus ``raw`` (the
    payload text of records to quarantine), service_name, result, charge_fee,
    request_id, notify_time, province_code, request_ms, notify_ms and
    ``reason`` (null for valid records). No record is dropped.

    The work is staged so that each costly expression runs once per record:
    the JSON parse; then, per field, its JSON type and its text; then the
    checks, which only read those columns. (Within one expression, pieces
    under conditional branches are not shared, so computing the type test
    inline in every check would repeat it dozens of times per record.)
    """
    keep = [c for c in records.columns if c != value_col]
    text = _payload_text(F.col(value_col))
    stage1 = records.select(
        *keep, text.alias("raw"),
        # followed by an empty object inside an array, the payload is one object
        # exactly if the array holds two: nothing may come after it
        F.from_json(F.concat(F.lit("["), text, F.lit(",{}]")), RECHARGE_PAYLOADS, {
            "mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}).alias("_all"),
    ).withColumn("_j", F.when(F.size("_all") == 2, F.get("_all", F.lit(0))))

    def typed(name: str) -> list:
        v = F.col(f"_j.{name}")
        t = F.schema_of_variant(v)
        return [t.alias(f"_t_{name}"), F.when(t != F.lit("VOID"), v.cast("string")).alias(f"_s_{name}")]

    raw = F.col("raw")
    ws = F.lit(" \t\r\n")
    # look at the first and last characters; trim (a copy of the payload)
    # only when there is surrounding whitespace
    opens = raw.startswith("{") | F.ltrim(raw, ws).startswith("{")
    closes = raw.endswith("}") | F.rtrim(raw, ws).endswith("}")
    is_object = F.coalesce(
        raw.isNotNull() & F.is_valid_utf8(raw) & opens & closes
        & F.col("_j").isNotNull(),
        F.lit(False))
    stage2 = stage1.select(
        *keep, "raw", is_object.alias("_obj"),
        *[c for n in ["serviceName", "bussinessRst", "chargefee", "requestId",
                      "receiveNotifyTime", "provinceCode"] for c in typed(n)])

    def string_field(name: str):
        return F.when(F.col(f"_t_{name}") == F.lit("STRING"), F.col(f"_s_{name}"))

    service = string_field("serviceName")
    result = string_field("bussinessRst")
    request_id = string_field("requestId")
    notify_time = string_field("receiveNotifyTime")
    fee_type, fee_text = F.col("_t_chargefee"), F.col("_s_chargefee")
    fee_ok_text = F.when(
        (fee_type == F.lit("STRING")) & fee_text.rlike(_PLAIN_DECIMAL), fee_text
    ).when(fee_type.rlike(_NUMERIC_VARIANT), fee_text)
    stage3 = stage2.select(
        *keep, "raw", "_obj",
        service.alias("service_name"), result.alias("result"),
        request_id.alias("request_id"), F.col("_s_receiveNotifyTime").alias("notify_time"),
        F.col("_s_provinceCode").alias("province_code"),
        fee_ok_text.try_cast("decimal(18,2)").alias("_fee"),
        compact_time_millis(request_id).alias("request_ms"),
        compact_time_millis(notify_time, whole=True).alias("notify_ms"),
    )
    success = F.coalesce(F.col("result") == F.lit(SUCCESS_CODE), F.lit(False))
    notification = F.coalesce(F.lower("service_name") == F.lit(NOTIFY_SERVICE.lower()), F.lit(False))
    reason = (
        F.when(~F.col("_obj"), F.lit("not_json"))
        .when(F.col("service_name").isNull() | F.col("result").isNull(), F.lit("missing_field"))
        .when(F.col("request_ms").isNull(), F.lit("bad_request_id"))
        .when(success & F.col("_fee").isNull(), F.lit("bad_fee"))
        .when(success & notification & F.col("notify_ms").isNull(), F.lit("bad_notify_time"))
    )
    return stage3.select(
        # only the quarantine keeps payloads: persisted valid records stay narrow
        *keep, F.when(reason.isNotNull(), F.col("raw")).alias("raw"), "service_name", "result",
        F.when(success, F.col("_fee")).alias("charge_fee"),
        "request_id", "notify_time", "province_code", "request_ms", "notify_ms",
        reason.alias("reason"),
        # A nondeterministic column: the optimizer does not push filters
        # through a projection holding one, so filters on these columns stay
        # above the stages instead of re-evaluating them.
        F.spark_partition_id().alias("_task"),
    )


def parsed_where(parsed: DataFrame, condition: Column) -> DataFrame:
    """Filter parsed records without re-parsing them.

    The condition also references the nondeterministic ``_task`` column, so
    the column is kept and the filter stays above the parse stages (a filter
    pushed below them would inline the whole parse into the filter).
    """
    return parsed.where(condition & (F.col("_task") >= F.lit(0)))


PARSED_COLUMNS = ["topic", "partition", "offset", "service_name", "result", "charge_fee",
                  "request_id", "notify_time", "province_code"]


def valid_recharge(parsed: DataFrame, services: list[str] | None = None,
                   extra: list[str] | None = None) -> DataFrame:
    """Valid records, one per (topic, partition, offset), narrow columns only.

    ``services`` keeps only those services (ignoring case) before copies are
    dropped, so the shuffle carries only the rows a report needs.
    """
    cols = PARSED_COLUMNS + ["request_ms", "notify_ms"] + list(extra or [])
    kept = parsed_where(parsed, F.col("reason").isNull())
    if services:
        cond = None
        for s in services:
            c = service_is(s)
            cond = c if cond is None else (cond | c)
        kept = kept.where(cond)
    return distinct_copies(kept.select(*cols))


def recharge_rejects(parsed: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Quarantined records with raw payload and reason, one per position."""
    return distinct_copies(parsed_where(parsed, F.col("reason").isNotNull())
                           .select("topic", "partition", "offset", "timestamp", "raw", "reason", *(extra or [])))


def service_is(name: str) -> Column:
    """Records of one service, ignoring letter case (no trimming)."""
    return F.lower(F.col("service_name")) == F.lit(name.lower())


def with_province(df: DataFrame, provinces: DataFrame, code_col: str = "province_code",
                  default: str = UNKNOWN_PROVINCE) -> DataFrame:
    """Adds ``province``: the name whose code equals ``code_col`` exactly, else
    ``default`` (also for a missing code). Unmatched rows are kept.

    ``provinces`` must be one row per code (see ``dimension.province_names``).
    Spark picks the join by the table's size.
    """
    joined = df.join(provinces, df[code_col] == provinces["code"], "left")
    return joined.select(*[df[c] for c in df.columns],
                         F.coalesce(provinces["name"], F.lit(default)).alias("province"))


def recharge_measures(valid: DataFrame, provinces: DataFrame) -> DataFrame:
    """The measures of each valid notification with its province."""
    return with_province(notification_measures(valid), provinces)


def notification_measures(valid: DataFrame) -> DataFrame:
    """Per valid notification: time keys, success, fee, latency, paid.

    day/hour/minute are the first 8/10/12 characters of requestId; fee is the
    charge on success, else 0; latency_ms is notification minus request time
    on success (may be negative), else 0; paid is 1 when fee is not 0.
    """
    notes = valid.where(service_is(NOTIFY_SERVICE))
    success = F.col("result") == F.lit(SUCCESS_CODE)
    fee = F.when(success, F.col("charge_fee")).otherwise(F.lit(0).cast("decimal(18,2)"))
    return notes.select(
        *[c for c in notes.columns],
        F.substring("request_id", 1, 8).alias("day"),
        F.substring("request_id", 1, 10).alias("hour"),
        F.substring("request_id", 1, 12).alias("minute"),
        success.cast("int").alias("success"),
        fee.cast("decimal(18,2)").alias("fee"),
        F.when(success, F.col("notify_ms") - F.col("request_ms")).otherwise(F.lit(0)).cast("bigint")
        .alias("latency_ms"),
    ).withColumn("paid", (F.col("fee") != F.lit(0)).cast("int"))


MEASURE_COLUMNS = ["topic", "partition", "offset", "day", "hour", "minute", "province",
                   "success", "fee", "latency_ms", "paid"]
