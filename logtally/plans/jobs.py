"""Jobs that write their results: ingestion with quarantine, the one-day
failure report, the order table merge, and the streaming top-up and ad-click reports.

Run from the command line, for example::

    python -m logtally.plans.jobs request-failures --log LOG --provinces PROV \\
        --day 20260315 --out REPORT --rejects REJECTS
    python -m logtally.plans.jobs ingest-clicks --log CLICKS --out CLICK_TABLE --rejects REJECTS
    python -m logtally.plans.jobs apply-orders --log ORDERS --table ORDER_TABLE --version 7
    python -m logtally.plans.jobs recharge-stream --brokers HOST:9092 --provinces PROV \\
        --out REPORTS --checkpoint CHECKPOINT
    python -m logtally.plans.jobs click-stream --log CLICKS --out REPORTS --checkpoint CHECKPOINT \\
        --offsets-url jdbc:mysql://db/positions --once
    python -m logtally.plans.jobs recharge-revisions --log LOG --out ARRIVALS \\
        --checkpoint CHECKPOINT --sql-url jdbc:mysql://db/reports

``--log`` is a topic archive (Parquet with the consumer's columns) or, with
``--log-format text``, a JSON-lines text log; ``--provinces`` is a Parquet
table of ``line_no, line`` or, with ``--provinces-format text``, the raw
``code name`` text file.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators import clicks as ck
from logtally.operators import orders as od
from logtally.operators import recharge as rc
from logtally.operators import recharge_reports as rr
from logtally.operators.dimension import province_names
from logtally.plans.recharge import check_day
from logtally.schemas import PROVINCE_LINES
from logtally.sinks import tables
from logtally.sinks.loads import add_load, read_loads
from logtally.sinks.upserts import upsert
from logtally.sources.lines import number_lines, numbered_lines, read_log_lines
from logtally.sources.topics import read_topic_archive, starting_offsets_json, stream_live_topic, stream_topic_archive
from logtally.streaming import clicks_stream, recharge_stream, revisions
from logtally.streaming.batches import read_orders
from logtally.streaming.common import ALL_TIME, Trigger, run_to_end


def load_log(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Recharge records from a topic archive or a JSON-lines text log."""
    if fmt == "text":
        return read_log_lines(spark, path)
    return read_topic_archive(spark, path).select("topic", "partition", "offset", "value", "timestamp")


def load_provinces(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The province lookup from a Parquet table of lines or a raw text file, size-checked for broadcast."""
    lines = numbered_lines(spark, path) if fmt == "text" else spark.read.schema(PROVINCE_LINES).parquet(path)
    return province_names(lines)


def _replace(df: DataFrame, path: str, *keys: str) -> None:
    """Write rows by their key columns; only key values present in df are replaced."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path)


#: Columns of the archive of valid top-up records and of the two quarantines.
RECHARGE_ARCHIVE = (
    "topic string, partition int, offset long, service_name string, result string, charge_fee decimal(18,2), request_id string, "
    "notify_time string, province_code string, request_ms long, notify_ms long, log string, day string")
CLICK_ARCHIVE = "topic string, partition int, offset long, ts_ms long, province string, city string, user_id string, ad string, log string, date string"
RECHARGE_REJECTS = "topic string, partition int, offset long, timestamp timestamp, raw string, reason string, log string"
CLICK_REJECTS = "topic string, partition int, offset long, timestamp timestamp, raw string, log string"


def _named(records: DataFrame, log: str | None) -> tuple[DataFrame, DataFrame]:
    """Records with the `log` each came from, and the table of all logs."""
    if log is None:
        return records.withColumn("log", F.col("topic")), records.select(F.col("topic").alias("log"))
    return records.withColumn("log", F.lit(log)), records.sparkSession.range(1).select(F.lit(log).alias("log"))


def _by_log(rows: DataFrame, *keys: str) -> DataFrame:
    """Few files for each key, also where one key holds most rows: adaptive execution splits such partitions."""
    return rows.hint("rebalance", *keys)


def ingest_recharge(records: DataFrame, valid_path: str, rejects_path: str, log: str | None = "log", logs: DataFrame | None = None,
                    numbered: bool = True) -> None:
    """Parse recharge logs once; write valid rows partitioned by request day
    (so later one-day reports read only that day) and rejects with raw
    payload and reason. Bad records never fail the job.

    ``log`` names the log; other logs' rows stay, and one that is ingested again
    replaces all rows and rejects of its earlier load. With None, each topic (of a
    text log: each file) is a log of its own; ``logs`` then lists those without
    any record as well.

    Both outputs come from one parse: the parsed records are persisted for
    the two writes and released afterwards. Text lines read without numbers
    (``numbered`` false) get them from the persisted records, so their files are read once.
    """
    named, read = _named(records, log)
    read = read if logs is None else logs
    parsed = rc.parse_recharge_records(named).persist()
    try:
        placed = parsed if numbered else number_lines(parsed, "topic", "offset")
        valid = rc.valid_recharge(placed, extra=["log"]).withColumn("day", F.substring("request_id", 1, 8))
        add_load(_by_log(valid, "day"), read, valid_path, "day")
        add_load(rc.recharge_rejects(placed, extra=["log"]), read, rejects_path)
    finally:
        parsed.unpersist()


def ingest_recharge_files(spark: SparkSession, path: str, valid_path: str, rejects_path: str) -> None:
    """Ingest text logs in one job. ``path`` may be a folder or a pattern; a log is known by its full path."""
    # the file index, which Spark's driver holds anyway, also knows files without a line
    files = spark.createDataFrame([(x.replace("file:///", "file:/"),) for x in spark.read.text(path).inputFiles()], "log string")
    ingest_recharge(read_log_lines(spark, path, numbered=False), valid_path, rejects_path, None, files, numbered=False)


def request_failures_report(records: DataFrame, provinces: DataFrame, day: str) -> tuple[DataFrame, DataFrame]:
    """(report rows, rejects) for one request day."""
    check_day(day)
    parsed = rc.parse_recharge_records(records)
    day_rows = rc.parsed_where(parsed, F.col("request_id").startswith(day))
    valid = rc.valid_recharge(day_rows, services=[rc.REQUEST_SERVICE]).withColumn("day", F.lit(day))
    report = rr.request_failures(rc.with_province(valid, provinces), by_day=False)
    report = report.select(F.lit(day).alias("day"), "province", "failures", "fail_rate")
    return report, rc.recharge_rejects(parsed)


def read_ingested(spark: SparkSession, valid_path: str, day: str | None = None) -> DataFrame:
    """Valid records written by :func:`ingest_recharge`; with ``day`` only
    that day's partition is read (partition pruning)."""
    df = read_loads(spark, valid_path, RECHARGE_ARCHIVE)
    return df.where(F.col("day") == F.lit(check_day(day))) if day else df


def request_failures_from_ingested(spark: SparkSession, valid_path: str, provinces: DataFrame,
                                   day: str) -> DataFrame:
    """The one-day failure report over the ingested table, reading one partition."""
    valid = read_ingested(spark, valid_path, day).where(rc.service_is(rc.REQUEST_SERVICE))
    report = rr.request_failures(rc.with_province(valid, provinces), by_day=False)
    return report.select(F.lit(day).alias("day"), "province", "failures", "fail_rate")


def run_request_failures(spark: SparkSession, log: str, provinces: str, day: str, out: str,
                         rejects: str, log_format: str = "parquet", provinces_format: str = "parquet") -> None:
    """Add one day's failure report and the log's invalid records; running the day again replaces both."""
    report, rej = request_failures_report(load_log(spark, log, log_format),
                                          load_provinces(spark, provinces, provinces_format), day)
    _replace(report.withColumn("report_day", F.lit(day)), out, "report_day")
    _replace(rej.withColumn("report_day", F.lit(day)), rejects, "report_day")


def apply_orders(spark: SparkSession, records: DataFrame, table_root: str, version: int,
                 rejects_path: str | None = None) -> DataFrame:
    """Merge a batch of order records into the order table and return it.

    New ids are inserted and known ids take their newest name. ``version`` numbers the batches;
    running one again changes nothing. Rejected lines go to ``rejects_path``.
    """
    parsed = od.parse_order_records(records)
    upsert(od.latest_names(parsed), table_root, version, "id", od.ORDER_TABLE, od.merge_latest)
    if rejects_path:
        tables.write_batch(od.order_rejects(parsed), rejects_path, version)
    return read_orders(spark, table_root)


def quarantine_clicks(records: DataFrame, valid_path: str, rejects_path: str, log: str = "log") -> None:
    """Write valid clicks partitioned by click date and rejected lines with
    their raw payload; bad lines never fail the job. Other logs' rows stay, and a
    log that is ingested again replaces all of its own."""
    named, read = _named(records, log)
    parsed = ck.parse_click_records(named).persist()
    try:
        add_load(_by_log(ck.valid_clicks(parsed, extra=["log"]), "date"), read, valid_path, "date")
        add_load(ck.click_rejects(parsed, extra=["log"]), read, rejects_path)
    finally:
        parsed.unpersist()


def saved_offsets(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Positions to resume from, out of a Parquet table or a SQL table; None if neither is given."""
    if args.offsets_url:
        return spark.read.jdbc(args.offsets_url, args.offsets_table, properties=_driver(args))
    return spark.read.parquet(args.saved_offsets) if args.saved_offsets else None


def _driver(args: argparse.Namespace) -> dict[str, str]:
    return {"driver": args.sql_driver} if args.sql_driver else {}


def _topic_records(spark: SparkSession, args: argparse.Namespace, topic: str, saved: DataFrame | None) -> DataFrame:
    """The live topic or the archive that a streaming job reads.

    A live topic begins at the saved offsets; partitions without one, or all without any
    saved offsets, begin at their earliest record.
    """
    if not args.brokers:
        return stream_topic_archive(spark, args.log)
    offsets = "earliest" if saved is None else starting_offsets_json(spark, saved, topic, list(range(args.partitions)))
    return stream_live_topic(spark, args.brokers, topic, offsets)


def _trigger(args: argparse.Namespace) -> Trigger:
    return Trigger(available_now=True) if args.once else Trigger(interval=args.interval)


def stream_recharge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the streaming top-up reports until stopped, or with ``--once`` until caught up."""
    saved = saved_offsets(spark, args)
    records = _topic_records(spark, args, recharge_stream.TOPIC, saved)
    if saved is None:
        saved = spark.createDataFrame([], "topic string, partid int, offset long")
    sql = recharge_stream.SqlReports(args.sql_url, _driver(args)) if args.sql_url else None
    run_to_end(recharge_stream.start(
        spark, records, load_provinces(spark, args.provinces, args.provinces_format), saved, args.out, args.checkpoint,
        _trigger(args), dedup_delay=None if args.brokers else ALL_TIME, sql=sql))


def stream_clicks(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the streaming ad-click reports until stopped, or with ``--once`` until caught up."""
    saved = saved_offsets(spark, args)
    run_to_end(clicks_stream.start(
        _topic_records(spark, args, clicks_stream.TOPIC, saved), args.out, args.checkpoint, _trigger(args),
        None if args.brokers else ALL_TIME, saved))


def stream_revisions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep revised day reports in a SQL table until stopped, or with ``--once`` until caught up."""
    records = (stream_live_topic(spark, args.brokers, recharge_stream.TOPIC) if args.brokers
               else stream_topic_archive(spark, args.log))
    run_to_end(revisions.start(
        records, args.out, args.checkpoint, Trigger(available_now=True) if args.once else Trigger(interval=args.interval),
        None if args.brokers else ALL_TIME, args.sql_url, {"driver": args.sql_driver} if args.sql_driver else None))


def _full_path(spark: SparkSession, path: str) -> str:
    """A path with its file system and all folders, the same wherever the job is started."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(place).toString()


def _stream_parser(sub: argparse._SubParsersAction, name: str, purpose: str, interval: str) -> argparse.ArgumentParser:
    """The arguments that the report streams share."""
    job = sub.add_parser(name, help=purpose)
    source = job.add_mutually_exclusive_group(required=True)
    source.add_argument("--brokers", help="bootstrap servers of the live topic")
    source.add_argument("--log", help="folder of a topic archive; files added later join the stream")
    job.add_argument("--out", required=True)
    job.add_argument("--checkpoint", required=True)
    offsets = job.add_mutually_exclusive_group()
    offsets.add_argument("--saved-offsets", help="Parquet table of positions to resume from")
    offsets.add_argument("--offsets-url", help="JDBC address of a database with the positions to resume from")
    job.add_argument("--offsets-table", default="saved_offsets", help="SQL table of these positions: topic, partid, offset")
    job.add_argument("--partitions", type=int, help="partitions of the live topic; needed to resume from saved positions")
    job.add_argument("--interval", default=interval, help="time between batches")
    job.add_argument("--once", action="store_true", help="stop when all present records are read")
    job.add_argument("--sql-driver", help="JDBC driver class")
    return job


def main(argv: list[str] | None = None) -> int:
    """Command-line entry point; see the module docstring for the jobs."""
    ap = argparse.ArgumentParser(prog="logtally-jobs")
    sub = ap.add_subparsers(dest="job", required=True)
    rf = sub.add_parser("request-failures", help="one day's failed top-up requests per province")
    rf.add_argument("--log", required=True)
    rf.add_argument("--provinces", required=True)
    rf.add_argument("--day", required=True, help="request day, yyyyMMdd")
    rf.add_argument("--out", required=True)
    rf.add_argument("--rejects", required=True)
    rf.add_argument("--log-format", choices=["parquet", "text"], default="parquet")
    rf.add_argument("--provinces-format", choices=["parquet", "text"], default="parquet")
    ing = sub.add_parser("ingest-recharge", help="parse a recharge log into day partitions and rejects")
    ing.add_argument("--log", required=True)
    ing.add_argument("--out", required=True)
    ing.add_argument("--rejects", required=True)
    ing.add_argument("--batch", help="name of this log (default: its full path); ingesting it again replaces its rows")
    ing.add_argument("--log-format", choices=["parquet", "text"], default="parquet")
    ic = sub.add_parser("ingest-clicks", help="split click records into typed clicks and rejects")
    ic.add_argument("--log", required=True)
    ic.add_argument("--out", required=True)
    ic.add_argument("--rejects", required=True)
    ic.add_argument("--batch", help="name of this log (default: its full path); ingesting it again replaces its rows")
    ao = sub.add_parser("apply-orders", help="merge a batch of order records into the order table")
    ao.add_argument("--log", required=True)
    ao.add_argument("--table", required=True)
    ao.add_argument("--version", required=True, type=int, help="batch number; replaying it is harmless")
    ao.add_argument("--rejects")
    rs = _stream_parser(sub, "recharge-stream", "keep the top-up reports up to date from a live topic or an archive", "5000 seconds")
    rs.add_argument("--provinces", required=True)
    rs.add_argument("--provinces-format", choices=["parquet", "text"], default="parquet")
    rs.add_argument("--sql-url", help="JDBC address of a database that also takes the per-batch logs")
    _stream_parser(sub, "click-stream", "keep running ad clicks and each province's top ads up to date", "5 seconds")
    rv = sub.add_parser("recharge-revisions", help="keep day reports in a SQL table, revised when late records arrive")
    source = rv.add_mutually_exclusive_group(required=True)
    source.add_argument("--brokers", help="bootstrap servers of the live topic")
    source.add_argument("--log", help="folder of a topic archive; files added later join the stream")
    rv.add_argument("--out", required=True)
    rv.add_argument("--checkpoint", required=True)
    rv.add_argument("--interval", default="5 minutes", help="time between batches")
    rv.add_argument("--once", action="store_true", help="stop when all present records are read")
    rv.add_argument("--sql-url", required=True, help="JDBC address of the database")
    rv.add_argument("--sql-driver", help="JDBC driver class")
    args = ap.parse_args(argv)
    if args.job in ("recharge-stream", "click-stream") and args.brokers and (args.saved_offsets or args.offsets_url) and not args.partitions:
        ap.error("resuming a live topic from saved offsets needs --partitions")
    spark = SparkSession.builder.appName(f"logtally-{args.job}").getOrCreate()
    if args.job == "request-failures":
        check_day(args.day)
        run_request_failures(spark, args.log, args.provinces, args.day, args.out, args.rejects,
                             args.log_format, args.provinces_format)
    elif args.job == "ingest-recharge":
        if args.log_format == "text" and not args.batch:
            ingest_recharge_files(spark, args.log, args.out, args.rejects)
        else:
            ingest_recharge(load_log(spark, args.log, args.log_format), args.out, args.rejects, args.batch or _full_path(spark, args.log))
    elif args.job == "ingest-clicks":
        quarantine_clicks(read_topic_archive(spark, args.log), args.out, args.rejects, args.batch or _full_path(spark, args.log))
    elif args.job == "recharge-stream":
        stream_recharge(spark, args)
    elif args.job == "click-stream":
        stream_clicks(spark, args)
    elif args.job == "recharge-revisions":
        stream_revisions(spark, args)
    else:
        apply_orders(spark, read_topic_archive(spark, args.log), args.table, args.version, args.rejects)
    return 0


if __name__ == "__main__":
    sys.exit(main())
