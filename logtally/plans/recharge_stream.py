"""Run the streaming top-up jobs over an archived recharge topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtally.plans.folder import read_table, table_path
from logtally.plans.recharge import provinces
from logtally.session import run_folder
from logtally.schemas import TOPIC_RECORD
from logtally.sources.stored import FILES_PER_TRIGGER, stream_table
from logtally.streaming import recharge_stream, revisions
from logtally.streaming.common import Trigger, run_to_end


def recharge_stream_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replays ``recharge_topic`` through the streaming job until caught up
    and returns the final counter table ``(key, field, value)``.

    Outputs and the checkpoint go to a fresh folder under the shared root.
    """
    work = run_folder(spark, "recharge_stream_reports")
    records = stream_table(spark, table_path(data_dir, "recharge_topic"), TOPIC_RECORD, FILES_PER_TRIGGER)
    query = recharge_stream.start(
        spark, records, provinces(spark, data_dir), read_table(spark, data_dir, "saved_offsets"),
        f"{work}/out", f"{work}/checkpoint", Trigger(available_now=True))
    run_to_end(query)
    return recharge_stream.read_counters(spark, f"{work}/out")


def recharge_report_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's top-up report as known at the end of every date on which records of that day arrived."""
    work = run_folder(spark, "recharge_report_revisions")
    records = stream_table(spark, table_path(data_dir, "recharge_topic"), TOPIC_RECORD, FILES_PER_TRIGGER)
    run_to_end(revisions.start(records, f"{work}/out", f"{work}/checkpoint", Trigger(available_now=True)))
    return revisions.read_revisions(spark, f"{work}/out")
