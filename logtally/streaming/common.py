"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from logtally.schemas import TOPIC_KEY
from logtally.streaming.positions import each_position_once


@dataclass
class Trigger:
    """How often a job runs: every ``interval`` (e.g. "5 seconds"), or once
    over everything available (``available_now``)."""
    interval: str | None = None
    available_now: bool = False

    def apply(self, writer):
        if self.available_now:
            return writer.trigger(availableNow=True)
        if self.interval:
            return writer.trigger(processingTime=self.interval)
        return writer


#: Remember every topic position a stream has read, so a copy in any later file counts once (see `positions`).
ALL_TIME = "all time"


def distinct_positions(records: DataFrame, delay: str | None) -> DataFrame:
    """Drop copies of a record stored twice at one topic position, as far as the stream's own state can.

    An interval such as "2 days" keeps the positions read that far behind the
    newest broker time seen, for archives whose copies lie close together. With None
    and with ALL_TIME records pass as they are.
    """
    if records.isStreaming and delay and delay != ALL_TIME:
        return records.withWatermark("timestamp", delay).dropDuplicatesWithinWatermark(TOPIC_KEY)
    return records


def write_batches(records: DataFrame, process: Callable[[DataFrame, int], None], state_root: str, checkpoint: str,
                  trigger: Trigger, delay: str | None, name: str | None = None, saves: bool = False) -> StreamingQuery:
    """Start a stream of topic records that gives each position to ``process`` in one batch only.

    ``delay`` says how long positions are remembered: ALL_TIME (under ``state_root``), an
    interval (see ``distinct_positions``), or None for a live topic, which delivers each once.
    ``saves`` tells that ``process`` stores those of ALL_TIME itself (see ``each_position_once``).
    """
    once = each_position_once(process, state_root, saves) if delay == ALL_TIME else process
    writer = distinct_positions(records, delay).writeStream.foreachBatch(once).option("checkpointLocation", checkpoint)
    return trigger.apply(writer.queryName(name) if name else writer).start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
