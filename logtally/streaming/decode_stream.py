"""Decoding topic records as a stream, once per record.

Copies of a record stored twice at one position carry the same broker time,
so de-duplication keeps each position only until the watermark (newest
broker time minus ``delay``) passes it: bounded state, and a copy arriving
within the delay is dropped. Decoded rows are appended under the batch id,
so a replayed batch replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from logtally.sinks import tables
from logtally.sources.topics import decode_records
from logtally.streaming.common import Trigger, distinct_positions


def start(records: DataFrame, out_root: str, checkpoint: str, delay: str = "1 hour",
          trigger: Trigger = Trigger(interval="10 seconds")) -> StreamingQuery:
    """Start decoding a stream of topic records into ``out_root``."""
    decoded = decode_records(distinct_positions(records, delay))
    writer = (decoded.writeStream
              .foreachBatch(lambda df, bid: tables.write_batch(df, out_root, bid))
              .option("checkpointLocation", checkpoint))
    return trigger.apply(writer).start()
