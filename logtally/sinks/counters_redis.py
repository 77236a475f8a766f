"""Publishing counters to Redis hashes (key -> field -> value).

Counters are written as absolute totals (``HSET``), never as increments, so
re-running a publish after a failure leaves the same values. The totals come
from the counter table (``sinks.tables.read_counters``); each task opens one
connection and pipelines its rows. Needs the ``redis`` client package on the
executors; without it :func:`publish_counters` raises ImportError.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def _writer(host: str, port: int, db: int, batch: int):
    def write(rows) -> None:
        import redis  # imported on the executor

        client = redis.Redis(host=host, port=port, db=db)
        pipe = client.pipeline(transaction=False)
        pending = 0
        for r in rows:
            pipe.hset(r["key"], r["field"], repr(float(r["value"])))
            pending += 1
            if pending >= batch:
                pipe.execute()
                pending = 0
        if pending:
            pipe.execute()
        client.close()
    return write


def publish_counters(counters: DataFrame, host: str, port: int = 6379, db: int = 0,
                     batch: int = 1000) -> None:
    """Set every ``(key, field) = value`` of ``counters`` in Redis."""
    import importlib.util
    if importlib.util.find_spec("redis") is None:
        raise ImportError("the redis client package is required to publish counters")
    counters.select("key", "field", "value").foreachPartition(_writer(host, port, db, batch))
