"""A user-defined, replayable streaming source of text lines.

``line_replay`` serves a stored table of lines ``(line_id, arrival_ts,
line)`` as a stream in arrival order. Offsets are epoch-millisecond
boundaries aligned to ``intervalMs`` (default 5 s), so every arrival
interval lies inside exactly one micro-batch, and any range can be read
again (the source is replayable, so a restarted query resumes from its last
committed offset).

The source finds its files through a time index, one small row per file, which
``index_lines`` builds with one Spark aggregation. The process that plans the
stream reads this index alone; tasks read the lines.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from logtally.sources.files import open_store

LINE_SCHEMA = "line_id long, arrival_ts timestamp, line string"
INDEX_SCHEMA = "file string, bytes long, first_ms long, last_ms long"
SPLIT_BYTES = 128 << 20
#: Spark names local files with one slash or three; the index has three.
_LOCAL = re.compile("^file:/+")


def index_lines(spark: SparkSession, path: str, index: str) -> None:
    """Add the files of the table at ``path`` that the index does not list yet.

    A running stream sees the lines of new files once they are indexed. Files
    without lines are left out.
    """
    spark.createDataFrame([], INDEX_SCHEMA).write.mode("append").parquet(index)
    known = {row["file"] for row in spark.read.schema(INDEX_SCHEMA).parquet(index).select("file").toLocalIterator()}
    new = [unquote(file) for file in spark.read.schema(LINE_SCHEMA).parquet(path).inputFiles() if _LOCAL.sub("file:///", file) not in known]
    if not new:
        return
    ms = F.unix_millis("arrival_ts")
    lines = spark.read.schema(LINE_SCHEMA).parquet(*new).where("arrival_ts is not null")
    spans = lines.groupBy(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes")).agg(
        F.min(ms).alias("first_ms"), F.max(ms).alias("last_ms"))
    spans.withColumn("file", F.regexp_replace("file", _LOCAL.pattern, "file:///")).coalesce(1).write.mode("append").parquet(index)


@dataclass
class _Span(InputPartition):
    """The row groups of a file that begin within a range of its bytes, and the times to serve."""

    file: str
    first_byte: int
    end_byte: int
    start_ms: int
    end_ms: int


class LineReplayReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.index = options["index"]
        self.interval = int(options.get("intervalMs", "5000"))

    def _files(self) -> list[dict]:
        import pyarrow.dataset as ds

        store, root = open_store(self.index)
        return ds.dataset(root, format="parquet", filesystem=store).to_table().to_pylist()

    def _align(self, ms: int) -> int:
        return ms - ms % self.interval

    def initialOffset(self) -> dict:
        return {"ms": self._align(min((f["first_ms"] for f in self._files()), default=0))}

    def latestOffset(self) -> dict:
        last = max((f["last_ms"] for f in self._files()), default=None)
        return {"ms": 0 if last is None else self._align(last) + self.interval}

    def partitions(self, start: dict, end: dict) -> list[_Span]:
        begin, stop = int(start["ms"]), int(end["ms"])
        return [
            _Span(f["file"], at, at + SPLIT_BYTES, begin, stop)
            for f in self._files() if f["last_ms"] >= begin and f["first_ms"] < stop
            for at in range(0, f["bytes"], SPLIT_BYTES)
        ]

    def read(self, partition: _Span) -> Iterator:
        import pyarrow as pa
        import pyarrow.compute as pc
        import pyarrow.parquet as pq

        store, name = open_store(partition.file)
        file = pq.ParquetFile(store.open_input_file(name))
        begins = [file.metadata.row_group(i).column(0).data_page_offset for i in range(file.metadata.num_row_groups)]
        groups = [i for i, at in enumerate(begins) if partition.first_byte <= at < partition.end_byte]
        for batch in file.iter_batches(row_groups=groups, columns=["line_id", "arrival_ts", "line"]):
            lines = pa.table(batch)
            times = lines["arrival_ts"].cast(pa.timestamp("us", tz="UTC"), safe=False)
            us = times.cast(pa.int64())
            kept = pc.and_(pc.greater_equal(us, partition.start_ms * 1000), pc.less(us, partition.end_ms * 1000))
            yield from lines.set_column(1, "arrival_ts", times).select(["line_id", "arrival_ts", "line"]).filter(kept).to_batches()

    def commit(self, end: dict) -> None:
        return None


class LineReplaySource(DataSource):
    """``spark.readStream.format("line_replay").option("index", ...).load()``"""

    @classmethod
    def name(cls) -> str:
        return "line_replay"

    def schema(self) -> str:
        return LINE_SCHEMA

    def streamReader(self, schema):
        return LineReplayReader(self.options)


def register(spark: SparkSession) -> None:
    """Make ``format("line_replay")`` available to this session's readers."""
    from pyspark import cloudpickle

    import logtally.sources.files as files
    import logtally.sources.replay as this
    cloudpickle.register_pickle_by_value(files)
    cloudpickle.register_pickle_by_value(this)
    spark.dataSource.register(LineReplaySource)
