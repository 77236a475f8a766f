"""Web archives with an index: every record's place is known before any is read.

Tasks write their pages as gzipped WARC records and return the index: file,
offset, length, address and digest of each record. Reading starts from index
rows, joins neighbouring records of a file into one byte range, and fetches just
these ranges.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.plans.folder import read_table
from logtally.session import run_folder
from logtally.sources.files import open_store

LEAST_REVISIT_BYTES = 1000
FILE_BYTES = 1 << 30
RANGE_BYTES = 8 << 20
MOST_GAP = 256 << 10
INDEX = "file string, offset long, length long, url string, digest string"
RECORD = "record_id string, url string, record_type string, refers_to string, digest string, payload_bytes long, payload binary"


def record_bytes(record: dict) -> bytes:
    """One gzipped WARC record. A revisit holds no payload but names the record that does."""
    url = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", record["url"] or "")
    revisit = record["refers_to"] is not None
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{record['record_id']}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        *([f"WARC-Target-URI: {url}"] if url else []),
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(record['digest'])).decode()}",
        f"X-Payload-Length: {record['payload_bytes']}",
    ]
    if revisit:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{record['refers_to']}>"]
    else:
        body += (record["payload"] or "").encode()
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}", "", ""]
    packer = zlib.compressobj(1, wbits=31)
    return packer.compress("\r\n".join(lines).encode() + body + b"\r\n\r\n") + packer.flush()


def parse_record(data: bytes) -> dict:
    """The fields of one gzipped WARC record, written by any tool that keeps payload digests in base 32."""
    head, _, rest = zlib.decompress(data, wbits=31).partition(b"\r\n\r\n")
    fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode().split("\r\n")[1:])}
    body = rest[: int(fields["content-length"])]
    bare = lambda name: fields[name].removeprefix("<urn:page:").removesuffix(">") if name in fields else None
    payload = body.partition(b"\r\n\r\n")[2] if fields["warc-type"] == "response" else None
    return {
        "record_id": bare("warc-record-id"), "url": fields.get("warc-target-uri"), "record_type": fields["warc-type"], "refers_to": bare("warc-refers-to"),
        "digest": base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex(),
        "payload_bytes": int(fields.get("x-payload-length", len(payload or b""))), "payload": payload,
    }


def plan_records(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """record_id, url, payload, payload_bytes, digest, refers_to for each page.

    Of pages with equal payloads of at least LEAST_REVISIT_BYTES, that with the
    largest id holds the payload and the others refer to it. A null payload is empty.
    """
    rows = pages.select(F.col(key).alias("record_id"), F.col(url).alias("url"), F.coalesce(html, F.lit("")).alias("payload"))
    rows = rows.withColumns({"payload_bytes": F.octet_length("payload").cast("long"), "digest": F.sha1(F.encode("payload", "UTF-8"))})
    holders = rows.where(F.col("payload_bytes") >= LEAST_REVISIT_BYTES).groupBy("digest").agg(F.max("record_id").alias("holder"), F.count("*").alias("n"))
    holders = holders.where("n > 1").select(F.col("digest").alias("same"), "holder")
    refers = F.when(F.col("holder") != F.col("record_id"), F.col("holder"))
    return rows.join(holders, F.col("digest") == F.col("same"), "left").withColumn("refers_to", refers).drop("same", "holder")


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write the records under folder, which all executors share, and return their index.

    A task that runs again writes files of its own; the index names only those
    of the attempt that counts. Keep the index as a table before reading it twice.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        store.create_dir(root, recursive=True)
        out, name, offset = None, "", 0
        for batch in batches:
            rows = []
            for record in batch.to_pylist():
                if out is None or offset >= FILE_BYTES:
                    if out is not None:
                        out.close()
                    name, offset = f"pages-{TaskContext.get().partitionId():05d}-{uuid4().hex[:12]}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                data = record_bytes(record)
                out.write(data)
                rows.append({"file": name, "offset": offset, "length": len(data), "url": record["url"], "digest": record["digest"]})
                offset += len(data)
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("url", pa.string()), ("digest", pa.string())]))
        if out is not None:
            out.close()

    return records.mapInArrow(write, INDEX)


def byte_ranges(index: DataFrame) -> DataFrame:
    """file, begin, end, places: records that lie close together in a file as one range of about RANGE_BYTES at most."""
    in_file = Window.partitionBy("file").orderBy("offset")
    before = F.lag(F.col("offset") + F.col("length")).over(in_file)
    apart = before.isNull() | (F.col("offset") - before > MOST_GAP) | (F.floor(F.col("offset") / RANGE_BYTES) > F.floor(F.lag("offset").over(in_file) / RANGE_BYTES))
    numbered = index.withColumn("apart", apart.cast("int")).withColumn("range", F.sum("apart").over(in_file))
    return numbered.groupBy("file", "range").agg(
        F.min("offset").alias("begin"), F.max(F.col("offset") + F.col("length")).alias("end"), F.sort_array(F.collect_list(F.struct("offset", "length"))).alias("places")).drop("range")


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """The records that the index rows name, one row each."""
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        schema = pa.schema([(x.split()[0], {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[x.split()[1]]) for x in RECORD.split(", ")])
        for batch in batches:
            for span in batch.to_pylist():
                with store.open_input_file(f"{root}/{span['file']}") as file:
                    data = file.read_at(span["end"] - span["begin"], span["begin"])
                at = [x["offset"] - span["begin"] for x in span["places"]]
                for i in range(0, len(at), 500):
                    yield pa.RecordBatch.from_pylist([parse_record(data[a : a + x["length"]]) for a, x in zip(at[i : i + 500], span["places"][i : i + 500], strict=True)], schema=schema)

    # ranges are small rows that stand for much reading, so they are dealt out evenly by number
    return byte_ranges(index).repartition(tasks).mapInArrow(read, RECORD)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to web archives, read all records back, and describe them."""
    folder = run_folder(spark, "warc")
    write_archives(plan_records(read_table(spark, data_dir, "pages")), f"{folder}/archives").write.parquet(f"{folder}/index")
    records = read_archives(spark.read.parquet(f"{folder}/index"), f"{folder}/archives")
    return records.select(
        F.expr("try_cast(record_id as long)").alias("page_id"), F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "digest").alias("payload_digest"), "record_type", F.col("refers_to").cast("long").alias("refers_to"))
