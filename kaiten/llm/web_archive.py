"""WARC archives of web pages, and a two-level index to their records.

Tasks write archives of bounded size with one compressed member per record. The
index sorts all captures by their url key (host reversed, so a site's pages lie
together) into compressed blocks. A directory holds the first key of each block
and stays small however many captures there are. A lookup searches the directory,
then the block, and reads only the record's own range of the archive.
"""

from __future__ import annotations

import bisect
import gzip
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kaiten.llm.stored import stored, table
from kaiten.session import run_folder

#: Smaller payloads are always written in full.
LEAST_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 64 << 20
LINES_PER_BLOCK = 2000
#: The directory has no more entries than this; with more captures, blocks grow instead.
MOST_BLOCKS = 100_000
#: One task reads back about so many bytes of records.
BYTES_PER_TASK = 8 << 20

CAPTURE = "url_key string, page_id long, archive string, start long, bytes long"
RECORD = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary")


def url_key(url: str) -> Column:
    """``com,example,www)/path``: the url with its host reversed; a null or odd url gets a key of its own text."""
    text = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(text, r"(?s)^.*?://([^/?#]*)(.*)$", 1)
    rest = F.regexp_extract(text, r"(?s)^.*?://([^/?#]*)(.*)$", 2)
    turned = F.concat(F.array_join(F.reverse(F.split(F.lower(host), r"\.")), ","), F.lit(")"), rest)
    return F.when(host == "", F.concat(F.lit(")"), text)).otherwise(turned)


def _record(page_id, url, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """One WARC record; a revisit has the headers of the answer and no payload."""
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = answer if refers_to is not None else answer + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {name(page_id)}",
             f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response"]
    if url is not None:
        # Characters that would end or split the header line are percent-encoded, and the percent sign before them.
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20%\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: {name(refers_to)}",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head = "\r\n".join([*lines, f"Content-Length: {len(block)}"]) + "\r\n\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The fields of RECORD from one record; a response's payload is checked against its digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    answer, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", answer)[1])
    named = lambda key: re.search(r"urn:page:(-?\d+)", fields.get(key, ""))
    number = lambda key: int(named(key)[1]) if named(key) else None
    digest, revisit = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"payload of {fields['WARC-Record-ID']} doesn't match its digest")
    url = fields.get("WARC-Target-URI")
    return {"page_id": number("WARC-Record-ID"), "payload_bytes": size, "payload_digest": digest, "record_type": fields["WARC-Type"],
            "url": None if url is None else re.sub("%([0-9A-F]{2})", lambda m: chr(int(m[1], 16)), url),
            "refers_to": number("WARC-Refers-To"), "payload": None if revisit else payload}


def _writer(folder: str, date: str, most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = pafs.FileSystem.from_uri(folder)
        out, name = None, ""
        try:
            for batch in batches:
                rows = []
                for r in batch.to_pylist():
                    if out is None or out.tell() >= most:
                        if out is not None:
                            out.close()
                        # Each attempt writes files of its own; only those of attempts that end well are in the index.
                        name = f"{uuid.uuid4().hex}.warc.gz"
                        out = files.open_output_stream(f"{path}/{name}", compression=None)
                    payload = r["payload"] or b""
                    member = gzip.compress(_record(r["page_id"], r["url"], payload, r["digest"], r["refers_to"], date), 5, mtime=0)
                    rows.append((r["url_key"], r["page_id"], name, out.tell(), len(member)))
                    out.write(member)
                kinds = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in rows], k) for i, k in enumerate(kinds)],
                                                 names=["url_key", "page_id", "archive", "start", "bytes"])
        finally:
            if out is not None:
                out.close()

    return run


def write_archives(pages: DataFrame, folder: str, date: str = "2025-01-01T00:00:00Z", archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write a record for every page and return where each one lies.

    pages: ``page_id``, ``url``, ``html``; the payload is the html in UTF-8 (null:
    empty). Of equal payloads of LEAST_REVISIT_BYTES or more, the page with the
    largest id is written in full and the others refer to it. Repeated rows of
    that page are all written in full.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", url_key("url").alias("url_key"), payload.alias("payload")).withColumns(
        {"digest": F.sha1("payload"), "size": F.octet_length("payload")})
    slim = pages.select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size"))
    copies = (slim.where(F.col("size") >= LEAST_REVISIT_BYTES).groupBy("digest", "size")
              .agg(F.max("page_id").alias("last"), F.count("*").alias("n")).where("n > 1").select("digest", "size", "last"))
    rows = rows.join(copies, ["digest", "size"], "left").withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("last")), F.col("last")))
    pages.sparkSession._jvm.org.apache.hadoop.fs.Path(folder).getFileSystem(
        pages.sparkSession._jsc.hadoopConfiguration()).mkdirs(pages.sparkSession._jvm.org.apache.hadoop.fs.Path(folder))
    columns = rows.select("page_id", "url", "url_key", "payload", "digest", "refers_to")
    return stored(columns.mapInArrow(_writer(folder, date, archive_bytes), CAPTURE), "captures")


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted captures of one block each: the lines, compressed, under the block's first key."""
    for batch in batches:
        packed = []
        for part in batch.column("lines").to_pylist():
            lines = [json.dumps([x["url_key"], x["archive"], x["start"], x["bytes"]]) for x in part]
            packed.append(zlib.compress("\n".join(lines).encode()))
        yield pa.RecordBatch.from_arrays([batch.column("block"), pa.array(packed, pa.binary())], names=["block", "packed"])


class CaptureIndex:
    """The directory (first key of each block, in order) and the table of compressed blocks."""

    def __init__(self, captures: DataFrame, lines_per_block: int = LINES_PER_BLOCK):
        """Blocks are bounded by keys, drawn evenly from all of them; captures of one url lie in one run of blocks."""
        spark = captures.sparkSession
        blocks = min(MOST_BLOCKS, -(-captures.count() // lines_per_block))
        # Sorting by key, then page, spreads the captures of one url over as many blocks as they need.
        ranged = stored(captures.repartitionByRange(max(1, blocks), "url_key", "archive", "start")
                        .withColumn("block", F.spark_partition_id()), "sorted-captures")
        lines = F.sort_array(F.collect_list(F.struct("url_key", "archive", "start", "bytes"))).alias("lines")
        self.blocks = stored(ranged.groupBy("block").agg(lines).mapInArrow(_pack, "block int, packed binary"), "index-blocks")
        ends = ranged.groupBy("block").agg(F.min("url_key").alias("first"), F.max("url_key").alias("last"))
        self.directory = [(r["first"], r["last"], r["block"]) for r in sorted(ends.collect(), key=lambda r: r["block"])]
        self.spark = spark

    def find(self, keys: DataFrame) -> DataFrame:
        """Archive, start and bytes of every capture of the url keys in column ``url_key`` (each counts once)."""
        shared = self.spark.sparkContext.broadcast(([d[0] for d in self.directory], [d[1] for d in self.directory], [d[2] for d in self.directory]))

        def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            first, last, block = shared.value
            for batch in batches:
                asked, found = [], []
                for key in batch.column("url_key").to_pylist():
                    for i in range(bisect.bisect_left(last, key), bisect.bisect_right(first, key)):
                        asked.append(key)
                        found.append(block[i])
                yield pa.RecordBatch.from_arrays([pa.array(asked, pa.string()), pa.array(found, pa.int32())], names=["url_key", "block"])

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = []
                for packed, keys in zip(batch.column("packed"), batch.column("keys")):
                    lines = [json.loads(x) for x in zlib.decompress(packed.as_py()).split(b"\n")]
                    at = [x[0] for x in lines]
                    for key in keys.as_py():
                        hits += lines[bisect.bisect_left(at, key):bisect.bisect_right(at, key)]
                yield pa.RecordBatch.from_arrays([pa.array([h[i] for h in hits], k) for i, k in
                                                  ((1, pa.string()), (2, pa.int64()), (3, pa.int64()))], names=["archive", "start", "bytes"])

        wanted = keys.select("url_key").where("url_key is not null").distinct().mapInArrow(blocks, "url_key string, block int")
        wanted = wanted.groupBy("block").agg(F.collect_list("url_key").alias("keys"))
        return self.blocks.join(wanted, "block").select("packed", "keys").mapInArrow(search, "archive string, start long, bytes long")


def read_records(places: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records at the given places, by range reads; each has the columns of RECORD."""
    names = [f.split()[0] for f in RECORD.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = pafs.FileSystem.from_uri(folder)
        name, source = None, None
        for batch in batches:
            for k in range(0, batch.num_rows, 200):
                rows = []
                for r in batch.slice(k, 200).to_pylist():
                    if r["archive"] != name:
                        if source is not None:
                            source.close()
                        name, source = r["archive"], files.open_input_file(f"{path}/{r['archive']}")
                    rows.append(parse_record(gzip.decompress(source.read_at(r["bytes"], r["start"]))))
                    rows[-1]["payload"] = rows[-1]["payload"] if payloads else None
                kinds = dict(long=pa.int64(), string=pa.string(), binary=pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array([x[n] for x in rows], kinds[f.split()[1]]) for n, f in zip(names, RECORD.split(", "))], names=names)
        if source is not None:
            source.close()

    # Neighbouring ranges are read by one task, in order; the bytes of the records, not of their places, say by how many tasks.
    places = stored(places, "places")
    tasks = (places.agg(F.sum("bytes")).first()[0] or 0) // BYTES_PER_TASK + 1
    near = (F.col("start") / (1 << 20)).cast("long")
    return places.repartition(tasks, "archive", near).sortWithinPartitions("archive", "start").mapInArrow(run, RECORD)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, index the archives, and look every page's url up again."""
    pages = table(spark, folder, "pages").select("page_id", "url", "html")
    archives = run_folder(spark, "archives")
    index = CaptureIndex(write_archives(pages, archives))
    found = index.find(pages.select(url_key("url").alias("url_key")))
    return read_records(found, archives, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
