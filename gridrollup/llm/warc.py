"""WARC archives of web pages that store each distinct payload once.

A page whose payload equals that of another page becomes a ``revisit`` record,
which points to the page that holds the payload (the ``response``).  Only
digests and ids are compared across the cluster; the archives are written and
read by Spark, on any storage it knows.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridrollup.llm.common import salted_lookup

# Pages per archive file: readers load one file at a time.
PAGES_PER_ARCHIVE = 2000
END_OF_RECORD = "\r\n\r\n"
ENDING = ".warc.gz"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_FIELDS = ("page_id bigint, url string, record_type string, payload_digest string, "
                 "payload_bytes bigint, refers_to bigint, payload binary")


def _header_lines(fields: dict[str, Column]) -> Column:
    """Header text of the fields that have a value."""
    return F.concat(*(F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
                      for name, value in fields.items()))


def _page_urn(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("null")), F.lit(">"))


def resolve_revisits(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """Add payload_bytes, payload_digest (SHA-1) and refers_to to ``pages`` (page_id, url, html).

    Of pages with equal payloads of at least ``min_bytes``, the one with the
    largest page_id keeps its payload; the others get its id in ``refers_to``.
    A null html is an empty payload.  Repeated rows of that page all keep it.
    """
    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    described = pages.select("page_id", "url", "html", F.octet_length(body).cast("bigint").alias("payload_bytes"),
                             F.sha1(body).alias("payload_digest"))
    originals = (described.where(F.col("payload_bytes") >= min_bytes)
                 .groupBy("payload_digest").agg(F.max("page_id").alias("_original"), F.count("*").alias("_n"))
                 .where("_n > 1").drop("_n"))
    return (salted_lookup(described, originals, ["payload_digest"], F.col("page_id"))
            .withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("_original")), F.col("_original")))
            .drop("_original"))


def write_archives(pages: DataFrame, path: str, date: str, min_bytes: int = 1000) -> None:
    """Write one record per page to WARC files in the new folder ``path``.

    ``date`` (ISO, UTC) is stamped on every record.  Each record is a gzip
    member of its own, so that readers can start at any of them.
    """
    url = F.regexp_replace("url", r"[\x00-\x20]", "%20")
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\n"), _header_lines({
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.col("payload_bytes").cast("string")}), F.lit("\r\n"))
    payload = F.when(revisit, F.lit("")).otherwise(F.coalesce("html", F.lit("")))
    record = F.concat(F.lit("WARC/1.1\r\n"), _header_lines({
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _page_urn(F.col("page_id")),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "payload_digest"),
        "WARC-Refers-To": F.when(revisit, _page_urn(F.col("refers_to"))),
        "WARC-Profile": F.when(revisit, REVISIT_PROFILE),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": (F.octet_length("_http") + F.octet_length("_payload")).cast("string"),
    }), F.lit("\r\n"), "_http", "_payload", F.lit(END_OF_RECORD))
    records = resolve_revisits(pages, min_bytes).withColumn("_http", http).withColumn("_payload", payload).select(
        record.cast("binary").alias("value"))
    # Spark ends every row with a separator, so the closing zero of each member is left to it.
    (records.mapInArrow(_members, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", "\0").option("compression", "none").option("maxRecordsPerFile", PAGES_PER_ARCHIVE).text(path))
    _name_archives(pages.sparkSession, path)


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every record as a gzip member without its last byte.

    That byte is the highest of the record's size, and zero below 16 MB; a
    larger record is followed by an empty member, which ends with a zero too.
    """
    for batch in batches:
        members = [gzip.compress(record.as_py(), compresslevel=6, mtime=0) for record in batch.column(0)]
        members = [m if m.endswith(b"\0") else m + gzip.compress(b"", mtime=0) for m in members]
        yield pa.RecordBatch.from_arrays([pa.array([m[:-1] for m in members], pa.binary())], names=["value"])


def _name_archives(spark: SparkSession, path: str) -> None:
    """Give the files of a new folder the ending that readers of archives expect."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for status in files.listStatus(folder):
        name = status.getPath().getName()
        if name.endswith(".txt"):
            files.rename(status.getPath(), status.getPath().suffix(ENDING))


def _fields(stream: io.BufferedIOBase) -> dict[str, str]:
    out = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode().partition(": ")
        out[name] = value
    return out


def _page_id(urn: str | None) -> int | None:
    number = (urn or "null").strip("<>").rpartition(":")[2]
    return None if number == "null" else int(number)


def read_records(archive: bytes) -> Iterator[tuple]:
    """The records of one gzipped archive, in the order of ``RECORD_FIELDS``.

    Raises ValueError when a payload doesn't match its digest.
    """
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(archive)))
    while stream.readline():
        warc = _fields(stream)
        block = io.BytesIO(stream.read(int(warc["Content-Length"])))
        stream.read(len(END_OF_RECORD))
        block.readline()
        http = _fields(block)
        payload, digest = block.read(), warc["WARC-Payload-Digest"].removeprefix("sha1:")
        size = int(http["Content-Length"])
        if warc["WARC-Type"] == "response":
            size = len(payload)
            if hashlib.sha1(payload).hexdigest() != digest:
                raise ValueError(f"damaged payload in {warc['WARC-Record-ID']}")
        yield (_page_id(warc["WARC-Record-ID"]), warc.get("WARC-Target-URI"), warc["WARC-Type"], digest, size,
               _page_id(warc.get("WARC-Refers-To")), payload)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives in ``path``: page_id, url, record_type,
    payload_digest, payload_bytes (of the full payload), refers_to and, unless
    ``payloads`` is false, payload (empty for revisits)."""
    names = [f.split()[0] for f in RECORD_FIELDS.split(", ")][:None if payloads else -1]
    schema = RECORD_FIELDS if payloads else RECORD_FIELDS.rpartition(",")[0]
    types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                rows = [r[:len(names)] for r in read_records(archive.as_py())]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types)], names=names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", f"*{ENDING}").load(path)
    return files.select("content").mapInArrow(read, schema)


def restore_payloads(records: DataFrame) -> DataFrame:
    """``records`` of :func:`read_archives` in which every revisit has the payload of the response it refers to.

    A revisit whose response is missing keeps a null payload.
    """
    names = records.columns
    revisits = records.where("refers_to IS NOT NULL").drop("payload")
    wanted = revisits.select(F.col("refers_to").alias("page_id"), "payload_digest").distinct()
    originals = (records.where("refers_to IS NULL").join(wanted, ["page_id", "payload_digest"], "left_semi")
                 .groupBy(F.col("page_id").alias("refers_to"), "payload_digest").agg(F.first("payload").alias("payload")))
    restored = salted_lookup(revisits, originals, ["refers_to", "payload_digest"], F.col("page_id"))
    return records.where("refers_to IS NULL").unionByName(restored.select(*names))
