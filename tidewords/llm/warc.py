"""Writes page captures as WARC archives and reads them back as nested captures.

A capture is a transaction of three records: the response (or, for a payload that
another capture already holds, a revisit), the request and a metadata record. The
last two name the first in ``WARC-Concurrent-To``; reading joins the three through
that identifier and gives one nested row per capture.

Archives are written by Spark's text writer: a record is a header, a blank line
and a block, and ends with two line ends, which are the writer's line separator.
They are compressed whole with gzip. Reading relies on ``Content-Length`` alone,
so payloads may hold any bytes.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewords.session import new_workspace, table_path

END = "\r\n"
# Payloads below this size are always stored.
LEAST_REVISIT_BYTES = 1000
# Bounds an archive file, which is read as a whole.
RECORDS_PER_FILE = 15_000
_ID = "urn:capture:"

RECORDS = T.StructType([
    T.StructField("record_id", T.StringType()),
    T.StructField("record_type", T.StringType()),
    T.StructField("concurrent_to", T.StringType()),
    T.StructField("refers_to", T.StringType()),
    T.StructField("target_uri", T.StringType()),
    T.StructField("http_head", T.StringType()),
    T.StructField("payload_digest", T.StringType()),
    T.StructField("payload_bytes", T.LongType()),
    T.StructField("fields", T.StringType()),
    T.StructField("payload", T.BinaryType()),
])


def with_revisits(captures: DataFrame, least: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """``captures`` (``capture_id, uri, payload``) with the payload's size and SHA-1
    and ``refers_to``: for a payload of at least ``least`` bytes that captures share,
    the largest capture id having it, except in that capture itself."""
    sized = (captures.withColumn("payload_bytes", F.octet_length("payload").cast("long"))
             .withColumn("payload_digest", F.sha1("payload")))
    shared = (sized.where(F.col("payload_bytes") >= least).groupBy("payload_digest")
              .agg(F.max("capture_id").alias("refers_to"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    return sized.join(shared, "payload_digest", "left").withColumn(
        "refers_to", F.when((F.col("payload_bytes") >= least)
                            & (F.col("refers_to") != F.col("capture_id")), F.col("refers_to")))


def _record(kind: Column | str, ident: Column, headers: list[tuple[str, Column]],
            block: Column) -> Column:
    kind = F.lit(kind) if isinstance(kind, str) else kind
    lines = [F.concat(F.lit("WARC-Type: "), kind), F.concat(F.lit("WARC-Record-ID: <"), ident,
                                                            F.lit(">"))]
    lines += [F.concat(F.lit(f"{name}: "), value) for name, value in headers]
    lines.append(F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    return F.concat(F.concat_ws(END, F.lit("WARC/1.1"), *lines), F.lit(END + END), block)


def write_archives(captures: DataFrame, path: str, date: str = "2026-01-01T00:00:00Z") -> None:
    """Write the output of ``with_revisits`` as gzip-compressed WARC files in ``path``.

    A null uri is left out of the headers; line ends in a uri are written as %0D and
    %0A. A revisit keeps the HTTP header, so the full payload's length stays known.
    """
    number = F.col("capture_id").cast("string")
    ident = F.concat(F.lit(_ID), number)
    uri = F.replace(F.replace("uri", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    revisit = F.col("refers_to").isNotNull()
    head = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}"
                          "Content-Length: "), F.col("payload_bytes").cast("string"),
                    F.lit(END + END))
    about = [("WARC-Date", F.lit(date)), ("WARC-Target-URI", uri)]
    joined = [("WARC-Concurrent-To", F.concat(F.lit("<"), ident, F.lit(">")))]
    main = _record(
        F.when(revisit, "revisit").otherwise("response"), ident,
        [*about, ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
         ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/"
                                          "identical-payload-digest")),
         ("WARC-Refers-To", F.concat(F.lit("<" + _ID), F.col("refers_to").cast("string"),
                                     F.lit(">"))),
         ("Content-Type", F.lit("application/http; msgtype=response"))],
        F.when(revisit, head).otherwise(F.concat(head, F.col("payload").cast("string"))))
    request = _record("request", F.concat(ident, F.lit(":request")),
                      [*about, *joined, ("Content-Type", F.lit("application/http; msgtype=request"))],
                      F.concat(F.lit("GET "), F.coalesce(uri, F.lit("/")),
                               F.lit(f" HTTP/1.1{END}{END}")))
    metadata = _record("metadata", F.concat(ident, F.lit(":metadata")),
                       [*about, *joined, ("Content-Type", F.lit("application/warc-fields"))],
                       F.concat(F.lit("capture-id: "), number, F.lit(END)))
    (captures.select(F.explode(F.array(request, main, metadata)).alias("value"))
     .write.option("lineSep", END + END).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def parse(stream: io.BufferedIOBase) -> Iterator[dict]:
    """The records of one archive, as rows of ``RECORDS``.

    A stored payload's digest and size are those of its bytes; a revisit's are what
    its headers say of the full payload.
    """
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.lower()] = value.strip().strip("<>")
        block = stream.read(int(headers.get("content-length", 0)))
        row = {"record_id": headers.get("warc-record-id"), "record_type": headers.get("warc-type"),
               "concurrent_to": headers.get("warc-concurrent-to"),
               "refers_to": headers.get("warc-refers-to"),
               "target_uri": headers.get("warc-target-uri")}
        if row["record_type"] == "metadata":
            row["fields"] = block.decode("utf-8", "replace")
        elif row["record_type"] in ("request", "response", "revisit"):
            head, _, payload = block.partition(b"\r\n\r\n")
            row["http_head"] = head.decode("utf-8", "replace")
            if row["record_type"] == "response":
                row |= {"payload": payload, "payload_bytes": len(payload),
                        "payload_digest": hashlib.sha1(payload).hexdigest()}
            elif row["record_type"] == "revisit":
                told = [x.partition(":")[2] for x in row["http_head"].split(END)
                        if x.lower().startswith("content-length:")]
                row |= {"payload_bytes": int(told[0]) if told else None,
                        "payload_digest": headers.get("warc-payload-digest", "").partition(":")[2]}
        yield row


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives in ``path``; without ``payloads``, that column
    stays out of what tasks hand on."""
    schema = RECORDS if payloads else T.StructType([f for f in RECORDS if f.name != "payload"])
    form = pa.schema([(f.name, {T.StringType: pa.string(), T.LongType: pa.int64(),
                                T.BinaryType: pa.binary()}[type(f.dataType)]) for f in schema])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                out, held = [], 0
                packed = io.BytesIO(memoryview(content.as_buffer()))
                with gzip.open(packed) as plain, io.BufferedReader(plain, 1 << 20) as stream:
                    for row in parse(stream):
                        out.append(row)
                        held += 500 + len(row.get("payload") or b"") * payloads
                        if held > 8_000_000:
                            yield pa.RecordBatch.from_pylist(out, form)
                            out, held = [], 0
                if out:
                    yield pa.RecordBatch.from_pylist(out, form)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(run, schema)


def assemble(records: DataFrame) -> DataFrame:
    """One row per capture: ``capture`` (its identifier), ``content`` (the response or
    revisit record), ``request`` and ``metadata``, each null where it is missing.

    Records belong together when they name the same record in ``concurrent_to``, or
    are it. A capture written twice comes out once.
    """
    row = F.struct(*[c for c in records.columns if c != "concurrent_to"])
    kind = F.col("record_type")

    def only(*kinds: str) -> Column:
        return F.first(F.when(kind.isin(*kinds), row), ignorenulls=True)

    return (records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture"))
            .agg(only("response", "revisit").alias("content"), only("request").alias("request"),
                 only("metadata").alias("metadata")))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back and say how each page is kept."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    captures = with_revisits(pages.select(
        F.col("page_id").alias("capture_id"), F.col("url").alias("uri"),
        F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload")))
    path = f"{new_workspace(spark, 'warc')}/archives"
    write_archives(captures, path)
    number = rf"^{_ID}(-?\d+)$"
    found = assemble(read_records(spark, path, payloads=False))
    return found.select(
        F.regexp_extract("capture", number, 1).cast("long").alias("page_id"),
        "content.payload_bytes", "content.payload_digest", "content.record_type",
        F.regexp_extract("content.refers_to", number, 1).try_cast("long").alias("refers_to"),
        "content.target_uri")
