"""WARC archives whose records are compressed one by one with a shared dictionary.

The dictionary is trained on records and embedded in a skippable frame at the
head of each file, so a file can be read on its own, and any record can be read
without those before it.  Pages with equal payloads are stored once: the one with the
smallest id is a response, the others are revisits that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.sources.storage import full_uri
from keelson.sources.workspace import scratch_path

SKIPPABLE = 0x184D2A5D  # magic number of the frame that holds a dictionary
SAMPLE_PAGES = 500
SAMPLE_CHARS = 20_000
DICTIONARY_BYTES = 64 << 10
FILE_BYTES = 64 << 20


def record(page: dict) -> bytes:
    """One WARC record: an HTTP response with the html as its payload; a revisit has the response's header only."""
    digest = base64.b32encode(bytes.fromhex(page["digest"])).decode()
    kind = "revisit" if page["refers_to"] is not None else "response"
    payload = b"" if kind == "revisit" else (page["html"] or "").encode()
    body = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {page['payload_bytes']}\r\n\r\n".encode() + payload
    url = "".join((page["url"] or "").split())
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, str(page['page_id']))}>",
            "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Target-URI: {url}", f"WARC-Payload-Digest: sha1:{digest}",
            f"X-Page-ID: {'' if page['page_id'] is None else page['page_id']}", f"X-Payload-Length: {page['payload_bytes']}"]
    if kind == "revisit":
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"X-Refers-To-Page-ID: {page['refers_to']}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse(data: bytes) -> dict:
    """The fields of a record, with its payload's digest computed anew for a response."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    _, _, body = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if kind == "response" and base64.b32encode(hashlib.sha1(body).digest()).decode() != digest:
        raise ValueError(f"damaged payload of {fields['WARC-Record-ID']}")
    number = lambda name: int(fields[name]) if fields.get(name) else None
    return {"page_id": number("X-Page-ID"), "url": fields["WARC-Target-URI"], "record_type": kind, "payload_digest": digest,
            "payload_bytes": number("X-Payload-Length"), "refers_to": number("X-Refers-To-Page-ID"),
            "html": body.decode() if kind == "response" else None}


def train_dictionary(records: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A dictionary of what the records have in common; too few or too small records give plain content."""
    try:
        return zstandard.train_dictionary(size, records).as_bytes()
    except zstandard.ZstdError:
        return b"".join(records)[-size:] or b"WARC/1.1\r\n"


def resolve_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add ``digest``, ``payload_bytes`` and ``refers_to``: the smallest id among equal payloads, null for that page itself.

    A null html is an empty payload.  Of rows that repeat the smallest id, one is the response.
    Payloads under ``least_bytes`` are all responses.
    """
    rows = pages.select("page_id", "url", "html", F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("digest"),
                        F.coalesce(F.octet_length("html"), F.lit(0)).cast("long").alias("payload_bytes"),
                        F.monotonically_increasing_id().alias("row"))
    key = F.struct(F.col("page_id").isNull(), "page_id", "row")
    first = rows.groupBy("digest").agg(F.min(key).alias("first"), F.count("*").alias("copies")).where("copies > 1")
    return (rows.join(first, "digest", "left")
            .withColumn("refers_to", F.when((F.col("payload_bytes") >= least_bytes) & (F.col("first.row") != F.col("row")), F.col("first.page_id")))
            .select("page_id", "url", "html", "digest", "payload_bytes", "refers_to"))


def piece_start() -> Column:
    """Where the piece of a page that trains the dictionary begins: anywhere that leaves it whole, the same in every run."""
    spare = F.greatest(F.lit(0), F.length("html") - SAMPLE_CHARS)
    return (F.pmod(F.xxhash64("digest", F.lit("piece")), spare + 1) + 1).cast("int")


def write_archives(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write (page_id, url, html, digest, payload_bytes, refers_to) into archives under ``folder``; returns (path, records).

    The returned table is lazy: writing happens when it is evaluated.  A file gets its final
    name only when complete, and a task that runs twice writes files of other names; the
    returned paths are those of the attempt that counted.
    """
    # To train the dictionary only.  Without ``refers_to``, Spark leaves out the search for equal payloads.
    piece, place = F.substring("html", piece_start(), F.lit(SAMPLE_CHARS)).alias("html"), F.xxhash64("page_id")
    last = pages.select(place.alias("place")).orderBy("place").limit(SAMPLE_PAGES).agg(F.max("place")).first()[0]
    sample = pages.where(place <= F.lit(last)).select("page_id", "url", piece, "digest", "payload_bytes").limit(SAMPLE_PAGES).collect()
    distinct = {r["digest"]: record({**r.asDict(), "refers_to": None}) for r in sample}
    shared = pages.sparkSession.sparkContext.broadcast(train_dictionary(list(distinct.values())))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value
        packer = zstandard.ZstdCompressor(level=6, dict_data=zstandard.ZstdCompressionDict(words))
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, path, written, size = None, "", 0, 0

        def close() -> pa.RecordBatch:
            out.close()
            store.move(f"{path}.part", path)
            return pa.RecordBatch.from_pydict({"path": [path], "records": pa.array([written], pa.int64())})

        for batch in batches:
            for page in batch.to_pylist():
                if out is None:
                    path, written = f"{root}/{uuid.uuid4().hex}.warc.zst", 0
                    out = store.open_output_stream(f"{path}.part")
                    out.write(struct.pack("<II", SKIPPABLE, len(words)) + words)
                    size = len(words)
                frame = packer.compress(record(page))
                out.write(frame)
                written, size = written + 1, size + len(frame)
                if size >= file_bytes:
                    yield close()
                    out = None
        if out is not None:
            yield close()

    return pages.mapInArrow(write, "path string, records long")


def read_file(stream, chunk: int = 1 << 20) -> Iterator[dict]:
    """The records of one archive, read as a stream."""
    magic, size = struct.unpack("<II", stream.read(8))
    if magic != SKIPPABLE:
        raise ValueError("the archive does not begin with a dictionary")
    unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(stream.read(size)))
    frame, parts = unpacker.decompressobj(), []
    while data := stream.read(chunk):
        while data:
            parts.append(frame.decompress(data))
            data = b""
            if frame.eof:
                yield parse(b"".join(parts))
                data, frame, parts = frame.unused_data, unpacker.decompressobj(), []
    if any(parts):
        raise ValueError("the archive ends within a record")


def read_archives(files: DataFrame, folder: str) -> DataFrame:
    """Every record of the archives in ``files`` (path): its fields, and the html of responses."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        kinds = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_digest", pa.string()),
                           ("payload_bytes", pa.int64()), ("refers_to", pa.int64()), ("html", pa.string())])
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, size = [], 0
                with store.open_input_stream(path, compression=None) as stream:
                    for row in read_file(stream):
                        rows.append(row)
                        size += len(row["html"] or "") + 200
                        if size > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, kinds)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, kinds)

    return files.select("path").mapInArrow(read, "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, html string")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, then read the archives back: what each page's record says."""
    folder = full_uri(spark, scratch_path(spark, "archives"))
    pages = resolve_revisits(spark.read.parquet(f"{data_dir}/pages.parquet"))
    write_archives(pages, folder).write.parquet(f"{folder}/index")
    files = spark.read.parquet(f"{folder}/index")
    return read_archives(files.repartition(max(1, files.count())), folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
