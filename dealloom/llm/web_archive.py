"""Web archives (WARC) compressed with Zstandard: one frame per record.

A file begins with a skippable frame that holds the dictionary its records were
compressed with. Pages whose payload equals that of another are written as
short revisit records. Files lie in a shared folder; a table of finished files
names those that count, so leftovers of failed or repeated tasks are never read.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator

import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealloom.llm.shared import bound_batches, kept_table
from dealloom.session import run_folder

DICTIONARY_FRAME = 0x184D2A5D
ZSTD_FRAME = 0xFD2FB528
DICTIONARY_BYTES = 64 * 1024
# Pages, and bytes of each, that a dictionary is trained on.
DICTIONARY_SAMPLE, SAMPLE_BYTES = 1_000, 16_000
REVISIT_BYTES = 1_000
FILE_BYTES = 256 * 1024 * 1024
READ_BYTES = 64 * 1024
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def open_folder(uri: str):
    """The file system and path behind a folder's address, as tasks see them."""
    from pyarrow.fs import FileSystem
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    return FileSystem.from_uri(uri)


def qualified(spark: SparkSession, folder: str) -> str:
    """A folder's address with its file system, as set for the cluster."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()


def train_dictionary(samples: list[bytes]) -> bytes:
    """A compression dictionary for pages like the samples; none if they are too few."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _record_id(page_id: int | None) -> str:
    value = uuid.uuid4() if page_id is None else uuid.UUID(int=page_id % (1 << 64))
    return f"<urn:uuid:{value}>"


def _page_id(record_id: str | None) -> int | None:
    value = uuid.UUID(record_id[len("<urn:uuid:"):-1]).int if record_id else 1 << 64
    return None if value >> 64 else value - (value >> 63 << 64)


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record: the page as an HTTP response, or its headers alone for a revisit."""
    revisit = refers_to is not None
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             f"Content-Length: {len(payload)}\r\n\r\n").encode() + (b"" if revisit else payload)
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = [f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_record_id(page_id)}",
            f"WARC-Date: {date}", "Content-Type: application/http; msgtype=response",
            f"WARC-Payload-Digest: sha1:{digest}", f"Content-Length: {len(block)}"]
    if url:
        head.append("WARC-Target-URI: " + "".join(url.split()))
    if revisit:
        head += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: {_record_id(refers_to)}"]
    return ("WARC/1.1\r\n" + "\r\n".join(head) + "\r\n\r\n").encode() + block + b"\r\n\r\n"


def _fields(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode().partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(record: bytes) -> dict:
    """Read one record; raises ValueError where its headers, lengths or digest disagree."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    fields = _fields(lines)
    if not version.startswith(b"WARC/1.") or not gap:
        raise ValueError("not a WARC record")
    length = int(fields.get("content-length", -1))
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"the record's block has not the {length} bytes that its header states")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    size = int(_fields(http.split(b"\r\n")[1:]).get("content-length", -1))
    digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:"))
    kind = fields["warc-type"]
    if kind == "response" and (len(payload) != size or hashlib.sha1(payload).digest() != digest):
        raise ValueError("the payload does not match its length or digest")
    return {"page_id": _page_id(fields["warc-record-id"]), "url": fields.get("warc-target-uri"),
            "payload": payload if kind == "response" else None, "payload_bytes": size,
            "payload_digest": digest.hex(), "record_type": kind,
            "refers_to": _page_id(fields.get("warc-refers-to"))}


def records_in(stream) -> Iterator[dict]:
    """The records of one archive, read frame by frame."""
    start = stream.read(8)
    dictionary = None
    if len(start) == 8 and struct.unpack("<I", start[:4])[0] == DICTIONARY_FRAME:
        size = struct.unpack("<I", start[4:])[0]
        content = stream.read(size)
        if len(content) != size:
            raise ValueError("the dictionary frame is cut short")
        if struct.unpack("<I", content[:4])[0] == ZSTD_FRAME:
            content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
        dictionary, start = zstandard.ZstdCompressionDict(content), b""
    reader = zstandard.ZstdDecompressor(dict_data=dictionary)
    frame, parts = None, []
    while data := start or stream.read(READ_BYTES):
        start = b""
        while data:
            frame = frame or reader.decompressobj()
            parts.append(frame.decompress(data))
            data = b""
            if frame.eof:
                yield parse_record(b"".join(parts))
                data, frame, parts = frame.unused_data, None, []
    if frame is not None:
        raise ValueError("the last record's frame is cut short")


def _write(folder: str, dictionary: bytes, date: str):
    def rows(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = open_folder(folder)
        packer = zstandard.ZstdCompressor(
            level=3, write_checksum=True, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        context = TaskContext.get()
        name, out, done, size = "", None, 0, 0
        for frame in frames:
            for page_id, url, payload, refers_to in zip(*(frame[c] for c in ("page_id", "url", "payload", "refers_to"))):
                if out is None:
                    name = f"pages-{context.partitionId():06d}-{context.taskAttemptId()}-{uuid.uuid4().hex[:8]}.warc.zst"
                    out, done, size = files.open_output_stream(f"{root}/{name}", compression=None), 0, 0
                    if dictionary:
                        out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                record = packer.compress(warc_record(
                    None if pd.isna(page_id) else int(page_id), url, bytes(payload),
                    None if pd.isna(refers_to) else int(refers_to), date))
                out.write(record)
                done, size = done + 1, size + len(record)
                if size >= FILE_BYTES:
                    out.close()
                    out = None
                    yield pd.DataFrame({"file": [name], "records": [done]})
        if out is not None:
            out.close()
            yield pd.DataFrame({"file": [name], "records": [done]})

    return rows


def write_archives(pages: DataFrame, folder: str, date: str = "2021-04-01T00:00:00Z",
                   revisit_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Write one record per page into archives under ``folder``; returns the finished files.

    ``pages`` needs ``page_id`` (long), ``url`` and ``html``; other columns are
    ignored. Of pages with equal payloads of at least ``revisit_bytes`` bytes,
    that with the largest id is written whole and the others refer to it, those
    without an id too; if none has an id, all are written whole. Null html is an
    empty payload; a null url or page_id is left out of the record.
    An empty table writes no file.
    """
    spark = pages.sparkSession
    bound_batches(spark)
    folder = qualified(spark, folder)
    files, root = open_folder(folder)
    files.create_dir(root)
    page = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    page = page.withColumn("digest", F.sha1("payload"))
    sample = page.select(F.substring("payload", 1, SAMPLE_BYTES).alias("s")).limit(DICTIONARY_SAMPLE).collect()
    dictionary = train_dictionary([bytes(row["s"]) for row in sample if row["s"]])

    large = page.where(F.length("payload") >= revisit_bytes).select("page_id", "digest")
    whole = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = (large.join(whole, "digest").where("page_id < refers_to or page_id is null")
                .select(F.col("page_id").alias("revisit"), F.col("digest").alias("equal"), "refers_to").distinct())
    records = page.join(revisits, page["page_id"].eqNullSafe(revisits["revisit"]) & (page["digest"] == revisits["equal"]),
                        "left").select("page_id", "url", "payload", "refers_to")
    return kept_table(records.mapInPandas(_write(folder, dictionary, date), "file string, records long"))


def _read(folder: str):
    def rows(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = open_folder(folder)
        columns = ["page_id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        for frame in frames:
            for name, expected in zip(frame["file"], frame["records"]):
                batch, found = [], 0
                with files.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    for record in records_in(stream):
                        batch.append(record)
                        found += 1
                        if len(batch) == 500:
                            yield pd.DataFrame(batch, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})
                            batch = []
                if found != expected:
                    raise ValueError(f"{name} has {found} records, not {expected}")
                yield pd.DataFrame(batch, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})

    return rows


def read_archives(files: DataFrame, folder: str) -> DataFrame:
    """Read the archives that ``files`` lists back into one row per record.

    Every record's headers, lengths and digest are checked, and every file's
    number of records; a mismatch fails the job. ``payload`` is null for
    revisits; ``payload_bytes`` and ``payload_digest`` are those of the page.
    """
    spark = files.sparkSession
    tasks = max(1, files.count())
    return files.repartition(tasks, "file").mapInPandas(
        _read(qualified(spark, folder)),
        "page_id long, url string, payload binary, payload_bytes long, payload_digest string, "
        "record_type string, refers_to long")


def archived_pages(pages: DataFrame) -> DataFrame:
    """Write pages to archives in a new folder under the shared one, and read them back."""
    folder = run_folder(pages.sparkSession, "archive")
    return read_archives(write_archives(pages, folder), folder)
