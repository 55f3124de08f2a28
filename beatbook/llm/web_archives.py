"""Write and read Zstandard-compressed web archives (.warc.zst).

Each record is a Zstandard frame of its own. A skippable frame at the start of a
file holds the dictionary that all its frames are compressed with. Tasks stream
records to and from the shared file system, so neither side holds an archive in
memory.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook.llm.tables import stored
from beatbook.session import read_table, scratch_path

#: Mark of the skippable frame that holds a dictionary, and of a plain frame.
DICTIONARY_MAGIC, FRAME_MAGIC = 0x184D2A5D, 0xFD2FB528
DICTIONARY_BYTES = 1 << 15
#: A dictionary is trained on the first records of its archive, up to so many bytes.
SAMPLE_BYTES = 1 << 21
#: A task starts another archive when one has reached this size.
ARCHIVE_BYTES = 1 << 26
#: Payloads of fewer bytes are always written in full.
LEAST_REVISIT = 100
READ_BYTES = 1 << 20

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NEEDED = ("warc-type", "warc-record-id", "warc-date", "content-length")


def record_bytes(page: dict, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit without."""
    payload = (page["html"] or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if page["record_type"] == "revisit" else http + payload
    headers = {
        "WARC-Type": page["record_type"], "WARC-Record-ID": f"<urn:page:{page['page_id']}>", "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", "%20", page["url"] or "") or None,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        **({"WARC-Profile": PROFILE, "WARC-Refers-To": f"<urn:page:{page['refers_to']}>"} if page["record_type"] == "revisit" else {}),
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Read and validate one record; ``error`` says what is wrong with it."""
    out = dict.fromkeys(("record_id", "record_type", "uri", "refers_to", "payload", "payload_bytes", "payload_digest", "error"))
    head, gap, rest = record.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
    out |= {"record_id": headers.get("warc-record-id"), "record_type": headers.get("warc-type"), "uri": headers.get("warc-target-uri"), "refers_to": headers.get("warc-refers-to")}
    missing = [name for name in _NEEDED if name not in headers]
    if not gap or not re.fullmatch(r"WARC/1\.[01]", lines[0]) or missing:
        return out | {"error": f"no valid header: {', '.join(missing) or lines[0][:40]}"}
    if not headers["content-length"].isdigit() or len(rest) != int(headers["content-length"]) + 4 or not rest.endswith(b"\r\n\r\n"):
        return out | {"error": f"content length {headers['content-length']} of {len(rest) - 4} bytes"}
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    length = re.search(rb"(?im)^content-length:\s*(\d+)", http)
    digest = headers.get("warc-payload-digest", "").removeprefix("sha256:")
    if out["record_type"] == "revisit":
        return out | {"payload_bytes": int(length[1]) if length else None, "payload_digest": digest or None}
    real = hashlib.sha256(payload).hexdigest()
    wrong = "payload digest differs" if digest and digest != real else "payload length differs" if length and int(length[1]) != len(payload) else None
    return out | {"payload": payload, "payload_bytes": len(payload), "payload_digest": real, "error": wrong}


def _dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary trained on the samples, or none if they are too few."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:
        return None


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages (page_id, url, html, digest, record_type, refers_to) and return the archives' paths.

    A task that runs again writes new files; only the paths returned count.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record_bytes(page, date) for batch in batches for part in range(0, batch.num_rows, 256) for page in batch.slice(part, 256).to_pylist())
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        first = next(records, None)
        while first is not None:
            samples, size = [first], len(first)
            while size < SAMPLE_BYTES and (record := next(records, None)) is not None:
                samples.append(record)
                size += len(record)
            known = _dictionary(samples)
            compressor = zstandard.ZstdCompressor(dict_data=known) if known else zstandard.ZstdCompressor()
            name = f"{uuid.uuid4().hex}.warc.zst"
            with store.open_output_stream(f"{root}/{name}", compression=None) as out:
                if known:
                    content = known.as_bytes()
                    out.write(struct.pack("<II", DICTIONARY_MAGIC, len(content)) + content)
                for record in samples:
                    out.write(compressor.compress(record))
                while (first := next(records, None)) is not None and out.tell() < ARCHIVE_BYTES:
                    out.write(compressor.compress(first))
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"])], ["path"])

    return pages.select("page_id", "url", "html", "digest", "record_type", "refers_to").mapInArrow(write, "path string")


def frames(read) -> Iterator[bytes]:
    """Decompress an archive frame by frame; ``read(n)`` gives its next bytes.

    Raises ZstdError for a damaged or cut-off frame.
    """
    data = read(READ_BYTES)
    decompressor = zstandard.ZstdDecompressor()
    while data:
        while len(data) < 8 and (more := read(READ_BYTES)):
            data += more
        magic, size = struct.unpack("<II", data[:8].ljust(8, b"\0"))
        if 0x184D2A50 <= magic <= 0x184D2A5F:
            while len(data) < 8 + size and (more := read(READ_BYTES)):
                data += more
            content, data = data[8 : 8 + size], data[8 + size :] or read(READ_BYTES)
            if magic == DICTIONARY_MAGIC:
                if content[:4] == struct.pack("<I", FRAME_MAGIC):
                    content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
                decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
            continue
        frame, parts = decompressor.decompressobj(), []
        while True:
            parts.append(frame.decompress(data))
            if frame.eof:
                break
            if not (data := read(READ_BYTES)):
                raise zstandard.ZstdError("the archive ends inside a frame")
        data = frame.unused_data or read(READ_BYTES)
        yield b"".join(parts)


_RECORD = pa.schema([
    ("path", pa.string()), ("record_id", pa.string()), ("record_type", pa.string()), ("uri", pa.string()), ("refers_to", pa.string()),
    ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("error", pa.string()),
])


def read_archives(paths: DataFrame, payloads: bool = True) -> DataFrame:
    """Records of the archives in the column ``path``, validated, with or without their payloads.

    A record that breaks the format has an ``error``. After a damaged frame the
    rest of its archive can't be found, which is one more row with an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch.column("path").to_pylist()):
            store, name = fs.FileSystem.from_uri(path)
            rows, size = [], 0
            with store.open_input_stream(name, compression=None) as source:
                try:
                    for record in frames(source.read):
                        rows.append(parse_record(record) | {"path": path} | ({} if payloads else {"payload": None}))
                        size += len(record) if payloads else 1000
                        if size > READ_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, _RECORD)
                            rows, size = [], 0
                except zstandard.ZstdError as error:
                    rows.append({"path": path, "error": f"damaged frame: {error}"})
            yield pa.RecordBatch.from_pylist(rows, _RECORD)

    return paths.select("path").mapInArrow(
        read, "path string, record_id string, record_type string, uri string, refers_to string, payload binary, payload_bytes bigint, payload_digest string, error string"
    )


def with_revisits(pages: DataFrame) -> DataFrame:
    """Add digest, record_type and refers_to to pages (page_id, url, html).

    Of pages with equal payloads of at least 100 bytes, the one with the smallest
    page_id is the response and the others revisit it. Rows that repeat that
    page_id, and all rows if none has one, are responses. Null html is empty.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed = pages.select("page_id", "url", "html", F.sha2(payload, 256).alias("digest"), F.length(payload).alias("size"))
    copies = hashed.where(F.col("size") >= LEAST_REVISIT).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisit = F.expr("first IS NOT NULL AND NOT page_id <=> first")
    return hashed.join(copies, "digest", "left").select(
        "page_id", "url", "html", "digest", F.when(revisit, "revisit").otherwise("response").alias("record_type"), F.when(revisit, F.col("first")).alias("refers_to")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then list every page from the archives read back."""
    folder = scratch_path(spark, "web-archives")
    paths = stored(write_archives(with_revisits(read_table(spark, data_dir, "pages")), folder), "archive-paths")
    page = lambda column: F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).try_cast("bigint")
    return read_archives(paths.repartition("path"), payloads=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "error"
    )
