"""WARC archives in Zstandard frames with a shared dictionary.

An archive starts with a skippable frame that holds the dictionary, followed by one frame
per record, so that any record can be read alone. Archives lie in a folder that all
executors reach; a table lists the finished ones, so files of tasks that failed or ran
twice are never read. Archives written elsewhere can be read too.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.storage import stored
from cohortkit.session import run_folder

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
#: Payload bytes from which an archive's dictionary is trained, and payload bytes in an archive.
TRAINING_BYTES = 2 << 20
ARCHIVE_BYTES = 256 << 20
READ_BYTES = 1 << 20
VERSION = b"WARC/1.1"
READ_VERSIONS = (b"WARC/1.0", VERSION)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PRINTABLE = "".join(map(chr, range(0x21, 0x7F)))
RECORDS = ("record_id string, record_type string, url string, refers_to string, payload_digest string, payload_bytes long, payload binary")


def write_archives(records: DataFrame, captured: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write records to new archives and list them (``path``, ``records``).

    ``records`` has ``record_id`` (a URI), ``url``, ``payload`` (string or binary) and
    ``refers_to`` (the record with the same payload, for a revisit; else null). A null payload is
    empty, a null url gives no target, and a null id gets a random one. Other columns are
    ignored. An empty table gives no archives.
    """
    folder = run_folder(records.sparkSession, "archives")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for part in range(0, len(batch), 100) for row in batch.slice(part, 100).to_pylist())
        for path, n in _write_all(rows, folder, captured):
            yield pa.RecordBatch.from_pylist([{"path": path, "records": n}])

    chosen = records.select("record_id", "url", F.coalesce(F.col("payload").cast("binary"), F.lit(b"")).alias("payload"), "refers_to")
    return stored(chosen.mapInArrow(write, "path string, records long"), "archive_list")


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI such as ``hdfs://``, ``s3://`` or ``file:/``."""
    return fs.FileSystem.from_uri(re.sub(r"^(\w+):/(?!/)", r"\1:///", path))


def _write_all(rows: Iterator[dict], folder: str, captured: str) -> Iterator[tuple[str, int]]:
    system, base = _open(folder)
    waiting, size = [], 0
    for row in rows:  # collect the sample that the first dictionary is trained on
        waiting.append(row)
        size += len(row["payload"])
        if size >= TRAINING_BYTES:
            break
    while waiting:
        dictionary = _dictionary([row["payload"] for row in waiting])
        packer = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True)
        name, written, n = f"{uuid.uuid4().hex}.warc.zst", 0, 0
        system.create_dir(base, recursive=True)
        with system.open_output_stream(f"{base}/{name}", compression=None) as out:
            data = dictionary.as_bytes()
            out.write(struct.pack("<II", DICTIONARY_FRAME, len(data)) + data)
            for source in (waiting, rows):
                for row in source:
                    out.write(packer.compress(_record(row, captured)))
                    written, n = written + len(row["payload"]), n + 1
                    if source is rows and written >= ARCHIVE_BYTES:
                        break
        yield f"{folder}/{name}", n
        waiting = [row for _, row in zip(range(200), rows)] if written >= ARCHIVE_BYTES else []


def _dictionary(payloads: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary trained on payloads, or their last bytes where they are too few to train."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [p[:TRAINING_BYTES // 64] for p in payloads if p], k=256, d=8)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(VERSION + b"".join(payloads)[-DICTIONARY_BYTES:], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def _record(row: dict, captured: str) -> bytes:
    payload, revisit = row["payload"], row["refers_to"] is not None
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {len(payload)}\r\n\r\n".encode() + (b"" if revisit else payload)
    headers = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<{row['record_id'] or f'urn:uuid:{uuid.uuid4()}'}>",
               "WARC-Date": captured, "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response",
               "Content-Length": str(len(block))}
    if row["url"] is not None:
        headers["WARC-Target-URI"] = quote(row["url"], safe=PRINTABLE)
    if revisit:
        headers |= {"WARC-Refers-To": f"<{row['refers_to']}>", "WARC-Profile": REVISIT_PROFILE}
    return VERSION + b"\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of the archives listed in ``path``, one row each.

    A revisit has the digest and length of the full payload, ``refers_to``, and a null payload;
    what it doesn't state is null. The dictionary may be compressed or missing. A damaged archive
    (a frame cut short, a missing header, a wrong length or digest) stops the job with an error
    that names the file.
    """
    n = max(1, min(archives.count(), 10_000))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch.column("path").to_pylist()):
            rows, size = [], 0
            for row in _read_records(path):
                rows.append(row)
                size += len(row["payload"] or b"")
                if size >= 8 << 20 or len(rows) >= 5_000:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    text = ("record_id", "record_type", "url", "refers_to", "payload_digest")
    schema = pa.schema([*((name, pa.string()) for name in text), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
    return archives.select("path").repartition(n).mapInArrow(read, RECORDS)


def _read_records(path: str) -> Iterator[dict]:
    system, name = _open(path)
    with system.open_input_stream(name, compression=None) as file:
        start = file.read(8)
        if len(start) < 8:
            raise ValueError(f"{path}: no frame at the start")
        kind, size = struct.unpack("<II", start)
        if kind == DICTIONARY_FRAME:
            if len(data := file.read(size)) != size:
                raise ValueError(f"{path}: the dictionary is cut short")
            if data.startswith(zstandard.FRAME_HEADER):
                data = zstandard.ZstdDecompressor().decompressobj().decompress(data)
            unpacker, start = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data)), b""
        else:
            unpacker = zstandard.ZstdDecompressor()
        rest = start + file.read(READ_BYTES)
        while rest:
            frame, parts = unpacker.decompressobj(), []
            while True:
                parts.append(frame.decompress(rest))
                if frame.eof:
                    break
                if not (rest := file.read(READ_BYTES)):
                    raise ValueError(f"{path}: the last frame is cut short")
            yield parse_record(b"".join(parts), path)
            rest = frame.unused_data or file.read(READ_BYTES)


def _sha1(digest: str) -> str | None:
    """A labelled digest in hexadecimal digits, if it is a SHA-1; archives write it in base 32 or 16."""
    kind, _, value = digest.partition(":")
    if kind.lower() != "sha1":
        return None
    return base64.b32decode(value.upper()).hex() if len(value) == 32 else value.lower()


def parse_record(record: bytes, path: str = "record") -> dict:
    """Fields of one WARC record, after its headers, lengths and digest have been checked.

    The payload of an HTTP message is its body, that of any other record (such as ``warcinfo``) its
    whole block. A digest that is missing or no SHA-1 is replaced by that of the payload. Bodies
    sent in chunks or marked as truncated are not held against the digest and length they state.
    """
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.decode(errors="replace").partition(":") for line in lines)}
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - headers.keys()
    if version not in READ_VERSIONS or missing:
        raise ValueError(f"{path}: not a complete WARC header (missing: {sorted(missing)})")
    block = rest[:-4]
    if rest[-4:] != b"\r\n\r\n" or not headers["content-length"].isdigit() or len(block) != int(headers["content-length"]):
        raise ValueError(f"{path}: the length of {headers['warc-record-id']} is wrong")
    http, payload, revisit = b"", block, headers["warc-type"] == "revisit"
    if headers.get("content-type", "").lower().startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
    length = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
    digest = _sha1(headers.get("warc-payload-digest", ""))
    if not revisit:
        found = hashlib.sha1(payload).hexdigest()
        whole = "warc-truncated" not in headers and not re.search(rb"(?i)\r\ntransfer-encoding:", http)
        if whole and (length and len(payload) != int(length[1]) or digest not in (None, found)):
            raise ValueError(f"{path}: the payload of {headers['warc-record-id']} is damaged")
        digest = digest or found
    return {"record_id": headers["warc-record-id"].strip("<>"), "record_type": headers["warc-type"], "url": headers.get("warc-target-uri"),
            "refers_to": headers["warc-refers-to"].strip("<>") if revisit and "warc-refers-to" in headers else None, "payload_digest": digest,
            "payload_bytes": (int(length[1]) if length else None) if revisit else len(payload), "payload": None if revisit else payload}
