"""Web archives (WARC 1.1) compressed with Zstandard: one frame per record and a shared dictionary.

An archive may begin with a skippable frame that holds the dictionary of all its other frames. Records are
decoded one at a time, so memory depends on the largest record and not on the archive. Archives are opened by
the executors through ``pyarrow.fs``, which knows local and mounted folders, HDFS, S3 and GCS.
"""

from __future__ import annotations

import re
import struct
import uuid
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha1
from typing import Any, BinaryIO

import pandas as pd
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DICTIONARY_MAGIC = 0x184D2A5D
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
CHUNK = 1 << 20
ARCHIVE_BYTES = 256 << 20
BATCH_BYTES = 16 << 20
DICTIONARY_SAMPLES = 1_000
DICTIONARY_BYTES = 64 << 10
REQUIRED = ("warc-type", "warc-record-id", "warc-date", "content-length")
RECORD = (
    "archive string, record_id string, record_type string, uri string, refers_to string, payload_digest string, "
    "payload_bytes long, payload binary, problem string"
)


def open_store(uri: str) -> tuple[FileSystem, str]:
    """The file system of a URI or absolute path, and the path in it."""
    return FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def add_revisits(pages: DataFrame, key: str, payload: str, least_bytes: int = 0) -> DataFrame:
    """``pages`` with ``refers_to``: the smallest key with an equal payload, null for that row itself.

    ``key`` is unique. Payloads (binary) under ``least_bytes`` refer to none. Only keys and digests are
    grouped, so a payload shared by very many pages is counted before it is shuffled.
    """
    hashed = pages.where(F.octet_length(payload) >= least_bytes).select(F.col(key), F.sha2(payload, 256).alias("_hash"))
    firsts = hashed.groupBy("_hash").agg(F.min(key).alias("refers_to"), F.count("*").alias("_n")).where("_n > 1")
    revisits = hashed.join(firsts, "_hash").where(F.col(key) > F.col("refers_to")).select(key, "refers_to")
    return pages.drop("refers_to").join(revisits, key, "left")


def train_dictionary(payloads: DataFrame, samples: int = DICTIONARY_SAMPLES) -> bytes:
    """A dictionary from the starts of about ``samples`` payloads (binary, the only column); empty if there are too few."""
    count = max(1, payloads.count())
    column = F.substring(F.col(payloads.columns[0]), 1, 16_384)
    chosen = payloads.where(F.pmod(F.xxhash64(payloads.columns[0]), F.lit(count)) < samples).select(column).limit(2 * samples)
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [bytes(r[0]) for r in chosen.collect() if r[0]]).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def encode_record(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """A response record, or without its payload a revisit record where ``refers_to`` is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    headers = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        # White space and control characters can't stand in a header's URI.
        "WARC-Target-URI": uri and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", uri),
        "WARC-Refers-To": refers_to and f"<{refers_to}>",
        "WARC-Profile": refers_to and "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = [f"{name}: {value}" for name, value in headers.items() if value]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def write_archives(records: DataFrame, folder: str, dictionary: bytes = b"") -> DataFrame:
    """Write ``records`` as archives in ``folder`` and return their list: ``path`` and ``records``.

    ``records`` has strings ``record_id``, ``uri`` and ``refers_to`` and binary ``payload`` (null: empty). Each
    attempt of a task writes files of its own, and only those of finished tasks are listed, so a lost executor
    neither loses nor doubles records. The list is stored in ``folder`` too.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = open_store(folder)
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=3, dict_data=shared)
        out, name, count = None, "", 0
        for batch in batches:
            for record_id, uri, payload, refers_to in batch.itertuples(index=False, name=None):
                if out is None:
                    name, count = f"{uuid.uuid4().hex}.warc.zst", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                    if dictionary:
                        out.write(struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary)
                out.write(compressor.compress(encode_record(record_id, uri, payload or b"", refers_to, date)))
                count += 1
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pd.DataFrame({"path": [f"{folder}/{name}"], "records": [count]})
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [f"{folder}/{name}"], "records": [count]})

    store, root = open_store(folder)
    store.create_dir(root)
    rows = records.select("record_id", "uri", "payload", "refers_to")
    rows.mapInPandas(write, "path string, records long").write.parquet(f"{folder}/written")
    return records.sparkSession.read.parquet(f"{folder}/written")


def read_frames(source: BinaryIO) -> Iterator[bytes]:
    """The content of every frame, decoded with the dictionary of a leading skippable frame if there is one."""
    data, shared = source.read(8), None
    if len(data) == 8 and struct.unpack("<I", data[:4])[0] == DICTIONARY_MAGIC:
        found = source.read(struct.unpack("<I", data[4:])[0])
        if found[:4] == FRAME_MAGIC:  # a dictionary may itself be compressed
            found = zstandard.ZstdDecompressor().decompressobj().decompress(found)
        shared, data = zstandard.ZstdCompressionDict(found), b""
    decoder = zstandard.ZstdDecompressor(dict_data=shared)
    while data or (data := source.read(CHUNK)):
        frame, parts = decoder.decompressobj(), []
        while not frame.eof:
            if not data and not (data := source.read(CHUNK)):
                raise zstandard.ZstdError("the archive ends within a frame")
            parts.append(frame.decompress(data))
            data = b""
        data = frame.unused_data
        yield b"".join(parts)


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n"))
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


def parse_record(record: bytes) -> dict[str, Any]:
    """The columns of one record. ``problem`` tells what is wrong with a record that doesn't hold together."""
    head, _, rest = record.partition(b"\r\n\r\n")
    version, _, lines = head.partition(b"\r\n")
    headers = _headers(lines)
    found: dict[str, Any] = {
        "record_id": headers.get("warc-record-id", "").strip("<>") or None,
        "record_type": headers.get("warc-type"),
        "uri": headers.get("warc-target-uri"),
        "refers_to": headers.get("warc-refers-to", "").strip("<>") or None,
        "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha1:") or None,
        "payload_bytes": None, "payload": None, "problem": None,
    }
    length = headers.get("content-length", "")
    if not re.fullmatch(rb"WARC/1\.[01]", version):
        found["problem"] = "no WARC version line"
    elif missing := [name for name in REQUIRED if not headers.get(name)]:
        found["problem"] = f"no {missing[0]}"
    elif not re.fullmatch("[0-9]{1,18}", length) or len(rest) != int(length) + 4 or rest[-4:] != b"\r\n\r\n":
        found["problem"] = "the content length is wrong"
    elif found["record_type"] in ("response", "revisit"):
        http, _, payload = rest[:-4].partition(b"\r\n\r\n")
        told = _headers(http.partition(b"\r\n")[2]).get("content-length", "")
        size = int(told) if re.fullmatch("[0-9]{1,18}", told) else len(payload)
        if found["record_type"] == "revisit":
            found["payload_bytes"] = size
        else:
            found["payload_bytes"], found["payload"] = len(payload), payload
            if size != len(payload):
                found["problem"] = "the payload's length is wrong"
            elif found["payload_digest"] not in (None, digest(payload)):
                found["problem"] = "the payload's digest is wrong"
    else:
        found["payload_bytes"], found["payload"] = len(rest) - 4, rest[:-4]
    return found


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """One row per record of the archives listed in ``path``; see ``RECORD`` for the columns.

    ``payload_bytes`` is the full payload's length, also for revisits, which hold none themselves. Without
    ``payloads`` they are checked but not returned. A record that fails a check has a ``problem``; an archive that
    can't be decoded further ends with a row that has nothing but one.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, size = [], 0
        for path in (path for batch in batches for path in batch["path"]):
            store, inner = open_store(path)
            with store.open_input_stream(inner, compression=None) as source:
                frames = read_frames(source)
                while True:
                    try:
                        record = next(frames, None)
                        if record is None:
                            break
                        rows.append({"archive": path} | parse_record(record))
                    except zstandard.ZstdError as error:
                        rows.append(dict.fromkeys(columns) | {"archive": path, "problem": str(error)})
                        break
                    if not payloads:
                        rows[-1]["payload"] = None
                    size += len(rows[-1]["payload"] or b"") + 500
                    if size >= BATCH_BYTES:
                        yield pd.DataFrame(rows, columns=columns, dtype=object)
                        rows, size = [], 0
        yield pd.DataFrame(rows, columns=columns, dtype=object)

    columns = [column.split()[0] for column in RECORD.split(", ")]
    # Each archive is one task's work; a fixed number of partitions isn't merged, however short the list of paths.
    return archives.select("path").repartition(max(1, archives.count())).mapInPandas(read, RECORD)
