"""Web archives: WARC records in Zstandard files with a dictionary (.warc.zst).

An archive begins with a skippable frame that holds a compression dictionary,
followed by one frame for each record.  The writer trains the dictionary on the
first records of each file; the reader loads it, decodes frame by frame and
validates every record.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.frames import given

DICTIONARY_FRAME = 0x184D2A5D
_PADDING_FRAME = 0x184D2A50
TRAINING_BYTES = 2_000_000
DICTIONARY_BYTES = 32_768
LEAST_REVISIT_BYTES = 1000
_NEEDED = ("warc-type", "warc-record-id", "warc-date", "content-length")


def with_revisits(records: DataFrame, id_col: str, payload_col: str, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """``records`` with ``refers_to``: where a payload is stored, if another record has it.

    Of equal payloads of at least ``least_bytes``, the record with the largest id
    keeps it and the others refer to that.  Records that repeat the largest id all keep
    it; so do records of a group without ids.  A NULL payload is empty.
    """
    size = F.octet_length(payload_col)
    digest = F.when(size >= least_bytes, F.sha1(F.col(payload_col).cast("binary")))
    kept = (records.select(digest.alias("digest"), F.col(id_col).alias("id")).filter("digest is not null")
            .groupBy("digest").agg(F.max("id").alias("kept"), F.count(F.lit(1)).alias("n"))
            .filter("n > 1").select("digest", "kept"))
    refers = F.when(~F.col("id").eqNullSafe(F.col("kept")), F.col("kept"))
    return (records.select(given(records, "refers_to"), F.col(id_col).alias("id"), digest.alias("digest"))
            .join(kept, "digest", "left").select("given.*", refers.alias("refers_to")))


def record(name: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit without it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<urn:record:{name}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(uri or "", safe="%/:=&?~#+!$,;'@()*[]") or None,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "WARC-Refers-To": f"<urn:record:{refers_to}>" if refers_to else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if refers_to else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _trained(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary from the samples, or None if they are too few or too alike to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:
        return None


def write_archives(records: DataFrame, path: str, id_col: str, uri_col: str, payload_col: str,
                   date: str | None = None) -> None:
    """Write ``records`` (with ``refers_to``) to new folder ``path``, a file for each partition.

    Spark's text writer puts the files in place, so they work on any storage and
    count only once their task has committed.  It ends each row with a line end,
    which is made the content of a skippable frame.  ``date`` (of the crawl) defaults to now.
    """
    date = date or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    padding = struct.pack("<II", _PADDING_FRAME, 1)

    def archived(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = None
        for batch in batches:
            if not batch.num_rows:
                continue
            found = [record("" if i is None else str(i), u, p or b"", None if r is None else str(r), date)
                     for i, u, p, r in zip(*(c.to_pylist() for c in batch.columns))]
            frames = []
            if compressor is None:
                samples, size = [], 0
                for one in found:
                    samples.append(one[:TRAINING_BYTES // 10])
                    if (size := size + len(samples[-1])) > TRAINING_BYTES:
                        break
                dictionary = _trained(samples)
                if dictionary:
                    content = dictionary.as_bytes()
                    frames.append(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
                compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_content_size=True)
            frames += map(compressor.compress, found)
            yield pa.record_batch([pa.array([b"".join(frames) + padding], pa.binary())], names=["value"])

    (records.select(F.col(id_col), F.col(uri_col), F.col(payload_col).cast("binary"), F.col("refers_to"))
     .mapInArrow(archived, "value binary").select(F.col("value").cast("string")).write.text(path))


def frames(data: bytes, step: int = 1 << 14) -> Iterator[bytes]:
    """The content of each frame after the dictionary, decoded one at a time."""
    at, dictionary = 0, None
    if len(data) >= 8 and struct.unpack_from("<I", data)[0] == DICTIONARY_FRAME:
        size = struct.unpack_from("<I", data, 4)[0]
        content = data[8:8 + size]
        if content[:4] == zstandard.FRAME_HEADER:  # the dictionary may itself be compressed
            content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
        dictionary, at = zstandard.ZstdCompressionDict(content), 8 + size
    decoder = zstandard.ZstdDecompressor(dict_data=dictionary) if dictionary else zstandard.ZstdDecompressor()
    while at < len(data):
        if at + 8 <= len(data) and struct.unpack_from("<I", data, at)[0] & ~15 == _PADDING_FRAME:
            at += 8 + struct.unpack_from("<I", data, at + 4)[0]
            continue
        frame, parts = decoder.decompressobj(), []
        while not frame.eof:
            if at >= len(data):
                raise zstandard.ZstdError("the last frame is cut off")
            parts.append(frame.decompress(data[at:at + step]))
            at = min(at + step, len(data))
        at -= len(frame.unused_data)
        yield b"".join(parts)


def parsed(data: bytes) -> dict:
    """A record's fields; ``problem`` says what is wrong with it, else None."""
    out = dict.fromkeys(("record_id", "record_type", "target_uri", "payload_bytes", "payload_digest", "refers_to", "payload", "problem"))
    head, gap, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    name = lambda field: (m := re.fullmatch("<urn:record:(.*)>", fields.get(field, ""))) and m[1]
    out |= {"record_id": name("warc-record-id"), "record_type": fields.get("warc-type"),
            "target_uri": fields.get("warc-target-uri"), "refers_to": name("warc-refers-to")}
    if not gap or not re.fullmatch(r"WARC/1\.[01]", version):
        return out | {"problem": "not a WARC header"}
    if missing := [n for n in _NEEDED if not fields.get(n)]:
        return out | {"problem": f"without {missing[0]}"}
    if not fields["content-length"].isdecimal() or len(rest) != int(fields["content-length"]) + 4 or rest[-4:] != b"\r\n\r\n":
        return out | {"problem": "length differs from content-length"}
    http, gap, payload = rest[:-4].partition(b"\r\n\r\n")
    size = re.search(rb"(?im)^content-length: *(\d+)\r?$", http)
    if not gap or not size:
        return out | {"problem": "not an HTTP response"}
    digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")) if "warc-payload-digest" in fields else None
    if fields["warc-type"] != "revisit":
        if len(payload) != int(size[1]):
            return out | {"problem": "payload length differs from its header"}
        if digest != (found := hashlib.sha1(payload).digest()) and digest is not None:
            return out | {"problem": "payload differs from its digest"}
        out["payload"], digest = payload, found
    return out | {"payload_bytes": int(size[1]), "payload_digest": digest and digest.hex()}


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """The records of all archives in ``path``, one row each.

    Columns: record_id, record_type, target_uri, payload_bytes, payload_digest
    (SHA-1, hex; both of the full payload, also for revisits), refers_to, payload
    (NULL for revisits and without ``with_payload``) and problem: NULL for valid records, else
    what is wrong.  A file whose frames can't be decoded ends with a row that says so.
    """
    fields = [(n, pa.string()) for n in ("record_id", "record_type", "target_uri")]
    fields += [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.string()),
               ("payload", pa.binary()), ("problem", pa.string())]
    schema = pa.schema(fields)

    def rows(data: bytes) -> Iterator[dict]:
        try:
            for content in frames(data):
                row = parsed(content)
                yield row if with_payload else row | {"payload": None}
        except zstandard.ZstdError as error:
            yield {"problem": f"frame can't be decoded: {error}"}

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                held, size = [], 0
                for row in rows(data.as_py()):
                    held.append(row)
                    size += 500 + len(row.get("payload") or b"")
                    if size > 16_000_000:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema)

    columns = ("record_id string, record_type string, target_uri string, payload_bytes long, payload_digest string, "
               "refers_to string, payload binary, problem string")
    return (spark.read.format("binaryFile").load(path).filter("length > 0").select("content").mapInArrow(decoded, columns))
