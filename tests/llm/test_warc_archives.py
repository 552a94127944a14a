"""Web archives: what is written is read back, and faults are named."""

from __future__ import annotations

import hashlib
import struct
from collections import defaultdict

import pytest
import zstandard

from mercato.llm.warc_archives import DICTIONARY_FRAME, frames, parsed, read_archives, record, with_revisits, write_archives

PAGE = b"<html><body>A made-up page.</body></html>"


def test_archives_round_trip(spark, tmp_path):
    bodies = ["", None, "x" * 999, "x" * 1000, "é" * 500, "é" * 500, "\r\n\r\n" * 400, "<p>" + "long " * 300_000]
    rows = [(i, f"http://a.example/{i}?q=a b\r\né", bodies[i % 8] if i % 3 else f"page {i} " * (i % 300)) for i in range(900)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)
    write_archives(with_revisits(pages, "page_id", "html"), str(tmp_path / "warc"), "page_id", "url", "html")
    found = {int(r.record_id): r for r in read_archives(spark, str(tmp_path / "warc")).collect()}
    assert sorted(found) == list(range(900))
    groups = defaultdict(list)
    for i, _, body in rows:
        groups[(body or "").encode()].append(i)
    for payload, ids in groups.items():
        for i in ids:
            row = found[i]
            assert row.problem is None
            assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
            first = len(payload) < 1000 or i == max(ids)
            assert (row.record_type, row.refers_to) == (("response", None) if first else ("revisit", str(max(ids))))
            assert (row.payload and bytes(row.payload)) == ((payload or row.payload) if first else None)


def _archive(contents, dictionary=None, packed=False):
    body = dictionary and dictionary.as_bytes()
    head = b""
    if body:
        stored = zstandard.compress(body) if packed else body
        head = struct.pack("<II", DICTIONARY_FRAME, len(stored)) + stored
    return head + b"".join(map(zstandard.ZstdCompressor(dict_data=dictionary).compress, contents))


@pytest.mark.parametrize("packed", [False, True])
def test_dictionary_of_the_first_frame_is_needed_and_used(packed):
    contents = [record(str(i), f"http://a.example/{i}", PAGE * (i % 5 + 1), None, "2020-01-01T00:00:00Z") for i in range(500)]
    dictionary = zstandard.train_dictionary(4096, contents)
    data = _archive(contents, dictionary, packed)
    assert list(frames(data, step=100)) == contents
    with pytest.raises(zstandard.ZstdError):
        list(frames(data[8 + struct.unpack_from("<I", data, 4)[0]:]))
    with pytest.raises(zstandard.ZstdError):
        list(frames(data[:-3]))


def test_faulty_records_are_named():
    good = record("7", "http://a.example/", PAGE, None, "2020-01-01T00:00:00Z")
    assert parsed(good)["problem"] is None and parsed(good)["payload"] == PAGE
    faults = {
        b"": "not a WARC header", b"junk\r\n\r\n": "not a WARC header",
        good.replace(b"WARC/1.1", b"WARC/9.1"): "not a WARC header",
        good.replace(b"WARC-Date", b"X-Date"): "without warc-date",
        good[:-5]: "length differs from content-length",
        good + b"x": "length differs from content-length",
        good.replace(b"made-up", b"changed"): "payload differs from its digest",
        good.replace(f"Content-Length: {len(PAGE)}".encode(), b"Content-Length: 99"): "payload length differs from its header",
    }
    for data, problem in faults.items():
        assert parsed(data)["problem"] == problem


def test_unreadable_file_gives_a_row(spark, tmp_path):
    (tmp_path / "a.warc.zst").write_bytes(_archive([record("1", None, PAGE, None, "2020-01-01T00:00:00Z")]) + b"junk junk junk")
    first, last = sorted(read_archives(spark, str(tmp_path)).collect(), key=lambda r: r.problem or "")
    assert first.record_id == "1" and last.record_id is None and "can't be decoded" in last.problem


def test_odd_rows(spark, tmp_path):
    columns = "page_id long, url string, html string, refers_to string, _digest string, _kept string, _id string, _n string"
    extra = ("made up",) * 5
    long = "same " * 400
    rows = [(1, None, None), (None, "u", long), (None, "u", long), (2, "u", long), (2, "u", long), (3, "", long)]
    pages = spark.createDataFrame([r + extra for r in rows], columns)
    write_archives(with_revisits(pages, "page_id", "html"), str(tmp_path / "a"), "page_id", "url", "html")
    found = [(r.record_id, r.record_type, r.refers_to) for r in read_archives(spark, str(tmp_path / "a")).collect()]
    revisit = ("revisit", "3")
    assert sorted(found) == sorted([("1", "response", None), ("", *revisit), ("", *revisit), ("2", *revisit), ("2", *revisit), ("3", "response", None)])
    empty = with_revisits(spark.createDataFrame([], columns), "page_id", "html")
    write_archives(empty, str(tmp_path / "b"), "page_id", "url", "html")
    assert read_archives(spark, str(tmp_path / "b")).collect() == []
