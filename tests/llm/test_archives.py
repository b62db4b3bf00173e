"""Unusual ARC archives, all made up for the tests."""

import hashlib

import pytest

from vaultwright.llm import archives

FIELDS = b"1 0 Example\nURL IP-address Archive-date Content-type Archive-length\n"


def arc(records):
    out = b"filedesc://f 0.0.0.0 2001 text/plain %d\n" % len(FIELDS) + FIELDS
    for url, block in records:
        out += f"\n{url} 192.0.2.1 20010203 text/html {len(block)}\n".encode() + block
    return out


def converted(spark, rows, folder):
    archives.write_warc(spark.createDataFrame(rows, "name string, content binary, digest string"), folder)
    return archives.read_warc(spark, folder).collect()


@pytest.mark.parametrize("ends", [b"\r\n", b"\n"])
def test_both_line_ends_close_the_headers(spark, tmp_path, ends):
    page = b"<html>\r\n\r\n" + b"x" * 200
    block = ends.join([b"HTTP/1.0 200 OK", b"A: b", b"", page])
    (row,) = converted(spark, [("a", arc([("http://e.org/", block)]), "clash")], str(tmp_path / "warc"))
    assert (row.payload, row.digest) == (page, hashlib.sha256(page).hexdigest())


def test_urls_with_spaces_repeated_archives_and_null_content(spark, tmp_path):
    page = b"HTTP/1.0 200 OK\r\n\r\n" + b"y" * 150
    first, second = arc([("http://e.org/a b c", page), ("http://e.org/2", page)]), arc([("http://e.org/3", b"plain")])
    rows = converted(spark, [("a", first, None), ("a", first, None), ("b", second, None), ("c", None, None)], str(tmp_path / "warc"))
    assert sorted((row.uri, row.payload_bytes) for row in rows) == [
        ("http://e.org/2", 150), ("http://e.org/2", 150), ("http://e.org/3", 5), ("http://e.org/a b c", 150), ("http://e.org/a b c", 150)
    ]
    assert sorted(row.type for row in rows) == ["resource", "response", "response", "revisit", "revisit"]


def test_no_archives_give_no_records(spark, tmp_path):
    assert converted(spark, [], str(tmp_path / "warc")) == []


def test_of_equal_payloads_the_first_is_kept(spark, tmp_path):
    payloads = [b"z" * size for size in (99, 100, 100, 99, 0, 100)] + [b"z" * 99 + b"!"]
    records = [(f"http://e.org/{i}", b"HTTP/1.0 200 OK\r\n\r\n" + x) for i, x in enumerate(payloads)]
    rows = {row.uri[-1]: row for row in converted(spark, [("a", arc(records), None)], str(tmp_path / "warc"))}
    kept = {row.record_id: row.digest for row in rows.values() if row.type == "response"}
    assert len(rows) == 7 and sum(row.type == "revisit" for row in rows.values()) == 2
    for i, payload in enumerate(payloads):
        row = rows[str(i)]
        assert (row.payload_bytes, row.digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert row.type == "response" or (len(payload) == 100 and kept[row.refers_to] == row.digest)
