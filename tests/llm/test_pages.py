"""Web archives and fingerprints on small texts made up for the tests."""

import base64
import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from slotframe.llm.merkle import edited_paragraphs, likeness, paragraph_digests, root_digest, section_digests
from slotframe.llm.warc import MARK, SEGMENT_BYTES, chunked, mark_revisits, read_pages, read_records, unchunked, write_archives

PAYLOADS = [b"", None, b"<p>short</p>", "é".encode() * 40_000, MARK * 3 + b"x" + MARK, b"\r\n\r\n" * 9, b"WARC/1.1\r", bytes(range(256)) * 300]


@pytest.mark.parametrize("payload", [p for p in PAYLOADS if p is not None])
def test_chunked_framing_is_taken_off_again(payload):
    assert unchunked(chunked(payload)) == payload and MARK not in chunked(payload)


def test_archives_give_back_what_was_written(spark, tmp_path):
    rows = [(f"urn:{i}", "http://a.example/", p, None) for i, p in enumerate(PAYLOADS)] + [("urn:r", None, b"again", "urn:2")]
    path = str(tmp_path / "archives")
    write_archives(spark.createDataFrame(rows, "record_id string, uri string, payload binary, refers_to string").repartition(3), path)
    got = {r.record_id: r for r in read_pages(spark, path).collect()}
    assert len(got) == len(rows)
    for record_id, _, payload, refers_to in rows:
        found, payload = got[record_id], payload or b""
        assert found.complete and found.payload_bytes == len(payload)
        assert found.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (found.type, found.refers_to) == (("revisit", refers_to) if refers_to else ("response", None))
        assert found.payload is None if refers_to else bytes(found.payload) == payload


def test_a_record_with_a_missing_segment_is_incomplete(spark, tmp_path):
    path, cut = tmp_path / "archives", tmp_path / "cut"
    write_archives(spark.createDataFrame([("urn:1", "u", b"y" * 3 * SEGMENT_BYTES, None)], "record_id string, uri string, payload binary, refers_to string"), str(path))
    cut.mkdir()
    data = b"".join(f.read_bytes() for f in sorted(path.glob("part-*")))
    records = [MARK + r for r in data.split(MARK)[1:]]
    (cut / "a.warc").write_bytes(b"".join(records[:1] + records[2:]))
    (found,) = read_pages(spark, str(cut)).collect()
    assert not found.complete and found.payload is None


@pytest.mark.parametrize("version", [b"1.0", b"1.1"])
@pytest.mark.parametrize("zipped", [False, True])
def test_archives_of_others_are_read_whole(spark, tmp_path, version, zipped):
    """Records of all kinds; two payloads hold what looks like the start of a record."""
    bodies = [b"plain", b"WARC/1.0\r\nWARC-Type: response\r\n\r\n", b"", b"\r\n\r\n" + MARK * 2]
    blocks = [("warcinfo", b"software: made up\r\nno colon here\r\n")] + [("response", b"HTTP/1.1 200 OK\r\nServer:x\r\nContent-Length: %d\r\n\r\n" % len(b) + b) for b in bodies]
    records = [
        b"WARC/%s\r\nWARC-Type: %s\r\nWARC-Record-ID: <urn:%d>\r\nX-Folded: a\r\n b\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (version, kind.encode(), i, len(block), block)
        for i, (kind, block) in enumerate(blocks)
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(map(gzip.compress, records)) if zipped else b"".join(records))
    assert read_records(spark, str(tmp_path)).count() == 5
    got = {r.record_id: bytes(r.payload) for r in read_pages(spark, str(tmp_path)).collect()}
    assert got == {f"<urn:{i}>": body for i, body in enumerate(bodies, 1)}


@pytest.mark.parametrize("tail", [b"left over", b"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 9\r\n\r\nshort"])
def test_bytes_of_no_record_fail_the_job(spark, tmp_path, tail):
    (tmp_path / "a.warc").write_bytes(b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: x\r\nContent-Length: 0\r\n\r\n\r\n\r\n" + tail)
    with pytest.raises(Exception, match="a.warc"):
        read_records(spark, str(tmp_path)).collect()


def test_the_largest_id_of_equal_payloads_is_kept(spark):
    pages = spark.createDataFrame([(1, "a"), (2, None), (3, "a"), (4, ""), (5, "b")], "page_id long, html string")
    assert {r.page_id: r.same_as for r in mark_revisits(pages, "page_id", "html").collect()} == {1: 3, 2: 4, 3: 3, 4: 4, 5: 5}
    assert {r.page_id: r.same_as for r in mark_revisits(pages, "page_id", "html", least_bytes=1).collect()} == {1: 3, 2: 2, 3: 3, 4: 4, 5: 5}


def test_fingerprints_tell_equal_texts_and_locate_edits(spark):
    text = "\n".join(f"line {i}, more of it." for i in range(50))
    pairs = [(text, text), (text, text.replace("line 7,", "line seven,")), (None, ""), ("one", "two")]
    left, right = paragraph_digests(F.col("a")), paragraph_digests(F.col("b"))
    root = lambda leaves: root_digest(section_digests(leaves))
    got = spark.createDataFrame(pairs, "a string, b string").select(
        (root(left) == root(right)).alias("same"), likeness(left, right).alias("like"), edited_paragraphs(left, right).alias("edited")
    ).collect()
    assert [r.same for r in got] == [True, False, True, False]
    assert got[0].like == 1 and 0.9 < got[1].like < 1 and got[3].like == 0
    assert [r.edited for r in got] == [[], [14], [], [0]]
