import base64
import gzip
import hashlib
import os

from cohortscope.llm.warc import read_archives, write_archives

SEP = "\r\n\r\n"
PAGES = [(1, "http://a/1", "same"), (2, "http://a/2", "same"), (3, None, None), (4, "http://a b\r\nX: y", ""), (5, "u", SEP + "x" + SEP), (6, "u", "WARC/1.1\r\nWARC-Type: x" + SEP + "é\r\n"), (7, "u", "é日" * 90000), (8, "u", "ends\r\n"), (9, "u", "same")]


def table(spark, rows):
    return spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string")


def test_round_trip(spark, tmp_path):
    write_archives(table(spark, PAGES), str(tmp_path / "a"))
    rows = {r.page_id: r for r in read_archives(spark, str(tmp_path / "a")).collect()}
    assert len(rows) == len(PAGES)
    for i, url, html in PAGES:
        payload = (html or "").encode()
        last = max(j for j, _, h in PAGES if (h or "") == (html or ""))
        want = (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), "response" if i == last else "revisit", None if i == last else last, html or "")
        assert (rows[i].payload_bytes, rows[i].payload_digest, rows[i].record_type, rows[i].refers_to, rows[i].payload) == want
    assert rows[1].url == "http://a/1" and rows[3].url is None
    files = [f for f in os.listdir(tmp_path / "a") if f.endswith(".gz")]
    text = b"".join(gzip.open(tmp_path / "a" / f).read() for f in files)
    assert text.startswith(b"WARC/1.1\r\n") and text.endswith(SEP.encode()) and text.count(b"WARC-Type: revisit\r\n") == 3


def test_small_payloads_repeated_rows_and_no_rows(spark, tmp_path):
    write_archives(table(spark, PAGES[:4]), str(tmp_path / "b"), smallest=1)
    kinds = {r.page_id: r.record_type for r in read_archives(spark, str(tmp_path / "b"), payloads=False).collect()}
    assert kinds == {1: "revisit", 2: "response", 3: "response", 4: "response"}
    write_archives(table(spark, PAGES[:1] * 2), str(tmp_path / "c"))
    assert [r.payload for r in read_archives(spark, str(tmp_path / "c")).collect()] == ["same"] * 2
    write_archives(table(spark, []), str(tmp_path / "d"))
    assert read_archives(spark, str(tmp_path / "d")).count() == 0
