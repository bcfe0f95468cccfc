"""The archive gives back exact records, and digests agree with Python's own."""

import base64
import hashlib

import pytest

from errorlens.llm import archive

PAGES = [(1, "http://a.example/x y\r\n", "<p>é</p>", "c"), (2, None, None, "c"), (3, "http://b.example/", "", "c"),
         (4, "http://b.example/", "<p>é</p>", "c"), (5, "u", "a\r\n\r\nWARC/1.1\r\nWARC-Type: revisit", None),
         (6, "u", "<p>é</p>", None)]


def sha1(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame(PAGES, "page_id long, url string, html string, digest string")


def test_round_trip(spark, pages, tmp_path):
    archive.write_archive(pages, str(tmp_path), "2026-01-01T00:00:00Z")
    rows = {int(r["key"]): r for r in archive.restore_records(spark, str(tmp_path)).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6]
    for key, _, html, _ in PAGES:
        payload, record = (html or "").encode(), bytes(rows[key]["record"])
        assert bytes(rows[key]["payload"]) == payload
        head, _, rest = record.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        assert int(fields["Content-Length"]) == len(rest) - 4 and rest.endswith(b"\r\n\r\n")
        assert fields["WARC-Payload-Digest"] == f"sha1:{sha1(payload)}"
        if fields["WARC-Type"] == "response":
            assert rest[:-4].partition(b"\r\n\r\n")[2] == payload
    assert spark.read.parquet(f"{tmp_path}/payloads").count() == 3


def test_types_and_references(spark, pages, tmp_path):
    archive.write_archive(pages, str(tmp_path / "a"), "2026-01-01T00:00:00Z")
    got = {r["key"]: (r["record_type"], r["refers_to"]) for r in archive.read_headers(spark, str(tmp_path / "a")).collect()}
    assert got == {1: ("revisit", "6"), 2: ("revisit", "3"), 3: ("response", None), 4: ("revisit", "6"),
                   5: ("response", None), 6: ("response", None)}
    archive.write_archive(pages, str(tmp_path / "b"), "2026-01-01T00:00:00Z", revisit_from=1)
    got = {r["key"]: r["record_type"] for r in archive.read_headers(spark, str(tmp_path / "b")).collect()}
    assert got[2] == got[3] == "response" and got[1] == "revisit"
    archive.write_archive(pages.filter("false"), str(tmp_path / "c"), "2026-01-01T00:00:00Z")
    assert archive.restore_records(spark, str(tmp_path / "c")).count() == 0


def test_damage_is_found(spark, pages, tmp_path):
    archive.write_archive(pages, str(tmp_path / "a"), "2026-01-01T00:00:00Z")
    held = spark.read.parquet(f"{tmp_path}/a/payloads")
    held.selectExpr("digest", "concat(payload, X'20') payload").write.parquet(f"{tmp_path}/b/payloads")
    with pytest.raises(Exception, match="damaged payload"):
        archive.read_payloads(spark, f"{tmp_path}/b").select("payload_bytes").collect()


def test_repeated_and_null_keys(spark, tmp_path):
    rows = [(1, "u", "same"), (1, "u", "same"), (None, "u", "same"), (None, None, "alone"), (1, "u", "other"), (0, "u", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archive.write_archive(pages, str(tmp_path), "2026-01-01T00:00:00Z")
    back = archive.restore_records(spark, str(tmp_path)).collect()
    got = [(r["key"], bytes(r["payload"]).decode()) for r in back]
    assert sorted(got, key=str) == sorted([(key, html or "") for key, _, html in rows], key=str)
    ids = [line for r in back for line in r["header"].split("\r\n") if line.startswith("WARC-Record-ID")]
    assert len(set(ids)) == 6
    heads = archive.read_headers(spark, str(tmp_path)).collect()
    assert sorted(str(r["refers_to"]) for r in heads if r["record_type"] == "revisit") == ["1", "1"]
    assert spark.read.parquet(f"{tmp_path}/payloads").count() == 4
