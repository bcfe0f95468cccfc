"""A content-addressed web archive.

Payload bytes are stored once, under their SHA-256 digest. The exact header of
every WARC record is kept apart. Joining the two on the digest gives back each
original record, byte for byte. Payloads are checked against their digest
whenever they are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from errorlens.llm.stages import fresh_folder, small_side, stored

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEX32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_RFC4648 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(payload: Column) -> Column:
    """SHA-1 in upper-case base32, as WARC digests are written: 5 hexadecimal digits are 4 of base 32."""
    hexed = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(hexed, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), _HEX32, _RFC4648)


def _line(name: str, value: Column) -> Column:
    """One header line, or nothing where the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def write_archive(pages: DataFrame, folder: str, date: str, key: str = "page_id", url: str = "url",
                  html: str = "html", revisit_from: int = 0) -> None:
    """Archive one record for each page: headers in folder/headers, payloads in folder/payloads.

    The payload is the html in UTF-8, empty where it is null. Of records with
    equal payloads of at least revisit_from bytes, one with the largest key is
    the response and the others revisit it. Repeated rows and keys and null keys
    get a record for each page; a record's id has a number beside the key. A null
    url leaves out the target line; blanks and controls in a url are escaped.
    `date` stands in every header. An empty table writes an empty archive.
    """
    payload = F.encode(F.coalesce(f"`{html}`", F.lit("")), "UTF-8")
    base = pages.select(F.col(f"`{key}`").alias("key"), F.col(f"`{url}`").alias("url"), payload.alias("payload"))
    held = stored(base.select(
        "*", F.monotonically_increasing_id().alias("row"), F.sha2("payload", 256).alias("digest"),
        sha1_base32(F.col("payload")).alias("sha1"), F.octet_length("payload").cast("long").alias("n")), "page-payloads")
    known = held.drop("payload")
    # Only payloads of several pages need a look-up; as a stored table it can be sent to all tasks.
    shared = stored(known.groupBy("digest").agg(F.max(F.struct("key", "row")).alias("first"), F.count(F.lit(1)).alias("uses"))
                    .filter("uses > 1").select("digest", "first"), "shared-payloads")
    side = small_side(shared, shared.count(), 128)
    later = F.col("first.row") != F.col("row")  # null for a payload of one page
    records = known.join(side, "digest", "left").withColumn(
        "revisit", F.coalesce(later & (F.col("n") >= revisit_from), F.lit(False)))

    urn = lambda key, row: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(key).cast("string"), F.lit("")), F.lit(":"),
                                    F.col(row).cast("string"), F.lit(">"))
    target = F.regexp_replace(F.regexp_replace(F.regexp_replace("url", "[\\x00-\\x09\\x0B\\x0C\\x0E-\\x20\\x7F]", "%20"),
                                               "\\r", "%0D"), "\\n", "%0A")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "),
                    F.col("n").cast("string"), F.lit("\r\n\r\n"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"), _line("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        _line("WARC-Record-ID", urn("key", "row")), _line("WARC-Date", F.lit(date)), _line("WARC-Target-URI", target),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        _line("WARC-Refers-To", F.when(F.col("revisit"), urn("first.key", "first.row"))),
        _line("WARC-Profile", F.when(F.col("revisit"), PROFILE)),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        _line("Content-Length", (F.length(http) + F.when(F.col("revisit"), 0).otherwise(F.col("n"))).cast("string")),
        F.lit("\r\n"), http)
    records.select("key", "digest", header.alias("header")).write.parquet(f"{folder}/headers")
    (held.join(side, "digest", "left").filter(F.coalesce(~later, F.lit(True)))
     .select("digest", "payload").write.parquet(f"{folder}/payloads"))


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """digest, payload, payload_bytes and payload_digest (base32 SHA-1); fails on damaged bytes."""
    held = spark.read.parquet(f"{folder}/payloads")
    sound = F.sha2("payload", 256) == F.col("digest")
    checked = F.when(sound, F.octet_length("payload").cast("long")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("long"))
    return held.select("digest", "payload", checked.alias("payload_bytes"),
                       sha1_base32(F.col("payload")).alias("payload_digest"))


def read_headers(spark: SparkSession, folder: str) -> DataFrame:
    """key, digest, header and the header's fields record_type, sha1 and refers_to (null if absent)."""
    field = lambda name: F.nullif(F.regexp_extract("header", f"(?m)^{name}: ([^\\r\\n]*)", 1), F.lit(""))
    urn = F.regexp_extract("header", "(?m)^WARC-Refers-To: <urn:page:([^\\r\\n]*):[0-9]+>", 1)
    return spark.read.parquet(f"{folder}/headers").select(
        "key", "digest", "header", field("WARC-Type").alias("record_type"),
        F.substring_index(field("WARC-Payload-Digest"), ":", -1).alias("sha1"),
        F.nullif(urn, F.lit("")).alias("refers_to"))


def restore_records(spark: SparkSession, folder: str) -> DataFrame:
    """key, header, payload and record: the exact bytes of each WARC record, with its closing blank lines."""
    joined = read_headers(spark, folder).join(read_payloads(spark, folder), "digest")
    block = F.when(F.col("record_type") == "revisit", F.lit(bytearray())).otherwise(F.col("payload"))
    record = F.concat(F.col("header").cast("binary"), block, F.lit(bytearray(b"\r\n\r\n")))
    return joined.select("key", "header", "payload", record.alias("record"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page, then read size, digest, type and reference of each record from the archive."""
    folder = fresh_folder(spark, "archive")
    write_archive(spark.read.parquet(f"{base_dir}/pages.parquet"), folder, "2026-01-01T00:00:00Z")
    held = read_payloads(spark, folder).select("digest", "payload_bytes", "payload_digest")
    return read_headers(spark, folder).join(held, "digest").select(
        F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))
