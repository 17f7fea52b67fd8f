"""A content-addressed archive of WARC records.

Payload bytes are stored once, under their SHA-256 digest. Each record's header
block is stored as it stands, next to the digest of its payload. Reading joins
the two, checks every payload against its digest and gives the records back
byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32(hex_digits: Column) -> Column:
    """Upper-case base32 of 40 hex digits: five of them make four characters of five bits."""
    parts = [F.lpad(F.conv(F.substring(hex_digits, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _header(date: str) -> Column:
    record = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    revisit = F.col("refers_to").isNotNull()
    uri = F.regexp_replace("url", r"[\x00-\x20\x7F]", "")
    lines = [F.lit("WARC/1.1"),
             F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
             F.concat(F.lit("WARC-Record-ID: "), record(F.col("page_id"))),
             F.lit(f"WARC-Date: {date}"),
             F.concat(F.lit("WARC-Target-URI: "), uri),
             F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("payload_digest")),
             F.when(revisit, F.lit(f"WARC-Profile: {PROFILE}")),
             F.concat(F.lit("WARC-Refers-To: "), record(F.col("refers_to"))),
             F.concat(F.lit("Content-Length: "), F.when(revisit, F.lit("0")).otherwise(F.col("payload_bytes").cast("string")))]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n")).cast("binary")  # null lines are left out


def write_archive(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0) -> None:
    """Write one record for each row of ``pages`` to the new folders ``payloads`` and ``headers`` under ``path``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.
    A null ``html`` is an empty payload and a null ``url`` has no header line. Of
    the records with one payload of at least ``least_bytes``, that of the smallest
    ``page_id`` is the response and the others revisit it; a repeated row is
    written again.
    """
    spark = pages.sparkSession
    records = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    records = records.withColumn("payload_key", F.unhex(F.sha2("payload", 256)))
    # Copies are merged before the shuffle, so a payload that very many pages share moves once for each task.
    stored = records.groupBy("payload_key").agg(F.first("payload").alias("payload"), F.min("page_id").alias("response_id"))
    stored.select("payload_key", "response_id", F.octet_length("payload").cast("bigint").alias("payload_bytes"),
                  base32(F.sha1("payload")).alias("payload_digest"), "payload").write.parquet(f"{path}/payloads")
    known = spark.read.parquet(f"{path}/payloads").drop("payload")
    revisit = (F.col("page_id") != F.col("response_id")) & (F.col("payload_bytes") >= least_bytes)
    headers = (records.drop("payload").join(known, "payload_key")
               .withColumn("refers_to", F.when(revisit, F.col("response_id"))))
    headers.select("payload_key", _header(date).alias("header")).write.parquet(f"{path}/headers")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive's records: ``page_id``, ``record_type``, ``refers_to``, ``payload_digest``, ``payload_bytes``,
    ``payload`` and ``record``, the record's bytes.

    The first four are read from the header; ``payload_bytes`` is measured. A
    payload that does not match its digest stops the job.
    """
    payloads = spark.read.parquet(f"{path}/payloads").select("payload_key", "payload")
    intact = F.unhex(F.sha2("payload", 256)) == F.col("payload_key")
    size = F.when(intact, F.octet_length("payload").cast("bigint")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.hex("payload_key"))).cast("bigint"))
    payloads = payloads.select("payload_key", "payload", size.alias("payload_bytes"),
                               base32(F.sha1("payload")).alias("measured_digest"))
    text = F.col("header").cast("string")
    field = lambda pattern: F.nullif(F.regexp_extract(text, f"\r\n{pattern}\r\n", 1), F.lit(""))
    headers = spark.read.parquet(f"{path}/headers").select(
        "payload_key", "header", field("WARC-Record-ID: <urn:page:(-?[0-9]+)>").cast("bigint").alias("page_id"),
        field("WARC-Type: ([a-z]+)").alias("record_type"),
        field("WARC-Refers-To: <urn:page:(-?[0-9]+)>").cast("bigint").alias("refers_to"),
        field("WARC-Payload-Digest: sha1:([A-Z2-7]+)").alias("header_digest"))
    digest = F.when(F.col("header_digest") == F.col("measured_digest"), F.col("header_digest")).otherwise(
        F.raise_error(F.concat(F.lit("header and payload differ in record "), F.col("page_id").cast("string"))))
    body = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return headers.join(payloads, "payload_key").select(
        "page_id", "record_type", "refers_to", digest.alias("payload_digest"), "payload_bytes", "payload",
        F.concat("header", body, F.lit(b"\r\n\r\n")).alias("record"))
