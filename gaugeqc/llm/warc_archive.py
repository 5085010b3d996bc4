"""WARC archive that stores every payload once, addressed by its digest.

An archive is two Parquet tables: `payloads` holds each distinct payload under its SHA-256,
`headers` the exact header block of every record. Whole records come back by joining them.
Of the records with equal payloads, the one with the largest id carries the payload
(`response`); the others point to it (`revisit`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeqc.session import join_path, scratch_path
from gaugeqc.sources.tables import read_table

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass(frozen=True)
class WarcArchive:
    headers: DataFrame
    payloads: DataFrame


def base32_sha1(payload: Column) -> Column:
    """SHA-1 as WARC files write it: upper-case base 32, four groups of 40 bits."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archive(records: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> WarcArchive:
    """Archive records (record_id long, url string, payload binary) under folder.

    A null payload counts as empty, a null url leaves out its header line, repeated rows give
    repeated records, and rows without record_id, which no header could name, are left out.
    """
    spark = records.sparkSession
    records = records.where("record_id IS NOT NULL").select(
        "record_id", "url", F.coalesce("payload", F.lit(b"")).alias("payload")
    ).withColumns({"sha256": F.sha2("payload", 256), "length": F.octet_length("payload")})
    # Copies meet in the map tasks first, so a payload that many records share is sent once per task.
    payloads = records.groupBy("sha256", "length").agg(
        F.max("record_id").alias("keeper"), F.first("payload").alias("payload")
    )
    payload_path, header_path = join_path(folder, "payloads"), join_path(folder, "headers")
    payloads.write.option("compression", "zstd").parquet(payload_path)
    stored = spark.read.parquet(payload_path)
    known = stored.select("sha256", "length", "keeper", base32_sha1(F.col("payload")).alias("sha1"))
    revisit = F.col("record_id") != F.col("keeper")
    urn = lambda c: F.concat(F.lit("<urn:record:"), F.col(c), F.lit(">"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", urn("record_id")),
        line("WARC-Date", F.lit(date)),
        F.coalesce(line("WARC-Target-URI", F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        F.when(revisit, F.concat(line("WARC-Refers-To", urn("keeper")), line("WARC-Profile", F.lit(_REVISIT_PROFILE)))).otherwise(F.lit("")),
        F.lit("Content-Type: text/html; charset=utf-8\r\n"),
        line("Content-Length", F.when(revisit, F.lit(0)).otherwise(F.col("length")).cast("string")),
        F.lit("\r\n"),
    )
    headers = records.select("record_id", "url", "sha256", "length").join(known, ["sha256", "length"]).select(
        F.encode(header, "UTF-8").alias("header"), F.when(~revisit, F.col("sha256")).alias("payload_sha256")
    )
    headers.write.option("compression", "zstd").parquet(header_path)
    return WarcArchive(spark.read.parquet(header_path), stored)


def restore_records(archive: WarcArchive) -> DataFrame:
    """The records as a WARC file holds them: column `record`, header, payload and closing lines.

    A stored payload that no longer has its digest stops the job.
    """
    intact = F.sha2("payload", 256) == F.col("sha256")
    payloads = archive.payloads.select(
        F.col("sha256").alias("payload_sha256"),
        F.when(intact, F.col("payload")).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "sha256"))).alias("payload"),
    )
    closing = F.lit(b"\r\n\r\n")
    return archive.headers.join(payloads, "payload_sha256", "left").select(
        F.concat("header", F.coalesce("payload", F.lit(b"")), closing).alias("record")
    )


def read_records(records: DataFrame) -> DataFrame:
    """Parse whole records: record_id, record_type, refers_to, url, payload_digest, payload."""
    # Latin-1 gives every byte one character, so positions in the text are positions in the record.
    split = F.instr(F.decode("record", "ISO-8859-1"), "\r\n\r\n")
    parts = records.select("record", split.alias("end")).select(
        F.decode(F.substring("record", F.lit(1), F.col("end") + 1), "UTF-8").alias("header"),
        F.expr("substring(record, end + 4, octet_length(record) - end - 7)").alias("payload"),
    )
    field = lambda name, value="([^\r]*)": F.nullif(F.regexp_extract("header", f"\r\n{name}: {value}\r\n", 1), F.lit(""))
    return parts.select(
        field("WARC-Record-ID", "<urn:record:(-?[0-9]+)>").cast("long").alias("record_id"),
        field("WARC-Type").alias("record_type"),
        field("WARC-Refers-To", "<urn:record:(-?[0-9]+)>").cast("long").alias("refers_to"),
        field("WARC-Target-URI").alias("url"),
        field("WARC-Payload-Digest", "sha1:([^\r]*)").alias("payload_digest"),
        "payload",
    )


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Archive pages (page_id, url, html) under folder, read them back and describe each record.

    Sizes and digests are measured on the payloads that were read back; those of a revisit are
    its response's.
    """
    records = pages.select(F.col("page_id").alias("record_id"), "url", F.encode("html", "UTF-8").alias("payload"))
    back = read_records(restore_records(write_archive(records, folder)))
    facts = back.select(
        "record_id", "record_type", "refers_to",
        F.octet_length("payload").cast("long").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest"),
    )
    path = join_path(folder, "facts")
    facts.write.parquet(path)
    facts = pages.sparkSession.read.parquet(path)
    # Copies of a response row have equal facts.
    responses = facts.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("payload_bytes").alias("bytes"), F.col("payload_digest").alias("digest")
    ).distinct()
    # Responses stay out of the join: their null reference would gather them in one task.
    revisits = facts.where("record_type = 'revisit'").join(responses, "refers_to").withColumns(
        {"payload_bytes": F.col("bytes"), "payload_digest": F.col("digest")}
    )
    return facts.where("record_type = 'response'").unionByName(revisits.drop("bytes", "digest")).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def archive_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the pages table as WARC records and report what each record holds."""
    return archive_pages(read_table(spark, folder, "pages"), scratch_path(spark, "warc"))
