"""A content-addressed web archive: payloads stored once, exact record headers apart.

An archive is a folder with two parts. ``payloads`` is a Parquet table of
digest and bytes, one row for each distinct payload. ``headers`` holds the
header block of every WARC record as text, each closed by an empty line, just
as it would stand in a WARC file. Joining the two gives the original records.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.session import cut_lineage

_EMPTY_LINE = "\r\n\r\n"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"  # the standard's name for such revisits
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32(digest: Column) -> Column:
    """A 20-byte digest, given in hex, in base 32."""
    fives = [F.substring(digest, start, 10) for start in (1, 11, 21, 31)]  # 5 bytes are 8 letters
    letter = lambda value, at: F.substring(F.lit(_BASE32), F.shiftright(value, 35 - 5 * at).bitwiseAND(31).cast("int") + 1, F.lit(1))
    return F.concat(*[letter(F.conv(five, 16, 10).cast("long"), at) for five in fives for at in range(8)])


def _header_safe(value: Column) -> Column:
    """Line ends and control characters can't stand in a header; they are written as in a URL."""
    control = r"[\x00-\x1F\x7F-\x9F\u2028\u2029]"
    escaped = F.array_join(F.transform(F.split(value, ""), lambda c: F.when(c.rlike(control), F.url_encode(c)).otherwise(c)), "")
    return F.when(value.rlike(control), escaped).otherwise(value)


def write_archive(pages: DataFrame, folder: str, fetched: datetime | None = None) -> None:
    """Write one record for each page (page_id, url, html) into a new archive folder.

    Of the pages with the same payload, the one with the smallest page_id is the
    response; the others are revisits that refer to it. A null html is an empty
    payload, a null url leaves out its header. Records are dated ``fetched``
    (in UTC), or now. Rows that repeat a page_id make a record each.
    """
    date = (fetched or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    known = cut_lineage(
        pages.select("page_id", "url", F.sha2(payload, 256).alias("digest"), F.sha1(payload).alias("sha1"), F.octet_length(payload).alias("bytes"))
    )
    first = known.groupBy("digest").agg(F.min("page_id").alias("first"))
    joined = known.join(first, "digest")
    revisit = F.col("page_id") != F.col("first")
    lines = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), "page_id", F.lit(">")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), _header_safe(F.col("url"))),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), "first", F.lit(">"))),
        F.when(revisit, F.lit(f"WARC-Profile: {_SAME_PAYLOAD}")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), base32(F.col("sha1"))),
        F.concat(F.lit("WARC-Block-Digest: sha256:"), "digest"),
        F.lit("Content-Type: text/html;charset=utf-8"),
        F.concat(F.lit("Content-Length: "), "bytes"),
    )
    joined.select(lines.alias("value")).write.option("lineSep", _EMPTY_LINE).option("compression", "gzip").text(f"{folder}/headers")
    payloads = pages.select(F.sha2(payload, 256).alias("digest"), payload.alias("payload")).dropDuplicates(["digest"])
    payloads.write.option("compression", "zstd").parquet(f"{folder}/payloads")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The records of an archive: header, page_id, url, record_type, refers_to, payload_digest, payload_bytes, payload.

    Each payload is digested again; a record whose payload is missing, or isn't
    what its header says, ends the job.
    """
    header = F.col("value")
    # Only a line feed starts a line (d), whatever else a value holds.
    field = lambda name, pattern="([^\r]*)": F.nullif(F.regexp_extract(header, rf"(?dm)^{name}: {pattern}\r?$", 1), F.lit(""))
    records = spark.read.option("lineSep", _EMPTY_LINE).text(f"{folder}/headers").select(
        F.concat(header, F.lit(_EMPTY_LINE)).alias("header"),
        field("WARC-Record-ID", "<urn:page:([^\r]*)>").cast("long").alias("page_id"),
        field("WARC-Target-URI").alias("url"),
        field("WARC-Type").alias("record_type"),
        field("WARC-Refers-To", "<urn:page:([^\r]*)>").cast("long").alias("refers_to"),
        field("WARC-Payload-Digest", "sha1:([^\r]*)").alias("payload_digest"),
        field("WARC-Block-Digest", "sha256:([^\r]*)").alias("digest"),
        field("Content-Length").cast("long").alias("payload_bytes"),
    )
    payloads = spark.read.parquet(f"{folder}/payloads").select("digest", "payload", (F.sha2("payload", 256) == F.col("digest")).alias("whole"))
    checked = records.join(payloads, "digest", "left")
    whole = F.col("whole") & (F.octet_length("payload") == F.col("payload_bytes"))
    failed = F.raise_error(F.concat(F.lit("payload missing or damaged: page "), F.col("page_id").cast("string"))).cast("binary")
    return checked.withColumn("payload", F.when(whole, F.col("payload")).otherwise(failed)).drop("digest", "whole")


def warc_text(records: DataFrame) -> DataFrame:
    """Whole WARC records as text; written with ``lineSep`` set to two line ends, they make WARC files."""
    return records.select(F.concat("header", F.decode("payload", "UTF-8")).alias("value"))
