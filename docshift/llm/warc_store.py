"""Content-addressed web archive: WARC records whose payload bytes are stored once.

The archive is a folder with two tables.  ``payloads`` holds the bytes of every
distinct payload under its SHA-256 digest, ``headers`` the exact header block of
every record with the digest of its payload.  Joining the two gives the original
records back; each payload is hashed again on the way, so damaged bytes are
reported instead of returned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads from this size on are archived once as a response; later captures revisit it.
REVISIT_BYTES = 1000
END = "\r\n"
_ID = "<urn:page:%s>"


def _without_controls(uri: Column) -> Column:
    """The URL with spaces, line ends and other controls as their percent codes, so they cannot end the header."""
    coded = uri
    for code in (*range(0x21), 0x7F):
        coded = F.replace(coded, F.lit(chr(code)), F.lit(f"%{code:02X}"))
    return F.when(uri.rlike(r"[\x00-\x20\x7F]"), coded).otherwise(uri)


def _header(page: Column, uri: Column, length: Column, sha1: Column, refers_to: Column) -> Column:
    """Header block of a record, with the empty line that ends it."""
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(END))
    record_id = lambda c: F.format_string(_ID, c)
    block = F.when(refers_to.isNull(), length).otherwise(F.lit(0))  # a revisit repeats no bytes
    return F.concat(
        F.lit("WARC/1.1" + END),
        line("WARC-Type", F.when(refers_to.isNull(), F.lit("response")).otherwise(F.lit("revisit"))),
        line("WARC-Record-ID", record_id(page)),
        F.when(uri.isNotNull(), line("WARC-Target-URI", _without_controls(uri))).otherwise(F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), sha1)),
        F.when(refers_to.isNotNull(), line("WARC-Refers-To", record_id(refers_to))).otherwise(F.lit("")),
        line("X-Payload-Length", length.cast("string")),
        line("Content-Length", block.cast("string")),
        F.lit(END),
    )


def write_archive(pages: DataFrame, path: str, key: str = "page_id", uri: str = "url", html: str = "html") -> None:
    """Archive one record per row of ``pages`` under the folder ``path``, which must not exist yet.

    Of rows with equal payloads of ``REVISIT_BYTES`` or more, the one with the largest id is the
    response and the others revisit it; smaller payloads are always responses.  A null payload
    counts as empty.  Rows that repeat an id get a record each.  Other columns are not read.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(key).alias("page"), F.col(uri).alias("uri"), payload.alias("payload"))
    records = rows.select("page", "uri", F.sha2("payload", 256).alias("digest"), F.sha1("payload").alias("sha1"), F.octet_length("payload").cast("long").alias("length"))
    newest = records.groupBy("digest").agg(F.max("page").alias("newest"))
    first = (F.col("length") >= REVISIT_BYTES) & (F.col("page") != F.col("newest"))
    headers = records.join(newest, "digest").select(
        "digest", _header(F.col("page"), F.col("uri"), F.col("length"), F.col("sha1"), F.when(first, F.col("newest"))).alias("header")
    )
    headers.write.parquet(f"{path}/headers")
    # only the newest page of each payload is stored; joining and dropping repeated rows by the same
    # two columns, neither ever null, moves the bytes once and spreads those of a payload with many pages
    place = lambda page: F.coalesce(page, F.lit(-(2**63))).alias("place")
    kept = newest.select("digest", place(F.col("newest")))
    stored = rows.select(F.sha2("payload", 256).alias("digest"), place(F.col("page")), "payload").join(kept, ["digest", "place"], "left_semi")
    stored.dropDuplicates(["digest", "place"]).select("digest", "payload").write.parquet(f"{path}/payloads")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of an archive: ``header`` as written, and the full ``payload`` also for revisits.

    ``length`` and ``sha1`` are taken from the payload before it is joined to its headers, so a
    reader that needs no more moves no payloads.
    """
    headers = spark.read.schema("digest string, header string").parquet(f"{path}/headers")
    payloads = spark.read.schema("digest string, payload binary").parquet(f"{path}/payloads")
    damaged = F.raise_error(F.concat(F.lit("payload does not match its digest "), F.col("digest")))
    checked = payloads.select("digest", F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(damaged).alias("payload"))
    measured = checked.select("digest", "payload", F.octet_length("payload").cast("long").alias("length"), F.sha1("payload").alias("sha1"))
    return headers.join(measured, "digest", "left").select("header", "payload", "length", "sha1")


def header_value(header: Column, name: str) -> Column:
    """Value of a named header line, null if there is none."""
    found = F.regexp_extract(header, rf"\r\n{name}: ([^\r]*)\r\n", 1)
    return F.when(found != "", found)


def record_fields(records: DataFrame) -> DataFrame:
    """What the headers of archived records say, beside size and SHA-1 digest of the payloads read."""
    number = lambda name: F.regexp_extract(header_value(F.col("header"), name), r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return records.select(
        number("WARC-Record-ID").alias("page_id"),
        F.col("length").alias("payload_bytes"),
        F.col("sha1").alias("payload_digest"),
        header_value(F.col("header"), "WARC-Type").alias("record_type"),
        number("WARC-Refers-To").alias("refers_to"),
    )


def export_warc(records: DataFrame, path: str) -> None:
    """Write records as plain ``.warc`` text files for other tools; revisits carry no payload.

    Two line ends separate records in a WARC file, so Spark's text writer can write them.
    """
    block = F.when(F.col("header").contains("\r\nWARC-Type: revisit\r\n"), F.lit("")).otherwise(F.col("payload").cast("string"))
    records.select(F.concat("header", block)).write.option("lineSep", END + END).text(path)
