"""Web archives that store each payload once.

An archive is a folder with two tables. ``payloads`` holds the bytes of each distinct
payload under its SHA-256. ``records`` holds one row per page: the exact WARC header and
the digest of its payload. Joining the two gives back every record as it was captured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vindkast.session import materialize

MIN_REVISIT_BYTES = 1000


def _field(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))


def _urn(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))


def write_archive(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    captured: str = "2024-01-01T00:00:00Z",
) -> None:
    """Write one WARC record per page into a new archive at ``path``.

    Of pages with equal payloads of at least ``MIN_REVISIT_BYTES`` the one with the largest
    id is a response and the others revisit it; smaller payloads are all responses. Equal
    payloads are combined under digest and full content, in each input partition first. A
    digest that stands for two contents ends the job with an error.

    A null page is an empty payload, and a null address leaves its header field out. Rows
    that share the largest id are all responses. Rows without an id revisit those with one,
    and are responses if there is none. Other columns are ignored.
    """
    spark = pages.sparkSession
    rows = pages.select(
        F.col(id_col).alias("page_id"),
        F.col(url_col).cast("string").alias("url"),
        F.encode(F.coalesce(F.col(html_col), F.lit("")), "UTF-8").alias("payload"),
    ).withColumn("sha256", F.unhex(F.sha2("payload", 256)))
    rows.groupBy("sha256", "payload").agg(F.max("page_id").alias("latest_id")).write.parquet(f"{path}/payloads")
    stored = spark.read.parquet(f"{path}/payloads")
    known = materialize(
        stored.select("sha256", "latest_id", F.octet_length("payload").alias("size"), F.sha1("payload").alias("sha1"))
    )
    if not known.groupBy("sha256").count().where("count > 1").isEmpty():
        raise ValueError("two payloads share a SHA-256 digest")
    revisit = (F.col("size") >= MIN_REVISIT_BYTES) & ~F.col("page_id").eqNullSafe(F.col("latest_id"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", _urn(F.col("page_id"))),
        _field("WARC-Date", F.lit(captured)),
        F.coalesce(_field("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")), F.lit("")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        F.when(revisit, _field("WARC-Refers-To", _urn(F.col("latest_id")))).otherwise(""),
        F.when(
            revisit, _field("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
        ).otherwise(""),
        _field("Content-Type", F.lit("text/html")),
        _field("Content-Length", F.when(revisit, 0).otherwise(F.col("size")).cast("string")),
        F.lit("\r\n"),
    )
    rows.select("page_id", "url", "sha256").join(known, "sha256").select(
        "page_id", F.encode(header, "UTF-8").alias("header"), "sha256"
    ).write.parquet(f"{path}/records")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: ``page_id, header, payload, payload_bytes, payload_digest,
    record_type, refers_to``.

    ``payload`` is the full page, for revisits too; digest (SHA-1) and size are taken from it
    once it has met its header. Type and reference are read from the header.
    """
    payloads = spark.read.parquet(f"{path}/payloads").select("sha256", "payload")
    records = spark.read.parquet(f"{path}/records")
    text = F.decode("header", "UTF-8")
    refers_to = F.regexp_extract(text, r"\r\nWARC-Refers-To: <urn:page:([^>]*)>", 1)
    return records.join(payloads, "sha256").select(
        "page_id",
        "header",
        "payload",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        F.regexp_extract(text, r"\r\nWARC-Type: (\w+)", 1).alias("record_type"),
        F.when(refers_to != "", refers_to).cast(records.schema["page_id"].dataType).alias("refers_to"),
    )


def with_record(records: DataFrame) -> DataFrame:
    """``records`` of ``read_archive`` with ``record``, the bytes of each as they stand in a
    WARC file: a revisit has no body."""
    body = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return records.withColumn("record", F.concat("header", body, F.lit(b"\r\n\r\n")))
