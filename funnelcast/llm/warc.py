"""WARC archives: writing page captures and assembling capture transactions.

Every page becomes three records: the request, the response (or a revisit
record when another page already holds the same payload) and the metadata.
Request and metadata name the response in ``WARC-Concurrent-To``; reading
joins them back through that header into one nested row per capture.

Archives are written and read by Spark's text source, whose line separator
is set to what stands between two records. A capture's payload therefore
never has to pass through Python or sit beside the rest of its file in
memory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcast.llm.tables import read_table
from funnelcast.plans.storage import fresh_folder

MIN_SHARED_BYTES = 100
CRLF = "\r\n"
#: The profile that marks a revisit record whose payload equals that of the record it refers to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


#: Media type of each kind of record's content. Payloads are archived as pages, without the server's own headers.
CONTENT_TYPES = {"request": "application/http; msgtype=request", "response": "text/html; charset=utf-8",
                 "revisit": "text/html; charset=utf-8", "metadata": "application/warc-fields"}


def _record(kind: str, headers: list[tuple[str, Column]], body: Column) -> Column:
    """One record, dated now, without its closing blank lines. A header whose value is NULL is left out."""
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    lines = [F.lit(f"WARC-Type: {kind}"), F.concat(F.lit("WARC-Date: "), now),
             F.lit(f"Content-Type: {CONTENT_TYPES[kind]}")]
    lines += [F.concat(F.lit(f"{name}: "), value.cast("string")) for name, value in headers]
    lines.append(F.concat(F.lit("Content-Length: "), F.octet_length(body).cast("string")))
    return F.concat(F.concat_ws(CRLF, *lines), F.lit(CRLF * 2), body)


def shared_payloads(pages: DataFrame, id_column: str, body_column: str, min_bytes: int) -> DataFrame:
    """(digest, first_id) of every payload of at least ``min_bytes`` that several pages hold."""
    body = F.coalesce(F.col(body_column), F.lit(""))
    return (pages.where(F.octet_length(body) >= min_bytes)
            .groupBy(F.sha2(body, 256).alias("shared_digest"))
            .agg(F.min(id_column).alias("first_id"), F.count(F.lit(1)).alias("copies"))
            .where("copies > 1").drop("copies"))


def write_archives(pages: DataFrame, path: str, marker: str, id_column: str = "page_id",
                   url_column: str = "url", body_column: str = "html",
                   min_shared_bytes: int = MIN_SHARED_BYTES) -> None:
    """Write one capture per row of ``pages`` as gzipped WARC files below ``path``.

    Of pages with equal payloads of at least ``min_shared_bytes`` the one with
    the smallest id keeps the payload as a response; the others become revisit
    records that name it. Shorter payloads are always responses. A NULL
    payload is an empty one, a NULL URL leaves the target header out, and
    line breaks in a URL are percent-encoded. Other columns are ignored.

    ``marker`` is text that occurs in no payload (a fresh UUID); it starts
    each record's ``WARC-Record-ID`` prefix and lets readers find the records.
    Ids are expected to be unique and not NULL.
    """
    page = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"),
                        F.coalesce(F.col(body_column), F.lit("")).alias("body"))
    page = page.withColumn("digest", F.sha2("body", 256))
    firsts = shared_payloads(pages, id_column, body_column, min_shared_bytes)
    page = page.join(firsts, page.digest == firsts.shared_digest, "left")
    revisit = F.col("first_id").isNotNull() & (F.col("first_id") != F.col("id"))

    def urn(part: str, of: Column) -> Column:
        return F.concat(F.lit(f"<urn:{marker}:{part}:"), of.cast("string"), F.lit(">"))

    url = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    target = ("WARC-Target-URI", url)
    capture = urn("capture", F.col("id"))
    payload = [("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
               ("X-Payload-Length", F.octet_length("body"))]
    response = _record("response", [("WARC-Record-ID", capture), target, *payload], F.col("body"))
    again = _record("revisit", [("WARC-Record-ID", capture), target, *payload,
                                ("WARC-Profile", F.lit(SAME_PAYLOAD)),
                                ("WARC-Refers-To", urn("capture", F.col("first_id")))], F.lit(""))
    request = _record("request", [("WARC-Record-ID", urn("request", F.col("id"))), target,
                                  ("WARC-Concurrent-To", capture)],
                      F.concat(F.lit("GET "), F.coalesce(url, F.lit("/")), F.lit(" HTTP/1.1" + CRLF * 2)))
    metadata = _record("metadata", [("WARC-Record-ID", urn("metadata", F.col("id"))), target,
                                    ("WARC-Concurrent-To", capture)],
                       F.concat(F.lit("page-id: "), F.col("id").cast("string")))
    # The three records of a page stand in one value; between them is what the writer puts between values.
    start = f"WARC/1.1{CRLF}X-Archive: {marker}{CRLF}"
    between = CRLF * 2 + start
    records = F.concat(F.lit(start), F.concat_ws(between, request, F.when(revisit, again).otherwise(response),
                                                 metadata))
    page.select(records.alias("value")).write.option("lineSep", CRLF * 2).option("compression", "gzip").text(path)


def read_records(spark: SparkSession, path: str, marker: str) -> DataFrame:
    """The records of archives written with ``marker``, one row each.

    Columns: record_id, record_type, url, concurrent_to, refers_to,
    declared_digest, declared_bytes (of the full payload), body_bytes, and body.
    """
    start = f"WARC/1.1{CRLF}X-Archive: {marker}{CRLF}"
    text = spark.read.option("lineSep", start).text(path).where(F.length("value") > 0)
    split_at = F.instr("value", CRLF * 2)
    headers = F.substring(F.col("value"), F.lit(1), split_at - 1)

    def header(name: str) -> Column:
        found = F.regexp_extract(headers, rf"(?:^|\r\n){name}: ([^\r\n]*)", 1)
        return F.when(found != "", found)

    length = header("Content-Length").cast("long")
    # The payload ends where its length says; the writer's blank lines follow.
    after = F.expr("substring(value, instr(value, '\r\n\r\n') + 4)")
    body = F.expr("left(after, length(after) - 4)")
    return (text.select(header("WARC-Record-ID").alias("record_id"), header("WARC-Type").alias("record_type"),
                        header("WARC-Target-URI").alias("url"),
                        header("WARC-Concurrent-To").alias("concurrent_to"),
                        header("WARC-Refers-To").alias("refers_to"),
                        header("WARC-Payload-Digest").alias("declared_digest"),
                        header("X-Payload-Length").cast("long").alias("declared_bytes"),
                        length.alias("body_bytes"), after.alias("after"))
            .withColumn("body", body).drop("after"))


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: its response or revisit record with the request and metadata made with it.

    A capture without a request or metadata record keeps NULL there; request
    and metadata records that name no capture are left out.
    """
    main = (records.where(F.col("record_type").isin("response", "revisit"))
            .withColumn("payload_digest", F.when(F.col("record_type") == "response", F.sha2("body", 256))
                        .otherwise(F.substring_index("declared_digest", ":", -1)))
            .withColumn("payload_bytes", F.when(F.col("record_type") == "response", F.octet_length("body").cast("long"))
                        .otherwise(F.col("declared_bytes"))))

    def beside(kind: str) -> DataFrame:
        return (records.where(F.col("record_type") == kind)
                .select(F.col("concurrent_to").alias(f"{kind}_of"),
                        F.struct("record_id", "body").alias(kind)))

    request, metadata = beside("request"), beside("metadata")
    return (main.join(request, main.record_id == request.request_of, "left")
            .join(metadata, main.record_id == metadata.metadata_of, "left")
            .select("record_id", "record_type", "url", "refers_to", "payload_digest", "payload_bytes",
                    F.struct("record_id", "body_bytes", "body").alias("response"), "request", "metadata"))


def page_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back and describe each page's capture."""
    marker = uuid.uuid4().hex
    path = fresh_folder(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), path, marker)
    captures = assemble_captures(read_records(spark, path, marker))
    page_of = r"capture:(-?\d+)>"
    return captures.select(
        F.regexp_extract("metadata.body", r"page-id: (-?\d+)", 1).cast("long").alias("page_id"),
        "payload_bytes", "payload_digest", "record_type",
        F.regexp_extract("refers_to", page_of, 1).cast("long").alias("refers_to"), "url")
