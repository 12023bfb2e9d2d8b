"""Web archives (WARC 1.1) that hold each payload once.

Pages with equal payloads are found by shuffling their headers by payload
digest; of each group one is written as a ``response`` record with its
payload and the others as ``revisit`` records that refer to it.

An archive is written and read through Spark's text source, so it can lie in
any store that Spark reaches, its files are committed as Spark's are, and many
tasks read it at once. All records of an archive start with the same warcinfo id,
drawn when the archive is written; version line and id together separate the
records, and no payload can contain them.
"""

from __future__ import annotations

import base64
import uuid

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from affinity.sources.workspace import materialize, new_work_dir

_END = "\r\n"
_RECORD_START = f"WARC/1.1{_END}WARC-Warcinfo-ID: "
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Fetch times are not part of the pages; a fixed date keeps reruns equal.
_DATE = "1970-01-01T00:00:00Z"


@F.pandas_udf(StringType())
def _base32(digests: pd.Series) -> pd.Series:
    """Upper-case base32 of binary digests."""
    return pd.Series([base64.b32encode(digest).decode() for digest in digests], dtype="object")


def _record(info_id: str, kind: str, headers: list[tuple[str, Column]], payload: Column) -> Column:
    """One WARC record without its final empty lines; headers that are null are left out."""
    lines = [F.lit(f"{_RECORD_START}<{info_id}>"), F.lit(f"WARC-Type: {kind}"), F.lit(f"WARC-Date: {_DATE}")]
    lines += [F.concat(F.lit(f"{name}: "), value) for name, value in headers]
    lines.append(F.concat(F.lit("Content-Length: "), F.octet_length(payload).cast("string")))
    return F.concat(F.concat_ws(_END, *lines), F.lit(_END * 2), payload)


def _page_urn(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def write_archive(pages: DataFrame, path: str, least_bytes: int = 0, compression: str = "gzip") -> None:
    """Write ``pages`` (``page_id, url, payload``) as an archive in the new folder ``path``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one
    with the smallest id is the response (null ids last, then the smallest
    url); smaller payloads are all responses. A null payload is an empty one.
    Every row gets a record, repeated rows too. Line breaks in urls become
    spaces. ``compression`` is a codec of Spark's text source; files written
    with ``"none"`` are larger and can be split when read.
    """
    spark = pages.sparkSession
    url = F.regexp_replace(F.col("url"), r"[\r\n]+", " ")
    payload = F.coalesce(F.col("payload").cast("string"), F.lit(""))
    rows = pages.select("page_id", url.alias("url"), payload.alias("payload"), F.unhex(F.sha1(payload.cast("binary"))).alias("digest"))
    shared = F.octet_length("payload") >= least_bytes
    order = F.struct(F.col("page_id").isNull(), "page_id", F.coalesce("url", F.lit("")))
    # Copies of a payload collapse map-side; only one per task and digest is shuffled.
    firsts = rows.where(shared).groupBy("digest").agg(F.min_by(F.struct("page_id", "url", "payload"), order).alias("page"))
    info_id = f"urn:uuid:{uuid.uuid4()}"

    def responses(found: DataFrame) -> DataFrame:
        headers = [
            ("WARC-Record-ID", _page_urn(F.col("page_id"))),
            ("WARC-Target-URI", F.col("url")),
            ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), _base32("digest"))),
        ]
        return found.select(_record(info_id, "response", headers, F.col("payload")).alias("value"))

    def append(records: DataFrame) -> None:
        records.write.mode("append").options(lineSep=_END * 2, compression=compression).text(path)

    append(responses(firsts.select("digest", "page.*")))
    append(responses(rows.where(~shared)))

    # The headers alone decide who revisits whom.
    folder = new_work_dir(spark, "warc")
    headers = materialize(rows.where(shared).select("page_id", "url", "digest"), f"{folder}/headers")
    originals = materialize(
        headers.groupBy("digest").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("pages")).where("pages > 1"),
        f"{folder}/originals",
    )
    copies = headers.join(originals, "digest")
    is_first = order.eqNullSafe(F.col("first"))
    again = copies.where(~is_first).select("page_id", "url", "digest", F.col("first.page_id").alias("original"))
    # Rows equal to the response's: all but one revisit it.
    equal = copies.where(is_first).groupBy("digest").agg(
        F.first("page_id").alias("page_id"), F.first("url").alias("url"), F.count(F.lit(1)).alias("rows")
    )
    equal = equal.where("rows > 1").select(
        "page_id", "url", "digest", F.col("page_id").alias("original"), F.explode(F.sequence(F.lit(2), F.col("rows")))
    )
    revisits = again.unionByName(equal.drop("col"))
    append(
        revisits.select(
            _record(
                info_id,
                "revisit",
                [
                    ("WARC-Record-ID", _page_urn(F.col("page_id"))),
                    ("WARC-Target-URI", F.col("url")),
                    ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), _base32("digest"))),
                    ("WARC-Refers-To", _page_urn(F.col("original"))),
                    ("WARC-Profile", F.lit(_REVISIT_PROFILE)),
                ],
                F.lit(""),
            ).alias("value")
        )
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of an archive written by ``write_archive``.

    ``record_type, page_id, url, payload_digest, refers_to, payload`` (binary;
    empty for revisits). An archive without records gives no rows.
    """
    # The second line of every file names the id; a later line like it may be payload.
    starts = spark.read.text(path).where("_metadata.file_block_start = 0")
    first = starts.where(F.col("value").startswith("WARC-Warcinfo-ID: ")).head()
    separator = _RECORD_START + (first.value.removeprefix("WARC-Warcinfo-ID: ") if first else "")
    raw = spark.read.option("lineSep", separator).text(path).where("value <> ''")
    data = F.col("value").cast("binary")
    split_at = F.instr("value", _END * 2)
    # ``instr`` counts characters; the headers before it are measured in bytes.
    head = F.substring("value", 1, split_at - 1)

    def header(name: str) -> Column:
        found = F.regexp_extract(F.col("head"), rf"(?:^|\r\n){name}: ([^\r]*)", 1)
        return F.when(found != "", found)

    def page(name: str) -> Column:
        return F.regexp_extract(header(name), "<urn:page:(-?[0-9]+)>", 1).try_cast("long")

    parts = raw.select(head.alias("head"), data.alias("data"))
    length = header("Content-Length").cast("int")
    return parts.select(
        header("WARC-Type").alias("record_type"),
        page("WARC-Record-ID").alias("page_id"),
        header("WARC-Target-URI").alias("url"),
        F.regexp_replace(header("WARC-Payload-Digest"), "^sha1:", "").alias("payload_digest"),
        page("WARC-Refers-To").alias("refers_to"),
        F.substring(F.col("data"), F.octet_length("head") + 5, length).alias("payload"),
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Records by header, each with the size of its full payload.

    ``page_id, payload_bytes, payload_digest, record_type, refers_to``. Each
    revisit takes its size from the response with its digest. Both sides of
    the join come from files, so a payload shared by many pages is split over
    tasks.
    """
    columns = ["page_id", F.octet_length("payload").cast("long").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"]
    heads = materialize(records.select(*columns), f"{new_work_dir(records.sparkSession, 'warc')}/heads")
    responses, revisits = heads.where("record_type = 'response'"), heads.where("record_type = 'revisit'")
    sizes = responses.where("payload_digest is not null").select("payload_digest", "payload_bytes")
    return responses.unionByName(revisits.drop("payload_bytes").join(sizes, "payload_digest"))
