"""WARC archives: write web pages as records, and read archives back in pieces.

Records are found without an index. Every piece of an archive that follows the
text that opens a record is a candidate; its header says where the next record
must begin. Payloads may hold that opening text too, so only candidates on the
chain that starts at the beginning of the file are records. The chain is
followed by pointer jumping over stretches of candidates that already point to
their neighbour, which in an archive without such payloads is one stretch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.session import checkpoint_root, scratch_dir

MAGIC = "WARC/1.1\r\n"
END = "\r\n\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
#: Shorter payloads are stored again rather than referred to.
LEAST_SHARED = 1000


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing where the value is null; line breaks in values become spaces."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.translate(value.cast("string"), "\r\n", "  "), F.lit("\r\n")), F.lit(""))


def write(pages: DataFrame, path: str) -> None:
    """Write a record for each page (page_id, url, html) as text files of records under ``path``.

    Of the pages with equal payloads of at least ``LEAST_SHARED`` bytes, the one
    with the largest id is stored and the others refer to it. A null payload
    counts as empty. Of repeated rows with that largest id all are stored.
    """
    spark = pages.sparkSession
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    large = F.octet_length("html") >= LEAST_SHARED
    shared = rows.where(large).groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    # Written out, so that its size is known when Spark decides how to join it with the payloads.
    at = scratch_dir(spark, "shared-payloads")
    shared.select(F.col("digest").alias("shared_digest"), "refers_to").write.parquet(at)
    joined = rows.join(spark.read.parquet(at), large & (F.col("digest") == F.col("shared_digest")), "left")
    revisit = F.coalesce(~F.col("page_id").eqNullSafe(F.col("refers_to")) & F.col("refers_to").isNotNull(), F.lit(False))
    block = F.concat(F.lit(HTTP), F.when(revisit, "").otherwise(F.col("html")))
    record = F.concat(
        F.lit(MAGIC),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        _header("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">")))),
        _header("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        _header("Content-Type", F.lit("application/http; msgtype=response")),
        _header("Content-Length", F.octet_length(block)),
        F.lit("\r\n"), block,
    )
    joined.select(record.alias("value")).write.option("lineSep", END).text(path)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The text after each opening text: file, split and place for its order, size in bytes, value."""
    read = spark.read.option("lineSep", MAGIC).text(path)
    return read.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"), F.octet_length("value").cast("long").alias("size"), "value",
    )


def _placed(pieces: DataFrame) -> DataFrame:
    """Add ``at``, the byte offset of the opening text before each piece; what comes before the first is left out."""
    before = Window.partitionBy("file").orderBy("split", "place").rowsBetween(Window.unboundedPreceding, -1)
    return pieces.withColumn("at", F.sum(F.col("size") + len(MAGIC)).over(before) - len(MAGIC)).where("at is not null")


def _header_text(value: str = "value") -> Column:
    return F.substring_index(value, END, 1)


def field(name: str, value: str = "value") -> Column:
    """A header field of a record, or null."""
    found = F.regexp_extract(_header_text(value), rf"(?i)(?:^|\r\n){name}:[ \t]*([^\r\n]*)", 1)
    return F.when(found != "", found)


def chain(spark: SparkSession, path: str) -> DataFrame:
    """Candidate records of all files: file, at, and whether the chain from the file's start reaches them."""
    checkpoint_root(spark)
    length = F.expr("try_cast(length_ as bigint)")
    ends = F.when(F.contains("value", F.lit(END)), F.octet_length(_header_text()) + length + len(MAGIC) + 2 * len(END))
    narrow = _pieces(spark, path).withColumn("length_", field("Content-Length")).select("file", "split", "place", "size", ends.alias("span"))
    order = Window.partitionBy("file").orderBy("at")
    nodes = (
        _placed(narrow).select("file", "at", (F.col("at") + F.col("span")).alias("successor"))
        .withColumn("neighbour", F.lead("at").over(order)).withColumn("led", F.coalesce(F.lag("successor").over(order) == F.col("at"), F.lit(False)))
        .checkpoint()
    )
    far = nodes.where(~F.col("successor").eqNullSafe(F.col("neighbour")) & F.col("successor").isNotNull())
    aimed = far.select("file", F.col("successor").alias("at"), F.lit(True).alias("aimed")).distinct()
    heads = nodes.join(aimed, ["file", "at"], "left").withColumn("head", ~F.col("led") | F.col("aimed").isNotNull())
    stretched = heads.withColumn("stretch", F.last(F.when(F.col("head"), F.col("at")), True).over(order)).select("file", "at", "successor", "stretch").checkpoint()
    jumps = stretched.groupBy("file", "stretch").agg(F.max_by("successor", "at").alias("hop")).withColumn("reached", F.col("stretch") == 0).checkpoint()
    while True:
        targets = jumps.where("reached and hop is not null").select("file", F.col("hop").alias("stretch"), F.lit(True).alias("hit")).distinct()
        onward = jumps.select("file", F.col("stretch").alias("hop"), F.col("hop").alias("next_hop"))
        moved = (
            jumps.join(targets, ["file", "stretch"], "left").join(onward, ["file", "hop"], "left")
            .select("file", "stretch", F.col("next_hop").alias("hop"), (F.col("reached") | F.col("hit").isNotNull()).alias("reached")).checkpoint()
        )
        jumps = moved
        if not moved.where("hop is not null").limit(1).count():
            break
    return stretched.join(jumps.select("file", "stretch", "reached"), ["file", "stretch"]).select("file", "at", "reached")


def read(spark: SparkSession, path: str) -> DataFrame:
    """Records of the archives under ``path``: file and value, the header and block as written.

    In most files every candidate is a record. Only files with a payload that
    holds the opening text are put in order and their records joined up again.
    An archive cut off in its last record gives what is there of it.
    """
    found = chain(spark, path).checkpoint()
    torn = found.where(~F.col("reached")).select("file").distinct().checkpoint()
    pieces = _pieces(spark, path)
    if not torn.limit(1).count():  # nothing to join, so the payloads stay where they were read
        return pieces.where("size > 0").select("file", "value")
    whole = pieces.where("size > 0").join(torn, "file", "left_anti").select("file", "value")
    mixed = _placed(pieces.join(torn, "file", "left_semi")).join(found, ["file", "at"])
    owner = F.last(F.when(F.col("reached"), F.col("at")), True).over(Window.partitionBy("file").orderBy("at"))
    joined = mixed.withColumn("owner", owner).where("owner is not null").groupBy("file", "owner").agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("parts"))
    return whole.unionByName(joined.select("file", F.array_join(F.col("parts.value"), MAGIC).alias("value")))


def pages(records: DataFrame) -> DataFrame:
    """What the records say of their pages: page_id, record_type, digest, refers_to, payload.

    The digest is taken from the payload that was read; a record that refers to
    another has the digest in its header and no payload.
    """
    body = F.octet_length(F.substring_index("value", END, 2)) + len(END)
    length = F.expr("try_cast(length_ as int)") - (body - F.octet_length(_header_text()) - len(END))
    page = lambda name: F.expr(f"try_cast(regexp_extract({name}, '<urn:page:(-?[0-9]+)>', 1) as bigint)")
    parsed = records.select("value", field("WARC-Type").alias("record_type"), field("WARC-Record-ID").alias("id_"), field("WARC-Refers-To").alias("to_"), field("WARC-Payload-Digest").alias("digest_"), field("Content-Length").alias("length_"))
    payload = F.when(F.col("record_type") == "response", F.substring(F.col("value").cast("binary"), body + 1, length))
    taken = parsed.select(page("id_").alias("page_id"), "record_type", "digest_", page("to_").alias("refers_to"), payload.alias("payload"))
    return taken.select("page_id", "record_type", F.coalesce(F.sha1("payload"), F.substring_index("digest_", ":", -1)).alias("digest"), "refers_to", "payload")
