"""Web pages written to WARC archives, and archives read back record by record.

Reading takes every place where a record could begin, also ones inside payloads, from splittable text
scans. Each candidate names its successor: its own offset plus its length. Only candidates that the
chain from the start of the file reaches are records. The chain is followed by pointer jumping, which
takes a number of rounds logarithmic in the number of broken runs, not in the number of records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from complaintlake.llm.frames import settled, whole_text

MAGIC = "WARC/1.0\r\n"
LINE = "\r\n"
GAP = "\r\n\r\n"
# Shorter payloads are stored each time, as a reference would take more room.
LEAST_SHARED_BYTES = 100
RECORDS_IN_FILE = 20_000
# 2**27 bits, 16 MB, tell which payloads may repeat. Two payloads on one bit only cost a needless join.
BITMAP_BITS = 1 << 27


def write_archive(pages: DataFrame, folder: str, id: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write one record for each row of ``pages`` to WARC files in ``folder``, which must not exist yet.

    Of records with equal payloads of at least LEAST_SHARED_BYTES, that with the smallest id is a
    response, and the others are revisits that refer to it. Null html is an empty payload. Rows that
    repeat an id repeat its record; a repeated response stays one.
    """
    body = whole_text(html)
    named = pages.select(F.col(id).alias("_id"), F.coalesce(F.col(url), F.lit("about:blank")).alias("_url"), body.alias("_body"))
    named = named.withColumns({"_digest": F.sha2("_body", 256), "_bytes": F.octet_length("_body")})
    firsts = (
        named.filter(F.col("_bytes") >= LEAST_SHARED_BYTES)
        .groupBy("_digest")
        .agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_times"))
        .filter("_times > 1")
        .select("_digest", "_first")
    )
    firsts = settled(firsts)
    # Only pages whose payload may repeat are joined; the others are written as they are scanned.
    bit = F.pmod(F.xxhash64("_digest"), F.lit(BITMAP_BITS))
    bits = firsts.select(bit.alias("_bit")).groupBy(F.expr("_bit div 32768").alias("_bucket")).agg(F.expr("bitmap_construct_agg(_bit % 32768)").alias("_bits"))
    marked = named.withColumn("_bit", bit).join(F.broadcast(bits), F.expr("_bit div 32768") == F.col("_bucket"), "left")
    byte = F.conv(F.hex(F.expr("substring(_bits, cast(_bit % 32768 div 8 as int) + 1, 1)")), 16, 10).cast("int")
    may_repeat = F.coalesce(byte.bitwiseAND(F.expr("shiftleft(1, cast(_bit % 8 as int))")) != 0, F.lit(False))
    marked = marked.withColumn("_shared", may_repeat).drop("_bit", "_bucket", "_bits")
    once = marked.filter("not _shared").withColumn("_first", F.lit(None).cast(firsts.schema["_first"].dataType))
    records = once.unionByName(marked.filter("_shared").join(firsts, "_digest", "left"))
    records = records.withColumn("_again", F.coalesce(F.col("_first") != F.col("_id"), F.lit(False)))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "), F.col("_bytes"), F.lit(GAP)
    )
    block = F.when(F.col("_again"), http).otherwise(F.concat(http, F.col("_body")))
    urn = lambda c: F.concat(F.lit("<urn:page:"), c.cast("string"), F.lit(">"))
    fields = [
        ("WARC-Type", F.when(F.col("_again"), "revisit").otherwise("response")),
        ("WARC-Record-ID", urn(F.col("_id"))),
        ("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", F.regexp_replace("_url", r"[\x00-\x20]", "%20")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "_digest")),
        ("WARC-Refers-To", F.when(F.col("_again"), urn(F.col("_first")))),
        ("WARC-Profile", F.when(F.col("_again"), "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length("_block").cast("string")),
    ]
    # A field without a value is null and left out.
    head = F.concat_ws(LINE, *[F.concat(F.lit(f"{name}: "), value) for name, value in fields])
    record = F.concat(F.lit(MAGIC), head, F.lit(GAP), F.col("_block"))
    # Two line ends close each record, so they serve as the separator.
    records.withColumn("_block", block).select(record.alias("value")).write.option("lineSep", GAP).option(
        "maxRecordsPerFile", RECORDS_IN_FILE
    ).text(folder)


CONTENT_LENGTH = r"regexp_extract(head, '(?i)(?:^|\\r\\n)Content-Length: *([0-9]+)', 1)"


def _field(name: str) -> Column:
    return F.nullif(F.regexp_extract("head", rf"(?i)(?:^|\r\n){name}: *([^\r\n]*)", 1), F.lit(""))


def _parsed(records: DataFrame) -> DataFrame:
    """``records`` with the fields and payload of the record in ``value`` (without its magic) in its place."""
    parsed = records.withColumn("head", F.substring_index("value", GAP, 1))
    length = F.expr(f"coalesce(try_cast({CONTENT_LENGTH} as int), 0)")
    block = F.expr(f"substring(cast(value as binary), octet_length(head) + {len(GAP) + 1}, _length)")
    parsed = parsed.withColumn("_length", length).withColumn("_block", block.cast("string"))
    body = F.expr(f"substring(cast(_block as binary), octet_length(_http) + {len(GAP) + 1})")
    parsed = parsed.withColumn("_http", F.substring_index("_block", GAP, 1))
    parsed = parsed.withColumns(
        {
            "record_id": F.regexp_extract(_field("WARC-Record-ID"), "<(.*)>", 1),
            "record_type": _field("WARC-Type"),
            "target": _field("WARC-Target-URI"),
            "refers_to": F.regexp_extract(_field("WARC-Refers-To"), "<(.*)>", 1),
            "stated_digest": F.substring_index(_field("WARC-Payload-Digest"), ":", -1),
            "stated_bytes": F.expr(r"try_cast(regexp_extract(_http, '(?i)\\r\\nContent-Length: *([0-9]+)', 1) as bigint)"),
            "payload": F.when(_field("WARC-Type") != "revisit", body),
        }
    )
    parsed = parsed.withColumns({"payload_digest": F.sha2("payload", 256), "payload_bytes": F.octet_length("payload").cast("long")})
    return parsed.drop("value", "head", "_length", "_block", "_http")


def _reached(runs: DataFrame) -> DataFrame:
    """Where the chain from offset 0 enters ``runs`` (``file``, ``begin`` and ``end`` of possible entries)."""
    chain = settled(runs.select("file", "begin", F.col("end").alias("jump"), (F.col("begin") == 0).alias("reached")))
    before, now = -1, 0
    while now != before:
        hits = chain.filter("reached").select("file", F.col("jump").alias("begin"), F.lit(True).alias("_hit")).distinct()
        onward = chain.select("file", F.col("begin").alias("jump"), F.col("jump").alias("_next"))
        chain = settled(
            chain.join(onward, ["file", "jump"], "left")
            .join(hits, ["file", "begin"], "left")
            .select("file", "begin", F.col("_next").alias("jump"), (F.col("reached") | F.coalesce("_hit", F.lit(False))).alias("reached"))
        )
        before, now = now, chain.filter("reached").count()
    return chain.filter("reached").select("file", "begin")


def _texts(pieces: DataFrame, known: DataFrame, places: DataFrame) -> DataFrame:
    """The text of each of ``places`` (``file``, ``hash``, ``size`` and others), scanned anew.

    Pieces are found by their content, so it doesn't matter how the scan cuts the files. Where several
    pieces of a file are equal, one stands for all.
    """
    same = ["file", "hash", "size"]
    copies = known.groupBy(*same).agg(F.count(F.lit(1)).alias("_copies"))
    asked = places.groupBy(*same).agg(F.collect_list(F.struct(*[c for c in places.columns if c not in same])).alias("_at"))
    found = pieces.join(settled(asked.join(copies, same)), same)
    found = found.filter("_copies = 1").unionByName(found.filter("_copies > 1").dropDuplicates(same))
    return found.select("file", "value", F.explode("_at").alias("_at")).select("file", "value", "_at.*")


def read_archive(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records of the uncompressed WARC files in ``folder``.

    Returns ``file``, ``offset``, ``record_id``, ``record_type``, ``target``, ``refers_to``,
    ``stated_digest``, ``stated_bytes``, ``payload`` (binary; left out unless ``payloads``) and its
    ``payload_digest`` and ``payload_bytes`` (these three are null for a revisit, which stores no
    payload). A file that breaks off gives the records before the break. Payloads are read in a second
    scan; the files may not change before the result is read.
    """
    scan = spark.read.option("lineSep", MAGIC).text(folder)
    # Before the first magic of a file stands an empty piece; each other piece follows a magic.
    content = {"size": (F.octet_length("value") + len(MAGIC)).cast("long"), "hash": F.xxhash64("value")}
    file = F.col("_metadata.file_path").alias("file")
    pieces = scan.select(file, "value").withColumns(content)
    placed = scan.select(file, F.col("_metadata.file_block_start").alias("part"), F.monotonically_increasing_id().alias("n"), "value")
    head = placed.withColumns(content).withColumn("head", F.substring_index("value", GAP, 1))
    length = F.octet_length("head") + len(MAGIC) + 2 * len(GAP) + F.expr(f"try_cast({CONTENT_LENGTH} as bigint)")
    # Offsets and fields come from one scan, stored without the payloads.
    known = settled(_parsed(head.withColumn("length", length)).drop("payload"))

    in_part = Window.partitionBy("file", "part").orderBy("n").rowsBetween(Window.unboundedPreceding, -1)
    parts = known.groupBy("file", "part").agg(F.sum("size").alias("_size"))
    in_file = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("file", "part", (F.coalesce(F.sum("_size").over(in_file), F.lit(0)) - len(MAGIC)).alias("_before"))
    candidates = (
        known.select("file", "part", "n", "size", "hash", "length")
        .withColumn("_at", F.coalesce(F.sum("size").over(in_part), F.lit(0)))
        .join(parts, ["file", "part"])
        .withColumn("begin", F.col("_before") + F.col("_at"))
        .filter("begin >= 0")
        .select("file", "part", "n", "begin", "size", "hash", (F.col("begin") + F.col("length")).alias("next"))
    )
    # A run is a row of candidates of one part in which each is the successor of the one before.
    ordered = Window.partitionBy("file", "part").orderBy("begin")
    breaks = F.coalesce(F.lag("next").over(ordered) != F.col("begin"), F.lit(True)).cast("int")
    runs = candidates.withColumn("_break", breaks).withColumn("run", F.sum("_break").over(ordered))
    run = Window.partitionBy("file", "part", "run")
    runs = settled(runs.withColumn("end", F.max("next").over(run)).drop("_break"))
    targets = runs.select("file", F.col("end").alias("begin")).union(runs.select("file", F.lit(0).alias("begin"))).distinct()
    entries = _reached(runs.join(targets, ["file", "begin"], "left_semi").select("file", "begin", "end"))
    entered = runs.join(entries, ["file", "begin"]).groupBy("file", "part", "run").agg(F.min("begin").alias("_from"))
    is_record = F.coalesce((F.col("begin") >= F.col("_from")) & F.col("next").isNotNull(), F.lit(False))
    marked = runs.join(entered, ["file", "part", "run"], "left").withColumn("_record", is_record)

    # A record whose payload holds the magic stands in several pieces: those up to the next record.
    latest = F.last(F.when(F.col("_record"), F.struct("begin", "next", "size")), ignorenulls=True)
    up_to_here = Window.partitionBy("file").orderBy("begin").rowsBetween(Window.unboundedPreceding, 0)
    inside = marked.withColumn("_of", latest.over(up_to_here)).filter("begin < _of.next").select(
        "file", "hash", "size", "n", "begin", F.col("_of.begin").alias("offset"), (F.col("_of.next") > F.col("_of.begin") + F.col("_of.size")).alias("_broken")
    )
    inside = settled(inside)
    whole, broken = inside.filter("not _broken"), inside.filter("_broken").drop("_broken", "n")
    if payloads:
        found = _parsed(_texts(pieces, known, whole.select("file", "hash", "size", "offset")))
    else:
        found = known.drop("part", "size", "hash", "length").join(whole.select("n", "offset"), "n").drop("n")
    if broken.isEmpty():
        return found
    joined = (
        _texts(pieces, known, broken)
        .groupBy("file", "offset")
        .agg(F.array_sort(F.collect_list(F.struct("begin", "value"))).alias("_all"))
        .select("file", "offset", F.array_join("_all.value", MAGIC).alias("value"))
    )
    return found.unionByName(_parsed(joined).select(*found.columns))
