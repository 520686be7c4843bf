"""Write pages as WARC archives, and merge the archives' indexes into capture histories.

A page whose payload equals that of another is stored as a revisit, which has
headers but no payload.  Records are built by column functions and written by
Spark's text writer, with the blank lines that end a WARC record as separator,
so archives can go to any store that Spark can write.

Reading an archive gives an index run: its captures sorted by URL key and time.
The runs are dealt out by ranges of (key, time, page), so that a URL with very many
captures spreads over tasks, and each range merges its runs with a loser tree.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterable, Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.scratch import Scratch, small_side

END = "\r\n\r\n"
# Pages in one archive file, at most; a file is read as a whole.
FILE_PAGES = 10_000
INDEX = (
    "url_key string, captured_at timestamp, page_id long, url string, payload_bytes long, payload_digest string, "
    "record_type string, refers_to long, archive string, record_start long"
)
NAMES = [field.split()[0] for field in INDEX.split(", ")]


def base32_sha1(column: str) -> Column:
    """SHA-1 of a text's UTF-8 bytes in base 32: forty bits at a time."""
    digits = F.sha1(F.col(column).cast("binary"))
    parts = [F.lpad(F.conv(F.substring(digits, i, 10), 16, 32), 8, "0") for i in range(1, 41, 10)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, folder: str, scratch: Scratch) -> None:
    """Write a record per row of ``page_id``, ``url``, ``html`` and ``captured_at`` to gzipped WARC files.

    Of the pages with equal payloads, that with the largest id is a response and the
    others revisit it.  A NULL payload counts as empty; NULL fields have no header.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), "captured_at").withColumn("digest", base32_sha1("html"))
    shared = pages.groupBy("digest").agg(F.max("page_id").alias("source"), F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "source")
    pages = pages.join(small_side(scratch.save(shared, "shared-payloads")), "digest", "left")
    again = F.col("source").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("source"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "), F.octet_length("html").cast("string"), F.lit(END))
    block = F.concat(http, F.when(again, F.lit("")).otherwise(F.col("html")))
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value)
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        field("WARC-Type", F.when(again, "revisit").otherwise("response")),
        field("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("page_id").cast("string"), F.lit(">"))),
        field("WARC-Date", F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        field("WARC-Target-URI", F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(again, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.when(again, field("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("source").cast("string"), F.lit(">")))),
        F.lit("Content-Type: application/http; msgtype=response"),
        field("Content-Length", F.octet_length(block).cast("string")),
    )
    record = pages.select(F.concat(header, F.lit(END), block).alias("value"))
    record.write.options(lineSep=END, compression="gzip", maxRecordsPerFile=FILE_PAGES).text(folder)


def url_key(url: str | None) -> str:
    """A URL's key for sorting: host names from the top domain down, then path and query, without scheme and fragment."""
    if not url:
        return ""
    try:
        parts = urlsplit(url.strip())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url.lower()
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/").lower() + (f"?{parts.query.lower()}" if parts.query else "")


def read_records(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Start, header fields and block of each record of an archive."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode().split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        fields = dict(line.split(": ", 1) for line in lines[1:])
        size = int(fields["Content-Length"])
        yield at, fields, data[end + 4 : end + 4 + size]
        at = end + 4 + size + 4


def _page(urn: str | None) -> int | None:
    return int(urn[len("<urn:page:") : -1]) if urn else None


def _capture(archive: str, start: int, fields: dict[str, str], block: bytes) -> tuple:
    head, _, payload = block.partition(b"\r\n\r\n")
    size = int(head.rsplit(b"Content-Length: ", 1)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"damaged record at byte {start} of {archive}")
    url = fields.get("WARC-Target-URI")
    return (
        url_key(url), fields.get("WARC-Date", "").rstrip("Z").replace("T", " ") or None, _page(fields.get("WARC-Record-ID")), url, size, digest,
        fields["WARC-Type"], _page(fields.get("WARC-Refers-To")), archive, start,
    )


def _order(capture: tuple) -> tuple:
    """Key, time and page, with missing ones first."""
    return capture[0], capture[1] or "", -1 if capture[2] is None else capture[2], capture[8], capture[9]


def merge_runs(runs: Iterable[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a tree of losers: each inner node keeps the loser of its match, so a step costs one match a level."""
    runs = [run for run in runs if run]
    k, place = len(runs), [0] * len(runs)
    if not k:
        return
    heads = [(0, _order(run[0])) for run in runs]
    done = (1,)
    losers = [-1] * k
    winner = -1
    for leaf in range(k):  # play each leaf up to the first free node
        mover, node = leaf, (leaf + k) // 2
        while node and losers[node] >= 0:
            if heads[losers[node]] < heads[mover]:
                losers[node], mover = mover, losers[node]
            node //= 2
        if node:
            losers[node] = mover
        else:
            winner = mover
    while heads[winner] != done:
        run = runs[winner]
        yield run[place[winner]]
        place[winner] += 1
        heads[winner] = (0, _order(run[place[winner]])) if place[winner] < len(run) else done
        node = (winner + k) // 2
        while node:
            if heads[losers[node]] < heads[winner]:
                losers[node], winner = winner, losers[node]
            node //= 2


def _batches(captures: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    texts = pa.schema([(n, pa.int64() if n in ("page_id", "payload_bytes", "refers_to", "record_start") else pa.string()) for n in NAMES])
    rows: list[tuple] = []
    for capture in captures:
        rows.append(capture)
        if len(rows) == 10_000:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), texts, strict=True)], schema=texts)
            rows = []
    if rows:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), texts, strict=True)], schema=texts)


def capture_histories(spark: SparkSession, folder: str) -> DataFrame:
    """All captures in a folder of archives, in the order of URL key, time and page; see ``INDEX`` for the columns.

    Reading checks every payload against its digest.  Times are in UTC.
    """
    scratch = Scratch(spark, "captures")
    schema = INDEX.replace("timestamp", "string")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1), strict=True):
                name = path.as_py()
                run = [_capture(name, *record) for record in read_records(gzip.decompress(content.as_buffer()))]
                yield from _batches(sorted(run, key=_order))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[str, list[tuple]] = {}
        for batch in batches:
            for capture in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                runs.setdefault(capture[8], []).append(capture)
        for run in runs.values():
            run.sort(key=_order)  # a shuffle keeps a run's order, for which this is one pass, but doesn't promise to
        yield from _batches(merge_runs(runs.values()))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("path", "content")
    runs = scratch.save(files.mapInArrow(index, schema), "runs")
    ranges = runs.repartitionByRange("url_key", "captured_at", "page_id").mapInArrow(merge, schema)
    return ranges.withColumn("captured_at", F.to_timestamp("captured_at")).select(*NAMES)


def archive_and_index(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` in the shared checkpoint folder and return the capture histories read back from there."""
    scratch = Scratch(pages.sparkSession, "archives")
    write_archives(pages, f"{scratch.root}/warc", scratch)
    return capture_histories(pages.sparkSession, f"{scratch.root}/warc")
