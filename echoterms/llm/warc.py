"""Web archives in WARC 1.1: writing pages as records, and reading and reassembling them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from echoterms.session import work_folder

from .frames import map_rows

START, GAP = b"WARC/1.1\r\n", b"\r\n\r\n"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BASE32_DIGITS, BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
#: Bytes of a record's block beyond which it goes on in continuation records, and of an HTTP chunk.
SEGMENT, CHUNK = 65_536, 8_192


def sha1_base32(data: Column) -> Column:
    """SHA-1 in upper-case base32: every 20 bits are five hexadecimal and four base32 digits."""
    digits = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digits, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.upper(F.concat(*parts)), BASE32_DIGITS, BASE32)


def chunked(payload: bytes) -> bytes:
    """HTTP chunked transfer framing of a payload."""
    parts = (payload[i : i + CHUNK] for i in range(0, len(payload), CHUNK))
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a chunked body; ValueError if the framing is broken."""
    out, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        at = end + 2 + size
        if size == 0:
            return b"".join(out)
        if size < 0 or body[at : at + 2] != b"\r\n":
            raise ValueError("chunk without end")
        out.append(body[end + 2 : at])
        at += 2


def _record(fields: dict[str, object], block: bytes) -> bytes:
    head = "".join(f"{k}: {v}\r\n" for k, v in (fields | {"Content-Length": len(block)}).items() if v is not None)
    return START + head.encode() + b"\r\n" + block


def page_records(name: str, url: str | None, payload: bytes, digest: str, refers_to: str | None) -> Iterator[bytes]:
    """The records of one page: a revisit, or a response in as many segments as it needs."""
    uri = "".join((url or "").split()) or None
    common = {"WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": uri, "WARC-Payload-Digest": f"sha1:{digest}"}
    http = "Content-Type", "application/http;msgtype=response"
    if refers_to is not None:
        block = b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(payload)
        yield _record({"WARC-Type": "revisit", "WARC-Record-ID": f"<{name}>", **common, "WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": REVISIT, http[0]: http[1]}, block)
        return
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    parts = [block[i : i + SEGMENT] for i in range(0, len(block), SEGMENT)]
    first = {"WARC-Segment-Number": 1} if len(parts) > 1 else {}
    yield _record({"WARC-Type": "response", "WARC-Record-ID": f"<{name}>", **common, http[0]: http[1], **first}, parts[0])
    for number, part in enumerate(parts[1:], 2):
        total = len(block) if number == len(parts) else None
        fields = {"WARC-Type": "continuation", "WARC-Record-ID": f"<{name}.{number}>", "WARC-Date": common["WARC-Date"], "WARC-Segment-Origin-ID": f"<{name}>"}
        yield _record(fields | {"WARC-Segment-Number": number, "WARC-Segment-Total-Length": total}, part)


def write_archives(pages: DataFrame, path: str) -> None:
    """Write ``pages(page_id, url, html)`` as gzipped WARC files, one per task, through Spark's own writer.

    Of pages with equal payloads those with the smallest page_id are stored, and the others become
    revisit records that refer to it. Null html is an empty payload. Record ids are ``urn:page:`` with
    the page_id and a row number, so repeated rows stay apart.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    marked = pages.select("page_id", "url", html.alias("payload"), sha1_base32(html).alias("digest"))
    firsts = marked.groupBy("digest").agg(F.min("page_id").alias("first_id"))
    joined = marked.join(firsts, "digest").withColumn("row", F.monotonically_increasing_id())

    def run(rows: Iterator[tuple]) -> Iterable[tuple]:
        for page_id, url, payload, digest, first_id, row in rows:
            refers_to = None if page_id == first_id else f"urn:page:{first_id}"
            for record in page_records(f"urn:page:{'' if page_id is None else page_id}:{row}", url, payload, digest, refers_to):
                yield (record,)

    records = map_rows(joined.select("page_id", "url", "payload", "digest", "first_id", "row"), run, "record binary", 64)
    records.select(F.col("record").cast("string")).write.option("lineSep", GAP.decode()).option("compression", "gzip").text(path)


def parse(record: bytes) -> tuple[dict[str, str], bytes, int]:
    """Header fields in lower case, the block as far as it goes, and the bytes it lacks."""
    head, _, block = record.removeprefix(START).partition(GAP)
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n"))
    fields = {name.strip().lower(): value.strip() for name, _, value in lines}
    size = int(fields.get("content-length") or 0)
    return fields, block[:size], size - len(block)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of gzipped archives, one row each, continuation records under their origin's id.

    Spark's text reader streams the files piece by piece, with a record's first line as the separator. That
    line must not begin with line breaks: they may follow others, and the reader can then miss it. A payload
    may itself hold such a line; the record then lacks bytes by its Content-Length, and the next piece of
    the file is put back.
    """

    def run(rows: Iterator[tuple]) -> Iterable[tuple]:
        held, file = b"", None
        for name, piece in rows:
            if not held and not piece:
                continue  # before a file's first record
            held = held + START + piece if held and name == file else piece
            file = name
            fields, block, lacks = parse(held)
            if lacks > 0:
                continue
            held = b""
            origin = fields.get("warc-segment-origin-id") or fields.get("warc-record-id", "")
            segment, total = (int(fields[k]) if k in fields else None for k in ("warc-segment-number", "warc-segment-total-length"))
            refers_to = fields.get("warc-refers-to")
            yield origin.strip("<>"), fields.get("warc-type"), segment or 1, total, refers_to and refers_to.strip("<>"), fields.get("warc-payload-digest"), block

    text = spark.read.option("lineSep", START.decode()).text(path)
    pieces = text.select("_metadata.file_path", F.col("value").cast("binary"))
    schema = "record_id string, record_type string, segment int, total long, refers_to string, digest string, block binary"
    return map_rows(pieces, run, schema, 64)


def reassemble(records: DataFrame) -> DataFrame:
    """Whole captures from records: (record_id, record_type, refers_to, digest, payload, payload_bytes).

    Segments are joined in the order of their numbers. If one is missing or repeated, if the length is
    not the stated total, or if the chunked framing is broken, payload and payload_bytes are null. A
    revisit has no payload, but the length that its HTTP header states.
    """
    segment = F.struct("segment", "total", "record_type", "refers_to", "digest", "block")
    grouped = records.groupBy("record_id").agg(F.array_sort(F.collect_list(segment)).alias("s"))
    first = F.col("s")[0]
    columns = ["record_id", *(first[c].alias(c) for c in ("record_type", "refers_to", "digest")), F.col("s.segment"), F.array_max("s.total").alias("total"), F.col("s.block")]

    def run(rows: Iterator[tuple]) -> Iterable[tuple]:
        for record_id, kind, refers_to, digest, numbers, total, blocks in rows:
            whole = b"".join(blocks)
            complete = numbers == [*range(1, len(numbers) + 1)] and (total is None if len(numbers) == 1 else total == len(whole))
            yield record_id, kind, refers_to, digest, *(_payload(whole, kind == "revisit") if complete else (None, None))

    return map_rows(grouped.select(*columns), run, "record_id string, record_type string, refers_to string, digest string, payload binary, payload_bytes long", 64)


def _payload(message: bytes, revisit: bool) -> tuple[bytes | None, int | None]:
    head, _, body = message.partition(GAP)
    fields = dict(line.lower().split(b": ", 1) for line in head.split(b"\r\n")[1:] if b": " in line)
    try:
        if revisit:
            return None, int(fields[b"content-length"]) if b"content-length" in fields else None
        payload = unchunked(body) if fields.get(b"transfer-encoding") == b"chunked" else body
    except ValueError:
        return None, None
    return payload, len(payload)


def archived_pages(pages: DataFrame) -> DataFrame:
    """Archive ``pages(page_id, url, html)`` and read them back: one row per page.

    Returns page_id, payload_bytes, payload_digest (of the payload read back; a revisit's own record
    states it), record_type and refers_to, the page_id that a revisit refers to.
    """
    spark = pages.sparkSession
    path = work_folder(spark, "warc")
    write_archives(pages, path)
    read = reassemble(read_records(spark, path))
    page = lambda c: F.split(c, ":")[2].try_cast("long")
    digest = F.coalesce(sha1_base32(F.col("payload")), F.regexp_replace("digest", "^sha1:", ""))
    return read.select(page("record_id").alias("page_id"), "payload_bytes", digest.alias("payload_digest"), "record_type", page("refers_to").alias("refers_to"))
