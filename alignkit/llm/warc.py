"""Web archives with a merged capture index.

Pages become WARC records, each a gzip member of its own, in one or more archives per task.
Pages with equal payloads are stored once: the page with the largest id is the response,
the others are revisits that refer to it.  Small payloads are always stored.

Reading an archive gives its captures sorted by URL key and time: a run.  The index of all
archives is an external merge: the runs are cut into key ranges, and each range's slices of
the runs go through a loser tree, which gives the capture histories of all URLs in order.

A null payload is empty.  A null URL has no target line and sorts first.  Pages that repeat
both the largest id and the payload are all responses.  Extra columns play no part.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alignkit.llm.files import attempt_name, filesystem, new_file, written
from alignkit.session import new_output_dir

ARCHIVE_BYTES = 1 << 30  # a task starts a new archive beyond this size,
ARCHIVE_RECORDS = 100_000  # or this many records, which one task sorts in memory
CAPTURE = ("url_key string, captured_at string, page_id long, record_type string, refers_to long, "
           "payload_bytes long, payload_digest string, archive string, offset long, length long")


def url_key(url: str) -> str:
    """The URL with its host reversed, so that captures of one site sort together:
    https://www.example.org/a becomes org,example)/a."""
    host, slash, path = re.sub(r"^[a-zA-Z][\w+.-]*://", "", url).partition("/")
    name, _, port = host.rpartition("@")[2].lower().partition(":")
    labels = [x for x in name.removeprefix("www.").split(".") if x]
    return ",".join(reversed(labels)) + (f":{port}" if port not in ("", "80", "443") else "") + ")/" + path


def record(page: dict) -> bytes:
    """The WARC record of one page.  A revisit holds the response's head without the body."""
    head = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {page['payload_bytes']}\r\n\r\n").encode()
    revisit = page["record_type"] == "revisit"
    block = head if revisit else head + (page["payload"] or "").encode()
    page_id = "" if page["page_id"] is None else page["page_id"]
    lines = ["WARC/1.1", f"WARC-Type: {page['record_type']}", f"WARC-Record-ID: <urn:page:{page_id}>",
             f"WARC-Date: {page['captured_at']}", f"WARC-Payload-Digest: sha1:{page['payload_digest']}"]
    if page["url"] is not None:
        lines.append(f"WARC-Target-URI: {quote(page['url'], safe=':/?#[]@!$&()*+,;=%~' + chr(39))}")
    if revisit:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <urn:page:{page['refers_to']}>"]
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def plan_records(pages: DataFrame, least_bytes: int = 1000, captured_at: str = "1970-01-01T00:00:00Z",
                 id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                 time_col: str | None = None) -> DataFrame:
    """Each page with its payload's size and SHA-1, and whether it is stored or refers to
    another.  Pages without a time column were all captured at `captured_at`."""
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    rows = pages.select(
        F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), payload.alias("payload"),
        (F.date_format(time_col, "yyyy-MM-dd'T'HH:mm:ss'Z'") if time_col else F.lit(captured_at)).alias("captured_at"),
        F.octet_length(payload).cast("long").alias("payload_bytes"), F.sha1(payload).alias("payload_digest"))
    # Copies are counted where they are read, so a page with very many copies is a few rows.
    stored = (rows.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest")
              .agg(F.max("page_id").alias("stored"), F.count(F.lit(1)).alias("copies"))
              .where("copies > 1").select("payload_digest", "stored"))
    revisits = F.col("stored").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("stored"))
    return (rows.join(stored.hint("shuffle_hash"), "payload_digest", "left")
            .withColumn("record_type", F.when(revisits, "revisit").otherwise("response"))
            .withColumn("refers_to", F.when(revisits, F.col("stored"))).drop("stored"))


def write_archives(records: DataFrame, folder: str | None = None) -> DataFrame:
    """Write the planned records; returns the archives: archive, records."""
    folder = folder or new_output_dir(records.sparkSession, "archives")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = ({k: v.as_py() for k, v in zip(batch.schema.names, row, strict=True)}
                 for batch in batches for row in zip(*batch.columns, strict=True))
        page = next(pages, None)
        while page is not None:
            name, size, count = attempt_name(folder, ".warc.gz"), 0, 0
            with new_file(name) as out:
                while page is not None and size < ARCHIVE_BYTES and count < ARCHIVE_RECORDS:
                    member = zlib.compressobj(6, wbits=31)
                    data = member.compress(record(page)) + member.flush()
                    out.write(data)
                    size, count, page = size + len(data), count + 1, next(pages, None)
            yield pa.RecordBatch.from_pylist([{"archive": name, "records": count}])

    return written(records.mapInArrow(write, "archive string, records long"), "archive-list")


def members(stream: BinaryIO, chunk: int = 1 << 20) -> Iterator[tuple[int, int, bytes]]:
    """(offset, length, content) of every gzip member."""
    start, data = 0, stream.read(chunk)
    while data:
        unzip, content, length = zlib.decompressobj(wbits=31), [], 0
        while not unzip.eof:
            if not data and not (data := stream.read(chunk)):
                raise ValueError(f"the archive ends within the record at {start}")
            content.append(unzip.decompress(data))
            length += len(data) - len(unzip.unused_data)
            data = unzip.unused_data
        yield start, length, b"".join(content)
        start += length
        data = data or stream.read(chunk)


def parse(content: bytes) -> dict:
    """The capture that a record describes; a stored payload must match its digest."""
    head, _, block = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} doesn't match its digest")

    def page(field: str) -> int | None:
        found = re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(field, ""))
        return int(found[1]) if found else None

    uri = fields.get("WARC-Target-URI")
    return {"url_key": None if uri is None else url_key(uri), "captured_at": fields["WARC-Date"],
            "page_id": page("WARC-Record-ID"), "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"),
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "payload_digest": digest}


def capture_order(capture: dict) -> tuple:
    return capture["url_key"] or "", capture["captured_at"], capture["page_id"] or 0, capture["offset"]


def read_runs(archives: DataFrame) -> DataFrame:
    """The captures of each archive, sorted."""
    fields = [x.split()[0] for x in CAPTURE.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (x.as_py() for batch in batches for x in batch.column(0)):
            system, path = filesystem(name)
            with system.open_input_stream(path, compression=None) as stream:
                run = [parse(content) | {"archive": name, "offset": offset, "length": length}
                       for offset, length, content in members(stream)]
            run.sort(key=capture_order)
            for i in range(0, len(run), 10_000):
                yield pa.RecordBatch.from_pydict({f: [x[f] for x in run[i:i + 10_000]] for f in fields}, schema)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType
    schema = to_arrow_schema(StructType.fromDDL(CAPTURE))
    count = max(1, archives.count())
    return written(archives.select("archive").repartitionByRange(count, "archive").mapInArrow(read, CAPTURE), "runs")


class LoserTree:
    """Merges sorted runs: each inner node keeps the loser of its match, so the next item
    costs one comparison per level on the path of the run that won."""

    def __init__(self, runs: list[list[tuple]]):
        self.runs, self.next = runs, [0] * len(runs)
        self.heads = [run[0] if run else None for run in runs]
        self.losers = [-1] * len(runs)
        winners = [-1] * len(runs) + list(range(len(runs)))
        for node in range(len(runs) - 1, 0, -1):
            a, b = winners[2 * node], winners[2 * node + 1]
            winners[node], self.losers[node] = (a, b) if self._before(a, b) else (b, a)
        self.winner = winners[1] if len(runs) > 1 else 0

    def _before(self, a: int, b: int) -> bool:
        first, second = self.heads[a], self.heads[b]
        return second is None or first is not None and first <= second

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and self.heads[self.winner] is not None:
            run = self.winner
            yield self.heads[run]
            self.next[run] += 1
            self.heads[run] = self.runs[run][self.next[run]] if self.next[run] < len(self.runs[run]) else None
            node = (run + len(self.runs)) // 2
            while node:
                if self._before(self.losers[node], run):
                    run, self.losers[node] = self.losers[node], run
                node //= 2
            self.winner = run


def merge_runs(runs: DataFrame, per_task: int = 500_000) -> DataFrame:
    """All captures in order of URL key and time: by `range`, then by `place` within it."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, schema) if (batches := list(batches)) else None
        if rows is None:
            return
        slices: dict[str, list[tuple]] = {}
        keys = zip(*(rows.column(c).to_pylist() for c in ("archive", "url_key", "captured_at", "page_id", "offset")),
                   strict=True)
        for i, (archive, key, time, page_id, offset) in enumerate(keys):
            slices.setdefault(archive, []).append((key or "", time, page_id or 0, archive, offset, i))
        order = [x[-1] for x in LoserTree(list(slices.values()))]
        merged = rows.take(pa.array(order, pa.int64()))
        merged = merged.append_column("range", pa.array([TaskContext.get().partitionId()] * len(order), pa.int32()))
        yield from merged.append_column("place", pa.array(range(len(order)), pa.int64())).to_batches(10_000)

    from pyspark.sql.pandas.types import to_arrow_schema
    schema = to_arrow_schema(runs.schema)
    tasks = max(runs.sparkSession.sparkContext.defaultParallelism, runs.count() // per_task + 1)
    keys = [F.coalesce("url_key", F.lit("")), F.col("captured_at"), F.coalesce("page_id", F.lit(0)), F.col("archive"), F.col("offset")]
    return (runs.repartitionByRange(tasks, *keys).sortWithinPartitions("archive", *keys[:3], "offset")
            .mapInArrow(merge, f"{CAPTURE}, range int, place long"))
