"""Web archives (WARC 1.1) of pages, compressed by record with a dictionary of their own.

Each archive is a Zstandard file that begins with a skippable frame. It holds
a dictionary built from the archive's own records, since single web pages are
too short to compress well alone. A frame for every record follows, so a
reader can start at any of them.

Pages with the same long payload are archived once. The others refer to that
record and hold only its digest and length.
"""

from __future__ import annotations

import base64
import io
import re
import uuid
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from hashlib import sha1

import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import checkpoint_dir, stored
from tillroll.sources.tables import read_table

#: Marks the skippable frame that holds an archive's dictionary.
DICTIONARY_FRAME = 0x184D2A5D
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "archive string, records long, bytes long"
RECORDS = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"


def opened(path: str, mode: str) -> pa.NativeFile:
    """Opens a file for reading ("r") or writing ("w") in a task, on whatever file system the path names."""
    local = re.sub(r"^file:/+", "/", path)
    files, plain = (pafs.LocalFileSystem(), local) if local.startswith("/") else pafs.FileSystem.from_uri(path)
    if mode == "r":
        return files.open_input_stream(plain, compression=None)
    files.create_dir(plain.rpartition("/")[0], recursive=True)
    return files.open_output_stream(plain, compression=None)


def _record(kind: str, fields: list[tuple[str, object]], content: bytes) -> bytes:
    """One record; fields without a value are left out."""
    head = [("WARC-Type", kind), *((n, v) for n, v in fields if v is not None), ("Content-Length", len(content))]
    return b"WARC/1.1\r\n" + "".join(f"{n}: {v}\r\n" for n, v in head).encode() + b"\r\n" + content + b"\r\n\r\n"


def _record_id(archive: str, row: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive}#{row}')}>"


def page_record(page: dict, folder: str, date: str) -> bytes:
    """A page as ``response`` record with its payload or, if it has ``same``, the page that holds it, as ``revisit``."""
    payload, same = page["payload"], page["same"]
    url = page["url"] and re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", page["url"])
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = [
        ("WARC-Record-ID", _record_id(folder, page["row"])),
        ("WARC-Date", date),
        ("WARC-Target-URI", url),
        ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(page["digest"])).decode()),
        ("Content-Type", "application/http; msgtype=response"),
        ("Page-ID", page["page_id"]),
    ]
    if same is None:
        return _record("response", fields, http + payload)
    fields += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", _record_id(folder, same["row"])), ("Refers-To-Page-ID", same["page_id"])]
    return _record("revisit", fields, http)


def dictionary_of(records: list[bytes], size: int = 100_000, sample: int = 8_000_000) -> zstandard.ZstdCompressionDict | None:
    """A dictionary built from up to ``sample`` bytes of records spread over all; None if there is too little to learn from."""
    step = sum(map(len, records)) // sample + 1
    chosen = records[::step]
    size = min(size, sum(map(len, chosen)) // 10)
    try:
        return zstandard.train_dictionary(size, chosen, k=512, d=8)
    except zstandard.ZstdError:
        return None


def write_archive(path: str, records: list[bytes], level: int = 9) -> int:
    """Writes one archive and returns its size in bytes."""
    learned = dictionary_of(records)
    to_frame = zstandard.ZstdCompressor(level=level, dict_data=learned, write_checksum=True)
    with opened(path, "w") as out:
        if learned:
            raw = learned.as_bytes()
            out.write(DICTIONARY_FRAME.to_bytes(4, "little") + len(raw).to_bytes(4, "little") + raw)
        for record in records:
            out.write(to_frame.compress(record))
        return out.tell()


def with_copies(rows: DataFrame, least: int) -> DataFrame:
    """Adds ``same``: of rows with equal payloads of ``least`` bytes or more, the one with the largest page_id, to all others.

    Ties go to the larger ``row``, and null ids come last. Copies are first
    compared within parts of their group, so that no task gets a large group whole.
    """
    rows = rows.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(64)))
    parts = rows.where(F.col("size") >= least).groupBy("digest", "part").agg(F.max(F.struct("page_id", "row")).alias("last"), F.count("*").alias("n"))
    groups = parts.groupBy("digest").agg(F.max("last").alias("same"), F.sum("n").alias("n")).where("n > 1").drop("n")
    same = F.when(F.col("same.row") != F.col("row"), F.col("same"))
    return rows.join(parts.select("digest", "part").join(groups, "digest"), ["digest", "part"], "left").withColumn("same", same)


def write_archives(pages: DataFrame, folder: str, least: int = 1000, size: int = 32_000_000, date: datetime | None = None) -> DataFrame:
    """Archives pages below ``folder`` and returns the archives: archive (its path), records, bytes.

    ``pages`` has page_id, url and html; other columns are ignored. Every row
    becomes one record, whatever its id. A null html is empty, a null url is left out. Of equal
    payloads of ``least`` bytes or more, only that with the largest page_id is
    stored. An archive holds about ``size`` bytes of records before
    compression; one with a handful of short records has no dictionary. A task
    that runs again writes new files, and only the files returned here belong to the result.
    """
    written_at = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = stored(
        pages.select(F.monotonically_increasing_id().alias("row"), F.col("page_id").cast("long"), "url", payload.alias("payload"))
        .withColumns({"digest": F.sha1("payload"), "size": F.octet_length("payload")}),
        compression="zstd",
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finish() -> pa.RecordBatch:
            name = uuid.uuid4()
            path, fields = f"{folder}/{name.hex}.warc.zst", [("WARC-Record-ID", f"<{name.urn}>"), ("WARC-Date", written_at), ("Content-Type", "application/warc-fields")]
            info = _record("warcinfo", fields, b"format: WARC File Format 1.1\r\n")
            return pa.RecordBatch.from_pydict({"archive": [path], "records": [len(held)], "bytes": [write_archive(path, [info, *held])]})

        held, total = [], 0
        for batch in batches:
            for at in range(batch.num_rows):
                held.append(page_record(batch.slice(at, 1).to_pylist()[0], folder, written_at))
                total += len(held[-1])
                if total >= size:
                    yield finish()
                    held, total = [], 0
        if held:
            yield finish()

    return stored(with_copies(rows, least).select("row", "page_id", "url", "payload", "digest", "same").mapInArrow(write, MANIFEST))


def records_in(file: io.RawIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Fields and content of each record of an archive, with a dictionary in front or without."""
    start, learned = file.read(8), None
    if int.from_bytes(start[:4], "little") == DICTIONARY_FRAME:
        learned, start = zstandard.ZstdCompressionDict(file.read(int.from_bytes(start[4:], "little"))), b""
    rest = io.BytesIO(start + file.read())
    stream = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=learned).stream_reader(rest, read_across_frames=True))
    while stream.readline():
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        yield fields, stream.read(int(fields["Content-Length"]))
        stream.read(4)


def _page(fields: dict[str, str], content: bytes) -> dict:
    """A record as a row of RECORDS. A payload that doesn't match its digest raises ValueError."""
    http, _, payload = content.partition(b"\r\n\r\n")
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    whole = fields["WARC-Type"] == "response"
    if whole and sha1(payload).digest() != digest:
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    number: Callable[[str], int | None] = lambda name: int(fields[name]) if name in fields else None
    return {
        "page_id": number("Page-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "payload_digest": digest.hex(),
        "refers_to": number("Refers-To-Page-ID"), "payload": payload if whole else None,
    }


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """The pages in the archives that ``archive`` names, a row for each record.

    ``payload_bytes`` and ``payload_digest`` (hexadecimal SHA-1) are those of
    the whole payload, also for a ``revisit``, whose payload is null and lies
    in the record of page ``refers_to``. Without ``payloads``, all are null.
    """
    fields = [c for c in RECORDS.split(", ") if payloads or not c.startswith("payload binary")]
    names = [c.split()[0] for c in fields]
    schema = pa.schema([(n, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[t]) for n, t in map(str.split, fields)])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("archive").to_pylist():
                rows: list[dict] = []
                with opened(path, "r") as file:
                    for head, content in records_in(file):
                        if head["WARC-Type"] in ("response", "revisit"):
                            page = _page(head, content)
                            rows.append({n: page[n] for n in names})
                        if len(rows) == 500:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.select("archive").repartition(max(archives.count(), 1)).mapInArrow(read, ", ".join(fields))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archives the table's pages in the checkpoint folder and lists what the archives hold."""
    archives = write_archives(read_table(spark, root, "pages"), f"{checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}")
    return read_archives(archives, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
