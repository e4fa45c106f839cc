"""Web archives as seekable Zstandard bundles.

A bundle is a file of independent frames of WARC records.  A table of the frames'
sizes closes it, as a frame that other readers skip, so that one record can be read
without what comes before its frame."""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.sources.tables import qualified, read_table, work_root

SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
TASK_BYTES = 1 << 25
PLACES = "page_id long, file string, frame int, start long, length long"
PAGES = "page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, payload_digest string"


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
                written: str) -> bytes:
    """A response record with its payload, or a revisit that names the response."""
    revisit = refers_to is not None
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http if revisit else http + payload
    fields = [("WARC-Type", "revisit" if revisit else "response"),
              ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"), ("WARC-Date", written),
              ("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Type", "application/http;msgtype=response"),
              ("Content-Length", str(len(block)))]
    if url is not None:
        fields.append(("WARC-Target-URI", "".join(c if c.isprintable() else " " for c in url)))
    if revisit:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return head.encode("utf-8", "replace") + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Fields of a record.  A revisit's payload is None; its size is that which the
    response's HTTP header states."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    number = lambda urn: int(urn[10:-1]) if urn and urn[10:-1] else None
    revisit = fields["WARC-Type"] == "revisit"
    digest = fields["WARC-Payload-Digest"][5:]
    if not revisit and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
    return {"page_id": number(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"),
            "record_type": fields["WARC-Type"], "refers_to": number(fields.get("WARC-Refers-To")),
            "payload": None if revisit else payload, "payload_bytes": size, "payload_digest": digest}


class BundleWriter:
    """Appends records to a bundle and closes it with the table of its frames."""

    def __init__(self, out, frame_bytes: int):
        self.out, self.frame_bytes = out, frame_bytes
        self.packer = zstandard.ZstdCompressor(level=3)
        self.frames: list[tuple[int, int]] = []
        self.waiting: list[bytes] = []
        self.size = self.written = 0

    def add(self, record: bytes) -> tuple[int, int]:
        """Frame of the record and its start in that frame."""
        if self.waiting and self.size + len(record) > self.frame_bytes:
            self._flush()
        place = len(self.frames), self.size
        self.waiting.append(record)
        self.size += len(record)
        return place

    def _flush(self) -> None:
        packed = self.packer.compress(b"".join(self.waiting))
        self.out.write(packed)
        self.frames.append((len(packed), self.size))
        self.written += len(packed)
        self.waiting, self.size = [], 0

    def close(self) -> None:
        if self.waiting:
            self._flush()
        table = b"".join(struct.pack("<II", *frame) for frame in self.frames)
        footer = struct.pack("<IBI", len(self.frames), 0, SEEKABLE_MAGIC)
        self.out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table) + len(footer)) + table + footer)
        self.out.close()


def frame_table(file) -> list[tuple[int, int, int]]:
    """Start, packed size and full size of a bundle's frames, from its end."""
    size = file.size()
    file.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE_MAGIC:
        raise ValueError("not a seekable bundle")
    file.seek(size - 9 - 8 * count)
    table, at = [], 0
    for packed, full in struct.iter_unpack("<II", file.read(8 * count)):
        table.append((at, packed, full))
        at += packed
    return table


def read_frame(file, frame: tuple[int, int, int]) -> bytes:
    file.seek(frame[0])
    return zstandard.ZstdDecompressor().decompress(file.read(frame[1]), max_output_size=frame[2])


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder; without a scheme, it is on this machine."""
    return fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)


def write_bundles(pages: DataFrame, folder: str, frame_bytes: int = 1 << 20, bundle_bytes: int = 1 << 28) -> DataFrame:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``) to bundles in
    ``folder``, which all executors share, and return where each record is: ``file``,
    ``frame``, ``start`` and ``length`` in the unpacked frame.

    Of pages with equal payloads of at least 1000 bytes, the one with the largest id
    is written whole; the others refer to it.  Null html is an empty payload; null ids
    and urls are left out of their record; rows that repeat are written as often as
    they come.  The places are stored in ``folder`` too; files that a failed task left
    behind are in no place."""
    folder = qualified(pages.sparkSession, folder)
    written = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit("")).cast("binary")
    coded = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("payload"), F.sha1(html).alias("digest"))
    whole = (coded.where(F.octet_length("payload") >= 1000).groupBy("digest")
             .agg(F.max("page_id").alias("last"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    refers_to = F.when(F.col("page_id") != F.col("last"), F.col("last"))
    rows = coded.join(whole, "digest", "left").select("page_id", "url", "payload", "digest", refers_to.alias("refers_to"))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = _file_system(folder)
        bundle, name, places = None, "", []
        for batch in batches:
            for row in zip(*(column for column in batch.columns)):
                page_id, url, payload, digest, target = (v.as_py() for v in row)
                if bundle is None:
                    name = f"{uuid.uuid4().hex}.warc.zst"
                    bundle = BundleWriter(system.open_output_stream(f"{base}/{name}", compression=None), frame_bytes)
                record = warc_record(page_id, url, payload, digest, target, written)
                places.append((page_id, name, *bundle.add(record), len(record)))
                if bundle.written >= bundle_bytes:
                    bundle.close()
                    bundle = None
            if len(places) > 50_000:
                yield _batch(places, PLACES)
                places = []
        if bundle:
            bundle.close()
        if places:
            yield _batch(places, PLACES)

    system, base = _file_system(folder)
    system.create_dir(base, recursive=True)
    rows.mapInArrow(write, PLACES).write.parquet(f"{folder}/places")
    return pages.sparkSession.read.parquet(f"{folder}/places")


_TYPES = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [part.split() for part in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, _TYPES[kind]) for c, (_, kind) in zip(zip(*rows), fields)],
                                      [name for name, _ in fields])


def read_record(folder: str, file: str, frame: int, start: int, length: int) -> dict:
    """One record, by its place; only its frame is read."""
    system, base = _file_system(folder)
    with system.open_input_file(f"{base}/{file}") as f:
        return parse_record(read_frame(f, frame_table(f)[frame])[start:start + length])


def read_bundles(places: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """All records of the bundles in ``places``, one row each, checked against their
    digests.  Without payloads, that column is null."""
    folder = qualified(places.sparkSession, folder)

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = _file_system(folder)
        for batch in batches:
            for file, frame, starts in zip(*(c.to_pylist() for c in batch.columns)):
                with system.open_input_file(f"{base}/{file}") as f:
                    data = read_frame(f, frame_table(f)[frame])
                found = []
                for a, b in zip(starts, [*starts[1:], len(data)]):
                    record = parse_record(data[a:b])
                    if not with_payload:
                        record["payload"] = None
                    found.append(tuple(record.values()))
                yield _batch(found, PAGES)

    # Places are few bytes for much data, so the data's size sets the number of tasks.
    tasks = (places.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES + 1
    frames = (places.repartition(tasks, "file", "frame").groupBy("file", "frame")
              .agg(F.sort_array(F.collect_list("start")).alias("starts")))
    return frames.mapInArrow(parse, PAGES)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to an archive, then list the records read back from it."""
    folder = f"{work_root(spark)}/archived_pages/{uuid.uuid4().hex}"
    places = write_bundles(read_table(spark, tables_dir, "pages"), folder)
    records = read_bundles(places, folder, with_payload=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
