"""Archiving pages as Zstandard-compressed WARC files with a dictionary in each file.

Each task trains a dictionary on the first records it archives and writes it in
a skippable frame at the head of its files; every record is a frame of its own,
so one can be read at its offset. A page whose payload equals that of another
page with a higher id is archived as a revisit of that page. Files get unique
names and are listed only when their task has succeeded, so repeated tasks
don't count twice.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.columns import staged
from wayfarer.sources.store import run_folder

# Of the dictionary frame in .warc.zst files.
DICTIONARY_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
# What a task holds back to train on, and where it begins a new file.
TRAINING_BYTES, TRAINING_RECORDS, FILE_BYTES = 2 << 20, 1_000, 256 << 20
MIN_REVISIT_BYTES = 1000
RECORD_FIELDS = (
    "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, file string, offset long")


def with_revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """``page_id``, ``url``, ``html``, ``digest`` (SHA-1), ``n_bytes`` and ``refers_to`` for every row of ``pages``.

    ``refers_to`` is the highest page id with the same payload of at least
    ``min_bytes`` bytes, null for that page itself and for smaller payloads.
    Rows that repeat the highest id refer to none either. A null id comes after
    all others. Null html is empty.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"),
        F.sha1(html.cast("binary")).alias("digest"), F.octet_length(html).cast("long").alias("n_bytes"))
    # Only payloads that occur more than once are joined back.
    repeated = rows.where(F.col("n_bytes") >= min_bytes).groupBy(
        F.col("digest").alias("_digest"), F.col("n_bytes").alias("_n")).agg(
        F.max("page_id").alias("_last"), F.count("*").alias("_copies")).where("_copies > 1").drop("_copies")
    joined = rows.join(repeated, (F.col("digest") == F.col("_digest")) & (F.col("n_bytes") == F.col("_n")), "left")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("_last")), F.col("_last"))
    return joined.select("page_id", "url", "html", "digest", "n_bytes", refers.alias("refers_to"))


def record(page: dict) -> bytes:
    """One WARC record, with the payload left out of a revisit."""
    revisit = page["refers_to"] is not None
    payload = b"" if revisit else page["html"].encode("utf-8", "surrogatepass")
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % page["n_bytes"]
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    # Line ends can't be part of a header's value.
    target = (page["url"] or "").replace("\r", "%0D").replace("\n", "%0A")
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": name(page["page_id"]),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": target,
        "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
    }
    if revisit:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = name(page["refers_to"])
    fields["Content-Length"] = str(len(http) + len(payload))
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode("utf-8", "surrogatepass")
    return b"WARC/1.1\r\n" + head + b"\r\n" + http + payload + b"\r\n\r\n"


def parse(raw: bytes) -> dict:
    """The fields of ``RECORD_FIELDS`` of one record, with the digest of the payload as it was read."""
    head, _, block = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda key: int(v) if (v := fields[key][len("<urn:page:"):-1]) else None
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "page_id": number("WARC-Record-ID"),
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To") if revisit else None,
        "payload_bytes": int(http.rsplit(b": ", 1)[1]) if revisit else len(payload),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else hashlib.sha1(payload).hexdigest(),
    }


def _file_system(folder: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (pafs.LocalFileSystem(), folder)


def _dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary, or none if there are too few records to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Archive the rows of :func:`with_revisits` under ``folder``; one row per file: ``file``, ``n_records``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _file_system(folder)
        system.create_dir(root, recursive=True)
        records = (record(row) for batch in batches for part in range(0, batch.num_rows, 100)
                   for row in batch.slice(part, 100).to_pylist())
        waiting, size = [], 0
        for raw in records:
            waiting.append(raw)
            size += len(raw)
            if size >= TRAINING_BYTES or len(waiting) >= TRAINING_RECORDS:
                break
        trained = _dictionary(waiting) if waiting else b""
        packer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(trained) if trained else None)

        def pending() -> Iterator[bytes]:
            while waiting:
                yield waiting.pop(0)
            yield from records

        out, name, count, written = None, "", 0, 0
        for raw in pending():
            if out is None:
                name, count, written = f"{root}/{uuid.uuid4().hex}.warc.zst", 0, 0
                out = system.open_output_stream(name, compression=None)
                if trained:
                    out.write(struct.pack("<II", DICTIONARY_MAGIC, len(trained)) + trained)
            frame = packer.compress(raw)
            out.write(frame)
            count, written = count + 1, written + len(frame)
            if written >= FILE_BYTES:
                out.close()
                out = None
                yield pa.RecordBatch.from_pydict({"file": [name], "n_records": [count]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [name], "n_records": [count]})

    # Written out at once: reading the list again must not archive again.
    return staged(pages.mapInArrow(run, "file string, n_records long"), "warc-files")


def read_archives(files: DataFrame, folder: str) -> DataFrame:
    """The records (``RECORD_FIELDS``) of all archives in column ``file``, read one frame at a time."""
    def records(system: pafs.FileSystem, name: str) -> Iterator[dict]:
        with system.open_input_file(name) as source:
            head = source.read(8)
            dictionary, offset = None, 0
            if len(head) == 8 and struct.unpack("<I", head[:4])[0] == DICTIONARY_MAGIC:
                length = struct.unpack("<I", head[4:])[0]
                dictionary, offset = zstandard.ZstdCompressionDict(source.read(length)), 8 + length
            source.seek(offset)
            unpacker, data = zstandard.ZstdDecompressor(dict_data=dictionary), b""
            while True:
                frame, raw = unpacker.decompressobj(), []
                start = offset
                while not frame.eof:
                    data = data or source.read(1 << 20)
                    if not data:
                        if raw or offset != start:
                            raise ValueError(f"{name} ends within a record")
                        return
                    raw.append(frame.decompress(data))
                    offset += len(data) - len(frame.unused_data)
                    data = frame.unused_data
                yield parse(b"".join(raw)) | {"file": name, "offset": start}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = _file_system(folder)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows = []
                for row in records(system, name):
                    rows.append(row)
                    if len(rows) == 5000:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)

    whole, text = pa.int64(), pa.string()
    schema = pa.schema([("page_id", whole), ("record_type", text), ("refers_to", whole), ("payload_bytes", whole),
                        ("payload_digest", text), ("file", text), ("offset", whole)])
    return files.select("file").repartition(max(1, files.count())).mapInArrow(run, RECORD_FIELDS)


def archive(spark: SparkSession, pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write all ``pages`` (``page_id``, ``url``, ``html``) and return the records as read back.

    Archives go to ``folder``, by default a new one in the session's shared folder.
    """
    folder = folder or run_folder(spark, "warc")
    return read_archives(write_archives(with_revisits(pages), folder), folder)
