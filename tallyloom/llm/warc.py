"""Write pages to WARC archives and read them back.

Records go by id into shards whose borders depend on the ids alone, and each
shard rolls to a new file once enough compressed bytes are in it.  Headers hold
nothing that changes between runs, so a shard written twice, by a retried or a
speculative task or by another run, is the same file byte for byte.  A file is
written under a temporary name and renamed when it is complete; the manifest,
which Spark commits last, lists the files that make up the archive, and readers
open no others.

A payload that several records share is stored once: the record with the
smallest id is a ``response``, the others are ``revisit`` records naming it.
"""

from __future__ import annotations

import gzip
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from hashlib import sha1

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Uncompressed payload per shard, and compressed bytes after which a file is complete.
# Pages shrink to about half or less, so a full shard has one or two files.
SHARD_BYTES = 128 << 20
FILE_BYTES = 32 << 20
# Compressed bytes that a task reads, at least a file; small archives are read file by file.
READ_BYTES, FILES_READ_ALONE = 128 << 20, 1000
# Ids looked at per shard to place its borders.
BORDER_IDS = 64

MANIFEST = "file string, shard int, records long, bytes long, sha1 string"
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_digest string, "
           "payload_bytes long, payload binary")
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(content: bytes) -> str:
    return b32encode(sha1(content).digest()).decode()


def record_uri(page_id: int | None) -> str:
    """The record id of a page: the same in every run."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'page {page_id}')}>"


def shared_files(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system and path of a folder that all executors reach (file:, hdfs:, s3: ...)."""
    return pyarrow.fs.FileSystem.from_uri(folder.replace("s3a://", "s3://") if ":/" in folder else f"file://{folder}")


def _one_line(text: str | None) -> str:
    return " ".join((text or "").split())


def record_bytes(row: dict, date: str) -> bytes:
    """One WARC record: headers with length and digests made anew, then the payload.

    Our own ``WARC-X-Page-ID`` carries the integer id.  A revisit has no
    payload but keeps the payload's digest and length.
    """
    payload = row["payload"] or b""
    first = row["first_id"]
    block = b"" if first is not None else payload
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if first is not None else 'response'}",
        f"WARC-Record-ID: {record_uri(row['page_id'])}",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {_one_line(row['url'])}",
        f"WARC-Payload-Digest: sha1:{base32_sha1(payload)}",
        f"WARC-Block-Digest: sha1:{base32_sha1(block)}",
        f"WARC-X-Page-ID: {'' if row['page_id'] is None else row['page_id']}",
        f"WARC-X-Payload-Length: {len(payload)}",
        "Content-Type: text/html; charset=utf-8",
        f"Content-Length: {len(block)}",
    ]
    if first is not None:
        headers += [f"WARC-Refers-To: {record_uri(first)}", f"WARC-X-Refers-To-Page-ID: {first}", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def shard_borders(ids: DataFrame, shards: int, total: int) -> list[int]:
    """Ids at which new shards begin, from a sample drawn by the ids' hashes.

    The same ids give the same borders however Spark splits the rows; at most
    some ``BORDER_IDS`` ids per shard reach the driver.
    """
    if shards < 2:
        return []
    step = max(1, total // (shards * BORDER_IDS))
    drawn = ids.where(F.pmod(F.xxhash64("page_id"), F.lit(step)) == 0).distinct().orderBy("page_id")
    sample = [row[0] for row in drawn.collect() if row[0] is not None]
    return sorted({sample[i * len(sample) // shards] for i in range(1, shards)}) if sample else []


def write_warc(pages: DataFrame, folder: str, date: datetime = datetime(2000, 1, 1, tzinfo=UTC), revisit_bytes: int = 0,
               shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to gzipped WARC files in ``folder``.

    ``folder`` must not hold an archive yet.  Returns the manifest, also kept there.  Null html is an empty
    payload, null urls are empty.  Payloads shorter than ``revisit_bytes`` are
    never shared.  Rows that repeat both id and payload are each written as
    that id's record.  Every record carries ``date``.
    """
    spark = pages.sparkSession
    records = pages.select(F.col("page_id").cast("long"), "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    slim = records.select("page_id", F.sha1("payload").alias("digest"), F.length("payload").alias("size"))
    total, size = slim.agg(F.count("*"), F.sum("size")).first()
    borders = shard_borders(slim.select("page_id"), max(1, -(-(size or 0) // shard_bytes)), total)

    sharing = slim.where(F.col("size") >= revisit_bytes).select("page_id", "digest")
    firsts = (sharing.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    # Who revisits whom travels as rows of its own, sorted in just before the record it is about.
    revisits = sharing.join(firsts, "digest").where("page_id > first_id").distinct()
    marked = records.withColumns({"digest": F.sha1("payload"), "first_id": F.lit(None).cast("long"), "is_record": F.lit(True)})
    both = marked.unionByName(revisits.withColumn("is_record", F.lit(False)), allowMissingColumns=True)

    @F.pandas_udf("int")
    def shard(page_ids: pd.Series) -> pd.Series:
        places = np.searchsorted(np.array(borders, np.int64), page_ids.fillna(-(2**63)).to_numpy(np.int64), side="right")
        return pd.Series(places)

    ordered = (both.withColumn("shard", shard("page_id"))
               .repartitionById(len(borders) + 1, F.col("shard"))
               .sortWithinPartitions("shard", "page_id", "digest", "is_record", "url"))
    stamp = date.strftime("%Y-%m-%dT%H:%M:%SZ")

    schema = pa.schema([("file", pa.string()), ("shard", pa.int32()), ("records", pa.int64()), ("bytes", pa.int64()),
                        ("sha1", pa.string())])

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = shared_files(folder)
        files.create_dir(base, recursive=True)
        for line in _write_files(_page_rows(batches), files, base, stamp, file_bytes):
            yield pa.RecordBatch.from_pylist([line], schema=schema)

    manifest = ordered.mapInArrow(write, MANIFEST)
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def _page_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Records in order, each with the ``first_id`` that the row before it announced."""
    revisit: tuple = ()
    for batch in batches:
        for at in range(0, batch.num_rows, 200):
            for row in batch.slice(at, 200).to_pylist():
                key = (row["page_id"], row["digest"])
                if not row["is_record"]:
                    revisit = (key, row["first_id"])
                    continue
                row["first_id"] = revisit[1] if revisit and revisit[0] == key else None
                yield row


def _write_files(rows: Iterator[dict], files: pyarrow.fs.FileSystem, base: str, stamp: str, file_bytes: int) -> Iterator[dict]:
    """Write each shard's records, a gzip member each; yield a manifest line per finished file."""
    shard, number, out, temporary = None, 0, None, ""

    def finish() -> dict:
        out.close()
        name = f"shard-{shard:06d}-{number:05d}.warc.gz"
        files.move(temporary, f"{base}/{name}")
        return {"file": name, "shard": shard, "records": records, "bytes": written, "sha1": digest.hexdigest()}

    for row in rows:
        if out and (row["shard"] != shard or written >= file_bytes):
            yield finish()
            out, number = None, number + 1
        if row["shard"] != shard:
            shard, number = row["shard"], 0
        if not out:
            temporary = f"{base}/.unfinished-{uuid.uuid4().hex}"
            out, records, written, digest = files.open_output_stream(temporary, compression=None), 0, 0, sha1()
        member = gzip.compress(record_bytes(row, stamp), 6, mtime=0)
        out.write(member)
        digest.update(member)
        records, written = records + 1, written + len(member)
    if out:
        yield finish()


def _members(stream: pa.NativeFile) -> Iterator[bytes]:
    """The uncompressed gzip members of a file, one after the other."""
    rest = b""
    while True:
        unpack, content = zlib.decompressobj(wbits=31), []
        while not unpack.eof:
            rest = rest or stream.read(1 << 20)
            if not rest:
                if content:
                    raise ValueError("the file ends inside a record")
                return
            content.append(unpack.decompress(rest))
            rest = b"" if not unpack.eof else unpack.unused_data
        yield b"".join(content)


def parse_record(member: bytes) -> dict:
    """The record of a gzip member, its digests and lengths checked against its content."""
    head, _, rest = member.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = {name.lower(): value for name, _, value in (line.partition(": ") for line in lines)}
    block = rest[:int(fields["content-length"])]
    if not version.startswith("WARC/") or rest[len(block):] != b"\r\n\r\n":
        raise ValueError("not a whole WARC record")
    if fields["warc-block-digest"] != f"sha1:{base32_sha1(block)}":
        raise ValueError(f"record {fields['warc-record-id']} is damaged")
    refers_to = fields.get("warc-x-refers-to-page-id")
    return {
        "page_id": int(fields["warc-x-page-id"]) if fields["warc-x-page-id"] else None,
        "url": fields["warc-target-uri"],
        "record_type": fields["warc-type"],
        "refers_to": int(refers_to) if refers_to else None,
        "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:"),
        "payload_bytes": int(fields["warc-x-payload-length"]),
        "payload": None if refers_to else block,
    }


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """All records of an archive that ``write_warc`` made, a revisit's payload being null."""
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = shared_files(folder)
        schema = pa.schema([
            ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
            ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()),
        ])
        for batch in batches:
            for name in batch.column("file").to_pylist():
                kept, size = [], 0
                with files.open_input_stream(f"{base}/{name}", compression=None) as stream:
                    for member in _members(stream):
                        kept.append(parse_record(member))
                        size += len(member)
                        if size > 16 << 20:
                            yield pa.RecordBatch.from_pylist(kept, schema=schema)
                            kept, size = [], 0
                if kept:
                    yield pa.RecordBatch.from_pylist(kept, schema=schema)

    count, size = manifest.agg(F.count("*"), F.coalesce(F.sum("bytes"), F.lit(0))).first()
    # An explicit number, as names alone are so few bytes that Spark would put them into one task.
    tasks = max(1, min(count, FILES_READ_ALONE), -(-size // READ_BYTES))
    return manifest.select("file").repartitionByRange(tasks, "file").mapInArrow(read, RECORDS)
