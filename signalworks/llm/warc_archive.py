"""WARC archives of web pages: a deterministic sharded writer and its reader.

Pages are dealt into shards by ranges of their id and written in order, one
compressed member per record. A file that reaches its compressed size is closed
and the next one begun. Files are written under temporary names and renamed when
complete, so a repeated task replaces its files with equal ones; a manifest is
written last, and readers open only what it lists.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalworks.operators.ordering import with_sums_before
from signalworks.operators.stored import stored
from signalworks.session import run_dir
from signalworks.sources.tables import read_table

RECORD = "urn:signalworks:page:"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: About what a record takes beside its payload.
RECORD_BYTES = 600


def digest_of(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One gzip member; a revisit keeps the HTTP header and leaves the payload to the record that it refers to."""
    block = HTTP.format(len(payload)).encode() + (payload if refers_to is None else b"")
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<{RECORD}{'' if page_id is None else page_id}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]")),
        ("WARC-Refers-To", None if refers_to is None else f"<{RECORD}{refers_to}>"),
        ("WARC-Profile", None if refers_to is None else PROFILE),
        ("WARC-Payload-Digest", "sha1:" + digest_of(payload)),
        ("WARC-Block-Digest", "sha1:" + digest_of(block)),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", len(block)),
    ]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields if value is not None) + "\r\n"
    packer = zlib.compressobj(4, wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def shard_starts(sizes: DataFrame, shard_bytes: int) -> np.ndarray:
    """The smallest page id of each shard; shards hold about ``shard_bytes`` each, wherever the ids lie."""
    record_bytes = F.sum(F.col("bytes") + RECORD_BYTES)
    pages = sizes.where("page_id IS NOT NULL").groupBy("page_id").agg(record_bytes.alias("bytes"))
    shard = F.floor(F.col("before_bytes") / shard_bytes)
    firsts = with_sums_before(pages, [], "page_id", ["bytes"]).groupBy(shard.alias("shard")).agg(F.min("page_id").alias("first"))
    return np.sort(np.array([row["first"] for row in firsts.toLocalIterator()], np.int64))


def write_archives(
    spark: SparkSession, pages: DataFrame, folder: str, file_bytes: int = 1 << 26, shard_bytes: int = 1 << 25,
    least_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z",
) -> str:
    """Write ``page_id``, ``url``, ``html`` rows below ``folder`` and return the path of the manifest.

    Of pages with equal payloads of at least ``least_revisit_bytes`` the one with the
    largest id holds the payload and the others refer to it. A null page is
    empty; a page without an id is always written in full, and so is each row of a repeated id that holds its payload.
    """
    body = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), body.alias("payload"))
    sizes = stored(spark, rows.select("page_id", F.octet_length("payload").alias("bytes"), F.unhex(F.sha1("payload")).alias("digest")), "page-digests")
    starts = shard_starts(sizes, shard_bytes)

    @F.pandas_udf("int")
    def shard_of(page_id: pd.Series, known: pd.Series, spare: pd.Series) -> pd.Series:
        place = np.searchsorted(starts, page_id.to_numpy(), "right") - 1
        return pd.Series(np.where(known, place, spare % max(1, len(starts)))).clip(lower=0).astype("int32")

    last = sizes.where(F.col("bytes") >= least_revisit_bytes).groupBy("digest").agg(F.max("page_id").alias("holder"))
    known = sizes.join(last, "digest").where("page_id <> holder").select(
        "page_id", F.lit(None).cast("string").alias("url"), F.col("digest").alias("payload"), "holder"
    )
    both = known.unionByName(rows.withColumn("holder", F.lit(None).cast("long")))
    # Pages without an id have no place in the order and are spread over all shards.
    placed = both.withColumn("shard", shard_of(F.coalesce("page_id", F.lit(0)), F.isnotnull("page_id"), F.pmod(F.xxhash64("payload"), F.lit(1 << 31))))
    dealt = placed.repartitionById(max(1, len(starts)), F.col("shard")).sortWithinPartitions("shard", "page_id", F.desc_nulls_last("holder"))
    schema = "file string, records long, bytes long, sha256 string"

    def write(batches):
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        done: list[tuple] = []
        shard = name = out = None
        part, holders, owner = 0, {}, None

        def close():
            nonlocal out
            if out is not None:
                out[0].close()
                store.move(out[1], f"{base}/{name}")
                done.append((name, out[2], out[3], out[4].hexdigest()))
                out = None

        for batch in batches:
            for page_id, url, payload, holder, now in zip(*(column.to_pylist() for column in batch.columns)):
                if now != shard:
                    close()
                    shard, part, owner, holders = now, 0, None, {}
                if page_id != owner:
                    owner, holders = page_id, {}
                if holder is not None:
                    holders[payload] = holder
                    continue
                refers_to = holders.get(hashlib.sha1(payload).digest()) if holders else None
                data = record(page_id, url, payload, refers_to, date)
                if out is not None and out[3] + len(data) > file_bytes:
                    close()
                if out is None:
                    name = f"pages-{shard:06d}-{part:04d}.warc.gz"
                    part += 1
                    path = f"{base}/.{name}.{uuid.uuid4().hex}"
                    out = [store.open_output_stream(path, compression=None), path, 0, 0, hashlib.sha256()]
                out[0].write(data)
                out[2] += 1
                out[3] += len(data)
                out[4].update(data)
        close()
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], ["file", "records", "bytes", "sha256"])

    manifest = f"{folder}/manifest"
    dealt.select("page_id", "url", "payload", "holder", "shard").mapInArrow(write, schema).write.parquet(manifest)
    return manifest


def parse(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an uncompressed stream."""
    while line := stream.readline():
        if line.strip():
            fields = {}
            while (line := stream.readline()).strip():
                name, _, value = line.decode().partition(":")
                fields[name] = value.strip()
            yield fields, stream.read(int(fields["Content-Length"]))


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """One row per record of the files in the manifest of ``folder``.

    ``page_id``, ``url``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` and
    the ``payload``, null for revisits. A payload that doesn't match its digest stops the job.
    """
    files = spark.read.parquet(f"{folder}/manifest").select("file")
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]

    def number(value: str | None) -> int | None:
        digits = (value or "")[len(RECORD) + 1 : -1]
        return int(digits) if digits else None

    def read(batches):
        store, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for file in batch.column(0).to_pylist():
                rows = []
                with store.open_input_stream(f"{base}/{file}", compression=None) as raw, gzip.open(raw) as stream:
                    for fields, block in parse(stream):
                        head, _, payload = block.partition(b"\r\n\r\n")
                        whole, digest = fields["WARC-Type"] == "response", fields["WARC-Payload-Digest"].removeprefix("sha1:")
                        if whole and digest_of(payload) != digest:
                            raise ValueError(f"{file}: {fields['WARC-Record-ID']} doesn't match its digest")
                        size = int(head.rpartition(b":")[2])
                        rows.append((
                            number(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), size, digest, fields["WARC-Type"],
                            number(fields.get("WARC-Refers-To")), payload if whole and with_payload else None,
                        ))
                        if len(rows) == 1000:
                            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds)], names)
                            rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds)], names)

    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    return files.mapInArrow(read, schema)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every landed page in the shared folder and list the records read back from the files."""
    folder = run_dir(spark, "warc")
    write_archives(spark, read_table(spark, root, "pages"), folder)
    return read_archives(spark, folder, with_payload=False).drop("payload")
