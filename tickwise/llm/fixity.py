"""Find damaged records in replicas of a WARC archive with Merkle trees.

`write_archive` stores records as compressed WARC files and returns their
index.  To audit, every replica's records are hashed where the index says they
lie, and the hashes of ordered offset ranges are hashed again, level by level,
to one root.  Equal roots mean equal replicas; else only ranges whose hashes
differ are followed down to the records.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.storage import written

#: Children of a tree node.
FANOUT = 32
INDEX = "record_id long, uri string, file string, number long, offset long, length long"


def warc_record(record_id: int | None, uri: str | None, body: bytes, date: str) -> bytes:
    """One compressed resource record, the same bytes for the same input."""
    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{record_id} {uri}")
    head = (
        f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:{name}>\r\nWARC-Date: {date}\r\n"
        f"WARC-Target-URI: {'' if uri is None else ' '.join(uri.split())}\r\nContent-Type: text/html\r\nContent-Length: {len(body)}\r\n\r\n"
    )
    return gzip.compress(head.encode() + body + b"\r\n\r\n", compresslevel=1, mtime=0)


def write_archive(records: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write ``records`` (``record_id, uri, body``) below ``folder``, a URI all executors reach.

    Returns the index: for each record its file, its number in the file, and
    the offset and length of its compressed bytes.  A NULL body is empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        # A task that is tried again writes a new file; the index names the one that counts.
        name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
        number = offset = 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                rows = []
                for row_id, uri, body in zip(*(x.to_pylist() for x in batch.columns)):
                    data = warc_record(row_id, uri, (body or "").encode(), date)
                    out.write(data)
                    rows.append((row_id, uri, name, number, offset, len(data)))
                    number, offset = number + 1, offset + len(data)
                if rows:
                    columns = list(zip(*rows))
                    kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, kind) for x, kind in zip(columns, kinds)], names=["record_id", "uri", "file", "number", "offset", "length"]
                    )

    chosen = records.select(F.col("record_id").cast("long"), F.col("uri").cast("string"), F.col("body").cast("string"))
    return written(chosen.mapInArrow(run, INDEX), "warc-index")


def record_hashes(index: DataFrame, folder: str) -> DataFrame:
    """``file, number, hash`` of the bytes a replica holds for each record; NULL if it lacks the file."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        name, source = None, None
        for batch in batches:
            hashes = []
            for file, offset, length in zip(*(batch.column(x).to_pylist() for x in ("file", "offset", "length"))):
                if file != name:
                    name = file
                    there = store.get_file_info(f"{root}/{file}").type == fs.FileType.File
                    source = store.open_input_file(f"{root}/{file}") if there else None
                if source is None:
                    hashes.append(None)
                else:
                    source.seek(min(offset, source.size()))
                    hashes.append(hashlib.sha256(source.read(length)).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column("file"), batch.column("number"), pa.array(hashes, pa.string())], names=["file", "number", "hash"])

    ordered = index.select("file", "number", "offset", "length").repartitionByRange("file", "number").sortWithinPartitions("file", "number")
    return ordered.mapInArrow(run, "file string, number long, hash string")


def merkle_levels(hashes: DataFrame) -> list[DataFrame]:
    """Tree levels from the records up: ``file, number, hash``, with ranges in place of records.

    The last level has one node per file; `audit_replicas` compares these as
    the leaves of the archive's own small tree.
    """
    levels = [written(hashes, "merkle")]
    while levels[-1].where("number > 0").limit(1).count():
        nodes = levels[-1].withColumn("child", F.struct("number", F.coalesce("hash", F.lit("-")).alias("hash")))
        nodes = nodes.groupBy("file", F.floor(F.col("number") / FANOUT).alias("number")).agg(F.sort_array(F.collect_list("child")).alias("children"))
        joined = F.concat_ws(" ", F.transform("children", lambda x: F.concat_ws(":", x["number"].cast("string"), x["hash"])))
        levels.append(written(nodes.select("file", "number", F.sha2(joined, 256).alias("hash")), "merkle"))
    return levels


def archive_root(files: DataFrame) -> str:
    """One hash over the root of every file, whatever their order in the table."""
    value = F.conv(F.substring(F.sha2(F.concat_ws(" ", "file", F.coalesce("hash", F.lit("-"))), 256), 1, 15), 16, 10).cast("decimal(38,0)")
    found = files.agg(F.count("*"), F.sum(value)).first()
    return f"{found[0]}:{found[1]}"


def audit_replicas(index: DataFrame, first: str, second: str) -> DataFrame:
    """Records whose bytes differ between two replica folders: the index columns and both hashes.

    A record that a replica lacks has a NULL hash if its whole file is gone and
    the hash of what is left of it otherwise.
    """
    trees = [merkle_levels(record_hashes(index, folder)) for folder in (first, second)]
    suspects = None
    if archive_root(trees[0][-1]) == archive_root(trees[1][-1]):
        suspects = trees[0][0].limit(0).select("file", "number", F.col("hash").alias("first_hash"), F.col("hash").alias("second_hash"))
    else:
        for one, two in zip(reversed(trees[0]), reversed(trees[1])):
            if suspects is not None:  # only below nodes that differ
                above = suspects.select("file", F.col("number").alias("parent"))
                one, two = (
                    x.withColumn("parent", F.floor(F.col("number") / FANOUT)).join(above, ["file", "parent"], "left_semi") for x in (one, two)
                )
            both = one.select("file", "number", F.col("hash").alias("first_hash")).join(two.select("file", "number", F.col("hash").alias("second_hash")), ["file", "number"])
            suspects = written(both.where("NOT first_hash <=> second_hash"), "merkle-suspects")
    return index.join(suspects, ["file", "number"]).select("record_id", "uri", "file", "number", "offset", "length", "first_hash", "second_hash")
