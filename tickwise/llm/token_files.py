"""Token ids in flat binary files that a training job can map into memory.

A folder holds, for each part, ``<name>.bin`` (ids of all its documents, as
unsigned 16-bit integers when the vocabulary fits, else 32-bit), ``<name>.idx``
(64-bit offsets into it, one more than documents) and ``<name>.doc`` (64-bit
document ids), all little-endian, and ``manifest`` (Parquet: part, name,
width, documents, tokens).  Parts follow each other in ascending document
order; the ids before a part are the sum over the parts before it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.llm.encoding import encoder

_MANIFEST = "part int, name string, width int, documents long, tokens long"
#: Ids per row batch when files are read back.
_READ_TOKENS = 1_000_000


def _write(folder: str, path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path)
        kind = np.dtype("<u2" if max(len(encode.closes), end_id + 1) <= 1 << 16 else "<u4")
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        part = TaskContext.get().partitionId()
        # A task that is tried again writes new files; the manifest names those that count.
        name = f"part-{part:05d}-{uuid.uuid4().hex}"
        sizes, docs = [0], []
        with store.open_output_stream(f"{root}/{name}.bin") as out:
            for batch in batches:
                for text in batch.column("text"):
                    ids = np.append(encode.ids(text.as_py()), np.uint32(end_id)).astype(kind)
                    out.write(ids.tobytes())
                    sizes.append(len(ids))
                docs.append(batch.column("doc_id").fill_null(-1).to_numpy())
        if len(sizes) == 1:
            return
        offsets = np.cumsum(sizes, dtype="<i8")
        for tail, data in (("idx", offsets), ("doc", np.concatenate(docs).astype("<i8"))):
            with store.open_output_stream(f"{root}/{name}.{tail}") as out:
                out.write(data.tobytes())
        yield pa.RecordBatch.from_pylist(
            [{"part": part, "name": name, "width": kind.itemsize, "documents": len(sizes) - 1, "tokens": int(offsets[-1])}],
            schema=pa.schema([("part", pa.int32()), ("name", pa.string()), ("width", pa.int32()), ("documents", pa.int64()), ("tokens", pa.int64())]),
        )

    return run


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Encode ``documents`` (``doc_id, text``) into token files in a new ``folder``.

    Each document is its text's ids and then ``end_id``, alone for a NULL or
    empty text.  ``folder`` is a URI that every executor reaches.  Documents
    are range-partitioned on their id, so each task writes one contiguous part.
    Rows that repeat an id follow each other; a NULL id comes first, as -1.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    parts = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    parts.mapInArrow(_write(folder, tokenizer, end_id), _MANIFEST).write.parquet(f"{folder}/manifest")


def _read(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)

        def mapped(name: str) -> np.ndarray:
            if isinstance(store, fs.LocalFileSystem):
                return np.frombuffer(pa.memory_map(f"{root}/{name}").read_buffer(), dtype=np.uint8)
            with store.open_input_file(f"{root}/{name}") as file:
                return np.frombuffer(file.read_buffer(), dtype=np.uint8)

        for row in (x for batch in batches for x in batch.to_pylist()):
            ids = mapped(f"{row['name']}.bin").view(f"<u{row['width']}")
            offsets, docs = (mapped(f"{row['name']}.{x}").view("<i8") for x in ("idx", "doc"))
            at = 0
            while at < len(docs):
                to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + _READ_TOKENS, side="right")) - 1)
                own = offsets[at : to + 1]
                data = ids[own[0] : own[-1]].astype("<u4")
                cuts = (4 * (own - own[0])).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(docs[at:to]),
                        pa.array(own[:-1] + row["base"]),
                        pa.array(np.diff(own)),
                        pa.BinaryArray.from_buffers(pa.binary(), to - at, [None, pa.py_buffer(cuts), pa.py_buffer(data)]),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )
                at = to

    return run


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a folder of token files: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian
    32-bit integers.  Each part is one task, which maps its files into memory.
    """
    manifest = spark.read.schema(_MANIFEST).parquet(f"{folder}/manifest")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per part
    based = manifest.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    return based.repartition(max(1, manifest.count())).mapInArrow(_read(folder), "doc_id long, start long, n_tokens long, ids binary")
