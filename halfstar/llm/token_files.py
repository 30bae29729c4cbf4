"""Read and write a tokenized corpus as flat files that a training job can memory-map.

Each ``doc_id`` range is written as a shard of three headerless little-endian arrays:

- ``<shard>.ids``: all token ids, as unsigned integers of ``id_bytes`` bytes;
- ``<shard>.offsets``: unsigned 64-bit start offset of each document in the shard, plus the final end offset;
- ``<shard>.docs``: signed 64-bit document ids.

The ``manifest`` Parquet table lists the shards in order. Its ``first_doc`` and ``first_token`` are prefix
sums over the preceding shards. Each task attempt writes to a unique shard name, and only attempts that
Spark commits appear in the manifest, so failed or retried tasks cannot corrupt the corpus.
"""

import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from halfstar.llm.arrays import to_binary_array, text_slices
from halfstar.llm.tables import ROW_KEYS, as_doc_id, row_keys, text_or_empty
from halfstar.llm.tokens import Encoder
from halfstar.sources.files import get_qualified_uri
from halfstar.sources.store import read_table, write_table

READ_TOKENS = 2**21
SHARD_SCHEMA = "part int, shard string, id_bytes int, n_docs bigint, n_tokens bigint"


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the file system and path for ``uri``. Local files are memory-mapped; remote files use range reads."""
    fs, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return (
        LocalFileSystem(use_mmap=True) if isinstance(fs, LocalFileSystem) else fs
    ), path


def write_token_files(
    docs: DataFrame, encoder: Encoder, output_dir: str, end_id: int
) -> DataFrame:
    """Write each document's token ids and ``end_id`` to ``output_dir`` by ascending ``doc_id``; return the manifest.

    Null or empty text yields only ``end_id``, and long text is never truncated. Duplicate rows are retained.
    Rows sharing an id are ordered by text hash, and null ids sort last. Other columns are ignored.
    Empty input produces an empty manifest. Writing to the same directory again replaces the corpus atomically.
    """
    uri = get_qualified_uri(docs.sparkSession, f"{output_dir}/shards")

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = text_slices(batches)
        if (first_batch := next(slices, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        n_docs = 0
        n_tokens = 0
        shard = f"{partition_id:06d}-{uuid.uuid4().hex}"
        fs, path = _resolve_file_system(uri)
        fs.create_dir(path)
        with ExitStack() as stack:
            ids_file, offsets_file, docs_file = (
                stack.enter_context(fs.open_output_stream(f"{path}/{shard}.{suffix}"))
                for suffix in ("ids", "offsets", "docs")
            )
            offsets_file.write(np.zeros(1, "<u8"))
            for batch in chain([first_batch], slices):
                token_ids, offsets = encoder.encode(batch["text"], end_id)
                ids_file.write(token_ids)
                offsets_file.write((n_tokens + offsets[1:]).astype("<u8"))
                docs_file.write(batch["id_key"].to_numpy().astype("<i8"))
                n_docs, n_tokens = n_docs + len(batch), n_tokens + len(token_ids)
        metadata = {
            "part": np.int32([partition_id]),
            "shard": [shard],
            "id_bytes": np.int32([encoder.dtype.itemsize]),
        }
        yield pa.record_batch(metadata | {"n_docs": [n_docs], "n_tokens": [n_tokens]})

    texts = docs.select(*row_keys(), text_or_empty().alias("text"))
    shards = (
        texts.repartitionByRange(*ROW_KEYS)
        .sortWithinPartitions(*ROW_KEYS)
        .mapInArrow(write_shard, SHARD_SCHEMA)
    )
    window = Window.orderBy("part")
    offset_cols = {
        f"first_{unit}": F.sum(f"n_{unit}s").over(window) - col(f"n_{unit}s")
        for unit in ("doc", "token")
    }
    return write_table(shards.withColumns(offset_cols), f"{output_dir}/manifest")


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a tokenized corpus as one ``doc_id, start, n_tokens, ids`` row per document.

    ``start`` is the document's global token offset. ``ids`` holds little-endian unsigned 32-bit integers.
    """
    uri = get_qualified_uri(spark, f"{input_dir}/shards")

    def read_shard(shard: dict) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_file_system(uri)
        stem = f"{path}/{shard['shard']}"
        id_bytes = shard["id_bytes"]
        with ExitStack() as stack:
            ids_file, offsets_file, docs_file = (
                stack.enter_context(fs.open_input_file(f"{stem}.{suffix}"))
                for suffix in ("ids", "offsets", "docs")
            )
            if ids_file.size() != shard["n_tokens"] * id_bytes:
                raise OSError(
                    f"{stem}.ids does not hold the {shard['n_tokens']} ids that the manifest lists"
                )
            offsets = np.frombuffer(
                offsets_file.read_buffer(), "<i8", shard["n_docs"] + 1
            )
            id_keys = np.frombuffer(docs_file.read_buffer(), "<i8", shard["n_docs"])
            batch_starts = np.flatnonzero(
                np.diff(offsets[:-1] // READ_TOKENS, prepend=-1)
            )
            for start, end in pairwise([*batch_starts, len(id_keys)]):
                bounds = offsets[start : end + 1]
                token_ids = np.frombuffer(
                    ids_file.read_buffer((bounds[-1] - bounds[0]) * id_bytes),
                    f"<u{id_bytes}",
                )
                yield pa.record_batch(
                    {
                        "id_key": id_keys[start:end],
                        "start": shard["first_token"] + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids": to_binary_array(
                            token_ids.astype("<u4"), bounds - bounds[0]
                        ),
                    }
                )

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from read_shard(shard)

    manifest = read_table(spark, f"{input_dir}/manifest")
    repartitioned = manifest.repartition(max(1, manifest.count()))
    tokenized_docs = repartitioned.mapInArrow(
        read_shards, "id_key bigint, start bigint, n_tokens bigint, ids binary"
    )
    return tokenized_docs.select(
        as_doc_id("id_key").alias("doc_id"), "start", "n_tokens", "ids"
    )
