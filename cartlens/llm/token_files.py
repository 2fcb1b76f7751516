"""Token sequences of equal length in Arrow files, for training jobs that read at random.

The documents' ids, in the order of the document key and each ended by an end id, form one long
stream.  Each file holds a part of it, cut into sequences of ``length`` ids: a fixed-size list
``input_ids`` (unsigned 16-bit if the vocabulary allows) and a fixed-size list ``mask``, false
where the file's last sequence is padded.  A sequence is read by its number alone, with no copy
when the file is mapped into memory.  A table beside the files says where each document lies.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlens.llm.arrow_text import text_slices
from cartlens.llm.byte_bpe import ByteBpe, tokenizer_from_json
from cartlens.llm.shared_files import new_file, open_file
from cartlens.session import new_output_folder

SEQUENCE_LENGTH = 2048
BATCH_SEQUENCES = 512


class _SequenceWriter:
    """Cuts a stream of ids into sequences and writes them in batches; memory is one batch."""

    def __init__(self, out: pa.NativeFile, length: int, kind: type):
        self.length, self.kind, self.rest = length, kind, np.zeros(0, kind)
        fields = [("input_ids", pa.list_(pa.from_numpy_dtype(kind), length)), ("mask", pa.list_(pa.bool_(), length))]
        self.schema = pa.schema(fields)
        self.file = pa.ipc.new_file(out, self.schema)

    def add(self, ids: np.ndarray) -> None:
        self.rest = np.concatenate([self.rest, ids.astype(self.kind)])
        size = BATCH_SEQUENCES * self.length
        while len(self.rest) >= size:
            self._write(self.rest[:size], size)
            self.rest = self.rest[size:]

    def close(self) -> None:
        if used := len(self.rest):
            self._write(np.pad(self.rest, (0, -used % self.length)), used)
        self.file.close()

    def _write(self, ids: np.ndarray, used: int) -> None:
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (ids, np.arange(len(ids)) < used)]
        self.file.write_batch(pa.RecordBatch.from_arrays(lists, schema=self.schema))


def write_token_files(
    docs: DataFrame, model: str, folder: str, end_id: int, length: int = SEQUENCE_LENGTH, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Encode ``docs`` and write the sequences into ``folder``; returns the document table.

    The table, also kept as Parquet in ``folder``, has a row per document: ``doc_id`` (the
    key), ``file``, ``file_start`` (ids before it in its file), ``n_tokens`` (with the end id)
    and ``start`` (ids before it in the whole stream).  Documents follow in ascending order of
    ``key``, which is expected to be unique: null keys come first, and equal keys in no fixed
    order.  A null or empty text has the end id alone.  Other columns are not used; without
    documents no file is written.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(shared.value)
        kind = np.uint16 if max(len(bpe.token_bytes), end_id + 1) <= 1 << 16 else np.uint32
        slices = text_slices(batches, "text")
        if (first := next((b for b in slices if b.num_rows), None)) is None:
            return
        with new_file(folder, ".arrow") as (uri, out):
            writer, before = _SequenceWriter(out, length, kind), 0
            while first is not None:
                ids, splits = bpe.encode(first.column("text"))
                writer.add(np.insert(ids, splits[1:], end_id))
                counts = np.diff(splits) + 1
                starts = before + np.cumsum(counts) - counts
                before += int(counts.sum())
                columns = [first.column("doc_id"), pa.array([uri] * len(counts)), pa.array(starts), pa.array(counts)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "file", "file_start", "n_tokens"])
                first = next(slices, None)
            writer.close()

    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    kind = rows.schema["doc_id"].dataType.simpleString()
    placed = ordered.mapInArrow(run, f"doc_id {kind}, file string, file_start long, n_tokens long")
    # Written at once: were the tasks to run again later, they would write other files.
    placed.write.parquet(f"{folder}/documents")
    index = spark.read.parquet(f"{folder}/documents")
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("ids"), F.min("doc_id").alias("first"))
    # One row per file, so a single task can number them.
    before = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("file_offset"))
    return index.join(starts, "file").select(
        "doc_id", "file", "file_start", "n_tokens", (F.col("file_offset") + F.col("file_start")).alias("start")
    )


def read_ids(file: pa.ipc.RecordBatchFileReader, start: int, count: int) -> np.ndarray:
    """``count`` ids of a file's stream from ``start`` on; touches only the batches that hold them."""
    length = file.schema.field("input_ids").type.list_size
    size, parts = BATCH_SEQUENCES * length, []
    while count > 0:
        ids = file.get_batch(start // size).column(0).flatten().to_numpy()
        part = ids[start % size : start % size + count]
        parts.append(part)
        start, count = start + len(part), count - len(part)
    return parts[0] if len(parts) == 1 else np.concatenate([np.zeros(0, np.uint16), *parts])


def with_checksums(placed: DataFrame) -> DataFrame:
    """Read every document's ids back from its file and add ``ids_crc32``.

    That is the unsigned CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, file = None, None
        for batch in batches:
            sums = []
            for uri, start, count in zip(*(batch.column(c).to_pylist() for c in ("file", "file_start", "n_tokens"))):
                if uri != opened:
                    opened, file = uri, pa.ipc.open_file(open_file(uri))
                sums.append(zlib.crc32(read_ids(file, start, count).astype("<u4")))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sums, pa.int64())], [*batch.schema.names, "ids_crc32"])

    return placed.mapInArrow(run, f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in placed.schema)}, ids_crc32 long")


def tokenized_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files and check them by reading every document back.

    Columns: doc_id, start, n_tokens, ids_crc32.  The end id is 2.
    """
    model = tokenizer_from_json(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    placed = write_token_files(docs, model, new_output_folder(spark, "token-files"), end_id=2)
    return with_checksums(placed).select("doc_id", "start", "n_tokens", "ids_crc32")
