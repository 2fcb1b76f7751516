"""Byte-level BPE: texts to token ids and back, with the ``tokenizers`` library over Arrow batches.

Byte-level BPE spells each byte of a text as one printable character and merges those
characters.  Encoding runs the library once per distinct chunk of a batch and gathers the ids;
decoding looks every id's bytes up in the reversed table, so characters whose bytes are spread
over several tokens come back whole.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer, models, pre_tokenizers

from cartlens.llm.arrow_text import byte_offsets, ragged_take, split_chunks, text_slices

_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_REST = [b for b in range(256) if b not in _PRINTABLE]
#: The character that stands for each byte: itself if printable, else one from U+0100 on.
BYTE_CHARS = {b: chr(b) for b in _PRINTABLE} | {b: chr(256 + i) for i, b in enumerate(_REST)}
CHAR_BYTES = {c: b for b, c in BYTE_CHARS.items()}


def tokenizer_from_ranks(path: str) -> str:
    """A ``tokenizers`` model, as JSON, that encodes as the merge ranks in ``path`` do.

    Each line holds a token's bytes in base64 and its rank, which is also its id.  The merge
    that makes a token joins the two parts left after all merges of lower rank.
    """
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    spell = lambda token: "".join(BYTE_CHARS[b] for b in token)
    merges = []
    for token, rank in sorted(ranks.items(), key=lambda x: x[1]):
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            joined = [ranks.get(a + b, rank) for a, b in zip(parts, parts[1:])]
            best = min(joined)
            if best >= rank:
                break
            i = joined.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        if len(parts) == 2:
            merges.append((spell(parts[0]), spell(parts[1])))
    model = Tokenizer(models.BPE(vocab={spell(t): r for t, r in ranks.items()}, merges=merges))
    model.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
    return model.to_str()


def tokenizer_from_json(path: str) -> str:
    """The content of a ``tokenizers`` JSON file of a byte-level BPE model."""
    with open(path, encoding="utf-8") as file:
        return file.read()


# Encoded chunks that a task remembers from batch to batch (some 100 MB at most).
SEEN_CHUNKS = 400_000


class ByteBpe:
    """Encodes and decodes whole Arrow columns.  Special tokens in a text are ordinary text."""

    def __init__(self, model: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        tokens = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            known = all(c in CHAR_BYTES for c in token)
            tokens[i] = bytes(CHAR_BYTES[c] for c in token) if known else token.encode()
        self.token_bytes = pa.array(tokens, pa.binary())
        self.seen: dict[bytes, bytes] = {}  # ids as 32-bit integers

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where each text's ids start and end in them."""
        chunks = split_chunks(texts)
        values = chunks.values.to_pylist()
        if len(self.seen) > SEEN_CHUNKS:
            self.seen.clear()
        ids = list(map(self.seen.get, values))
        other = []
        tokenize = self.tokenizer.model.tokenize
        for i, packed in enumerate(ids):
            if packed is None:
                value = values[i]
                text = value.decode()
                # An optional space and letters are one match of the split pattern: no need to split.
                if text.isalpha() or text[0] == " " and text[1:].isalpha():
                    plain = text.isascii()
                    found = tokenize(text.replace(" ", BYTE_CHARS[32]) if plain else value.decode("latin-1").translate(BYTE_CHARS))
                    ids[i] = self.seen[value] = array("i", [t.id for t in found]).tobytes()
                else:
                    other.append((i, text))
        encoded = self.tokenizer.encode_batch_fast([text for _, text in other], add_special_tokens=False)
        for (i, _), found in zip(other, encoded):
            ids[i] = self.seen[values[i]] = array("i", found.ids).tobytes()
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), np.int32)
        starts = np.cumsum(lengths) - lengths
        ends = np.concatenate([[0], np.cumsum(lengths[chunks.codes])])
        return flat[ragged_take(lengths, starts, chunks.codes)], ends[chunks.splits]

    def decode(self, ids: pa.Array, splits: np.ndarray) -> pa.BinaryArray:
        """The bytes that each list of ids stands for."""
        data, at = byte_offsets(pc.take(self.token_bytes, ids))
        buffers = [None, pa.py_buffer(at[splits].astype(np.int32)), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.binary(), len(splits) - 1, buffers)

    def char_starts(self, ids: np.ndarray, splits: np.ndarray) -> np.ndarray:
        """For each id, the character of its text in which its bytes begin.

        A token that begins inside a character gets that character's position.
        """
        data, at = byte_offsets(pc.take(self.token_bytes, pa.array(ids)))
        leads = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        inside = (np.append(data, 0)[at[:-1]] & 0xC0) == 0x80
        chars = leads[at[:-1]] - inside
        return (chars - np.repeat(leads[at[splits[:-1]]], np.diff(splits))).astype(np.int32)


def encode_texts(docs: DataFrame, model: str, text: str = "text", offsets: bool = False, decoded: bool = False) -> DataFrame:
    """Add ``token_ids`` (array<int>) to ``docs``: the ids of each whole ``text``.

    ``model`` is the tokenizer as JSON.  With ``offsets``, ``token_chars`` gives the character
    at which each token begins.  With ``decoded``, the ids are decoded again at once, as by
    ``decode_ids`` but without a second Python process for each task.  A null or empty text has an
    empty list.  Other columns are kept; a column named like a new one is replaced.
    """
    new = [T.StructField("token_ids", T.ArrayType(T.IntegerType()))]
    new += [T.StructField("token_chars", T.ArrayType(T.IntegerType()))] * offsets
    new += [T.StructField("decoded", T.BinaryType())] * decoded
    names = {f.name for f in new}
    kept = docs.select([docs[f"`{c}`"] for c in docs.columns if c not in names])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(shared.value)  # goes with the task: Spark keeps its Python workers for other work
        for batch in text_slices(batches, text):
            ids, splits = bpe.encode(batch.column(text))
            at = pa.array(splits, pa.int32())
            lists = [pa.ListArray.from_arrays(at, pa.array(ids, pa.int32()))]
            if offsets:
                lists.append(pa.ListArray.from_arrays(at, pa.array(bpe.char_starts(ids, splits))))
            if decoded:
                lists.append(bpe.decode(pa.array(ids, pa.int32()), splits))
            yield pa.RecordBatch.from_arrays([*batch.columns, *lists], [*batch.schema.names, *(f.name for f in new)])

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, *new]))


def decode_ids(encoded: DataFrame, model: str, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded`` (binary) to ``encoded``: the bytes that the list ``ids`` stands for.

    The bytes are those of the encoded text, so ``decode(decoded, 'UTF-8')`` is the text.  A
    null list gives no bytes.  A column already named ``decoded`` is replaced.
    """
    kept = encoded.select([encoded[f"`{c}`"] for c in encoded.columns if c != "decoded"])
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(shared.value)  # goes with the task: Spark keeps its Python workers for other work
        for batch in batches:
            for first in range(0, batch.num_rows, 2000):
                part = batch.slice(first, 2000)
                lists = part.column(ids)
                counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
                decoded = bpe.decode(lists.flatten(), np.concatenate([[0], np.cumsum(counts)]))
                yield pa.RecordBatch.from_arrays([*part.columns, decoded], [*part.schema.names, "decoded"])

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField("decoded", T.BinaryType())]))


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document's text, decode the ids again, and give digests of both.

    Columns: doc_id, n_tokens, ids_sha256 (SHA-256 of the decimal ids joined by a space) and
    decoded_sha256 (SHA-256 of the decoded bytes), for comparing tokenizer versions or copies
    of a corpus without moving the texts.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    model = tokenizer_from_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return encode_texts(docs, model, decoded=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
