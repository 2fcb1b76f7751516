"""Language identification by unigram pieces, summed over all segmentations of a word.

Each language has a probability for every piece of a fixed public vocabulary.  A word's
probability is the sum over all ways to cut it into pieces, found by the forward algorithm; a
text's is the product over its words.  Learning takes one pass: each piece counts as often as
it is expected in a word when all pieces are equally likely.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlens.llm.arrow_text import byte_offsets, split_words, text_slices

PIECE_BYTES = 6
PART_BYTES = 32
SMOOTHING = 0.1
# Texts per language that learning reads, about: more add nothing to the piece probabilities.
LEARN_TEXTS = 1000
# Words whose probabilities a task remembers from batch to batch (some 30 MB at most), and how
# many new ones it works out at once.
SEEN_WORDS = 150_000
WORDS_AT_ONCE = 8192
# Text that learning takes at once; its lattices need some 200 times as much.
LEARN_BYTES = 1 << 18


class Pieces:
    """A vocabulary of pieces of up to six bytes; every single byte is one of them."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            listed = {base64.b64decode(line.split()[0]) for line in lines}
        pieces = sorted({p for p in listed if len(p) <= PIECE_BYTES} | {bytes([b]) for b in range(256)})
        packed = np.array([int.from_bytes(p, "little") | len(p) << 56 for p in pieces], np.uint64)
        order = np.argsort(packed)
        self.keys, self.ids, self.size = packed[order], order.astype(np.int32), len(pieces)

    def lattice(self, words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Parts of the words, and the piece of each length at each byte (-1: none).

        A space is put before each word, and words over 32 bytes are scored in parts of 32.
        Returns the parts' starts (one more than parts), each word's first part, and the ids.
        """
        data, at = byte_offsets(words)
        data = np.insert(data, at[:-1], 0x20)
        at = at + np.arange(len(at))
        parts = -(-np.diff(at) // PART_BYTES)
        first = np.concatenate([[0], np.cumsum(parts)])
        inner = np.arange(first[-1]) - np.repeat(first[:-1], parts)
        starts = np.append(np.repeat(at[:-1], parts) + inner * PART_BYTES, at[-1])
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        eight = np.ndarray(len(data), "<u8", padded.data, strides=(1,))
        left = np.repeat(starts[1:], np.diff(starts)) - np.arange(len(data))
        ids = np.full((PIECE_BYTES, len(data)), -1, np.int32)
        for n in range(1, PIECE_BYTES + 1):
            here = np.flatnonzero(left >= n)
            key = eight[here] & np.uint64((1 << 8 * n) - 1) | np.uint64(n << 56)
            place = np.minimum(np.searchsorted(self.keys, key), self.size - 1)
            ids[n - 1, here] = np.where(self.keys[place] == key, self.ids[place], -1)
        return starts, first, ids


def _sums(starts: np.ndarray, ids: np.ndarray, likely: np.ndarray, back: bool = False) -> np.ndarray:
    """Forward (or backward) sums over all segmentations: a row per byte edge of each part."""
    sizes = np.diff(starts)
    base = starts[:-1] + np.arange(len(sizes))  # a part of n bytes has n + 1 edges
    sums = np.zeros((int(starts[-1]) + len(sizes), likely.shape[1]))
    sums[base + sizes if back else base] = 1
    order = np.argsort(-sizes, kind="stable")
    active = np.searchsorted(-sizes[order], -np.arange(1, PART_BYTES + 1), side="right")
    for t in range(PART_BYTES)[:: -1 if back else 1]:
        parts = order[: active[t]]
        for n in range(1, PIECE_BYTES + 1):
            piece = ids[n - 1, starts[parts] + t]
            edge, piece = base[parts[piece >= 0]] + t, piece[piece >= 0]
            if back:
                sums[edge] += sums[edge + n] * likely[piece]
            else:
                sums[edge + n] += sums[edge] * likely[piece]
    return sums


def _expected(pieces: Pieces, words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, piece, expected times) when all pieces are equally likely."""
    starts, first, ids = pieces.lattice(words)
    even = np.full((pieces.size, 1), 1 / pieces.size)
    ahead, behind = _sums(starts, ids, even)[:, 0], _sums(starts, ids, even, back=True)[:, 0]
    part = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    word = np.repeat(np.arange(len(first) - 1), np.diff(first))
    n, at = np.nonzero(ids >= 0)
    edge = at + part[at]
    whole = behind[starts[:-1] + np.arange(len(starts) - 1)]
    return word[part[at]], ids[n, at], ahead[edge] * behind[edge + n + 1] / pieces.size / whole[part[at]]


class WordScores:
    """Log probabilities of words in every language, worked out once for each word."""

    def __init__(self, pieces: Pieces, likely: np.ndarray):
        self.pieces, self.likely = pieces, likely
        self.seen: dict[bytes, int] = {}
        self.scores = np.zeros((0, likely.shape[1]))

    def __call__(self, words: pa.BinaryArray) -> np.ndarray:
        listed = words.to_pylist()
        if len(self.seen) > SEEN_WORDS:
            self.seen, self.scores = {}, self.scores[:0]
        new = [w for w in listed if w not in self.seen]
        if new:
            self.seen.update(zip(new, range(len(self.scores), len(self.scores) + len(new))))
            found = [self._work_out(new[i : i + WORDS_AT_ONCE]) for i in range(0, len(new), WORDS_AT_ONCE)]
            self.scores = np.concatenate([self.scores, *found])
        return self.scores[np.fromiter(map(self.seen.__getitem__, listed), np.int64, len(listed))]

    def _work_out(self, words: list[bytes]) -> np.ndarray:
        starts, first, ids = self.pieces.lattice(pa.array(words, pa.binary()))
        ends = starts[1:] + np.arange(len(starts) - 1)
        return np.add.reduceat(np.log(_sums(starts, ids, self.likely)[ends]), first[:-1], axis=0)


def learn_languages(labelled: DataFrame, vocabulary: str, texts: int = LEARN_TEXTS) -> tuple[list[str], np.ndarray]:
    """Learn from about ``texts`` different texts per language of ``labelled`` (text, lang).

    The texts are chosen by their hash; a language with fewer is learned from all of them.
    Returns the languages and the piece probabilities (piece x language).  What reaches the
    driver is one number per piece and language, whatever the size of the corpus.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, totals = Pieces(vocabulary), {}
        for batch in text_slices(batches, "text", LEARN_BYTES):
            codes, values, splits = split_words(batch.column("text"), lower_ascii=True)
            if not len(codes):
                continue
            word, piece, times = _expected(pieces, values)
            langs = batch.column("lang").dictionary_encode()
            own = np.repeat(langs.indices.to_numpy(), np.diff(splits))
            for k, lang in enumerate(langs.dictionary.to_pylist()):
                often = np.bincount(codes[own == k], minlength=len(values))
                totals[lang] = totals.get(lang, 0) + np.bincount(piece, times * often[word], pieces.size)
        for lang, total in totals.items():
            some = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(some), pa.string()), pa.array(some), pa.array(total[some])], ["lang", "piece", "times"])

    rows = labelled.select("text", "lang").filter("lang is not null and text is not null")
    different = rows.select("lang", F.xxhash64("text").alias("hash")).distinct()
    shares = {r.lang: texts / r["count"] for r in different.groupBy("lang").count().collect()}
    if not shares:
        return [], np.zeros((0, 0))
    share = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))[F.col("lang")]
    chosen = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000).distinct()
    counted = chosen.mapInArrow(count, "lang string, piece long, times double").groupBy("lang", "piece").agg(F.sum("times").alias("times"))
    found = counted.toPandas()
    langs = sorted(found["lang"].unique())
    table = np.full((Pieces(vocabulary).size, len(langs)), SMOOTHING)
    table[found["piece"], np.searchsorted(langs, found["lang"])] += found["times"]
    return langs, table / table.sum(axis=0)


def predict_languages(docs: DataFrame, langs: list[str], likely: np.ndarray, vocabulary: str, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``, from the whole ``text`` alone.

    ``score`` is the probability of the language among those learned, all equally likely
    beforehand.  A text that is null, empty or without any letter gets ``und`` and 0, as does
    every text if no language was learned; equal scores go to the first language in order.
    Columns of ``docs`` with the names of the new ones are replaced.
    """
    kept = docs.select([docs[f"`{c}`"] for c in docs.columns if c not in ("lang_pred", "score")])
    if not langs:
        return kept.withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast((langs, likely))
    schema = T.StructType([*kept.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, table = shared.value
        scores = WordScores(Pieces(vocabulary), table)
        for batch in text_slices(batches, text):
            codes, values, splits = split_words(batch.column(text), lower_ascii=True)
            words = scores(values)
            total = np.stack([np.bincount(np.repeat(np.arange(len(splits) - 1), np.diff(splits)), words[codes, k], len(splits) - 1) for k in range(len(names))], axis=1)
            odds = np.exp(total - total.max(axis=1, keepdims=True))
            best = odds.argmax(axis=1)
            score = odds[np.arange(len(best)), best] / odds.sum(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names).take(pa.array(best)), pa.array(score)], schema.names)

    letters = F.coalesce(F.col(f"`{text}`").rlike(r"\p{L}"), F.lit(False))
    found = kept.mapInArrow(run, schema)
    return found.withColumns({"lang_pred": F.when(letters, F.col("lang_pred")).otherwise("und"), "score": F.when(letters, F.col("score")).otherwise(0.0)})


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the documents that learning leaves out."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Predict the language of every document, having learned from four fifths of them.

    Columns: doc_id, held_out, lang_pred, score.
    """
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    langs, likely = learn_languages(docs.filter(~held_out()), vocabulary)
    return predict_languages(docs.select("doc_id", held_out().alias("held_out"), "text"), langs, likely, vocabulary).drop("text")
