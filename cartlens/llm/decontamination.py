"""Benchmark decontamination by winnowing: find test passages in training documents.

From every six neighbouring 5-word grams the one with the smallest hash is kept as fingerprint.
Ten consecutive words that a document shares with a test item hold six such grams, so both
sides keep the same one: no shared span of ten words is missed.  Documents with a common
fingerprint are then compared window by window, on the words themselves.

All steps are DataFrame expressions, aggregations and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.session import materialize

WINDOW_WORDS = 10
GRAM_WORDS = 5
# Letters, digits and everything beyond ASCII; capitals are lower-cased first.
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: Column) -> Column:
    return F.coalesce(F.regexp_extract_all(text, F.lit(_WORD), F.lit(0)), F.array().cast("array<string>"))


def _hashes(words: Column, n: int) -> Column:
    """A hash for each ``n`` consecutive words, in their order."""
    each = lambda i: F.xxhash64(F.lit(n), *(F.get(words, i + j) for j in range(n)))
    return F.when(F.size(words) >= n, F.transform(F.sequence(F.lit(0), F.size(words) - n), each)).otherwise(F.array().cast("array<long>"))


def _fingerprints(grams: Column) -> Column:
    """The smallest hash of every window of grams, each once."""
    width = WINDOW_WORDS - GRAM_WORDS + 1
    least = F.transform(F.sequence(F.lit(1), F.size(grams) - width + 1), lambda i: F.array_min(F.slice(grams, i, width)))
    return F.when(F.size(grams) >= width, F.array_distinct(least)).otherwise(F.array().cast("array<long>"))


def _windows(words: Column, n: Column) -> Column:
    """(start, words) of every window of ``n`` words, as text."""
    each = lambda i: F.struct(i.alias("start"), F.array_join(F.slice(words, i, n), " ").alias("words"))
    return F.transform(F.sequence(F.lit(1), F.size(words) - n + 1), each)


def find_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """What of each document (doc_id, text) occurs in the test items (item_id, text).

    Returns a row per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside a window of ten
    words that an item has too), ``items`` (the ids of those items as strings, sorted) and
    ``contaminated``.  An item of fewer than ten words is one window of its own length.  Texts
    are compared by their words alone, with A-Z lower-cased.  A null or empty text has no words
    and no hits; items without words never match and null item ids are not listed.  Other
    columns play no part.
    """
    items = items.select("item_id", _words(F.translate("text", _UPPER, _LOWER)).alias("words")).filter(F.size("words") > 0)
    items = items.withColumn("n", F.least(F.size("words"), F.lit(WINDOW_WORDS)))
    short = sorted(r.n for r in items.filter(F.col("n") < WINDOW_WORDS).select("n").distinct().collect())  # nine values at most

    # Not lower(): what it makes of a capital sigma depends on the text around the word.
    lowered = docs.select("doc_id", _words(F.translate("text", _UPPER, _LOWER)).alias("words"))
    lowered = lowered.withColumn("grams", _hashes(F.col("words"), GRAM_WORDS))
    prints = F.concat(_fingerprints(F.col("grams")), *(_hashes(F.col("words"), n) for n in short))
    marked = materialize(lowered.select("doc_id", F.size("words").cast("long").alias("n_words"), prints.alias("prints")))

    test = items.select("n", "words").withColumn("grams", _hashes(F.col("words"), GRAM_WORDS))
    own = _fingerprints(F.col("grams"))
    for n in short:
        own = F.when(F.col("n") == n, _hashes(F.col("words"), n)).otherwise(own)
    test = test.select(F.explode(own).alias("print")).distinct()
    shared = marked.select("doc_id", F.explode("prints").alias("print")).join(test, "print", "left_semi")
    candidates = materialize(shared.select("doc_id").distinct())

    found = docs.select("doc_id", "text").join(candidates, "doc_id", "left_semi")
    found = found.select("doc_id", _words(F.translate("text", _UPPER, _LOWER)).alias("words"))
    lengths = F.array(*(F.lit(n) for n in [*short, WINDOW_WORDS]))
    found = found.select("doc_id", "words", F.explode(lengths).alias("n")).filter(F.size("words") >= F.col("n"))
    found = found.select("doc_id", "n", F.inline(_windows(F.col("words"), F.col("n"))))
    wanted = items.select("item_id", "n", F.inline(_windows(F.col("words"), F.col("n")))).select("item_id", "n", "words").distinct()
    hits = found.join(wanted, ["n", "words"]).groupBy("doc_id").agg(
        F.collect_set(F.struct("start", "n")).alias("spans"), F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items")
    )
    covered = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["n"] - 1))))
    hits = hits.select("doc_id", F.size(covered).cast("long").alias("n_hit"), "items")
    return marked.select("doc_id", "n_words").join(hits, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare all documents with all benchmark items.

    Columns: doc_id, n_words, n_hit, n_items, items_sha256 (SHA-256 of the sorted item ids
    joined by commas) and contaminated.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return find_contamination(docs, items).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )
