"""Operators on texts against brute force, on small texts made up for these tests."""

import random
import resource
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from tokenizers import Tokenizer

from cartlens.llm import arrow_text, byte_bpe, decontamination, languages, near_duplicates, substring_dedup

WORDS = ["a", "b", "A", "the", "of", "Wort", "mañana", "x-1", "été,", "漢字"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    base = [" ".join(rng.choices(WORDS, k=rng.choice([3, 19, 20, 21, 60, 90]))) for _ in range(60)]
    copies = [base[5], base[5], base[7] + " more", "new " + base[7], base[9][: len(base[9]) // 2]]
    runs = ["a " * 25, "b " + "a " * 30, "a b " * 20, "a b " * 31]
    odd = [None, "", " \n\t ", "é", "x" * 5000, "tail joined   wide", "a " * 3000]
    return base + copies + runs + odd


def test_repeated_windows_are_removed(spark, documents, texts):
    seen, want = set(), {}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        gone = set()
        for s in range(len(words) - 19):
            window = tuple(words[s : s + 20])
            gone |= set(range(s, s + 20)) if window in seen else set()
            seen.add(window)
        want[i] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode())
    found = substring_dedup.remove_repeats(documents(texts)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == want
    assert substring_dedup.remove_repeats(documents([])).count() == 0


@pytest.mark.parametrize("kinds", [1, 2, 3, 40])
def test_equal_windows_are_spelled_alike_wherever_they_stand(kinds):
    rng = np.random.default_rng(kinds)
    names = rng.integers(0, 2**63, kinds, dtype=np.uint64)[rng.integers(0, kinds, 4000)]
    names[1000:1400], names[2000:2090] = names[101:501], names[0]
    starts = np.arange(len(names) - substring_dedup.WINDOW_WORDS + 1)
    spelled = list(zip(*substring_dedup.spell(names, starts)))
    windows = [names[s : s + substring_dedup.WINDOW_WORDS].tobytes() for s in starts]
    assert len(set(windows)) == len(set(spelled)) == len(set(zip(windows, spelled)))


def test_near_duplicates_match_all_pairs(spark, documents, texts):
    rng = random.Random(5)
    long = [f"w{rng.randrange(10**6)}" for _ in range(120)]
    edited = []
    for k in range(12):  # a chain: each differs a little from the one before
        long[9 * k] = f"edit{k}"
        edited.append(" ".join(long))
    for k in range(40):  # a family: copies with one to eight edits, many of them just too far apart
        copy = [f"f{i}" for i in range(150)]
        for i in rng.sample(range(150), 1 + k % 8):
            copy[i] = f"own{k}_{i}"
        edited.append(" ".join(copy))
    texts = texts + edited
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = near_duplicates.near_duplicate_groups(documents(texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(sets[i]), group[i], group[i] == i) for i in range(len(texts))}
    assert near_duplicates.near_duplicate_groups(documents([])).count() == 0


def test_test_passages_are_found(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = [(1, texts[4]), (2, "The; OF, a"), (3, None), (None, texts[5]), (5, "--"), (2, "The; OF, a"), (6, "never seen anywhere at all")]
    found = decontamination.find_contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    word = __import__("re").compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda text: word.findall((text or "").encode().lower())
    for row in found:
        words, hit, ids = split(texts[row.doc_id]), set(), set()
        for item, text in items:
            own = split(text)
            n = min(len(own), 10)
            windows = {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if n else set()
            for s in range(len(words) - n + 1 if n else 0):
                if tuple(words[s : s + n]) in windows:
                    hit |= set(range(s, s + n))
                    ids |= {str(item)} - {"None"}
        assert (row.n_words, row.n_hit, row["items"], row.contaminated) == (len(words), len(hit), sorted(ids), bool(hit))


def test_passages_with_capital_sigma_are_found(spark):
    passage = "Ο.Α.Σ. ΕΝΑ ΔΥΟ ΤΡΙΑ Ο.Α.Σ. ΠΕΝΤΕ ΕΞΙ Ο.Α.Σ."
    docs = spark.createDataFrame([(1, f"before {passage} after")], "doc_id long, text string")
    items = spark.createDataFrame([(7, passage)], "item_id long, text string")
    assert decontamination.find_contamination(docs, items).first()["items"] == ["7"]


def test_tokens_equal_the_library(spark, documents, texts, tokenizer_dir):
    texts = texts + ["don't  stop\n\n now\r\n", "<|endoftext|>", "á 🙂🙂", "﻿x \x85 y", "1½ ²x"]
    model = byte_bpe.tokenizer_from_json(f"{tokenizer_dir}/byte_bpe_50k.json")
    assert byte_bpe.ByteBpe(byte_bpe.tokenizer_from_ranks(f"{tokenizer_dir}/byte_bpe_50k.tiktoken")).tokenizer.encode(texts[0]).ids == Tokenizer.from_str(model).encode(texts[0]).ids
    plain = Tokenizer.from_str(model)
    plain.encode_special_tokens = True
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(documents(texts), model, offsets=True), model).collect()
    at_once = byte_bpe.encode_texts(documents(texts), model, decoded=True).select("doc_id", "token_ids", "decoded").collect()
    assert sorted(at_once) == sorted((r.doc_id, r.token_ids, r.decoded) for r in rows)
    for row in rows:
        text = texts[row.doc_id] or ""
        want = plain.encode(text, add_special_tokens=False)
        assert row.token_ids == want.ids
        assert bytes(row.decoded) == text.encode()
        assert row.token_chars == sorted(row.token_chars) and len(row.token_chars) == len(want.ids)


def test_languages_are_told_apart(spark, documents, tokenizer_dir):
    rng = random.Random(2)
    tongues = {"aa": ["lo", "ma", "ri", "ta"], "bb": ["sch", "ung", "ber", "ich"]}
    langs = [rng.choice(["aa", "bb"]) for _ in range(200)]
    texts = [" ".join("".join(rng.choices(tongues[l], k=3)) for _ in range(15)) for l in langs]
    vocabulary = f"{tokenizer_dir}/byte_bpe_multi_50k.tiktoken"
    model = languages.learn_languages(documents(texts[:100], langs[:100]), vocabulary)
    odd = [None, "", "12 + 3", "…"]
    found = {r.doc_id: r for r in languages.predict_languages(documents(texts[100:] + odd), *model, vocabulary).collect()}
    assert sum(found[i].lang_pred == l for i, l in enumerate(langs[100:])) >= 98
    assert [found[100 + i].lang_pred for i in range(len(odd))] == ["und"] * 4
    assert all(0 <= r.score <= 1 for r in found.values())
    none = languages.learn_languages(documents([]), vocabulary)
    assert {r.lang_pred for r in languages.predict_languages(documents(texts[:3]), *none, vocabulary).collect()} == {"und"}


def test_copies_do_not_crowd_out_other_texts(spark, documents, tokenizer_dir):
    texts = [f"lo{i} mari ta{i}" for i in range(12)]
    vocabulary = f"{tokenizer_dir}/byte_bpe_multi_50k.tiktoken"
    learn = lambda rows: languages.learn_languages(documents(rows, ["aa"] * len(rows)), vocabulary, texts=20)[1]
    assert learn(texts + texts[:1] * 400) == pytest.approx(learn(texts))


def test_a_finished_task_gives_its_memory_back():
    def resident():
        return int(Path("/proc/self/statm").read_text().split()[1]) * resource.getpagesize()

    def batches():
        texts = [pc.binary_repeat(pa.array(["word "] * 100), 2000) for _ in range(100)]  # 100 MB
        yield pa.record_batch({"text": texts[0]})

    pa.default_memory_pool().release_unused()
    before = resident()
    assert sum(b.num_rows for b in arrow_text.text_slices(batches(), "text")) == 100
    assert resident() - before < 80_000_000
