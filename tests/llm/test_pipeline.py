"""Every stage of the corpus pipeline, on small documents made up for the test."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TONGUES = {"aa": ["lo", "ma", "ri", "ta"], "bb": ["sch", "ung", "ber", "ich"]}


def prose(rng, lang, words):
    return " ".join("".join(rng.choices(TONGUES[lang], k=3)) for _ in range(words))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rng = random.Random(8)
    rows = [(i, prose(rng, lang, 80), lang) for i, lang in enumerate(["aa", "bb"] * 40)]
    passage, question = prose(rng, "aa", 30), prose(rng, "bb", 12)
    rows += [
        (100, rows[0][1], "aa"), (101, rows[1][1] + " schung", None),  # an exact and a near copy
        (102, f"{prose(rng, 'aa', 60)}\n{passage}", "aa"), (103, f"{passage}\n{prose(rng, 'aa', 60)}", "aa"),
        (104, f"{prose(rng, 'bb', 60)} {question} {prose(rng, 'bb', 60)}", "bb"),
        (105, "lomari", None), (106, None, "aa"), (107, "", None), (108, "12 + 3 %%%", "aa"), (109, "żółw zjadł gęś, кто там? " * 9, None),
    ]
    spark.createDataFrame([(i, t, l, None, len(t or "")) for i, t, l in rows], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q1", question), (None, None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_what_each_stage_leaves(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    left = []
    for name, stage in pipeline.STAGES[:-1]:
        docs = pipeline.materialize(stage(spark, docs, tables))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        left.append({r.doc_id: r.text for r in docs.collect()})
    known, single, cut, clean = left
    assert set(known) == {*range(80), *range(100, 106)}
    assert set(known) - set(single) == {100, 101}
    assert set(cut) == set(single) and {i for i in cut if cut[i] != single[i]} == {103}
    assert len(cut[103].split()) == 60 and "\n" in cut[102]
    assert set(cut) - set(clean) == {104}
    tokens = pipeline.run(spark, tables).collect()
    assert {r.doc_id for r in tokens} == set(clean) and all(r.intact and r.n_tokens == len(r.token_ids) > 0 for r in tokens)


def test_empty_table_and_unlabelled_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in pipeline.STAGES:
        assert stage(spark, docs.filter("false"), tables).count() == 0, name
    for name, stage in pipeline.STAGES[1:]:  # texts without words pass through where nothing is wrong with them
        found = {r.doc_id for r in stage(spark, docs.filter("doc_id IN (105, 106, 107)"), tables).select("doc_id").collect()}
        assert found >= {105} and (name == "shared passages" or found == {105, 106, 107}), name
