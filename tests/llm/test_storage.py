"""Shards, token files, archives, URL rules and neighbours, on small rows made up for these tests."""

import gzip
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartlens.llm import archives, byte_bpe, neighbours, shards, token_files, url_filter


def test_shards_fit_and_split_only_where_needed(spark):
    rows = [(i, 1 + i % 7, "x") for i in range(3000)] + [(5000, 900, "x"), (None, 3, "x"), (None, None, "x")]
    found = shards.assign_shards(spark.createDataFrame(rows, "id long, size long, shard string"), ["id"], F.col("size"), 500).collect()
    assert len(found) == len(rows)
    by = {}
    for r in found:
        by.setdefault(r.shard, []).append(r)
    for shard, members in by.items():
        total = sum(r.n_bytes for r in members)
        assert total == members[0].shard_bytes and len(members) == members[0].shard_rows
        assert total <= 500 or len({r.id for r in members}) == 1
        if shard:  # the bucket that was split to make this one was too large
            assert sum(r.n_bytes for r in found if r.shard.startswith(shard[:-1])) > 500
    assert shards.assign_shards(spark.createDataFrame([], "id long, size long"), ["id"], F.col("size")).count() == 0


def test_token_files_hold_all_ids_in_order(spark, tmp_path, tokenizer_dir):
    texts = ["one two", None, "", "three " * 700, "four"] * 5
    docs = spark.createDataFrame([(100 - i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, file string")
    model = byte_bpe.tokenizer_from_json(f"{tokenizer_dir}/byte_bpe_50k.json")
    placed = token_files.write_token_files(docs, model, f"file://{tmp_path}/tokens", end_id=2, length=64)
    found = {r.doc_id: r for r in token_files.with_checksums(placed).collect()}
    start, plain = 0, Tokenizer.from_str(model)
    for i in reversed(range(len(texts))):
        ids = [*plain.encode(texts[i] or "").ids, 2]
        row = found[100 - i]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_archives_become_warc_records(spark, tmp_path):
    block = "1 0 Test\nURL IP-address Archive-date Content-type Archive-length\n"
    head = f"filedesc://t.arc 192.0.2.1 20240101000000 text/plain {len(block)}\n{block}\n".encode()
    page = b"<p>" + b"z" * 1200

    def record(url, payload):
        body = b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(payload) + payload
        return f"{url} 192.0.2.1 20240229120000 text/html {len(body)}\n".encode() + body + b"\n"

    files = [(1, head + record("http://a.example/x y", page) + record("http://b.example/", b"")), (2, head + record("http://c.example/", page)), (3, None), (4, head), (5, b"broken line\n")]
    places = archives.convert_archives(spark.createDataFrame(files, "archive long, content binary"), f"file://{tmp_path}/warc")
    found = {(r.archive, r.number): r for r in archives.read_records(places).collect()}
    assert set(found) == {(1, 0), (1, 1), (2, 0)}
    first, last = found[1, 0], found[2, 0]
    assert (first.record_type, first.refers_to, first.uri, first.date) == ("revisit", 2, "http://a.example/x y", "2024-02-29T12:00:00Z")
    assert (last.record_type, last.refers_to) == ("response", None)
    assert first.payload_bytes == last.payload_bytes == len(page) and first.payload_digest == last.payload_digest
    assert (found[1, 1].record_type, found[1, 1].payload_bytes) == ("response", 0)


def test_malformed_archives_are_read_as_far_as_possible(spark, tmp_path):
    record = lambda url, body: f"{url} 192.0.2.1 20240229120000 text/html {len(body)}\n{body}\n".encode()
    block = "1 0 Test\nURL IP-address Archive-date Content-type Archive-length\n"
    urls = lambda content: [r.fields["URL"] for r in archives.read_arc(content)]
    a, b = record("http://a.example/", "one"), record("filedesc:x", "page\nof its own")
    assert urls(record("filedesc://t.arc", "1 0 Test") + a + b) == ["http://a.example/", "filedesc:x"]
    assert urls(record("filedesc://t.arc", block) + a + record("filedesc://u.arc", block) + a) == ["http://a.example/"] * 2
    assert urls(a + "http://b.example/ 192.0.2.1 20240229120000 text/html 5²\n12345".encode() + a) == ["http://a.example/"]
    zipped = gzip.compress(a) + gzip.compress(a * 2)
    assert urls(zipped) == ["http://a.example/"] * 3
    assert urls(zipped[:-12])[0] == "http://a.example/" and urls(zipped + b"\x1f\x8bx") == ["http://a.example/"] * 3
    empty = archives.convert_archives(spark.createDataFrame([], "archive long, content binary"), f"file://{tmp_path}/warc")
    assert archives.read_records(empty).count() == 0


def test_shards_beside_columns_of_any_name(spark):
    rows = spark.createDataFrame([(i, 5, "a", "b", "c", "d") for i in range(300)], "id long, size long, bits string, prefix string, _bits string, row string")
    found = shards.assign_shards(rows, ["id"], F.col("size"), 200)
    assert found.columns == [*rows.columns, "n_bytes", "shard", "shard_bytes", "shard_rows"]
    assert {(r.bits, r.prefix, r._bits, r.row) for r in found.collect()} == {("a", "b", "c", "d")} and found.count() == 300


def test_urls_follow_rules_then_links(spark):
    link = '<a class="k" href="https://{}/p">'.format
    pages = [
        (1, "http://Shop.Example.COM/en/1?x", None), (2, "https://www.example.com/en/", link("friend.org")), (3, "http://x.net/es/a", ""),
        (4, "http://friend.org/", link("far.org")), (5, "http://spam.org/a#b", link("x.net")), (6, None, None), (7, "no scheme", ""), (8, "http://example.com", ""),
    ]
    found = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    verdicts = {i: (r.host, r.path, r.rule, r.verdict) for i, r in found.items()}
    assert verdicts == {
        1: ("shop.example.com", "/en/1", "example.com/en/", "block"), 2: ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        3: ("x.net", "/es/a", "net/es/", "block"), 4: ("friend.org", "/", None, "allow"), 5: ("spam.org", "/a", None, "block"),
        6: ("", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("example.com", "", None, "allow"),
    }
    assert found[4].trust > 0 and found[5].distrust > 0


def test_trust_reaches_hosts_many_links_away(spark):
    seeds = spark.createDataFrame([("h0", 1.0)], "host string, start double")
    links = spark.createDataFrame([(f"h{i}", f"h{i + 1}", 1.0) for i in range(24)], "src string, dst string, weight double")
    scores = {r.host: r.score for r in url_filter.propagate(seeds, links).collect()}
    assert scores == pytest.approx({f"h{i}": 0.15 * 0.85**i for i in range(25)})


def test_neighbours_reach_the_recall(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 16)) * rng.uniform(0.5, 2, (3000, 1))
    vectors[100:400] = vectors[100]  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9000, None), (9020, [0.0] * 16), (9040, [float("nan")] * 16), (9060, [None] * 16)]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=10).collect()
    hits = 0
    for query in range(0, 3000, 20):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        own = [r for r in found if r.query_id == query]
        assert sorted(r.rank for r in own) == list(range(1, 11))
        hits += len({round(s, 9) for s in np.sort(scores)[-10:]} & {round(r.score, 9) for r in own}) / len({round(s, 9) for s in np.sort(scores)[-10:]})
    assert hits / 150 >= 0.9
    empty = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert neighbours.nearest_neighbours(empty, F.lit(True)).count() == 0
