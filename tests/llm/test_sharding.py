import zlib

from postlens.llm.sharding import byte_shards


def check(rows, texts, shards):
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    by_shard = {}
    for r in rows:
        text = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 1, zlib.crc32(text))
        by_shard.setdefault(r.shard, []).append(r)
    assert set(by_shard) <= set(range(shards))
    for own in by_shard.values():
        assert sorted(r.slot for r in own) == list(range(len(own)))
    sizes = [sum(r.size for r in own) for own in by_shard.values()]
    assert max(sizes) - min(sizes) <= 2 * max(r.size for r in rows) or len(rows) < shards


def test_bytes_are_even_though_a_third_of_the_texts_are_equal(spark):
    texts = {i: "copy " * 20 if i % 3 == 0 else f"text {i % 60} " * (i % 60) for i in range(4000)}
    texts |= {5000: None, 5001: "", 5002: "ä€😀" * 2000}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = byte_shards(docs).collect()
    check(rows, texts, 8)
    shards_of = {}
    for r in rows:
        if r.doc_id < 5000 and r.doc_id % 3:
            shards_of.setdefault(texts[r.doc_id], set()).add(r.shard)
    assert all(len(s) <= 2 for s in shards_of.values())
    again = {r.doc_id: (r.shard, r.slot) for r in byte_shards(docs.repartition(5)).collect()}
    assert again == {r.doc_id: (r.shard, r.slot) for r in rows}


def test_few_and_no_rows(spark):
    one = spark.createDataFrame([(1, "a", 5)], "doc_id long, text string, size int")
    assert [(r.size, r.slot) for r in byte_shards(one).collect()] == [(2, 0)]
    assert byte_shards(one.limit(0)).count() == 0
