import hashlib
import os
import tracemalloc
from collections import Counter, defaultdict
from itertools import product

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from postlens.llm import alignment as m
from postlens.llm import byte_bpe

TEXTS = ["The cat sat on the mat.", "Ünïcödé naïve  double  spaces \n\n tabs\t\tend ", "unbelievable antidisestablishmentarianism",
         "漢字かな交じり文 👩‍👩‍👧 ok", "don't I'll we've 12345 3.14159", "<|endoftext|> <s> </s> <0x41>", "\x00\x01 ctrl", " ", "\n",
         "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "has a ▁ mark", "é combined ﬁ ligature", "x", "the the the cat", None, ""]


@pytest.fixture(scope="module")
def tokenizers():
    """The first tokenizer as its own library loads it, and the aligner."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    with open(os.path.join(folder, m.PIECES_FILE), "rb") as f:
        return a, m.Aligner(byte_bpe.read_ranks(), f.read())


def by_definition(tokenizers, text):
    """Groups from the sets of byte offsets where the tokens end."""
    a, own = tokenizers
    spaced = " " + (text or "")
    a_ids, b_ids = a.encode(spaced, add_special_tokens=False).ids, own.b.encode(text or "")
    if not text or b"".join(own.b_bytes[i] for i in b_ids) != spaced.encode():
        return []

    def ends(ids, sizes):
        out, end = [], 0
        for i in ids:
            end += int(sizes[i])
            out.append(end)
        return out

    a_ends, b_ends = ends(a_ids, own.a_sizes), ends(b_ids, own.b_sizes)
    cuts = sorted(set(a_ends) & set(b_ends))
    groups = [([], []) for _ in cuts]
    for side, ids, found in ((0, a_ids, a_ends), (1, b_ids, b_ends)):
        for i, end in zip(ids, found):
            groups[next(k for k, cut in enumerate(cuts) if end <= cut)][side].append(i)
    return groups


def test_documents_align_as_defined(spark, tokenizers):
    texts = [*TEXTS, TEXTS[0], " ".join(t or "" for t in TEXTS if "▁" not in (t or "")) * 3]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, pairs int")
    groups = [by_definition(tokenizers, t) for t in texts]
    links = [Counter(p for a, b in g for p in product(a, b)) for g in groups]
    counts = Counter(p for own in links for p in own)
    most = defaultdict(int)
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    got = {r.doc_id: r for r in m.alignment_summaries(docs).collect()}
    assert len(got) == len(texts)
    for i, (g, own) in enumerate(zip(groups, links)):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        assert got[i] == (
            i, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), sum(own.values()),
            sum(n for p, n in own.items() if counts[p] == most[p[0]]), sum(n * counts[p] for p, n in own.items()),
            hashlib.sha256(written.encode()).hexdigest() if g else "",
        )
    assert got[10].n_a == 0 and got[0].n_a > 0
    assert m.alignment_summaries(docs.limit(0)).count() == 0


def test_rare_pairs_are_counted_by_the_other_join(spark, monkeypatch):
    docs = spark.createDataFrame([(i, "common words here " + "rare%d" % i) for i in range(40)], "doc_id long, text string")
    both = sorted(m.alignment_summaries(docs).collect())
    monkeypatch.setattr(m, "COMMON", 8)
    assert sorted(m.alignment_summaries(docs).collect()) == both


def test_very_long_texts(tokenizers):
    own = tokenizers[1]
    words, spaces = own.align(["word " * 200_000 + "end", "a" + " " * 300_000 + "b"]).to_pylist()
    assert words["n_groups"] == words["n_a"] == 200_002 - 1 + words["n_a"] - 200_001
    assert spaces["n_links"] >= spaces["n_groups"] > 1


def test_memory_does_not_grow_with_the_batch(tokenizers):
    texts = ["word and " * 7_000] * 64
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": texts})
    tracemalloc.start()
    try:
        rows = sum(found.num_rows for found in m.align_batches(iter([batch]), lambda: tokenizers[1]))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == len(texts) and peak < 64 << 20, peak
