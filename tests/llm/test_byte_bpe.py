import hashlib

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from postlens.llm import byte_bpe as b

TRICKY = ["", " ", "a", "I'll we've it's 'tis don't 'l 'll'", "a  b   \n\n c\t\td  ", "x" * 3000, "  " * 2000 + "y",
          "1234 ５６ ⅷ ä́ 漢字かな <|endoftext|> 👩‍👩‍👧 \x1c\x1d\x85    z", "a'" * 500 + "re" * 500, "\r\n" * 300]


@pytest.fixture(scope="module")
def codec():
    return b.ByteBpe(b.read_ranks())


@pytest.mark.parametrize("text", TRICKY)
def test_ids_equal_the_library_and_decode_to_the_text(codec, text):
    ids = codec.encode(text)
    assert ids == codec.encoding.encode_ordinary(text)
    assert codec.decode(ids) == text.encode()


@settings(deadline=None, max_examples=300)
@given(st.text(st.sampled_from("ab'sreltvdm 1 \n\tä漢!-"), max_size=120), st.integers(1, 9), st.integers(0, 12))
def test_stitched_chunks_equal_one_pass(text, chunk, overlap):
    assert b.pretokens(text, chunk, overlap) == b.SPLIT.findall(text)


def test_digests_of_a_table(spark, codec):
    texts = [*TRICKY, None, "word " * 40000]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ranks = b.read_ranks()
    for r in frame.select("doc_id", b.token_digests(frame.text, ranks).alias("d"), b.tokens(frame.text, ranks).alias("t")).collect():
        text = texts[r.doc_id] or ""
        ids = codec.encoding.encode_ordinary(text)
        assert r.t.ids == ids and r.d.n_tokens == r.t.n_tokens == len(ids)
        assert r.d.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.d.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_the_rank_file_is_an_ordinary_one():
    assert isinstance(b.codec(b.read_ranks()).encoding, tiktoken.Encoding)
