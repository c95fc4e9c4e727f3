import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from kaiten.llm.byte_pairs import RANK_FILE, decode, document_tokens, encode, encode_word, read_ranks

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


@pytest.fixture(scope="module")
def reference(ranks):
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_same_ids_as_the_library_and_exact_round_trip(spark, ranks, reference, odd_texts, prose):
    rng = random.Random(2)
    marks = list("aàé'stverldm  \n\t\r  　\x1c\x85½²Ⅷ٣漢字😀́_-.,<|>019") + ["'s", "'ll", "  ", "the", "ing"]
    texts = odd_texts + ["it's 'sam ''s 's'll I'VE", "<|endoftext|>", "a  b   \n\n c ", prose(1, 500)]
    texts += ["".join(rng.choice(marks) for _ in range(200)) for _ in range(200)]
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, None, None)], "doc_id long, text string, decoded string")
    out = decode(encode(frame, ranks, ["doc_id", "text"]), ranks, ["doc_id", "text", "token_ids"]).collect()
    assert len(out) == len(texts) + 1
    for r in out:
        assert np.frombuffer(r.token_ids, "<u4").tolist() == reference.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode()
    assert encode(frame.limit(0), ranks, ["doc_id"]).count() == 0


def test_long_word(ranks, reference):
    word = "".join(random.Random(4).choice("aeioulnrst") for _ in range(20000))
    assert encode_word(word.encode(), ranks) == reference.encode_ordinary(word)


def test_query_digests(spark, sf0001, reference):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    for r in document_tokens(spark, sf0001).collect():
        ids = reference.encode_ordinary(texts[r.doc_id])
        assert r.n_tokens == len(ids) and r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
