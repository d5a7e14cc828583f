import hashlib
import os

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tabscope.llm.sentencepiece_codec import Codec, Memory, encode_documents
from tests.llm.texts import SCHEMA, odd_documents, prose

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
LIBRARY = sentencepiece.SentencePieceProcessor(model_file=MODEL)
with open(MODEL, "rb") as f:
    CODEC = Codec(f.read())
MEMORY = Memory(CODEC, limit=50)
PARTS = st.sampled_from([" ", "  ", "\n", "\n\n", "▁", "\x1f", "the", "ing", "é", "ñ", "中", "\x00", "!!", "aaa", "<s>", " th"])


@settings(max_examples=400, deadline=None)
@given(st.one_of(st.text(max_size=40), st.lists(PARTS, max_size=14).map("".join)))
def test_equals_the_library(text):
    ids = LIBRARY.encode(text)
    assert CODEC.encode(text) == ids
    assert CODEC.decode(ids) == LIBRARY.decode(ids)
    assert MEMORY.digest(text) == (",".join(map(str, ids)), LIBRARY.decode(ids))


@given(st.lists(st.integers(3, 31_999), min_size=1, max_size=9))
def test_decodes_any_ids(ids):
    assert CODEC.decode(ids) == LIBRARY.decode(ids)


@pytest.mark.parametrize("text", ["a" * 50_000, " " * 20_000, "ab" * 20_000, prose(3, 5_000)], ids=len)
def test_long_words_and_texts(text):
    assert CODEC.encode(text) == LIBRARY.encode(text)


def test_documents(spark):
    docs = odd_documents(spark)
    found = sorted(map(tuple, encode_documents(docs, MODEL).collect()), key=str)
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    expected = [(i, len(ids), ids, sha(",".join(map(str, ids))), sha(LIBRARY.decode(ids)))
                for i, t in docs.select("doc_id", "text").collect() for ids in [LIBRARY.encode(t or "")]]
    assert found == sorted(expected, key=str)
    assert encode_documents(spark.createDataFrame([], SCHEMA), MODEL).count() == 0
