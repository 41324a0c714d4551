"""Piece encoding against the sentencepiece library on whole texts."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from ratekit.llm.corpus import tokenizer_path
from ratekit.llm.piece_encoder import PieceEncoder, piece_digests

MODEL = tokenizer_path("piece_bpe_32k.model")
ENCODER, LIBRARY = PieceEncoder(MODEL), SentencePieceProcessor(model_file=MODEL)

# Made up for the test: odd spacing, control characters, scripts, a long text without a space.
TEXTS = [
    None, "", " ", "  a  b ", "\n", "a\n\n b\n", "\t\x00x\r\n", "the the The", "a▁b", "你好 \U0001f600é", "ab" * 4000,
    "<s> <0x0A> </s> <unk>",
]


def test_whole_texts_encode_and_decode_as_the_library_does(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(None, "x", "clash"), (1, "", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string")
    found = sorted(map(tuple, piece_digests(docs, MODEL).collect()), key=str)
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    expected = []
    for doc_id, text, _ in rows:
        ids = LIBRARY.encode(text or "")
        expected.append((doc_id, len(ids), sha(",".join(map(str, ids))), sha(LIBRARY.decode(ids))))
    assert found == sorted(expected, key=str)


def test_empty_table(spark):
    assert piece_digests(spark.createDataFrame([], "doc_id long, text string"), MODEL).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.sampled_from("abth einou\n▁.é你\t1"), max_size=60))
def test_random_texts(text):
    assert ENCODER.encode([text])[0].tolist() == LIBRARY.encode(text)


def test_an_encoder_serves_one_task_after_another():
    encoder = PieceEncoder(tokenizer_path("piece_bpe_32k.model"))
    texts = ["Two  words\n\nand a rare one: qxzvk", "", "words again"]
    expected = [LIBRARY.encode(t) for t in texts]
    for _ in range(2):
        assert [ids.tolist() for ids in encoder.encode(texts)] == expected and encoder.memo.known
        encoder.forget()
        assert not encoder.memo.known
    assert encoder.encode([]) == []
