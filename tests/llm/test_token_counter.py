"""Token counts against the tokenizers library on whole texts."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ratekit.llm.corpus import tokenizer_path
from ratekit.llm.token_counter import CLOSED, TokenCounter, count_tokens, entry_states

PATH = tokenizer_path("byte_bpe_50k.json")
COUNTER, LIBRARY = TokenCounter(PATH), Tokenizer.from_file(PATH)

# Made up for the test: short forms, runs of white space, special tokens in texts, other scripts, long runs.
TEXTS = [
    None, "", " ", "  a  b ", "\n\n a\n b \t\tc\r\n", "don't they'll I'd'x ''s 're 'rx it's's !'s  's '", "a\0b",
    "x <|endoftext|> y<|endoftext|><|endoftext", "é日本語 ½²x٣ 👍🏽 'll 　 x\xa0\xa0y", "a" * 5000,
    "ab" * 40_000 + "-" * 700, " " * 3000,
]


def library_count(text):
    return len(LIBRARY.encode(text or "", add_special_tokens=False).ids)


def test_whole_texts_count_as_the_library_encodes_them(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(None, "x", "clash"), (1, "", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    found = sorted(map(tuple, count_tokens(docs, PATH, limit=40).collect()), key=str)
    expected = [(i, len((t or "").encode()), library_count(t), library_count(t) > 40) for i, t, _ in rows]
    assert found == sorted(expected, key=str)


def test_empty_table(spark):
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0


def test_every_character_has_the_library_s_kind():
    blocks = [range(at, at + 64) for at in range(0, 0x110000, 64)]
    texts = ["".join(chr(c) for c in block if not 0xD800 <= c < 0xE000) for block in blocks]
    encoded = LIBRARY.encode_batch(texts, add_special_tokens=False)
    assert COUNTER.count(texts).tolist() == [len(e.ids) for e in encoded]


def test_a_full_table_starts_anew():
    small = TokenCounter(PATH)
    small.words.most_states = 10
    texts = [f"word{i} unlike{i * 7919} the others" for i in range(50)]
    assert [int(small.count([t])[0]) for t in texts] == list(map(library_count, texts))


@settings(max_examples=500, deadline=None)
@given(st.text(alphabet=st.sampled_from("ab st'rvelmdheinto  \n\t1é!-<|>日²\0"), max_size=80))
def test_random_texts(text):
    assert COUNTER.count([text]).tolist() == [library_count(text)]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.lists(st.integers(0, 8), min_size=4, max_size=4), min_size=1, max_size=40))
def test_composed_maps_give_each_chunk_s_first_state(rows):
    from ratekit.llm.token_counter import AFTER

    state, expected = CLOSED, []
    for row in rows:
        expected.append(state)
        for symbol in row:
            state = int(AFTER[symbol * 8 + state])
    assert entry_states(np.array(rows, np.uint8)).tolist() == expected
