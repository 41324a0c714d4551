"""Exact token counts of a byte-level BPE vocabulary from two finite-state transducers, without encoding.

The *splitter* cuts a text into words.  It reads one symbol per character (its
kind, settled by at most two characters ahead) and has eight states, so what a
chunk of text does is a map from entry state to exit state.  The maps of all
chunks are made side by side, and a parallel prefix scan composes them into
the state in which every chunk begins.

The *counter* reads a word byte by byte.  Each transition carries the change
in the number of tokens, so a word's tokens are the sum along its path.  Its
state holds the places where a token may still be open: the token's beginning
in the vocabulary's trie, the token before it, and the tokens up to there.
A token is right if merging would leave it and the one before it apart.
States and transitions are compiled when a text first needs them.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratekit.llm.corpus import read_corpus, size_slices, tokenizer_path

# ---------------------------------------------------------------- words

# Kinds of characters, then the symbols that the splitter reads: letter, number, other mark, apostrophe
# before one or two letters of a short form ('s, 'll), white space within a run, a space that belongs to
# the next word, white space alone, and the end of a text.
LETTER, NUMBER, OTHER, SHORT_1, SHORT_2, BLANK, JOINED, ALONE, END = range(9)
_UNKNOWN = 255
# States, named for what came before: a closed word, a run of one kind, a joined space, a short form's apostrophe.
CLOSED, IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_BLANKS, AFTER_SPACE, LAST_OF_SHORT, FIRST_OF_SHORT = range(8)
CHUNK = 32


def _splitter() -> tuple[np.ndarray, np.ndarray]:
    """Next state, and whether a word begins, by symbol and state."""
    after = np.empty((9, 8), np.uint8)
    begins = np.ones((9, 8), bool)
    for symbol, run in ((LETTER, IN_LETTERS), (NUMBER, IN_NUMBERS), (OTHER, IN_OTHERS), (BLANK, IN_BLANKS)):
        after[symbol] = run
        begins[symbol, run] = False
    after[SHORT_1], after[SHORT_2] = LAST_OF_SHORT, FIRST_OF_SHORT
    after[JOINED], after[ALONE], after[END] = AFTER_SPACE, CLOSED, CLOSED
    # Within a run of marks or after a joined space an apostrophe is a mark like any other.
    for symbol in (SHORT_1, SHORT_2):
        after[symbol, [IN_OTHERS, AFTER_SPACE]], begins[symbol, IN_OTHERS] = IN_OTHERS, False
    begins[: SHORT_2 + 1, AFTER_SPACE] = False
    after[LETTER, [FIRST_OF_SHORT, LAST_OF_SHORT]] = LAST_OF_SHORT, CLOSED
    begins[LETTER, [FIRST_OF_SHORT, LAST_OF_SHORT]] = False
    return after.ravel(), begins.ravel()


AFTER, BEGINS = _splitter()


def entry_states(symbols: np.ndarray) -> np.ndarray:
    """The state before each chunk (row) of ``symbols``, by composing the chunks' state maps."""
    maps = np.tile(np.arange(8, dtype=np.uint8), (len(symbols), 1))
    for column in symbols.T.astype(np.int64) * 8:
        maps = AFTER[column[:, None] + maps]
    step = 1
    while step < len(maps):
        maps[step:] = np.take_along_axis(maps[step:], maps[:-step].astype(np.int64), axis=1)
        step *= 2
    return np.append(np.uint8(CLOSED), maps[:-1, CLOSED])


def word_begins(symbols: np.ndarray) -> np.ndarray:
    """Whether a word begins at each symbol."""
    padded = np.append(symbols, np.full(-len(symbols) % CHUNK, END, np.uint8)).reshape(-1, CHUNK)
    state, begins = entry_states(padded).astype(np.int64), np.empty(padded.shape, bool)
    for i, column in enumerate(padded.T.astype(np.int64) * 8):
        begins[:, i], state = BEGINS[column + state], AFTER[column + state].astype(np.int64)
    return begins.ravel()[: len(symbols)]


# ---------------------------------------------------------------- tokens of a word


class TokenTransducer:
    """Transitions of the counter, compiled on demand: ``(state, byte)`` gives the next state and the added tokens.

    They lie in an open hash table of numpy arrays, so that many words move on
    together.  Past ``most_states`` the table starts anew, which bounds memory
    and never changes a count.
    """

    _MIX = np.uint64(0x9E3779B97F4A7C15)

    def __init__(self, vocabulary: dict[bytes, int], merges: list[tuple[int, int, int]], most_states: int = 400_000):
        self.ranks = {(a, b): rank for rank, (a, b, _) in enumerate(merges)}
        self.parts = {whole: (a, b, rank) for rank, (a, b, whole) in enumerate(merges)}
        if len(self.parts) < len(merges) or any(
            self.parts.get(x, (0, 0, -1))[2] >= rank for rank, (a, b, _) in enumerate(merges) for x in (a, b)
        ):
            raise ValueError("a token is formed in two ways, or merged before it is formed")
        self.most_states = most_states
        self.child, self.token, self.inner = {}, [-1], [True]
        for text, token in vocabulary.items():
            node = 0
            for byte in text:
                self.inner[node] = True
                node = self.child.setdefault((node, byte), len(self.token))
                if node == len(self.token):
                    self.token.append(-1)
                    self.inner.append(False)
            self.token[node] = token
        self.edge = [lru_cache(maxsize=None)(lambda token, side=side: self._edge(token, side)) for side in (0, 1)]
        self.clear()

    def clear(self) -> None:
        start = ((0, -1, 0),)
        self.states, self.number = [start], {start: 0}
        self._table(1 << 16)

    def _table(self, size: int) -> None:
        self.size, self.used = size, 0
        self.keys, self.next, self.added = np.full(size, -1), np.zeros(size, np.int32), np.zeros(size, np.int16)

    def _edge(self, token: int, side: int) -> list[tuple[int, int, float]]:
        """The parts at one edge of ``token`` while it is merged: part, when it forms and when it is merged."""
        found, until = [], float("inf")
        while token in self.parts:
            *parts, rank = self.parts[token]
            found.append((token, rank, until))
            token, until = parts[side], rank
        return [*found, (token, -1, until)]

    def apart(self, left: int, right: int) -> bool:
        """Whether merging the text of two tokens gives these two again."""
        for x, x_from, x_until in self.edge[1](left):
            for y, y_from, y_until in self.edge[0](right):
                rank = self.ranks.get((x, y))
                # Of equal merges the leftmost is first, hence < on the left and <= on the right.
                if rank is not None and max(x_from, y_from) < rank < x_until and rank <= y_until:
                    return False
        return True

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        last, open_tokens = None, []
        for node, before, tokens in self.states[state]:  # longest first
            node = self.child.get((node, byte))
            if node is None:
                continue
            token = self.token[node]
            if last is None and token >= 0 and (before < 0 or self.apart(before, token)):
                last, added = token, tokens + 1
            if self.inner[node]:
                open_tokens.append((node, before, tokens))
        reached = (*((node, before, tokens - added) for node, before, tokens in open_tokens), (0, last, 0))
        number = self.number.setdefault(reached, len(self.states))
        if number == len(self.states):
            self.states.append(reached)
        return number, added

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot that holds each key, or the free one where it belongs."""
        slots = ((keys.astype(np.uint64) * self._MIX) >> np.uint64(32)).astype(np.int64) & (self.size - 1)
        stored = self.keys[slots]
        wrong = np.flatnonzero((stored != keys) & (stored >= 0))
        while len(wrong):
            slots[wrong] = (slots[wrong] + 1) & (self.size - 1)
            stored = self.keys[slots[wrong]]
            wrong = wrong[(stored != keys[wrong]) & (stored >= 0)]
        return slots

    def _insert(self, keys: np.ndarray, reached: np.ndarray, added: np.ndarray) -> None:
        if 2 * (self.used + len(keys)) > self.size:
            held = np.flatnonzero(self.keys >= 0)
            old = self.keys[held], self.next[held], self.added[held]
            self._table(self.size * 2)
            self._insert(*old)
            return self._insert(keys, reached, added)
        while len(keys):  # of keys that want the same free slot one gets it, the others try again
            slots = self._slots(keys)
            self.keys[slots] = keys
            got = self.keys[slots] == keys
            self.next[slots[got]], self.added[slots[got]] = reached[got], added[got]
            self.used += int(got.sum())
            keys, reached, added = keys[~got], reached[~got], added[~got]

    def step(self, states: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Move each state on by one byte: next states and added tokens."""
        keys = states * 256 + symbols
        slots = self._slots(keys)
        missing = self.keys[slots] < 0
        if missing.any():
            new = np.unique(keys[missing])
            compiled = np.array([self._compile(*divmod(key, 256)) for key in new.tolist()])
            self._insert(new, compiled[:, 0], compiled[:, 1])
            slots = self._slots(keys)
        return self.next[slots].astype(np.int64), self.added[slots]

    def count(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, together: int = 64) -> np.ndarray:
        """Tokens of each word, given as a place in the bytes ``data``."""
        if len(self.states) > self.most_states:
            self.clear()
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        states, tokens = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        # Words still open after i bytes come first, as they are sorted by length.
        for i in range(min(together, int(lengths.max(initial=0)))):
            n = int(np.searchsorted(-lengths, -i))
            states[:n], added = self.step(states[:n], data[starts[:n] + i])
            tokens[:n] += added
        for w in range(int(np.searchsorted(-lengths, -together))):
            tokens[w] += self._count_rest(int(states[w]), data[starts[w] + together : starts[w] + lengths[w]])
        counts = np.empty_like(tokens)
        counts[order] = tokens
        return counts

    def _count_rest(self, state: int, data: np.ndarray) -> int:
        tokens, known = 0, {}
        for byte in data.tobytes():
            reached = known.get((state, byte))
            if reached is None:
                reached = known[state, byte] = self._compile(state, byte)
            state, added = reached
            tokens += added
        return tokens


# ---------------------------------------------------------------- texts


class TokenCounter:
    """Token counts of whole texts for a byte-level BPE file of the tokenizers library."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        with open(path, encoding="utf-8") as file:
            about = json.load(file)
        model, splits, special = about["model"], about["pre_tokenizer"], about["added_tokens"]
        if (
            model["type"] != "BPE" or splits["type"] != "ByteLevel" or splits["add_prefix_space"] or about["normalizer"]
            or model.get("ignore_merges") or model.get("dropout")
            or any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in special)
        ):
            raise ValueError("not a plain byte-level BPE vocabulary")
        self.split = Tokenizer.from_file(path).pre_tokenizer.pre_tokenize_str
        marks = sorted((t["content"] for t in special), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, marks)) or "(?!)")
        # The vocabulary writes each byte as a letter: printable ones as themselves, the rest in order from U+0100.
        letters = sorted(ByteLevel.alphabet())
        own = {c: ord(c) for c in letters if ord(c) < 256}
        byte = own | dict(zip(letters[len(own) :], sorted(set(range(256)).difference(own.values()))))
        ids = model["vocab"]
        pairs = [merge if isinstance(merge, list) else merge.split(" ") for merge in model["merges"]]
        ranked = [(ids[a], ids[b], ids[a + b]) for a, b in pairs]
        known = set(marks)
        self.words = TokenTransducer({bytes(map(byte.get, t)): i for t, i in ids.items() if t not in known}, ranked)
        self.kinds = np.full(0x110001, _UNKNOWN, np.uint8)
        self.kinds[0x110000] = END

    def _learn_kinds(self, points: np.ndarray) -> None:
        """Ask the library for the kind of characters not met before: it parts them from all but their own kind."""
        for at in range(0, len(points), 10_000):
            part = points[at : at + 10_000]
            kinds = np.full(len(part), BLANK, np.uint8)
            for kind, beside in ((LETTER, "a"), (NUMBER, "1"), (OTHER, "!")):
                row = "".join(f"\n{beside}{chr(p)}" for p in part.tolist())
                begins = np.zeros(len(row) + 1, bool)
                begins[[a for _, (a, _) in self.split(row)]] = True
                kinds[~begins[2 :: 3][: len(part)]] = kind
            self.kinds[part] = kinds

    def _symbols(self, points: np.ndarray) -> np.ndarray:
        kinds = self.kinds[points]
        if (kinds == _UNKNOWN).any():
            self._learn_kinds(np.unique(points[kinds == _UNKNOWN]))
            kinds = self.kinds[points]
        symbols = kinds.copy()
        following = np.append(kinds[1:], END)
        last = (kinds == BLANK) & (following != BLANK) & (following != END)
        symbols[last] = np.where(points[last] == ord(" "), JOINED, ALONE)
        quotes = np.flatnonzero(points == ord("'"))
        ahead = np.append(points, [0, 0])
        first, second = ahead[quotes + 1], ahead[quotes + 2]
        symbols[quotes[np.isin(first, [ord(c) for c in "stmd"])]] = SHORT_1
        pairs = [ord(a) << 21 | ord(b) for a, b in ("re", "ve", "ll")]
        symbols[quotes[np.isin(first.astype(np.int64) << 21 | second, pairs)]] = SHORT_2
        return symbols

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text; a special token's string counts as that token."""
        parts = [self.special.split(t) if "<" in t or self.special.search(t) else [t] for t in texts]
        counts = np.array([len(p) - 1 for p in parts], np.int64)
        flat = [p for of_text in parts for p in of_text]
        owner = np.repeat(np.arange(len(texts)), [len(p) for p in parts])
        # Every part is followed by a NUL that becomes the sign for its end.
        data = "\0".join([*flat, ""]).encode()
        points = np.frombuffer("\0".join([*flat, ""]).encode("utf-32-le"), np.uint32).copy()
        ends = np.cumsum([len(p) + 1 for p in flat]) - 1
        points[ends] = 0x110000
        begins = np.flatnonzero(word_begins(self._symbols(points)))
        widths = np.ones(len(points), np.int64)
        for bound in (0x80, 0x800, 0x10000):
            widths += points >= bound
        widths[ends] = 1
        places = np.append(np.cumsum(widths) - widths, len(data))
        starts, lengths = places[begins], np.diff(places[np.append(begins, len(points))])
        is_word = points[begins] != 0x110000
        part = np.searchsorted(ends, begins[is_word])
        tokens = self.words.count(np.frombuffer(data, np.uint8), starts[is_word], lengths[is_word])
        return counts + np.bincount(owner[part], tokens, minlength=len(texts)).astype(np.int64)


@lru_cache(maxsize=1)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """doc_id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) per row of ``docs``.

    ``tokenizer`` is the path of a byte-level BPE file.  A NULL text is an empty
    one, with no tokens.  Repeated rows and NULL doc_ids are kept; other columns
    are dropped.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer)
        for batch in batches:
            column, sizes = batch.column("text"), pc.fill_null(pc.binary_length(batch.column("text")), 0)
            counts = [np.zeros(0, np.int64)]
            for a, b in size_slices(sizes.to_pylist(), 2_000_000):
                counts.append(counter.count([t or "" for t in column.slice(a, b - a).to_pylist()]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), sizes.cast(pa.int64()), pa.array(np.concatenate(counts))],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    counted = columns.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None, limit: int = 1024
) -> DataFrame:
    """Token counts of all documents, and which exceed ``limit`` tokens."""
    return count_tokens(read_corpus(spark, data_dir), tokenizer or tokenizer_path("byte_bpe_50k.json"), limit)
