"""Token counts by a transducer compiled from a byte-pair vocabulary.

The encoding of a word grows deterministically with its bytes: after each byte, one token
is the last of the encoding so far. A transducer state keeps the pieces of text that may
still grow into a token, and each transition carries how many tokens the count changes by.
States are compiled when a text first needs them.

A text is cut into chunks. The state map of a chunk is what it does from any entry state:
the text before its first certain word boundary (which depends on what comes before), the
tokens after it, and the text after its last one. State maps compose associatively, so the
upward pass of a prefix scan over the chunks gives the count of the whole text however it was
cut. Open text is passed on by reference and counted once, when both its ends are known, so
the time grows with the length of a text, also of one without any boundary.
"""

from __future__ import annotations

import re
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quayside.llm.vocabulary import SEGMENT, SPACE, WORD, Vocabulary, byte_characters, read_vocabulary

CHUNK_CHARS = 1 << 16
STATE_LIMIT = 200_000
SEGMENT_LIMIT = 500_000


class State:
    """Open pieces as (text, token before it, tokens up to it less tokens so far)."""

    __slots__ = ("open", "next")

    def __init__(self, pieces):
        self.open, self.next = pieces, {}


class WordTransducer:
    """Counts the BPE tokens of one word, a byte at a time."""

    def __init__(self, vocabulary: Vocabulary):
        self.born = {bytes([b]): -1 for b in range(256)}
        self.parts: dict[bytes, tuple[bytes, bytes]] = {}
        self.merges = {}
        for rank, pair in enumerate(vocabulary.merges):
            self.merges[pair] = rank
            if self.born.setdefault(pair[0] + pair[1], rank) == rank:
                self.parts[pair[0] + pair[1]] = pair
        self.prefixes = {t[:n] for t in self.born for n in range(1, len(t))}
        self.left_edge = lru_cache(maxsize=None)(lambda token: self._edge(token, 0))
        self.right_edge = lru_cache(maxsize=None)(lambda token: self._edge(token, 1))
        self.reset()

    def reset(self) -> None:
        self.start = State(((b"", b"", 0),))
        self.states = {self.start.open: self.start}

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, float]]:
        """What stood at one edge of a token while it was merged, with the merge that ended it."""
        pieces = [(token, float("inf"))]
        while token in self.parts:
            ends = self.born[token]
            token = self.parts[token][side]
            pieces.append((token, ends))
        return pieces

    def adjacent(self, left: bytes, right: bytes) -> bool:
        """Whether the two tokens stay apart: no merge across their border comes first."""
        rights = self.left_edge(right)
        for a, a_ends in self.right_edge(left):
            for b, b_ends in rights:
                rank = self.merges.get((a, b))
                if rank is not None and rank < a_ends and rank <= b_ends:
                    return False
        return True

    def _compile(self, state: State, byte: int) -> tuple[State, int]:
        still_open, last, change = [], b"", 0
        for text, before, back in state.open:
            grown = text + bytes([byte])
            if grown in self.born and (not before or self.adjacent(before, grown)):
                last, change = grown, back + 1
            if grown in self.prefixes:
                still_open.append((grown, before, back))
        key = (*((t, b, n - change) for t, b, n in still_open), (b"", last, 0))
        target = self.states.get(key)
        if target is None:
            target = self.states[key] = State(key)
        state.next[byte] = target, change
        return target, change

    def count(self, word: bytes) -> int:
        state, tokens = self.start, 0
        for begin in range(0, len(word), CHUNK_CHARS):
            if len(self.states) > STATE_LIMIT:
                self.reset()
                state = self.states.setdefault(state.open, State(state.open))
            for byte in word[begin : begin + CHUNK_CHARS]:
                state, change = state.next.get(byte) or self._compile(state, byte)
                tokens += change
        return tokens


class StateMap(NamedTuple):
    """A chunk's effect: open text in front, tokens between the cuts, open text behind.

    Open text is held in parts. Without a cut, all of it is in front and `tail` is None.
    """

    head: tuple[str, ...]
    tokens: int
    tail: tuple[str, ...] | None


class TokenCounter:
    """Counts the tokens of whole texts as the vocabulary's tokenizer gives them."""

    def __init__(self, path: str):
        vocabulary = read_vocabulary(path)
        self.words = WordTransducer(vocabulary)
        self.split_known = regex.compile(WORD).findall
        self.split_any = Tokenizer.from_file(path).pre_tokenizer.pre_tokenize_str
        self.bytes = str.maketrans(byte_characters())
        self.segments = re.compile(SEGMENT).findall
        self.special = list(vocabulary.special)
        self.split_special = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))).split
        self.known: dict[str, int] = {}

    def _words(self, text: str) -> list[bytes]:
        """The words of a text; the tokenizer says what characters are that newer Unicode versions add."""
        if text.isascii() or text.strip().isprintable():
            return [w.encode() for w in self.split_known(text)]
        return [w.translate(self.bytes).encode("latin-1") for w, _ in self.split_any(text)]

    def _segment(self, text: str) -> int:
        found = self.known.get(text)
        if found is None:
            if text.isalpha() or text[0] == " " and text[1:].isalpha():
                found = self.words.count(text.encode())
            else:
                plain = self.split_special(text) if any(s in text for s in self.special) else [text]
                found = len(plain) - 1 + sum(self.words.count(w) for p in plain for w in self._words(p))
            if len(self.known) >= SEGMENT_LIMIT:
                self.known.clear()
            if len(text) < 100:
                self.known[text] = found
        return found

    def state_map(self, chunk: str) -> StateMap:
        pieces = self.segments(chunk)
        if len(pieces) < 2:
            return StateMap((chunk,), 0, None)
        inner = pieces[1:-1]
        counts = list(map(self.known.get, inner))
        if None in counts:
            counts = [self._segment(p) if n is None else n for p, n in zip(inner, counts)]
        return StateMap((pieces[0],), sum(counts), (pieces[-1],))

    def compose(self, a: StateMap, b: StateMap) -> StateMap:
        behind = a.head if a.tail is None else a.tail
        cut = behind[-1][-1] not in SPACE and b.head[0][0] in SPACE
        inner = [behind, b.head] if cut else [behind + b.head]
        head = inner.pop(0) if a.tail is None else a.head
        tail = inner.pop() if b.tail is None and inner else b.tail
        return StateMap(head, a.tokens + sum(self._segment("".join(t)) for t in inner) + b.tokens, tail)

    def count(self, text: str, chunk_chars: int = CHUNK_CHARS) -> int:
        if not text:
            return 0
        maps = [self.state_map(text[i : i + chunk_chars]) for i in range(0, len(text), chunk_chars)]
        while len(maps) > 1:
            maps = [self.compose(a, b) for a, b in zip(maps[::2], maps[1::2])] + maps[len(maps) // 2 * 2 :]
        head, tokens, tail = maps[0]
        return tokens + sum(self._segment("".join(t)) for t in (head, tail) if t)


@lru_cache(maxsize=2)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def token_count(text: Column, tokenizer_path: str) -> Column:
    """The number of tokens of each text, as long; null and empty texts have none.

    Special strings inside a text count as one token each. The tokenizer file must be
    readable under the same path on every executor.
    """

    @F.pandas_udf("long")
    def counts(texts: pd.Series) -> pd.Series:
        count = _counter(tokenizer_path).count
        return pd.Series([count(t) if t else 0 for t in texts], dtype="int64")

    return counts(text)
