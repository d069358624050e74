"""BPE encoding and decoding by forced-boundary splitting.

Two neighbouring bytes that stand together inside no token of the vocabulary are never
merged, so a word is cut between them and its fragments are encoded independently; their
ids, one after the other, are the ids of the word. White space is such a boundary for a
vocabulary that drops it, which makes every run of other characters a unit that is encoded
once and remembered.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from quayside.llm.vocabulary import byte_characters

REMEMBERED = 300_000

# Words of the vocabulary's splitter, which drops white space.
WORD = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def remember(known: dict, text, found) -> None:
    """Keep what was found for a short text; start anew when the memory is full."""
    if len(known) >= REMEMBERED:
        known.clear()
    if len(text) < 100:
        known[text] = found


class ForcedBoundaryCodec:
    """Encodes with a word-end BPE vocabulary whose splitter drops white space."""

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.end = model["end_of_word_suffix"] or ""
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.last = models.BPE(vocab=model["vocab"], merges=merges, end_of_word_suffix=self.end or None)
        self.inner = models.BPE(vocab=model["vocab"], merges=merges)
        self.joined = {t[i : i + 2] for t in (t.removesuffix(self.end) for t in model["vocab"]) for i in range(len(t) - 1)}
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.split = regex.compile(WORD).findall
        self.characters = {b: c for c, b in byte_characters().items()}
        self.known: dict[bytes, tuple[bytes, bytes]] = {}
        self.words: dict[str, tuple[bytes, bytes]] = {}

    def fragments(self, word: str) -> list[str]:
        """The word, cut at every pair of characters that no token holds."""
        cuts = [i for i in range(1, len(word)) if word[i - 1 : i + 1] not in self.joined]
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])]

    def _words(self, text: str) -> list[str]:
        """Normalised words in byte characters, as the tokenizer splits them."""
        if text.isprintable() and ord(max(text)) < 0x250:  # Latin letters are composed already and have one lower-case form
            text = text.lower()
            words = [text] if text.isalpha() else self.split(text)
            return words if text.isascii() else [w.encode().decode("latin-1").translate(self.characters) for w in words]
        return [w for w, _ in self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))]

    def _encode_word(self, word: str) -> tuple[bytes, bytes]:
        found = self.words.get(word)
        if found is None:
            *inner, last = self.fragments(word)
            tokens = [t for f in inner for t in self.inner.tokenize(f)] + self.last.tokenize(last)
            found = b"".join(t.id.to_bytes(4, "little") for t in tokens), " ".join(t.value for t in tokens).encode()
            remember(self.words, word, found)
        return found

    def _encode_run(self, run: bytes) -> tuple[bytes, bytes]:
        """Ids (little-endian unsigned 32-bit) and decoded text of characters without white space."""
        text = run.decode()
        if any(s in text for s in self.special):
            encoded = self.library.encode(text, add_special_tokens=False)
            return b"".join(i.to_bytes(4, "little") for i in encoded.ids), " ".join(encoded.tokens).encode()
        words = [self._encode_word(w) for w in self._words(text)]
        return (words[0] if len(words) == 1 else (b"".join(i for i, _ in words), b" ".join(t for _, t in words)))

    def encode(self, text: str) -> tuple[bytes, bytes]:
        """The ids of a text as little-endian unsigned 32-bit integers, and its decoded text."""
        known, ids, decoded = self.known, [], []
        for run in text.encode().split():
            found = known.get(run)
            if found is None:
                found = self._encode_run(run)
                remember(known, run, found)
            ids.append(found[0])
            if found[1]:
                decoded.append(found[1])
        return b"".join(ids), b" ".join(decoded)


@lru_cache(maxsize=2)
def _codec(path: str) -> ForcedBoundaryCodec:
    return ForcedBoundaryCodec(path)


def encode_and_decode(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id, ids (binary, little-endian unsigned 32-bit) and decoded (string) of every text.

    A null text counts as empty and has no ids. Rows keep their number, repeated ones too.
    The tokenizer file must be readable under the same path on every executor.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(tokenizer_path)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                ids, decoded = zip(*(codec.encode(t) for t in part.column(1).to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.binary()), pa.array(decoded, pa.binary()).cast(pa.string())],
                    ["doc_id", "ids", "decoded"],
                )

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(encode, f"doc_id {kind}, ids binary, decoded string")
