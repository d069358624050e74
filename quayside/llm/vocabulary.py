"""Reading byte-level BPE tokenizer files (tokenizers' JSON format)."""

from __future__ import annotations

import json
from dataclasses import dataclass

# Word boundaries of the tokenizer's split pattern never fall elsewhere than before white
# space that follows other characters, so a text may be cut there into independent segments.
# The class lists Unicode's white space.
SPACE = "".join(map(chr, [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
SEGMENT = f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+"

WORD = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@dataclass(frozen=True)
class Vocabulary:
    """Tokens as bytes with their ids, the merges in rank order, and the special strings."""

    ids: dict[bytes, int]
    merges: list[tuple[bytes, bytes]]
    special: dict[str, int]


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


def read_vocabulary(path: str) -> Vocabulary:
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    byte = byte_characters()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}

    def raw(token: str) -> bytes:
        return bytes(byte[c] for c in token)

    model = spec["model"]
    pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
    return Vocabulary(
        {raw(t): i for t, i in model["vocab"].items() if t not in special},
        [(raw(left), raw(right)) for left, right in pairs],
        special,
    )
