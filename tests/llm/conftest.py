import os
import random

import pytest

# Invented rows: odd texts, copies under one and several ids, and columns whose names clash
# with those the operators use inside.
ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "a b c",
    "a  b\tc",
    "a b c",
    "Straße naïve ΑΣΣ 日本語 é",
    "x" * 5000,
    "<|endoftext|> it's <|endoftext|>'sfoo we'll  end ",
    "a\x1cb !\x1c \x85 c\x85d　e",
    "word " * 3000,
    "All rights reserved.\nsame line of some words here\nsame line of some words here",
]


def invented(words: int, seed: int) -> str:
    pick = random.Random(seed)
    text = ["".join(pick.choice(["the", "an", "er", "ing", "on", "ti"]) for _ in range(pick.randint(1, 4))) for _ in range(words)]
    return "\n".join(" ".join(text[i : i + 12]) for i in range(0, words, 12))


@pytest.fixture(scope="session")
def odd_documents(spark):
    rows = [(n, t) for n, t in enumerate(ODD_TEXTS)] + [(3, "one"), (3, "one"), (None, "one"), (None, None)]
    clash = "key string, component string, content string, document string, target int, id string, n_removed int, rank int"
    return spark.createDataFrame(
        [(i, t, "en", "s", 1, *(["x"] * 4), 1, "x", 7, 7) for i, t in rows],
        "doc_id long, text string, lang string, source string, n_chars long, " + clash,
    ).repartition(3)


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)


@pytest.fixture(scope="session")
def tokenizers_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
