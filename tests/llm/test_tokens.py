import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quayside.llm.bpe_codec import ForcedBoundaryCodec, encode_and_decode
from quayside.llm.packing import Encoder, pack, repeat_counts
from quayside.llm.token_counts import TokenCounter, token_count
from tests.llm.conftest import ODD_TEXTS, invented

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXT = st.text(st.sampled_from(list("aetihs '!1 \n\té日　")), max_size=60)


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(BYTES), Tokenizer.from_file(BYTES)


@pytest.fixture(scope="module")
def codec():
    return ForcedBoundaryCodec(WORDS), Tokenizer.from_file(WORDS)


@settings(max_examples=300, deadline=None)
@given(text=TEXT, chunk=st.integers(1, 70))
def test_counts_are_the_librarys_however_a_text_is_cut(counter, text, chunk):
    ours, library = counter
    assert ours.count(text, chunk) == len(library.encode(text, add_special_tokens=False).ids)


@settings(max_examples=300, deadline=None)
@given(text=TEXT)
def test_codec_gives_the_librarys_ids_and_text(codec, text):
    ours, library = codec
    ids = library.encode(text, add_special_tokens=False).ids
    assert ours.encode(text) == (np.array(ids, "<u4").tobytes(), library.decode(ids, skip_special_tokens=False).encode())


@pytest.mark.parametrize("unit", [" ", "\n", "\u3000", "x", "ab1", "é!", "word" + " " * 60_000, "<|endoftext|>" + "\n" * 60_000])
def test_very_long_runs(counter, unit):
    encoder = Encoder(BYTES)
    text = "it's" + unit * ((5_000_000 if unit in " \nx" else 500_000) // len(unit)) + " end"
    assert counter[0].count(text) == len(encoder.encode(text))
    short = "it's" + unit * (200_000 // len(unit))
    for whole in (short, short + "end", short + "<|endoftext|>"):
        ids = counter[1].encode(whole, add_special_tokens=False).ids
        assert encoder.encode(whole).tolist() == ids and counter[0].count(whole) == len(ids)


def test_unassigned_characters_before_an_apostrophe(counter):
    ours, library = counter
    texts = [f"{chr(c)}'s a{chr(c)}'re" for c in (*range(0x80, 0xD800, 61), *range(0xE000, 0x110000, 611))]
    assert [ours.count(t) for t in texts] == [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]


def test_tables_with_odd_rows(odd_documents, no_documents, counter, codec):
    counts = odd_documents.select("text", token_count(F.col("text"), BYTES)).collect()
    assert len(counts) == len(ODD_TEXTS) + 4
    assert all(n == len(counter[1].encode(t or "", add_special_tokens=False).ids) for t, n in counts)
    coded = {r.doc_id: r for r in encode_and_decode(odd_documents, WORDS).collect()}
    for n, text in enumerate(ODD_TEXTS):
        ids = codec[1].encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(coded[n].ids, "<u4").tolist() == ids
        assert coded[n].decoded == codec[1].decode(ids, skip_special_tokens=False)
    assert encode_and_decode(no_documents, WORDS).count() == 0


def test_packing_places_every_token_once(spark, odd_documents, no_documents, counter):
    more = spark.createDataFrame([(100 + n, invented(20 + 37 * n, n)) for n in range(60)], "doc_id long, text string")
    documents = odd_documents.select("doc_id", "text").union(more)
    texts = {r.doc_id: r.text for r in documents.where("doc_id is not null").collect()}
    pieces = pack(documents, BYTES, 256).toPandas()
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 256
    for doc_id, own in pieces[pieces.doc_id != 3].groupby("doc_id"):
        ids = np.array(counter[1].encode(texts[doc_id] or "", add_special_tokens=False).ids + [0], "<u4")
        own = own.sort_values("start")
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() == len(ids) == own.doc_tokens.iloc[0]
        assert own.ids_crc32.tolist() == [zlib.crc32(ids[s : s + n].tobytes()) for s, n in zip(own.start, own.length)]
    assert (pieces.doc_id == 3).sum() == 3
    assert 256 * pieces.sequence_id.nunique() - pieces.length.sum() < 256
    assert pack(no_documents, BYTES).count() == 0


def test_repeat_counts_never_exceed_the_histogram():
    histogram = np.array([0, 5, 3, 9, 4])
    counts = repeat_counts(histogram, np.array([(1, 4, 0), (2, 3, 0), (1, 1, 3)]))
    used = np.array([counts[0] + 2 * counts[2], counts[1], counts[1] + counts[2], counts[0]])
    assert counts.sum() > 0 and (used <= histogram[1:]).all()
