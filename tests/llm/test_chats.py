from hashlib import sha256

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quayside.llm import chats
from quayside.llm.chats import ChatWriter, chat_digests, escape, format_chats, read_turns, text_part, unescape

# Made-up texts out of the pieces of control strings.
TEXT = st.lists(st.sampled_from(["<", "[", "\\", "/", "s>", "INST]", "|", "|text|>", "</s>", "<|image|>", "é", "\n"])).map("".join)
PARTS = st.lists(st.one_of(TEXT, st.sampled_from(["image", "audio", "document", "other"]).map(lambda k: (k,))), max_size=5)


@given(TEXT)
def test_escaped_texts_hold_no_control_strings(text):
    assert unescape(escape(text)) == text
    assert not any(c in escape(text) for c in ("<s>", "</s>", "[INST]", "[/INST]", "<|"))


@given(st.lists(st.tuples(TEXT, PARTS), max_size=4))
def test_turns_are_read_back_exactly(turns):
    writer = ChatWriter()
    for role, parts in turns:
        writer.turn(role, [{"kind": "text", "text": p} if isinstance(p, str) else {"kind": p[0]} for p in parts])
    formatted = "".join(writer.written)
    assert len(formatted) == writer.length
    for (role, parts), (read_role, read) in zip(turns, read_turns(formatted), strict=True):
        assert (read_role, "".join(read[::2])) == (role, "".join(p for p in parts if isinstance(p, str)))
        assert read[1::2] == [p[0] for p in parts if not isinstance(p, str)]
    assert [formatted[a["start"] :].startswith(f"<|{a['kind']}|>") for a in writer.attachments] == [True] * len(writer.attachments)


def test_attachments_and_loss_of_typed_parts(spark):
    fields = ["kind", "text", "reference", "width", "height", "seconds", "pages"]
    part = lambda kind, **given: tuple({"kind": kind, **given}.get(f) for f in fields)
    # A made-up conversation about attachments.
    rows = [
        (1, 0, "user", [part("text", text="see "), part("image", reference="a.png", width=56, height=29), part("document", reference="b", pages=2)]),
        (1, 1, "assistant", [part("text", text="a [INST] "), None, part("text", text="b"), part("audio", reference="c", seconds=1.5), part("video")]),
        (2, None, None, None),
    ]
    one, two = sorted(format_chats(spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts array<{chats.PART}>")).collect())
    assert one.formatted == (
        "<|role|>user<|text|>see <|image|><|document|></s><|role|>assistant<|text|>a [\\INST] b<|audio|><|other|></s>"
    )
    assert [(a.kind, a.reference, a.tokens) for a in one.attachments] == [
        ("image", "a.png", 4), ("document", "b", 2048), ("audio", "c", 38), ("other", None, 0)
    ]
    assert [one.formatted[s.start : s.start + s.length] for s in one.loss] == ["a [\\INST] b"]
    assert (two.formatted, two.loss, two.attachments) == ("<|role|><|text|></s>", [], [])


def test_digests_of_odd_and_very_long_conversations(spark, monkeypatch):
    # Made-up turns: nulls, repeated rows, and one conversation that holds most rows.
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", None), (1, 1, "assistant", "b"), (2, 0, None, "x"), (None, 0, "user", "y")]
    rows += [(3, n, ("user", "assistant")[n % 2], f"{n} </s> " * 700) for n in range(600)]
    turns = spark.createDataFrame([(*r, "z") for r in rows], "conv_id long, turn long, role string, text string, chunk string")
    formatted = format_chats(turns.repartition(5).withColumn("parts", text_part(F.col("text"))))
    assert formatted.where("conv_id = 3").count() > 1
    got = {r.conv_id: r for r in chat_digests(formatted).collect()}
    assert set(got) == {1, 2, 3, None}
    for conv_id, r in got.items():
        own = sorted((r[1:] for r in rows if r[0] == conv_id), key=lambda r: r[0])
        learnt = "".join(text or "" for _, role, text in own if role == "assistant")
        assert r.n_turns == len(own)
        assert r.turns_sha256 == sha256("".join(f"{role or ''}\n{text or ''}\n" for _, role, text in own).encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(learnt), sha256(learnt.encode()).hexdigest())
    assert chat_digests(format_chats(turns.limit(0).withColumn("parts", text_part(F.col("text"))))).count() == 0
