import re
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.llm.licences import RULES, SENTENCE_END, WORDINGS, licences
from quayside.llm.quality_classifier import fit_quality, score_quality
from quayside.llm.quality_rules import quality_rules
from quayside.llm.toxicity import BUCKETS, ConvolutionalClassifier, fit_toxicity, known_words, language_thresholds, score_toxicity, unseen_scores, word_buckets
from quayside.session import shared_dir
from tests.llm.conftest import ODD_TEXTS, invented


def counts(text: str | None) -> tuple:
    words, windows, seen, copies = re.findall(r"[^\x20\x09-\x0D]+", text or ""), defaultdict(list), set(), 0
    for n in range(len(words) - 4):
        windows[tuple(words[n : n + 5])].append(n)
    repeated = {n + k for starts in windows.values() if len(starts) > 1 for n in starts for k in range(5)}
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            copies += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), copies, len(repeated)


def test_rule_counts_and_verdicts(spark, odd_documents, no_documents):
    trusted = spark.createDataFrame([(n,) for n in range(100, 130)], "doc_id long")
    # Made-up junk: words with symbols attached.
    more = [(n, invented(80, n) if n < 140 else invented(80, n).replace(" ", "$$$ ")) for n in range(100, 150)]
    documents = odd_documents.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id long, text string"))
    texts = dict(more) | dict(enumerate(ODD_TEXTS))
    rows = quality_rules(documents, trusted).where("doc_id is not null").drop("document").collect()
    for r in rows:
        found = counts(texts[r.doc_id])
        assert tuple(r)[1:6] == found
        assert r.base_failed == (found[0] < 10 or 100 * found[4] > 20 * found[0])
    assert {r.doc_id for r in rows if r.kept} == set(range(100, 140))
    assert quality_rules(odd_documents, trusted).where("kept").select("document.*").columns == odd_documents.columns
    assert quality_rules(no_documents, trusted).count() == 0


def test_classifiers_on_held_out_documents(spark, odd_documents, no_documents):
    bad = lambda n: n % 4 == 0
    toxic = lambda n: n % 3 == 0
    # Made-up corpus: junk has symbols attached, toxic texts hold an insult.
    texts = [(n, (invented(60, n).replace(" ", "&& ") if bad(n) else invented(60, n)) + (" you idiot" if toxic(n) else ""), "en") for n in range(600)]
    documents = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(n, int(not bad(n)), int(toxic(n))) for n in range(600)], "doc_id long, quality int, toxic int")
    quality = score_quality(documents, fit_quality(documents, labels)).where("held_out").collect()
    assert np.mean([r.predicted == int(not bad(r.doc_id)) for r in quality]) > 0.97
    model, thresholds = fit_toxicity(documents, labels)
    scored = score_toxicity(documents, model, thresholds).where("held_out").collect()
    assert set(thresholds) == {"en"} and np.mean([r.predicted == int(toxic(r.doc_id)) for r in scored]) > 0.97
    for rows in (score_quality(odd_documents, fit_quality(odd_documents, labels)), score_toxicity(odd_documents, model, thresholds)):
        assert all(0 <= r.score <= 1 for r in rows.collect())
    assert fit_quality(no_documents, labels) is None and fit_toxicity(no_documents, labels) == (None, {})
    assert score_quality(no_documents, None).count() == score_toxicity(no_documents, None, {}).count() == 0


def test_licences(spark, odd_documents, no_documents):
    # Invented texts around real licence sentences.
    texts = [
        (1, "no end mark\nAll rights reserved.\nmore"),
        (2, 'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in compliance\nwith the License.\nYou may obtain a copy of the License at\n\n  http://example.org'),
        (3, "You may obtain a copy of the License at"),
        (4, "Mit freundlichen. Released under the MIT License."),
    ]
    found = {r.doc_id: r.licences for r in licences(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert found == {1: ["LicenseRef-all-rights-reserved"], 2: ["Apache-2.0"], 3: [], 4: ["MIT"]}
    assert licences(odd_documents).where("licensed").count() == 1 and licences(no_documents).count() == 0


def test_licences_of_both_readings_are_found(spark):
    # Invented headers: one licence stands on a line of its own, the other is wrapped.
    apache = 'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in compliance\nwith the License.\nYou may obtain a copy of the License at\n\n  http://example.org'
    rows = [(1, f"Demo\nReleased under the MIT License.\n\n{apache}")]
    assert licences(spark.createDataFrame(rows, "doc_id long, text string")).first().licences == ["Apache-2.0", "MIT"]


def test_common_licences_and_the_longer_of_two(spark):
    # Invented files around real licence sentences.
    rules = {name: " ".join(sentences) for name, sentences in RULES}
    names = ["BSD-2-Clause", "BSD-3-Clause", "GPL-2.0-or-later", "ISC", "LGPL-2.1-or-later", "LGPL-3.0-or-later", "MPL-2.0"]
    rows = [(name, f"Demo.\n\n{rules[name]}") for name in names]
    found = licences(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert {r.doc_id: r.licences for r in found} == {name: [name] for name in names}


def test_full_licence_texts_are_named(spark):
    folder = Path("/usr/share/common-licenses")
    names = {
        "Apache-2.0": "Apache-2.0", "Artistic": "Artistic-1.0-Perl", "CC0-1.0": "CC0-1.0", "GFDL-1.2": "GFDL-1.2-only", "GFDL-1.3": "GFDL-1.3-only",
        "GPL-1": "GPL-1.0-only", "GPL-2": "GPL-2.0-only", "GPL-3": "GPL-3.0-only", "LGPL-2": "LGPL-2.0-only", "LGPL-2.1": "LGPL-2.1-only",
        "LGPL-3": "LGPL-3.0-only", "MPL-1.1": "MPL-1.1", "MPL-2.0": "MPL-2.0",
    }
    rows = [(name, (folder / name).read_text()) for name in names if (folder / name).exists()]
    if not rows:
        pytest.skip("no licence texts on this machine")
    found = licences(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert {r.doc_id: r.licences for r in found} == {name: [names[name]] for name, _ in rows}


def test_notices_with_names_and_colons(spark):
    bsd = " ".join(next(sentences for name, sentences in RULES if name == "BSD-2-Clause"))
    end = "may be used to endorse or promote products derived from this software without specific prior written permission."
    gpl = "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\nthe Free Software Foundation, either version 3 of the License, or\n(at your option) any later version."
    # Invented organisations in real notices.
    rows = {
        "university": (f"{bsd}\n3. Neither the name of the University nor the names of its contributors\n{end}", "BSD-3-Clause"),
        "company": (f"{bsd}\n* Neither the name of Example, Inc. nor the names of its contributors {end}", "BSD-3-Clause"),
        "author": (f"{bsd} The name of the author {end.replace('may be', 'may not be')}", "BSD-3-Clause"),
        "two clauses": (bsd, "BSD-2-Clause"),
        "colon": (gpl, "GPL-3.0-or-later"),
        "semicolon": (gpl.replace("software:", "software;"), "GPL-3.0-or-later"),
        "affero": (gpl.replace("GNU General", "GNU Affero General"), "AGPL-3.0-or-later"),
    }
    found = licences(spark.createDataFrame([(k, t) for k, (t, _) in rows.items()], "doc_id string, text string")).collect()
    assert {r.doc_id: r.licences for r in found} == {k: [name] for k, (_, name) in rows.items()}


def test_every_rule_sentence_can_be_met():
    # A rule's sentence that a text's own splitting would cut is never recognised.
    wordings = {s for _, sentences in RULES for s in sentences} | {w for found in WORDINGS.values() for w in found}
    assert [w for w in wordings if len(re.split(SENTENCE_END, w)) > 1] == []


def test_toxicity_learns_from_every_labelled_text(spark):
    # Made-up insults: one is common, the other stands only in texts that a sample of 2,000 by hash would leave out.
    order = spark.range(1, 5400, 2).where("pmod(crc32(string(id)), 5) != 0").orderBy(F.xxhash64("id")).toPandas().id.tolist()
    insult = {n: "blarg" if place >= 2000 else "zonk" for place, n in enumerate(order)}
    texts = [(n, f"{invented(6, n)} {insult.get(n, 'zonk') if n % 2 else ''} {n}", "en") for n in range(5400)]
    documents = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(n, n % 2) for n in range(5400)], "doc_id long, toxic int")
    model, _ = fit_toxicity(documents, labels)
    assert len(order) > 2100 and [s >= 0.5 for s in model.score([word_buckets(f"an er {w} on") for w in ("zonk", "blarg", "ti")])] == [True, True, False]


def test_toxicity_training_stores_less_than_the_texts_twice(spark):
    # Made-up words, nearly all of them in one text only.
    random = np.random.default_rng(5)
    texts = [(n, " ".join(f"{k:x}" for k in random.integers(1 << 24, 1 << 28, 400)) + (" blarg" if n % 2 else ""), "en") for n in range(500)]
    labels = spark.createDataFrame([(n, n % 2) for n in range(500)], "doc_id long, toxic int")
    folder = Path(shared_dir(spark).removeprefix("file:"))
    size = lambda: sum(f.stat().st_size for f in folder.glob("toxicity-*/*.parquet"))
    before = size()
    model, _ = fit_toxicity(spark.createDataFrame(texts, "doc_id long, text string, lang string"), labels)
    assert model and 0 < size() - before < 1.5 * sum(len(t) for _, t, _ in texts)


def test_unknown_words_can_be_left_out():
    # Made-up texts of which a few words are known, with runs of unknown words of all lengths.
    random = np.random.default_rng(4)
    texts = [word_buckets(" ".join(random.choice(["blarg", "zonk", "ti", "er", "an", "on"], n))) for n in range(60)]
    known = np.unique(np.concatenate([word_buckets("blarg zonk"), word_buckets("ti")]))
    seen = np.zeros((2, BUCKETS + 1))
    seen[:, known] = random.integers(20, 40, (2, len(known)))
    whole = ConvolutionalClassifier.from_counts(seen, np.array([50, 50]))
    numbers = np.full(BUCKETS + 1, len(known), np.int32)
    numbers[known] = np.arange(len(known))
    short, cut = whole.of(known), [known_words(ids, numbers) for ids in texts]
    assert sum(map(len, cut)) < sum(map(len, texts))
    target = np.arange(60) % 2
    for model, own in ((whole, texts), (short, cut)):
        model.train(own, target)
    assert np.allclose(whole.score(texts), short.score(cut), atol=1e-4)
    assert np.allclose(short.of(numbers[:-1]).score(texts), whole.score(texts), atol=1e-4)


def test_toxicity_thresholds_come_from_unseen_texts():
    # Made-up labels that nothing in the texts explains: only texts learnt by heart score well.
    random = np.random.default_rng(3)
    target = np.arange(120) % 2
    texts = [word_buckets(" ".join(f"w{k}" for k in random.integers(0, 60, 40))) for _ in target]
    apart = lambda scores: np.mean([a > b for a in scores[target == 1] for b in scores[target == 0]])
    model = ConvolutionalClassifier.start(texts, target)
    model.train(texts, target)
    assert apart(np.concatenate([model.score([t]) for t in texts])) > apart(unseen_scores(texts, target)) + 0.15


def test_toxicity_thresholds_differ_by_language():
    # Made-up scores: those of the second language are all higher.
    target = np.tile([0, 1], 100)
    scores = np.concatenate([np.where(target[:100], 0.4, 0.1), np.where(target[100:], 0.9, 0.6)])
    found = language_thresholds(scores, target, ["aa"] * 100 + ["bb"] * 100)
    assert 0.1 < found["aa"] <= 0.4 and 0.6 < found["bb"] <= 0.9
