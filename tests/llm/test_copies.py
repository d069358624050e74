import hashlib
import random
import re
from collections import defaultdict

from quayside.llm.exact_copies import exact_copies
from quayside.llm.near_copies import near_copies, rarest_shingles, regions, shingles
from quayside.llm.repeated_lines import remove_repeated_lines
from quayside.llm.shared import merged_components, rarest_first, smallest_reachable
from tests.llm.conftest import ODD_TEXTS, invented


def test_exact_copies_of_odd_rows(odd_documents, no_documents):
    groups = defaultdict(list)
    rows = exact_copies(odd_documents).collect()
    digest = lambda t: hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", t or "").encode()).hexdigest()
    for r in rows:
        groups[r.text_sha256].append(r)
    assert set(groups) == set(map(digest, ODD_TEXTS))
    for group in groups.values():
        assert {(r.keep_id, r.group_size) for r in group} == {(min(r.doc_id for r in group if r.doc_id is not None), len(group))}
        assert sum(r.kept for r in group) == 1
    assert exact_copies(no_documents).count() == 0


def test_a_text_with_very_many_copies_is_spread_and_merged(spark):
    documents = spark.range(5000).selectExpr("id as doc_id", "if(id % 3 = 1, 'the  same', string(id)) as text")
    rows = exact_copies(documents).where("group_size > 1").toPandas()
    assert len(rows) == 1667 and set(rows.keep_id) == {1} and set(rows.group_size) == {1667} and rows.kept.sum() == 1


def test_near_copies_against_all_pairs(spark, odd_documents, no_documents):
    texts = {}
    for base in range(12):
        words = invented(150, base).split(" ")
        for copy in range(6):  # made-up edits: each copy changes a few more words
            edited = [f"{w}x{copy}" if copy and n % (160 // copy) == 7 else w for n, w in enumerate(words)]
            texts[100 + base * 6 + copy] = " ".join(edited)
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string").union(odd_documents.select("doc_id", "text"))
    texts |= dict(enumerate(ODD_TEXTS))
    component = {i: i for i in texts}
    sets = {i: set(shingles(t).tolist()) for i, t in texts.items()}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    rows = near_copies(documents).where("doc_id is not null").collect()
    assert {r.doc_id: r.component_id for r in rows} == component
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (r.doc_id == r.component_id) for r in rows)
    assert near_copies(no_documents).count() == 0


def test_regions_deepen_where_rows_are_dense():
    shared = [0, 1, 1, 3, 3, 0, 8, 8, 8, 8]
    import numpy as np

    found = sorted(regions(np.array(shared), 3))
    assert (2, 5) in found and all(high - low <= 3 for low, high in found)
    assert {n for low, high in found for n in range(low, high) if n >= 5} == {5, 6, 7, 8, 9}


def test_components_of_a_chain_and_a_star(spark):
    links = [(n, n + 1) for n in range(20)] + [(100, n) for n in range(101, 120)] + [(7, 7)]
    found = {r.id: r.component for r in smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {n: 0 for n in range(21)} | {n: 100 for n in range(100, 120)}


def test_repeated_lines(spark, odd_documents, no_documents):
    words = invented(90, 1).split()
    line, edited = " ".join(words), " ".join([*words[:40], "edited", *words[41:]])
    rows = [(1, f"{line}\n\nfirst"), (2, f"second\n{edited}"), (3, "first"), (4, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: (r.text, r.n_removed) for r in remove_repeated_lines(documents).collect()} == {
        1: (rows[0][1], 0),
        2: ("second", 1),
        3: ("", 1),
        4: (None, 0),
    }
    cleaned = remove_repeated_lines(odd_documents)
    assert sorted(cleaned.columns) == sorted(odd_documents.columns) and cleaned.count() == len(ODD_TEXTS) + 4
    assert remove_repeated_lines(no_documents).count() == 0


def test_lines_that_differ_late_in_a_long_word_stay(spark):
    # Invented lines: addresses, a script without spaces, and a word with a line separator inside.
    chinese = "今天我们在这里讨论关于城市交通发展的若干重要问题"
    lines = ["See https://example.org/articles/987", "See https://example.org/articles/123", chinese + "并且提出新的建议", chinese + "但是没有任何结果", "ab\u2028cd", "ab\u2028ef"]
    documents = spark.createDataFrame(list(enumerate([*lines, lines[2]])), "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in remove_repeated_lines(documents).collect()} == {n: int(n == 6) for n in range(7)}


def test_many_copies_held_together_by_one_text(spark):
    # Invented words: each copy has its own edits, so it is similar to the original only.
    words = [f"w{n}" for n in range(404)]
    pick = random.Random(5)
    texts = [" ".join(words)]
    for copy in range(1, 1001):
        edits = {80 * k + pick.randrange(70) for k in range(5)}
        texts.append(" ".join(f"{w}x{copy}" if n in edits else w for n, w in enumerate(words)))
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    assert {r.component_id for r in near_copies(documents, percent=87).collect()} == {0}


def test_components_merge_over_every_similar_pair(spark):
    pick = random.Random(7)
    sets = {n: sorted(pick.sample(range(14), 10)) for n in range(60)}
    rows = spark.createDataFrame([(n, n, s) for n, s in sets.items()], "key long, id long, items array<long>")
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len({*sets[a]} & {*sets[b]}) >= 80 * len({*sets[a]} | {*sets[b]})]
    whole = {tuple(r) for r in smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()}
    some = smallest_reachable(spark.createDataFrame(links[:5], "a long, b long"))
    assert {tuple(r) for r in merged_components(some, rows, rarest_first(rows, 80), 80).collect()} == whole


def test_rarest_shingles_find_every_similar_pair(spark):
    pick = random.Random(11)
    sets = {n: sorted(pick.sample(range(14), 10)) for n in range(60)} | {60: [77, 5]}
    rows = spark.createDataFrame([(n.to_bytes(2), n, s) for n, s in sets.items()], "key binary, id long, items array<long>")
    ranked = rarest_shingles(rows, 80)
    assert {r.id: (r.size, len(r["first"])) for r in ranked.collect()} == {n: (len(s), len(s) // 5 + 1) for n, s in sets.items()}
    assert ranked.where("id = 60").first()["first"] == [77]
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len({*sets[a]} & {*sets[b]}) >= 80 * len({*sets[a]} | {*sets[b]})]
    component = lambda found: {tuple(r) for r in found.collect()}
    some = smallest_reachable(spark.createDataFrame(links[:5], "a long, b long"))
    assert component(merged_components(some, rows, ranked, 80)) == component(smallest_reachable(spark.createDataFrame(links, "a long, b long")))


def test_many_edits_of_one_line_are_one_group(spark):
    # Invented words: each line changes one word of the first, at another place.
    words = [f"word{n}" for n in range(10, 55)]
    lines = [" ".join(words)] + [" ".join([*words[: n % 45], f"edit{n}", *words[n % 45 + 1 :]]) for n in range(3000)]
    documents = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert remove_repeated_lines(documents).where("n_removed = 0").count() == 1
