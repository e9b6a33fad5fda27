import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from cubeline.llm import source_divergence
from tests.llm.rows import documents, texts


def _expected(rows, min_documents, top):
    counts, seen, kept = defaultdict(Counter), defaultdict(Counter), {}
    for text, lang, source in rows:
        words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(words)
        seen[lang or ""].update(set(words))
    for lang, docs in seen.items():
        kept[lang] = [w for w, n in docs.items() if n >= min_documents]
    whole = defaultdict(Counter)
    for (lang, _), own in counts.items():
        whole[lang].update(own)

    def shares(own, lang):
        total = sum(own[w] for w in kept[lang])
        return {w: 1 + 10**9 * (own[w] + 2) // (total + 2 * len(kept[lang])) for w in kept[lang]}

    price, want = (lambda p, q: (p - q) ** 2 // (p + q)), []
    for (lang, source), own in counts.items():
        p, all_ = shares(own, lang), shares(whole[lang], lang)
        pairs = []
        for (other_lang, other), theirs in counts.items():
            if other_lang == lang and other != source:
                q = shares(theirs, lang)
                pairs.append((-sum(price(p[w], q[w]) for w in kept[lang]), other.encode()))
        terms = [(-price(p[w], all_[w]), w.encode()) for w in kept[lang] if own[w] and p[w] > all_[w]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            want += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(want)


def _rows():
    """Made-up prose of seven sources, some of which share their word counts."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeéßX") for _ in range(rng.randint(1, 4))) for _ in range(150)]
    rows = []
    for k in range(200):
        source = f"s{k % 7}"
        rows.append((" ".join(rng.choice(words[: 150 if source == "s1" else 60]) for _ in range(40)) + "3rd O'Neil_x", "en" if k % 3 else None, source))
    return rows + [(None, "en", None), ("", "sv", "empty"), ("Only one", "sv", "other"), ("alone", "fi", "x")] + rows[:14]


@pytest.mark.parametrize("sizes", [{}, {"BLOCK_TERMS": 16, "TASK_SOURCES": 2}], ids=["one block", "many blocks"])
def test_divergence_against_plain_sums(spark, monkeypatch, sizes):
    for name, value in sizes.items():
        monkeypatch.setattr(source_divergence, name, value)
    docs = spark.createDataFrame([(k, *row, "own") for k, row in enumerate(_rows())], "doc_id long, text string, lang string, source string, _n string")
    got = source_divergence.audit_sources(docs.repartition(3), 4, 5).collect()
    assert sorted(map(tuple, got)) == _expected(_rows(), 4, 5)


def test_odd_texts_and_empty_tables(spark):
    docs = documents(spark)
    got = source_divergence.audit_sources(docs, 2).collect()
    assert sorted(map(tuple, got)) == _expected([(r.text, r.lang, r.source) for r in docs.collect()], 2, 10)
    assert len(texts()) == docs.count() and source_divergence.audit_sources(documents(spark, [])).count() == 0


def test_equal_subtrees_are_one_node_and_priced_once():
    counts = np.array([[0, 0, 3, 1] * 8, [0, 0, 3, 1] * 8, [0, 0, 1, 3] * 8])
    trees = source_divergence.SharedTrees(counts)
    assert [len(left) for left, _ in trees.levels] == [3, 2, 2, 2, 2] and trees.roots[0] == trees.roots[1]
    priced = []

    def price(who, a, b):
        priced.append(len(who))
        return (a - b) ** 2

    assert trees.sums(0, np.array([1, 2]), price).tolist() == [0, 64] and priced == [6]


def test_shares_are_exact_for_large_counts():
    count, total, terms = 7 * 10**14 + 3, 9 * 10**14 + 1, 10**9 + 7
    got = source_divergence.share(np.array([count]), total, terms, np.floor_divide)
    assert got[0] == 1 + 10**9 * (count + 2) // (total + 2 * terms)
