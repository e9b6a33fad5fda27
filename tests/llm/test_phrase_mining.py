import random
import re
from collections import Counter

import numpy as np

from cubeline.llm import phrase_mining
from cubeline.llm.text_arrays import TextArrays
from tests.llm.rows import documents, texts


def _lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text)


def _expected(rows, min_count, top):
    counts, totals = {}, Counter()
    for text, lang in rows:
        lang = lang or "und"
        own = counts.setdefault(lang, Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", _lower(text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            own.update(tuple(words[a : a + n]) for n in range(1, 6) for a in range(len(words) - n + 1))
    want = []
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= min_count}
        inside = {p[a:b] for p, n in frequent.items() for a in range(len(p)) for b in range(a + 2, len(p) + 1) if p[a:b] != p and n >= own[p[a:b]]}
        found = []
        for p, a in frequent.items():
            if p not in inside:
                cuts = [(1000 * a * totals[lang] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                found.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        want += [(lang, rank, p.decode(), -a, l, r, totals[lang], -score) for rank, (score, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(want)


def _made_up_texts():
    """Prose of few words with fixed phrases, marks, tabs and line breaks strewn in."""
    rng = random.Random(11)
    words = ["The", "the", "of", "a", "über", "x", "red", "fox", "New", "York", "City"]
    phrases = ["in spite of all the", "red fox", "new york city", "ad hoc"]
    piece = lambda: rng.choice([" ", "  ", "\t"]).join(rng.choice(words + phrases) for _ in range(rng.randint(0, 30)))
    made = [rng.choice([".", ", ", "\n", "! ", ""]).join(piece() for _ in range(6)) for _ in range(60)]
    return made + made[:20] + [". , ;", "end of a.", " "]


def test_phrases_against_plain_counts(spark):
    values = texts() + _made_up_texts()
    docs = documents(spark, values)
    rows = [(r.text, r.lang) for r in docs.collect()]
    for min_count, top in ((8, 2000), (3, 15)):
        got = phrase_mining.mine_phrases(docs, min_count, top).collect()
        assert sorted(map(tuple, got)) == _expected(rows, min_count, top)
    assert phrase_mining.mine_phrases(documents(spark, [])).count() == 0


def test_every_phrase_starts_in_one_chunk_that_holds_it_whole():
    data = np.frombuffer(" ".join(_made_up_texts()).encode(), np.uint8)
    t = TextArrays(data, np.array([0, len(data)]), lower=True, word_bytes=phrase_mining._WORD_BYTES)
    first, after, end = phrase_mining.chunk_bounds(t)
    assert first[0] == 0 and after[-1] == len(t.starts) and np.array_equal(first[1:], after[:-1])
    assert (end >= after).all() and (end - after <= phrase_mining.OVERLAP).all()


def test_scores_are_exact_beyond_64_bits(spark):
    a, n, l, r = 3_000_000_007, 90_000_000_000_013, 5_000_000_029, 7_000_000_001
    row = spark.createDataFrame([(a, n, 2, {1: l, -1: r})], "_n long, _all long, _words int, _f map<int, long>")
    assert row.select(phrase_mining._weakest_cut().alias("c")).first().c.score == 1000 * a * n // (l * r)
