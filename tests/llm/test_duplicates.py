import hashlib
import os

import numpy as np
from pyspark.sql import functions as F

from cubeline.llm import anchors, block_dedup, embedding_dedup, jaccard_join, suffix_dedup
from cubeline.llm.components import component_roots
from cubeline.llm.text_arrays import byte_hashes
from tests.llm.rows import WORDS, documents, texts


def _roots(nodes, links):
    root = {n: n for n in nodes}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = top(a), top(b)
        root[max(a, b)] = min(a, b)
    return {n: top(n) for n in nodes}


def test_suffix_array_sorts_all_suffixes():
    rng = np.random.default_rng(5)
    for size in range(1, 80):
        text = rng.integers(0, rng.integers(1, 5), size).astype(np.uint8)
        raw = text.tobytes()
        assert suffix_dedup.suffix_array(text, byte_hashes(text)).tolist() == sorted(range(size), key=lambda k: raw[k:])


def test_common_prefixes_of_neighbours():
    text = np.random.default_rng(6).integers(0, 2, 300).astype(np.uint8)
    raw, running = text.tobytes(), byte_hashes(text)
    order = suffix_dedup.suffix_array(text, running)
    lengths = suffix_dedup.common_prefixes(running, order, 100)
    assert lengths[order[0]] == 0
    assert all(lengths[b] == len(os.path.commonprefix([raw[a:], raw[b:]])) for a, b in zip(order[:-1], order[1:], strict=True))


def test_repeats_are_found_through_the_block_index(monkeypatch):
    rng = np.random.default_rng(1)
    common = rng.integers(1, 2**63, 60).astype(np.uint64)
    own = lambda n: rng.integers(1, 2**63, n).astype(np.uint64)
    texts = [np.concatenate([own(7), common, own(9)]), np.concatenate([own(20), common[3:], own(3)]), np.concatenate([common[:49], own(30)])]
    shard = anchors.Passages(np.concatenate(texts), np.cumsum([0, *map(len, texts)]), np.array([4, 6, 9]), np.zeros(3, int))
    start = len(texts[0]) + 20
    assert block_dedup.search_blocks(shard).tolist() == list(range(start, start + 8))
    monkeypatch.setattr(block_dedup, "PROBES", 2)
    assert block_dedup.search_blocks(shard).tolist() == list(range(start, start + 8))


def test_different_texts_with_equal_sums_both_stay(spark):
    # made-up texts that differ in every 64th byte (32nd word), where their polynomial hashes cancel out modulo 2**64
    rng = np.random.default_rng(2)
    flip = lambda k, size, one: k % size == 0 and (bin(k // size).count("1") % 2 == one)
    letters, words = rng.choice(list("cdefgh"), 8192), [f"w{k}" for k in rng.integers(0, 10**6, 8192)]
    texts = ["".join("ab"[flip(k, 64, one)] if k % 64 == 0 else x for k, x in enumerate(letters)) for one in (0, 1)]
    assert [r.n_removed for r in suffix_dedup.drop_repeated_bytes(documents(spark, texts)).collect()] == [0, 0]
    texts = [" ".join("ab"[flip(k, 32, one)] if k % 32 == 0 else x for k, x in enumerate(words)) for one in (0, 1)]
    assert {r.doc_id: r.text for r in block_dedup.drop_repeated_passages(documents(spark, texts)).collect()} == dict(enumerate(texts))


def test_repeated_bytes_against_every_window(spark):
    seen, want = set(), {}
    for k, text in enumerate(texts()):
        raw, last, gone = (text or "").encode(), -1, []
        for at in range(len(raw)):
            if at + 100 <= len(raw):
                if raw[at : at + 100] in seen:
                    last = at + 99
                seen.add(raw[at : at + 100])
            gone.append(at <= last)
        want[k] = (len(raw), sum(gone), bytes(b for b, g in zip(raw, gone, strict=True) if not g))
    rows = suffix_dedup.drop_repeated_bytes(documents(spark)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in rows} == want
    assert suffix_dedup.drop_repeated_bytes(documents(spark, [])).count() == 0


def test_repeated_passages_against_every_window(spark):
    first, want = {}, {}
    for k, text in enumerate(texts()):
        words, last, kept = WORDS(text or ""), -1, []
        for at, word in enumerate(words):
            if at + 50 <= len(words) and first.setdefault(tuple(words[at : at + 50]), k) < k:
                last = at + 49
            if at > last:
                kept.append(word)
        want[k] = kept
    docs = documents(spark)
    cut = block_dedup.drop_repeated_passages(docs)
    assert cut.columns == docs.columns
    got = {r.doc_id: r.text for r in cut.collect()}
    assert {k: WORDS(t or "") for k, t in got.items()} == want
    assert all(got[k] == t for k, t in enumerate(texts()) if WORDS(t or "") == want[k])
    assert block_dedup.drop_repeated_passages(documents(spark, [])).count() == 0


def test_columns_named_like_the_operator_s_own_stay(spark):
    text = " ".join(f"w{k}" for k in range(60))
    docs = spark.createDataFrame([(1, text, "own", 5), (2, text + " end", "own", 5)], "doc_id long, text string, _spans string, _id int")
    assert sorted(map(tuple, block_dedup.drop_repeated_passages(docs).collect())) == [(1, text, "own", 5), (2, "end", "own", 5)]


def test_passages_of_a_common_phrase_are_spread(spark, monkeypatch):
    monkeypatch.setattr(anchors, "SHARD_BYTES", 4096)
    search = suffix_dedup.search_suffixes

    def bounded(shard, window):
        if len(shard.units) > 8 * 4096:
            raise ValueError(f"{len(shard.units)} bytes in one shard")
        return search(shard, window)

    monkeypatch.setattr(suffix_dedup, "search_suffixes", bounded)
    rng = np.random.default_rng(7)
    prose = lambda n: "".join(rng.choice(list("abcdefgh "), n))
    phrase = prose(104)
    values = [prose(150) + phrase + prose(150) for _ in range(400)]
    values += [values[3][100:300], values[9][:200] + values[9][:200]]
    seen, want = set(), {}
    for k, text in enumerate(values):
        last, gone = -1, 0
        for at in range(len(text)):
            if at + 100 <= len(text):
                if text[at : at + 100] in seen:
                    last = at + 99
                seen.add(text[at : at + 100])
            gone += at <= last
        want[k] = gone
    assert {r.doc_id: r.n_removed for r in suffix_dedup.drop_repeated_bytes(documents(spark, values)).collect()} == want


def test_common_passages_against_every_window(spark, monkeypatch):
    monkeypatch.setattr(anchors, "SHARD_BYTES", 1)
    test_repeated_bytes_against_every_window(spark)
    test_repeated_passages_against_every_window(spark)


def test_jaccard_components_against_all_pairs(spark):
    sets = {}
    for k, text in enumerate(texts()):
        words = WORDS("".join(c.lower() if c.isascii() else c for c in text or ""))
        sets[k] = {tuple(words[a : a + 5]) for a in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    roots = _roots(sets, links)
    assert len(set(roots.values())) < len(roots) - 10
    rows = jaccard_join.similar_documents(documents(spark)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {k: (len(sets[k]), roots[k]) for k in sets}
    kept = jaccard_join.keep_one_of_each(documents(spark))
    assert {r.doc_id for r in kept.collect()} == set(roots.values())
    assert jaccard_join.similar_documents(documents(spark, [])).count() == 0


def test_shards_with_many_shingles_are_dealt_into_parts(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "CROWD_SHINGLES", 500)
    monkeypatch.setattr(jaccard_join, "TASK_SHINGLES", 1000)
    test_jaccard_components_against_all_pairs(spark)


def test_similar_sets_share_a_shard_key():
    rng = np.random.default_rng(8)
    missed = 0
    for size in [1, 2, 4, 5, 9, 40, 100, 128, 129, 160, 400, 3000] * 10:
        both = np.unique(rng.integers(0, 2**64, size, np.uint64))
        less = np.sort(rng.permutation(both)[: -(-len(both) * 4 // 5)])
        a, b = (set(np.concatenate(jaccard_join.shard_keys(s)).tolist()) for s in (both, less))
        missed += not a & b
    assert missed == 0


def test_short_similar_documents_meet_in_one_turn(spark):
    rng = np.random.default_rng(6)
    pairs = []
    for _ in range(3000):  # 25 shingles against 20 of them
        words = [f"w{chr(97 + a)}{chr(97 + b)}{chr(97 + c)}" for a, b, c in rng.integers(0, 26, (29, 3))]
        pairs += [" ".join(words), " ".join(words[:24])]
    rows = jaccard_join.similar_documents(documents(spark, pairs)).collect()
    assert [r for r in rows if r.component_id != r.doc_id // 2 * 2] == []


def test_shards_of_different_documents_are_told_apart(spark):
    # the lower 40 bits of these ids' hashes have the same sum in both pairs
    one, two = ([f"{w}{chr(97 + k)}" for k in range(14)] for w in ("one", "two"))
    rows = [(2003, one), (4374, one[:-1]), (1716, two), (2592, two[:-1])]
    docs = spark.createDataFrame([(k, " ".join(words)) for k, words in rows], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in jaccard_join.similar_documents(docs).collect()}
    assert found == {2003: 2003, 4374: 2003, 1716: 1716, 2592: 1716}


def test_embedding_links_against_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((60, 16))
    near = base + 0.2 * rng.standard_normal(base.shape) / 4
    vectors = [*base.tolist(), *near.tolist(), *base[:5].tolist(), (base[0] * 1e200).tolist()]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, base[0][:8].tolist()]
    rows = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    x = np.array(vectors)
    x /= np.abs(x).max(1, keepdims=True)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= 0.95
    np.fill_diagonal(linked, False)
    roots = _roots(range(len(vectors) + len(odd)), np.argwhere(linked).tolist())
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_dedup.near_duplicate_vectors(rows).collect()}
    counts = [*linked.sum(1).tolist(), *[0] * len(odd)]
    assert got == {k: (n, roots[k], roots[k] == k) for k, n in enumerate(counts)}
    assert embedding_dedup.near_duplicate_vectors(rows.limit(0)).count() == 0


def test_borderline_vectors_meet_at_their_midpoint():
    rng = np.random.default_rng(3)
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    one, other = unit(rng.standard_normal((3000, 64))), rng.standard_normal((3000, 64))
    other = unit(other - (other * one).sum(1, keepdims=True) * one)
    near = 0.9501 * one + np.sqrt(1 - 0.9501**2) * other
    code, at = embedding_dedup.ProductCode(64, 64), np.arange(3000)
    middle, met = code.between(np.concatenate([one, near]), at, at + 3000), np.ones(3000, bool)
    for side in (one, near):
        v, filters = code.decode(side, embedding_dedup.REACH)
        met &= np.isin(at, v[filters == middle[v]])
    assert met.mean() > 0.999


def test_crowded_filters_count_each_pair_once(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "CROWD", 4)
    monkeypatch.setattr(embedding_dedup, "TASK_ROWS", 50)
    test_embedding_links_against_all_pairs(spark)


def test_clashing_columns_and_a_crowd_of_near_copies(spark):
    rng = np.random.default_rng(9)
    center = rng.standard_normal(32)
    vectors = center + 0.1 * rng.standard_normal((400, 32))
    rows = [(k, v.tolist(), "own", 7, b"own") for k, v in enumerate(vectors)]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>, _key string, _rep int, _vector binary")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.95).sum(1) - 1
    found = {r.vec_id: r.n_links for r in embedding_dedup.near_duplicate_vectors(docs).collect()}
    assert found == dict(enumerate(want.tolist()))


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (129, 200)]
    rows = spark.createDataFrame(links, "node long, root long").repartition(5)
    roots = _roots({n for link in links for n in link}, links)
    found = {r.node: r.root for r in component_roots(rows).collect()}
    assert found == {n: r for n, r in roots.items() if n != r}
    assert component_roots(rows.where(F.lit(False))).count() == 0


def test_digests_name_the_kept_words(spark, tmp_path):
    documents(spark, ["a  b\nc", None]).write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r.kept_sha256 for r in block_dedup.passage_digests(spark, str(tmp_path)).collect()}
    assert rows == {0: hashlib.sha256(b"a b c").hexdigest(), 1: hashlib.sha256(b"").hexdigest()}
