import os
from collections import Counter

import numpy as np
import tiktoken
from pyspark.sql import functions as F

from cubeline.llm import byte_bpe, html_text, license_scan, quality_rules, rule_ensemble, source_mixing
from cubeline.llm.text_statistics import text_statistics
from tests.llm.rows import WORDS, documents, texts


def test_statistics_against_plain_counts(spark):
    rows = documents(spark).select("doc_id", text_statistics("text").alias("s")).select("doc_id", "s.*").collect()
    for row in rows:
        text = texts()[row.doc_id] or ""
        words, lines, repeated = WORDS(text), set(), 0
        for line in text.split("\n"):
            if WORDS(line):
                repeated += line in lines
                lines.add(line)
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        twice = {k + step for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for step in range(3)}
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words, row.n_chars) == (
            len(words), sum(map(len, words)), repeated, len(twice), len(text))
        assert row.n_symbols == sum(c in "#*$%&|<>" for c in text)


def _labelled(spark):
    """Made-up prose, good when plain and bad when full of symbols."""
    rng = np.random.default_rng(4)
    words = [" ".join("".join(rng.choice(list("aeiouklmnt"), 5)) for _ in range(80)) for _ in range(400)]
    docs = documents(spark, [t if k % 4 else t.replace(" ", "### ") for k, t in enumerate(words)])
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(200)] + [(900, None)], "doc_id long, quality int")
    return docs, labels


def test_quality_rules_on_held_out_rows(spark):
    docs, labels = _labelled(spark)
    model = quality_rules.train_quality_model(docs, labels)
    judged = quality_rules.apply_quality_rules(docs, model).where("doc_id >= 200").select("doc_id", "quality_rules.*").collect()
    assert np.mean([r.kept == (r.doc_id % 4 > 0) for r in judged]) > 0.97
    odd = quality_rules.apply_quality_rules(documents(spark), model).select("doc_id", "quality_rules.*").collect()
    assert all(r.base_failed and not r.kept for r in odd if r.n_words < 50)
    assert quality_rules.train_quality_model(docs, labels.where("quality = 1")) is None
    alone = quality_rules.apply_quality_rules(documents(spark), None).select("quality_rules.*").collect()
    assert all(r.kept != r.base_failed for r in alone)


def test_rule_ensemble_on_held_out_rows(spark):
    docs, labels = _labelled(spark)
    rows = rule_ensemble.score_quality(docs, rule_ensemble.train_rule_ensemble(docs, labels)).where("held_out").collect()
    assert np.mean([r.predicted == int(r.doc_id % 4 > 0) for r in rows]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)
    assert rule_ensemble.train_rule_ensemble(docs, labels.limit(0)) is None
    assert {r.score for r in rule_ensemble.score_quality(documents(spark), None).collect()} == {0.5}


def test_token_ids_equal_those_of_the_public_encoder(spark):
    vocabulary = byte_bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoder = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks={t: k for k, t in enumerate(vocabulary)}, special_tokens={})
    more = ["<|endoftext|>", "a\x1cb \x85 c  d", "x  \n\n y ", "½ Ⅷ ²a", "don't WE'LL"]
    coded = byte_bpe.decode_ids(byte_bpe.encode_texts(documents(spark, texts() + more), vocabulary), vocabulary).collect()
    for row in coded:
        text = row.text or ""
        assert row.token_ids == encoder.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_encoding_and_decoding_share_a_codec(spark):
    vocabulary = [bytes((k,)) for k in range(256)]
    (one, name), (other, same) = (byte_bpe._share(list(vocabulary)) for _ in range(2))
    assert byte_bpe._codec(one, name) is byte_bpe._codec(other, same)


def test_perfect_hash_is_minimal():
    keys = [str(k).encode() for k in range(3000)]
    index = byte_bpe.PerfectHash(keys)
    assert [index.number(k) for k in keys] == list(range(3000)) and sorted(index.slots) == list(range(3000))


def test_page_text_leaves_the_frame_out():
    page = """<html><head><title>T</title><script>if (a<b) x("<p>no</p>")</script></head><body><nav><a>Home</a></nav>
    <div id="main"><h1>Head &amp; tail</h1><p>A first long paragraph with enough words   to count as
    <b>running</b> text of the page.</p><p>Short.<p>Another long paragraph, which ends the text of this page.</div>
    <div class="cookie-notice">We use cookies</div><div class="comments"><p>A long comment of a reader about the text.</p></div>
    <footer>Imprint</footer></body></html>"""
    assert html_text.main_text(page) == ("Head & tail\nA first long paragraph with enough words to count as running text of the page.\n"
                                         "Short.\nAnother long paragraph, which ends the text of this page.")
    assert [html_text.main_text(x) for x in ("", "<p>", "plain &lt; text", "<b")] == ["", "", "plain < text", "<b"]


def test_license_notices_are_found_in_place(spark):
    scanner = license_scan.Scanner(license_scan.LICENSES)
    notice = license_scan.LICENSES["MIT notice"].replace("free of charge", "free of all charge").upper()
    assert scanner.scan("words before " * 50 + notice + " and after" * 50)[0][0] == "MIT notice"
    assert scanner.scan("x Licensed under CC BY-NC 4.0. y Licensed under CC BY-NC 4.0.")[0][0] == "CC BY-NC"
    assert scanner.scan("the license of a driver") == []
    assert license_scan.patience("a x b c y d".split(), "a b c d".split()) == 4
    found = license_scan.license_coverage(documents(spark)).select("licenses").collect()
    assert len(found) == len(texts()) and not any(r.licenses for r in found)


def test_every_notice_is_found_alone_and_behind_a_holder():
    scanner = license_scan.Scanner(license_scan.LICENSES)
    for name, notice in license_scan.LICENSES.items():
        for text in (notice, f"Some text.\n{notice}\nMore text.", f"Copyright (c) 2019 The Made-up Holder of Several Words Ltd. {notice}"):
            assert (name, 1.0) in [(found, coverage) for found, coverage, _ in scanner.scan(text)]
    for text in ("All rights reserved.", "Copyright 2019 The Made-up Holder of Several Words Ltd. All rights reserved."):
        assert [found for found, _, _ in scanner.scan(text)] == ["All rights reserved"]
    assert scanner.scan("all the rights of a reader") == []


def test_notices_are_found_without_their_longest_words():
    scanner = license_scan.Scanner(license_scan.LICENSES)
    for name, notice in license_scan.LICENSES.items():
        words = notice.lower().replace(",", "").replace(":", "").replace(".", " ").split()
        for word in sorted({w for w in words if words.count(w) == 1}, key=len, reverse=True)[: len(words) // 5]:
            words[words.index(word)] = "changed"
        assert name in [found for found, _, _ in scanner.scan(" ".join(words))]


def test_budgets_move_to_siblings_before_ancestors(spark):
    leaves = spark.createDataFrame([("a", "en", "x", 10), ("a", "en", "y", 1000), ("a", "de", "z", 1000), ("b", "en", "w", 1000)],
                                   "_domain string, _language string, _source string, _tokens long")
    dealt = source_mixing.leaf_budgets(leaves, ({}, {}, {}), 400.0, max_epochs=1).collect()
    # x can take 10 of its 50; its sibling y takes the rest, and the other branches keep their shares
    assert {r._source: r._budget for r in dealt} == {"x": 10.0, "y": 90.0, "z": 100.0, "w": 200.0}


def test_mixture_takes_whole_epochs_and_a_prefix(spark):
    docs = documents(spark, ["w " * 10] * 300 + [None, ""])
    sizes = {}
    for row in source_mixing.mix_sources(docs, budget=4500.0, seed=5).collect():
        sizes.setdefault((row.source, row.doc_id), []).append(row.epoch)
    tokens = sum(10 * len(e) for (_, k), e in sizes.items() if k < 300)
    assert 4400 < tokens <= 4500
    assert all(sorted(e) == list(range(len(e))) and len(e) in (1, 2) for e in sizes.values())
    again = source_mixing.mix_sources(docs.repartition(7), budget=4500.0, seed=5)
    assert {(r.source, r.doc_id) for r in again.collect()} == set(sizes)
    assert source_mixing.mix_sources(documents(spark, [])).count() == 0
    assert source_mixing.mix_sources(docs, budget=0.0).where(F.col("doc_id") < 300).count() == 0


def test_mixture_keeps_columns_named_like_its_own(spark):
    docs = documents(spark, ["w " * 10] * 40).withColumns({"_source": F.lit("own"), "_rest": F.lit(-1), "epoch": F.lit("old")})
    rows = source_mixing.mix_sources(docs, budget=400.0).collect()
    assert {(r._source, r._rest, r.epoch) for r in rows} == {("own", -1, 0)} and len(rows) > 30
