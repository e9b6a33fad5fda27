"""License scans: how much of each license notice a document repeats.

Some words of a notice, one more than a copy may lack, mark where one may stand. There the words of
text and template are aligned by patience: words unique to both are anchors, the
longest increasing subsequence of them is kept, and the gaps between are aligned
the same way. Coverage is the share of the template's words that are aligned.

Null and empty texts hold no license.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COVERED_FROM = 0.8

#: Notices as they stand in texts and in file headers.
LICENSES = {
    "MIT": "Released under the MIT License.",
    "MIT notice": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                  "associated documentation files, to deal in the Software without restriction.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 notice": "You may not use this file except in compliance with the License. You may obtain a copy of the License at",
    "GPL": "This work is licensed under the GNU General Public License, version 3.",
    "GPL notice": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                  "General Public License as published by the Free Software Foundation.",
    "BSD notice": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                  "that the following conditions are met.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "CC BY": "Licensed under CC BY 4.0.",
    "CC BY-SA": "Licensed under CC BY-SA 4.0.",
    "CC BY-NC": "Licensed under CC BY-NC 4.0.",
    "CC BY-ND": "Licensed under CC BY-ND 4.0.",
    "CC0": "Dedicated to the public domain under CC0 1.0.",
    "All rights reserved": "All rights reserved.",
}

FOUND_TYPE = T.ArrayType(T.StructType([T.StructField("license", T.StringType()), T.StructField("coverage", T.DoubleType()),
                                       T.StructField("first_word", T.LongType())]))
_words = re.compile(r"[^\W_]+").findall


def patience(text: list[str], template: list[str]) -> int:
    """How many words of the template a patience alignment finds in the text, in order."""
    matched = 0
    while text and template and text[0] == template[0]:
        text, template, matched = text[1:], template[1:], matched + 1
    while text and template and text[-1] == template[-1]:
        text, template, matched = text[:-1], template[:-1], matched + 1
    if not text or not template:
        return matched
    here, there = Counter(text), Counter(template)
    at = {w: k for k, w in enumerate(text) if here[w] == 1}
    anchors = [(k, at[w]) for k, w in enumerate(template) if there[w] == 1 and w in at]
    if not anchors:
        return matched
    tails, ends, before = [], [], {}  # longest increasing subsequence of the positions in the text
    for a in anchors:
        k = bisect_left(tails, a[1])
        before[a] = ends[k - 1] if k else None
        tails[k : k + 1], ends[k : k + 1] = [a[1]], [a]
    chain, a = [], ends[-1]
    while a:
        chain.append(a)
        a = before[a]
    last_template = last_text = 0
    for k, p in [*reversed(chain), (len(template), len(text))]:
        matched += patience(text[last_text:p], template[last_template:k]) + (k < len(template))
        last_template, last_text = k + 1, p + 1
    return matched


class Scanner:
    """Finds the notices of ``licenses`` in texts that hold at least the share ``covered_from`` of their words."""

    def __init__(self, licenses: dict[str, str], covered_from: float = COVERED_FROM):
        self.covered_from = covered_from
        self.templates = {name: _words(text.lower()) for name, text in licenses.items()}
        used = Counter(w for words in self.templates.values() for w in set(words))
        self.markers: dict[str, list[tuple[str, int]]] = {}  # word -> its templates and its place there
        for name, words in self.templates.items():
            times, n, places = Counter(words), len(words), 0
            lacking = sum((n - k) / n >= covered_from for k in range(1, n + 1))
            for w in sorted(times, key=lambda w: (times[w] > 1, -len(w), used[w], w)):
                if places > lacking:
                    break
                self.markers.setdefault(w, []).extend((name, k) for k, x in enumerate(words) if x == w)
                places += times[w]

    def scan(self, text: str) -> list[tuple[str, float, int]]:
        """(license, coverage, first word) of the best copy of each notice covered enough; longer notices first among equals."""
        text = text.lower()
        if not any(w in text for w in self.markers):
            return []
        words, best = _words(text), {}
        for at, word in enumerate(words):
            for name, place in self.markers.get(word, ()):
                template = self.templates[name]
                start = max(0, at - place - place // 4)
                near = words[start : at + (len(template) - place) * 5 // 4 + 1]
                there = set(near)
                if sum(w in there for w in template) / len(template) < self.covered_from:
                    continue
                coverage = patience(near, template) / len(template)
                if coverage >= self.covered_from and coverage > best.get(name, (0.0, 0))[0]:
                    best[name] = (coverage, start)
        return sorted(((n, c, s) for n, (c, s) in best.items()), key=lambda x: (-x[1], -len(self.templates[x[0]]), x[0]))


def license_coverage(docs: DataFrame, licenses: dict[str, str] | None = None, covered_from: float = COVERED_FROM,
                     into: str = "licenses") -> DataFrame:
    """Add the array column ``into``: each notice found in ``text``, best covered first; a column of that name is replaced."""
    templates = licenses or LICENSES

    @F.arrow_udf(FOUND_TYPE)
    def found(texts: pa.Array) -> pa.Array:
        scanner = Scanner(templates, covered_from)
        rows = [[dict(zip(("license", "coverage", "first_word"), x, strict=True)) for x in
                 scanner.scan(text.as_py() or "")] for text in texts]
        return pa.array(rows, pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("first_word", pa.int64())])))

    return docs.withColumn(into, found("text"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices in every document of a folder of tables, with the best one apart."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    best = F.try_element_at("licenses", F.lit(1))
    return license_coverage(docs).select("doc_id", best["license"].alias("license"), best["coverage"].alias("coverage"), "licenses")
