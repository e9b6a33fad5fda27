"""Word, symbol and repetition counts of whole texts, taken in Arrow batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cubeline.llm.text_arrays import TextArrays, byte_slices, mix, span_hash, window_hashes

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_chars", "n_upper", "n_digits", "n_lines", "n_marks", "n_distinct_words"]
STATISTICS_TYPE = T.StructType([T.StructField(name, T.LongType()) for name in COUNTS])


def _bytes(chars: str) -> np.ndarray:
    found = np.zeros(256, bool)
    found[list(chars.encode())] = True
    return found


_SYMBOLS = _bytes("#*$%&|<>")
_UPPER = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGITS = _bytes("0123456789")
_MARKS = _bytes("!?.,;:")
_LEADS = (np.arange(256) & 0xC0) != 0x80


def _distinct(t: TextArrays, owner: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Distinct keys of each text."""
    keys = keys ^ mix(owner.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    keys = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    return np.bincount(owner[order[new]], minlength=t.n)


def count_texts(t: TextArrays) -> dict[str, np.ndarray]:
    """The counts of :data:`COUNTS` for each text.

    ``word_chars`` and ``n_chars`` are code points (within words, and in all),
    ``n_symbols`` counts the characters #*$%&|<>, ``n_dup_lines`` lines that
    hold a word and equal an earlier line, and ``n_repeat_words`` the words in
    three-word windows that occur at least twice in the text.
    """
    lead = _LEADS[t.data]
    out = {
        "n_words": np.diff(t.first),
        "n_chars": t.per_text(np.flatnonzero(lead)),
        "word_chars": t.per_text(np.flatnonzero(lead & t.inside)),
    }
    for name, chars in (("n_symbols", _SYMBOLS), ("n_upper", _UPPER), ("n_digits", _DIGITS), ("n_marks", _MARKS)):
        out[name] = t.per_text(np.flatnonzero(chars[t.data]))

    breaks = np.flatnonzero(t.data == 10)
    line_start = np.sort(np.concatenate([t.offsets[:-1], breaks + 1]), kind="stable")
    line_owner = np.repeat(np.arange(t.n), t.per_text(breaks) + 1)
    line_end = np.empty_like(line_start)
    line_end[:-1] = line_start[1:] - 1
    last = np.cumsum(t.per_text(breaks) + 1) - 1
    line_end[last] = t.offsets[1:]
    has_word = np.searchsorted(t.starts, line_end) > np.searchsorted(t.starts, line_start)
    owner = line_owner[has_word]
    lines = span_hash(t.running, line_start[has_word], line_end[has_word])
    out["n_lines"] = np.bincount(owner, minlength=t.n)
    out["n_dup_lines"] = out["n_lines"] - _distinct(t, owner, lines)

    words, word_owner = t.words, t.text_of_word
    out["n_distinct_words"] = _distinct(t, word_owner, words)
    at = t.windows(3)
    keys = window_hashes(words, at, 3) ^ mix(word_owner[at].astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    covered = np.zeros(len(words), bool)
    for step in range(3):
        covered[at[twice] + step] = True
    out["n_repeat_words"] = np.bincount(word_owner[covered], minlength=t.n)
    return out


def statistics_array(texts: pa.Array) -> pa.StructArray:
    """The counts of every text of an Arrow array; null counts as empty."""
    parts = [count_texts(TextArrays(data, offsets)) for data, offsets in byte_slices(texts)]
    columns = [np.concatenate([p[name] for p in parts]).astype(np.int64) if parts else np.empty(0, np.int64)
               for name in COUNTS]
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], names=COUNTS)


@F.arrow_udf(STATISTICS_TYPE)
def text_statistics(texts: pa.Array) -> pa.Array:
    """Struct column of :data:`COUNTS` for a text column."""
    return statistics_array(texts)
