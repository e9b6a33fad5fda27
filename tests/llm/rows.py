"""Small made-up documents with the odd rows that every text operator must take."""

import random
import re

WORDS = re.compile(r"[^\x20\x09-\x0D]+").findall
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _id string, kept string"


def texts(seed: int = 3) -> list[str | None]:
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 7)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passage, long = prose(70), prose(6000)
    near = prose(300).split(" ")
    copies = [" ".join(near[:k] + ["new"] + near[k + 1 :]) for k in range(20, 280, 20)]
    return [
        None, "", " \n\t ", "one", "one", "a b c d", "A b C d", "x" * 3000, "ab " * 400, "\n".join(["same line here"] * 90),
        long, long, long + " end", prose(40) + " " + passage + " " + prose(30), passage, passage + "\n" + prose(200), *copies,
        prose(120), "漢字 🙂 it's 12,5 € x²", prose(49), prose(50), prose(51),
    ]


def documents(spark, values=None):
    """The texts as documents, with columns whose names the operators use themselves."""
    values = texts() if values is None else values
    rows = [(k, t, [None, "en", "de"][k % 3], [None, "src0", "src1"][k % 3], len(t or ""), "own", "own") for k, t in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)
