"""A small corpus, made up for the tests, with odd rows among ordinary ones."""

import random

from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Names that operators use for columns of their own.
CLASHES = ["order", "runs", "keys", "whole", "copy", "drop", "size", "base", "of", "time", "bits", "words", "id", "row"]


def documents() -> list[tuple]:
    draw = random.Random(5)
    syllables = ["ka", "lo", "mi", "ré", "tu", "sen", "da", "or"]
    word = lambda: "".join(draw.choice(syllables) for _ in range(draw.randint(1, 4)))
    text = lambda n: "\n".join(" ".join(word() for _ in range(9)) for _ in range(n))
    passage, line = text(4), "This Line recurs in many texts."
    out = []
    for i in range(60):
        body = text(draw.randint(1, 12))
        if i % 4 == 0:
            body += "\n" + passage
        if i % 3 == 0:
            body = f"{line if i % 2 else line.upper()}\n{body}\n\n  {line}\t"
        out.append(body)
    out += [out[3], out[3], out[7] + " extra", None, "", " \n\t ", "one", "é" * 300, "-" * 400, "a  b \u2581c \x0b d", text(900), "ab " * 500]
    rows = [(i * 3 + 1, x, "xx" if i % 5 else None, None if i % 11 == 0 else f"s{i % 4}", None if x is None else len(x))
            for i, x in enumerate(out)]
    return rows + [rows[5], rows[5], (None, out[9], "xx", "s1", 1)]


def frame(spark, rows=None, clashes: bool = True):
    docs = spark.createDataFrame(documents() if rows is None else rows, SCHEMA).repartition(5)
    return docs.withColumns({name: F.lit("kept") for name in CLASHES}) if clashes else docs


def by_id(rows) -> dict:
    """Rows by id, with null as the last id; equal ids must have equal results."""
    out = {}
    for key, *values in rows:
        key = 2**63 - 1 if key is None else key
        assert out.setdefault(key, tuple(values)) == tuple(values)
    return out
