"""Divergences and marking terms against a plain calculation."""

import random
import re
from collections import Counter, defaultdict

import pytest
from corpus_rows import documents, frame

from ledgerloom.llm import divergence


def plain_divergence(rows, least):
    uses, seen, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        text, lang, source = text or "", lang or "", source or ""
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        terms = re.findall("[^\\x00-\\x40\\x5B-\\x60\\x7B-\\x7F]+", lowered)
        groups.add((lang, source))
        uses[lang, source].update(terms)
        seen[lang].update(set(terms))
    out = set()
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in seen[lang].items() if n >= least]
        sources = sorted(s for x, s in groups if x == lang)

        def share(counts):
            size = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // (size + 2 * len(kept)) for t in kept}

        whole = share(sum((uses[lang, s] for s in sources), Counter()))
        shares = {s: share(uses[lang, s]) for s in sources}
        f = lambda p, q: (p - q) ** 2 // (p + q)
        for s in sources:
            pairs = [(-sum(f(shares[s][t], shares[o][t]) for t in kept), o.encode(), o) for o in sources if o != s]
            terms = [(-f(shares[s][t], whole[t]), t.encode(), t) for t in kept if uses[lang, s][t] and shares[s][t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                out |= {(lang, s, part, item, -value, rank) for rank, (value, _, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("least", [1, 10, 10_000])
def test_divergence(spark, least):
    draw = random.Random(6)
    word = lambda: draw.choice(["Ka", "lo", "ré", "ß", "TU", "x"]) * draw.randint(1, 4)
    made = [(i, " ".join(word() for _ in range(draw.randint(0, 300))), draw.choice(["xx", "yy", None]), draw.choice("abcdé"), 1) for i in range(150)]
    rows = documents() + made + [(1, "7 8 9", "zz", "only", 1), (2, None, "xx", "bare", 1)]
    got = [tuple(r) for r in divergence.divergence(frame(spark, rows), least).collect()]
    want = plain_divergence([r[1:4] for r in rows], least)
    assert len(got) == len(want) and set(got) == want


def test_no_documents_diverge(spark):
    assert divergence.divergence(frame(spark, [])).isEmpty()
