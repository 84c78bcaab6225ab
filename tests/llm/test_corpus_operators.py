"""Every operator against a brute-force version, on ordinary and odd rows and on an empty table."""

import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
from corpus_rows import CLASHES, by_id, documents, frame
from pyspark.sql import functions as F

from ledgerloom.llm import (embedding_forest, language, lines, mixing, pieces, simhash, suffixes, text_quality,
                            url_templates, windows, word_graph)
from ledgerloom.llm.components import components
from ledgerloom.llm.corpus import settle

LAST = 2**63 - 1
ROWS = sorted(documents(), key=lambda r: LAST if r[0] is None else r[0])
TEXTS = {LAST if r[0] is None else r[0]: r[1] or "" for r in ROWS}
PLAIN = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def same_columns(result, new):
    """All columns of the input are there and keep their values."""
    assert result.columns == [*frame_columns(), new]
    assert result.where(" or ".join(f"`{c}` <> 'kept'" for c in CLASHES)).isEmpty()


def frame_columns():
    return ["doc_id", "text", "lang", "source", "n_chars", *CLASHES]


def groups(ids, linked):
    """The smallest id that links reach from each id."""
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 99), (99, 98), (7, 7), (200, 100)]
    found = {r[0]: r[1] for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == groups({x for pair in chain if pair[0] != pair[1] for x in pair}, chain)
    assert components(spark.createDataFrame([], "a long, b long")).isEmpty()


def test_simhash(spark):
    got = by_id(simhash.near_duplicates(frame(spark)).collect())
    prints = {i: simhash.fingerprint(t) % 2**64 for i, t in TEXTS.items()}
    ids = list(prints)
    close = [(a, b) for a in ids for b in ids if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    label = groups(ids, close)
    assert {i: (p % 2**64, c) for i, (p, c) in got.items()} == {i: (prints[i], label[i]) for i in ids}
    kept = simhash.keep_first(frame(spark)).collect()
    assert sorted(LAST if r[0] is None else r[0] for r in kept) == sorted(set(label.values()))


def test_simhash_finds_all_pairs_up_to_four_bits(spark):
    random = np.random.default_rng(3)
    base = random.integers(-2**63, 2**63 - 1, 300)
    flipped = [int(np.bitwise_xor.reduce(np.left_shift(1, random.choice(64, n, replace=False)), initial=b))
               for b, n in zip(base, random.integers(1, 6, 300))]
    prints = [int(x) for x in base] + flipped
    links = simhash.link_fingerprints(spark.createDataFrame(list(zip(prints, range(600))), "print long, id long"))
    got = {r[0]: r[1] for r in components(links).collect()}
    for i in range(300):
        near = (prints[i] ^ prints[i + 300]) % 2**64
        assert (got.get(i + 300) == i) == (near.bit_count() <= 4)


def test_embeddings(spark):
    random = np.random.default_rng(4)
    rows, vectors = [], random.standard_normal((400, 8))
    vectors[200:300] = vectors[:100] + random.standard_normal((100, 8)) * 0.08
    vectors[300:360] = vectors[0] + random.standard_normal((60, 8)) * 0.02
    rows = [(i, [float(x) for x in v], i % 2 if i < 300 else 0) for i, v in enumerate(vectors)]
    rows += [(400, None, 0), (401, [0.0] * 8, 0), (402, [float("nan")] * 8, 0), (403, [None, 1.0], 0), (404, rows[0][1], None),
             (405, rows[0][1], 0), (406, [1.0, 2.0], 0), (407, [2.0, 4.0], 0), (408, [1.0, float("inf")], 0)]
    got = {r[0]: (r[1], r[2]) for r in embedding_forest.link_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    good = [r for r in rows if r[1] and None not in r[1] and np.isfinite(r[1]).all() and any(r[1]) and r[2] is not None]
    linked = [(a[0], b[0]) for a in good for b in good if a[0] != b[0] and a[2] == b[2] and len(a[1]) == len(b[1])
              and np.dot(a[1], b[1]) / np.linalg.norm(a[1]) / np.linalg.norm(b[1]) >= 0.98]
    count, label = Counter(a for a, _ in linked), groups([r[0] for r in rows], linked)
    assert got == {i: (count[i], label[i]) for i, _, _ in rows}


def test_text_quality(spark):
    measured = settle(text_quality.measure(frame(spark)))
    same_columns(measured, "measures")
    m = "measures."
    got = by_id(measured.select("doc_id", m + "n_words", m + "word_chars", m + "n_dup_lines", m + "n_repeat_words").collect())
    for i, text in TEXTS.items():
        words = text.encode().split()
        windows_of = Counter(tuple(words[j:j + 3]) for j in range(len(words) - 2))
        covered = {j + k for j in range(len(words) - 2) if windows_of[tuple(words[j:j + 3])] > 1 for k in range(3)}
        full = [x for x in text.split("\n") if x.encode().split()]
        assert got[i] == (len(words), sum(len(w.decode()) for w in words), len(full) - len(set(full)), len(covered))
    rated = text_quality.rate(measured, text_quality.language_references(measured))
    assert rated.where("quality.kept and quality.base_failed").isEmpty()
    assert rated.where("quality.kept").count() > 20
    assert text_quality.rate(measured, []).where("quality.kept = quality.base_failed").isEmpty()


def test_repeated_bytes(spark, monkeypatch):
    seen, want = {}, {}
    for i, text in TEXTS.items():
        raw = text.encode()
        gone = np.zeros(len(raw), dtype=bool)
        for at in range(len(raw) - 49):
            gone[at:at + 50] |= seen.setdefault(raw[at:at + 50], i) < i
        want[i] = bytes(b for b, g in zip(raw, gone) if not g)
    for hot in (8, 2):  # with and without passages that are spread out
        monkeypatch.setattr(windows, "HOT_DOCS", hot)
        result = suffixes.drop_repeated_bytes(frame(spark))
        assert {i: bytes(r[0]) for i, r in by_id(result.select("doc_id", "kept.bytes").collect()).items()} == want
    same_columns(result, "kept")


def test_copies_travel_once():
    random = np.random.default_rng(3)
    passage, other = (random.integers(97, 123, 400).astype(np.uint8).tobytes() for _ in range(2))
    sent = suffixes.Sent()
    for doc, text, copies in ((5, passage, False), (7, passage, True), (3, passage, False), (4, passage, True), (9, other, False)):
        found = suffixes.Blocks(np.array([doc]), [text], 50, np.zeros(0, dtype=np.uint64))
        known = suffixes.copied(found, np.arange(len(found.n)), 50, sent)
        assert len(known) > 5 and (known == copies).all()
        rows = suffixes._known(found, np.flatnonzero(known), found.offset, 4).to_pylist()
        assert [x for r in rows for x in zip(r["ids"], r["starts"], r["lengths"])] == ([(doc, 0, 351)] if copies else [])


def test_suffix_order():
    random = np.random.default_rng(0)
    for _ in range(200):
        text = random.integers(97, 97 + random.integers(1, 5), random.integers(60, 300)).astype(np.uint8)
        starts = np.sort(random.choice(len(text) - 9, 30, replace=False))
        strings = [text[i:i + 10].tobytes() for i in suffixes.suffix_order(text, starts, 10)]
        assert strings == sorted(text[i:i + 10].tobytes() for i in starts)


def test_rising_suffixes_in_slices():
    text = np.repeat(np.random.default_rng(2).integers(0, 3, 200).astype(np.uint8), np.arange(200) % 9)
    whole = text.tobytes()
    want = [whole[i:] < whole[i + 1:] for i in range(len(text))]
    for most in (1, 7, len(text), 1 << 20):
        assert suffixes.rising_suffixes(text, most).tolist() == want


def test_rows_are_ordered_by_all_columns():
    for n in (0, 1, 500):
        columns = np.random.default_rng(n).integers(0, 4, (5, n)).astype(np.uint64)
        assert columns[:, suffixes.order_of_rows(columns)].T.tolist() == sorted(columns.T.tolist())


def test_a_long_text_is_compared_in_few_bytes_each():
    text = np.random.default_rng(3).integers(97, 123, 4_000_000).astype(np.uint8)
    starts = np.arange(0, len(text) - 50, 5_000)
    tracemalloc.start()
    assert not suffixes.repeated_windows(text, starts, starts, 50).any()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 16 * len(text)


def test_mixing(spark):
    mixed = mixing.mix(frame(spark))
    same_columns(mixed, "mix")
    rows = mixed.select("source", "mix.*").collect()
    size = defaultdict(int)
    for r in ROWS:
        size[r[3]] += len((r[1] or "").encode().split())
    order = [*sorted(s for s in size if s), None]
    target, free = {}, set(order)
    while True:  # reshare the excess until no source is above its limit
        left = sum(size.values()) - sum(target.values())
        shares = {s: left * (order.index(s) % 3 + 1) / sum(order.index(x) % 3 + 1 for x in free) for s in free}
        over = {s for s in free if shares[s] > 3 * size[s]}
        if not over:
            break
        target |= {s: 3 * size[s] for s in over}
        free -= over
    target |= shares
    for r in rows:
        assert r["source_size"] == size[r["source"]] and r["target"] == pytest.approx(target[r["source"]])
        assert 0 <= r["copies"] <= 3 and abs(r["copies"] - r["target"] / r["source_size"]) < 1
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix(frame(spark)).select("source", "mix.*").collect()))
    assert mixing.emit_copies(mixed).count() == sum(r["copies"] for r in rows)


def test_repeated_words(spark, monkeypatch):
    seen, want = {}, {}
    for i, text in TEXTS.items():
        words = text.encode().split()
        gone = [False] * len(words)
        for at in range(len(words) - 19):
            if seen.setdefault(tuple(words[at:at + 20]), (i, at)) < (i, at):
                gone[at:at + 20] = [True] * 20
        want[i] = (len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g).decode())
    for hot in (8, 2):
        monkeypatch.setattr(windows, "HOT_DOCS", hot)
        result = word_graph.drop_repeated_words(frame(spark).drop("words"))
        assert by_id(result.select("doc_id", "words.*", "text").collect()) == want


def test_language(spark):
    # Held-out texts in two invented languages that share some syllables.
    random = np.random.default_rng(1)
    speak = lambda sounds: " ".join("".join(random.choice(sounds, random.integers(1, 4))) for _ in range(40))
    tongues = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["ka", "sch", "un", "ter"]}
    rows = [(i, speak(tongues[k]), k, None, None) for i in range(60) for k in tongues]
    model = language.learn(frame(spark, rows[:80]))
    found = language.identify(frame(spark, rows[80:]), model)
    same_columns(found, "language")
    assert found.where("language.lang <> lang or language.score not between 0 and 1").isEmpty()
    odd = language.identify(frame(spark, [(1, None, None, None, None), (2, " 12 -", None, None, None), (3, "ka", None, None, None)]), model)
    assert {r[0]: r[1] == "und" for r in odd.select("doc_id", "language.lang").collect()} == {1: True, 2: True, 3: False}
    assert language.learn(frame(spark, [])).languages == []


def test_pieces(spark):
    import sentencepiece

    path = pieces.default_model()
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    coded = pieces.encode(frame(spark), path)
    same_columns(coded, "ids")
    got = by_id(pieces.decode(coded, path).select("doc_id", "ids", "decoded").collect())
    for i, text in TEXTS.items():
        ids = library.encode(text, add_eos=True)
        assert got[i] == (ids, library.decode(ids))


def test_url_templates(spark):
    urls = ["http://A.example.com/de/1", "http://a.example.com/en/1?x", "https://x.example.net/en/2#t", "http://x.example.net/es/",
            "ftp://net/", "http://planet/", "http://b.org/fr/9", "http://org", "no url", None, "http://é.NET", "http://c.org/a://b"]
    got = [tuple(r["judged"]) for r in url_templates.judge(
        spark.createDataFrame(list(enumerate(urls)), "page_id int, url string").withColumn("host", F.lit("kept"))).orderBy("page_id").collect()]
    assert got == [
        ("a.example.com", "/de/1", "example.com/de/", "block"), ("a.example.com", "/en/1", None, "block"),
        ("x.example.net", "/en/2", "example.net/en/", "allow"), ("x.example.net", "/es/", "net/", "block"),
        ("net", "/", "net/", "block"), ("planet", "/", None, "allow"), ("b.org", "/fr/9", "org/fr/", "allow"), ("org", "", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("é.net", "", None, "allow"), ("c.org", "/a://b", None, "allow")]


def test_a_template_of_bad_pages_is_rejected(spark):
    rows = [("h", f"/item/name-{'abcdefghijklmnopqrst'[i]}", 1, 0) for i in range(20)] + [("h", f"/news/{i}", 0, 1) for i in range(20)]
    tree = url_templates.templates(spark.createDataFrame(rows, "host string, path string, bad long, good long"))
    assert [tuple(r) for r in url_templates.rejected_templates(tree).collect()] == [("h", "/item/*")]


def rejected_paths(pages):
    """Paths of one host that its template tree rejects, by plain recursion."""
    lines_of, prior = {}, sum(p[1] for p in pages) / max(1, sum(p[1] + p[2] for p in pages))

    def grow(paths, above):  # paths: {path: remaining steps}
        if len(paths) < 8:
            return lines_of.update({p: [*above, "/".join(s)] for p, s in paths.items()})
        heads = {s[0] for s in paths.values()}
        below = sum(q[0] in paths for q in pages)
        branches = defaultdict(dict)
        for p, s in paths.items():
            branches["*" if len(heads) >= 8 and len(heads) * 4 >= below else s[0]][p] = s[1:]
        for name, members in branches.items():
            lines_of.update({p: [*above, name] for p, s in members.items() if not s})
            grow({p: s for p, s in members.items() if s}, [*above, name])

    grow({p: re.sub("[0-9]+", "#", p.lstrip("/")).split("/") for p, _, _ in pages}, [""])
    labels = defaultdict(lambda: np.zeros(2))
    for path, bad, good in pages:
        for depth in range(len(lines_of[path])):
            labels[tuple(lines_of[path][:depth + 1])] += bad, good
    out = set()
    for path, line in lines_of.items():
        while line and not labels[tuple(line)].sum():
            line = line[:-1]
        if line:
            own, around = labels[tuple(line)], labels[tuple(line[:-1])]
            share = around[0] / max(1, around.sum())
            if len(line) > 1 and abs(own[0] / own.sum() - share) <= 1.96 * np.sqrt(share * (1 - share) / own.sum()):
                own = around
            if (own[0] + 4 * prior) / (own.sum() + 4) > 0.5:
                out.add(path)
    return out


def test_the_tree_judges_paths_without_a_label(spark):
    random = np.random.default_rng(12)
    pages = []
    for i in range(700):
        section = ["shop", "blog", "wiki", "docs"][random.integers(4)]
        deep = "/".join(random.choice(["x", "y"], 9)) if section == "docs" else f"{random.choice(['old', 'new'])}/{'abcdefghij'[i % 10] * (i % 37 + 1)}/p{i}"
        bad = int(random.random() < {"shop": 0.9, "blog": 0.1, "wiki": 0.5}.get(section, deep.startswith("x/y")))
        known = random.random() < 0.2
        pages.append((f"/{section}/{deep}", int(known and bad), int(known and not bad)))
    pages += [("", 0, 0), ("/", 0, 0), ("/shop", 0, 0), ("/" + "z/" * 3000, 0, 0)]
    tree = url_templates.templates(spark.createDataFrame([("h", *p) for p in pages] + [("unknown", "/a", 0, 0)],
                                                         "host string, path string, bad long, good long"))
    got = {r.path for r in tree.join(url_templates.rejected_templates(tree), ["host", "template"]).collect()}
    assert got == rejected_paths(pages) and 0 < len(got) < len({p[0] for p in pages})
    assert any(bad + good == 0 and path in got for path, bad, good in pages)


def test_lines(spark):
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(PLAIN)
    first, want = {}, {}
    for i, text in TEXTS.items():
        for line in text.split("\n"):
            first.setdefault(key(line), i)
    for i, text in TEXTS.items():
        kept = [x for x in text.split("\n") if len(key(x)) < 10 or first[key(x)] == i]
        want[i] = (text.count("\n") + 1, text.count("\n") + 1 - len(kept), "\n".join(kept))
    result = lines.drop_seen_lines(frame(spark))
    same_columns(result, "lines")
    assert by_id(result.select("doc_id", "lines.*", "text").collect()) == want


def test_empty_tables(spark):
    none = frame(spark, [])
    path = pieces.default_model()
    for result in (simhash.keep_first(none), suffixes.drop_repeated_bytes(none), mixing.emit_copies(mixing.mix(none)),
                   word_graph.drop_repeated_words(none), pieces.encode(none, path), lines.drop_seen_lines(none),
                   language.identify(none, language.learn(none)), text_quality.measure(none),
                   url_templates.judge(spark.createDataFrame([], "page_id long, url string")),
                   embedding_forest.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"))):
        assert result.isEmpty()


def test_windows_sorted_in_shares():
    random = np.random.default_rng(9)
    text = np.concatenate([random.integers(97, 100, 4000), np.full(3000, 97), random.integers(97, 100, 500)]).astype(np.uint8)
    text = np.concatenate([text, text[1000:2500]])
    starts = np.arange(len(text) - 20)
    doc = starts // 700
    whole = suffixes.repeated_windows(text, starts, doc, 20)
    assert whole.any() and not whole.all()
    assert (suffixes.repeated_windows(text, starts, doc, 20, most=900) == whole).all()


def test_many_rows_without_an_id(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    rows = [(None, f"{i} {passage}" if i % 2 else f"{i}", "xx", "s", 1) for i in range(900)] + [(1, passage, "xx", "s", 1)]
    for drop in (suffixes.drop_repeated_bytes, word_graph.drop_repeated_words):
        got = drop(frame(spark, rows, clashes=False), into="kept").where("doc_id is null").select("kept.n_removed").collect()
        assert len(got) == 900 and sum(r["n_removed"] > 0 for r in got) == 450


def test_texts_without_letters_have_no_language():
    model = language.LanguageFilter.build({"xx": language.ngrams("some words")})
    assert [model.decide(t)[0] for t in ("\u00b2 \u00bd", "\u2167\u2460", "12 _", None, "w")] == ["und"] * 4 + ["xx"]
