"""Token ids and texts against the tokenizers library."""

import hashlib
import random

import pytest
from corpus_rows import documents, frame

from ledgerloom.llm import byte_pairs


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(byte_pairs.default_model())


#: Bits of text, made up to be hard to split.
BITS = ["a", "the", "ing", " ", "  ", "\n", "\t", "'", "'s", "'re", "'ll", "é", "漢字", "の", "１", "12", "-", "...", "　", "　　",
        "\xa0", "<|endoftext|>", "<|endof", "😀", "👍🏽", "\r\n", "\x1c", "\x85", "=" * 40, " " * 25, "漢" * 50]


def odd_texts(count, longest):
    draw = random.Random(8)
    for _ in range(count):
        bits = draw.sample(BITS, draw.choice([2, 4, len(BITS)]))
        yield "".join(draw.choice(bits) for _ in range(draw.randint(0, longest)))


@pytest.mark.parametrize("part_chars", [9, 300, byte_pairs.PART_CHARS])
def test_byte_pairs(spark, library, part_chars):
    texts = [*(r[1] for r in documents()), *odd_texts(300, 60), "x" * 5000, "-=" * 3000, None]
    rows = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "row long, text string, part string").repartition(3)
    path = byte_pairs.default_model()
    got = byte_pairs.decode(byte_pairs.encode(rows, path, part_chars=part_chars), path).collect()
    assert len(got) == len(texts)
    for r in got:
        ids = library.encode(texts[r["row"]] or "", add_special_tokens=False).ids
        assert (r["ids"], r["text"], r["part"]) == (ids, texts[r["row"]], "kept")
        assert r["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_parts_are_short_and_joined_by_small_windows():
    codec = byte_pairs.codec(byte_pairs.read_model(byte_pairs.default_model()))
    text = "ab" * 3000 + " next words " * 90
    parts = list(codec.parts(text, 200))
    assert "".join("".join(p["pieces"]) for p in parts) == text
    assert max(sum(map(len, p["pieces"])) for p in parts) <= 400
    assert any(p["more"] for p in parts)


def test_byte_pair_digests(spark, sf0001, library):
    rows = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    got = {r["doc_id"]: tuple(r)[1:] for r in byte_pairs.token_digests(spark, sf0001).collect()}
    for doc_id, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        packed = b"".join(i.to_bytes(4, "little") for i in ids)
        decoded = library.decode(ids, skip_special_tokens=False).encode()
        assert got[doc_id] == (len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256(decoded).hexdigest())


def test_byte_pairs_of_an_empty_table(spark):
    assert byte_pairs.encode(frame(spark, []), byte_pairs.default_model()).isEmpty()
