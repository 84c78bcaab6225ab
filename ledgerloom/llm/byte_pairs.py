"""Byte-level BPE token ids; long texts are encoded in parts, side by side, and joined exactly.

A pattern splits a text into pieces, and merges never cross a piece. A long text is cut
before white space, where the pattern always splits. What has no such place is cut between
pieces, and a piece that is itself too long is halved until its parts are short. All parts
are encoded in parallel. The parts of one piece then grow together as a tree: around each
join, a window is encoded again and widened until its outer tokens are those that both
sides have there. Merges depend on neighbouring tokens alone, so the rest is then right too.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.llm.corpus import fresh, read

MODEL = "byte_bpe_50k.json"
#: Texts with more characters than this are encoded in parts of about this length.
PART_CHARS = 20_000
#: White space after another character: the pattern splits here whatever surrounds it.
BREAK = re.compile(r"(?<=\S)[ \n]")
#: The split pattern of the vocabulary's pre-tokenizer, as its library publishes it.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Tokens on each side of a join in the first window around it.
FIRST_WINDOW = 8

PARTS = "array<struct<whole: boolean, more: boolean, pieces: array<string>>>"


def _byte_names() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary file."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(shown))
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Codec:
    """A vocabulary file of the tokenizers library, with the tokens of whole texts and of single pieces."""

    def __init__(self, model: bytes):
        import tiktoken

        file = json.loads(model)
        bpe, names = file["model"], _byte_names()
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        vocabulary = {t: i for t, i in bpe["vocab"].items() if t not in self.special}
        pairs = [p.split(" ") if isinstance(p, str) else p for p in bpe["merges"]]
        if [vocabulary[a + b] for a, b in pairs] != list(range(256, 256 + len(pairs))):
            raise ValueError("the vocabulary's ids don't follow the order of its merges")
        splitter = file["pre_tokenizer"]
        if file["normalizer"] or splitter["type"] != "ByteLevel" or splitter["add_prefix_space"] or not splitter["use_regex"]:
            raise ValueError("the vocabulary needs plain byte-level splitting without a normalizer")
        ranks = {bytes(names[c] for c in token): i for token, i in vocabulary.items()}
        self.text = tiktoken.Encoding("text", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=self.special)
        self.piece = tiktoken.Encoding("piece", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
        starts_character = np.ones(max([*vocabulary.values(), *self.special.values()]) + 1, dtype=bool)
        starts_character[[i for token, i in ranks.items() if 0x80 <= token[0] < 0xC0]] = False
        self.starts_character = starts_character
        self.model = model

    def ids(self, text: str) -> np.ndarray:
        return self.text.encode_to_numpy(text, allowed_special="all").astype(np.int32)

    def piece_ids(self, piece: str) -> np.ndarray:
        return self.piece.encode_to_numpy(piece, disallowed_special=()).astype(np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return self.text.decode_bytes(ids.tolist()).decode("utf-8", "replace")

    @cached_property
    def split(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_str(self.model.decode()).pre_tokenizer.pre_tokenize_str

    def pieces(self, text: str, most: int) -> Iterator[str]:
        """The pieces of ``text``, reading little more than ``most`` characters at a time."""
        at, width = 0, most
        while at < len(text):
            spans = [span for _, span in self.split(text[at:at + width])]
            if at + width < len(text):
                spans = spans[:-2]  # what follows may still change the last two
            for low, high in spans:
                yield text[at + low:at + high]
            width = most if spans else 2 * width
            at += spans[-1][1] if spans else 0

    def parts(self, text: str, most: int) -> Iterator[dict]:
        """Parts of about ``most`` characters.

        ``whole`` parts are texts that the pattern still splits; others hold ``pieces``.
        ``more`` marks a part that goes on with the last piece of the part before it.
        """
        at = 0
        while at < len(text):
            if len(text) - at <= most:
                cut = len(text)
            else:
                found = BREAK.search(text, at + most // 2)
                cut = found.start() if found else len(text)
            if cut - at <= 2 * most:
                yield {"whole": True, "more": False, "pieces": [text[at:cut]]}
            else:
                yield from self._unsplit(text[at:cut], most)
            at = cut

    def _unsplit(self, text: str, most: int) -> Iterator[dict]:
        names = "|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))
        held: list[str] = []
        for i, stretch in enumerate(re.split(f"({names})", text) if names else [text]):
            if i % 2:
                if held:
                    yield {"whole": False, "more": False, "pieces": held}
                held = []
                yield {"whole": True, "more": False, "pieces": [stretch]}
                continue
            size = 0
            for piece in self.pieces(stretch, most):
                if held and size + len(piece) > most:
                    yield {"whole": False, "more": False, "pieces": held}
                    held, size = [], 0
                if len(piece) <= most:
                    held.append(piece)
                    size += len(piece)
                else:
                    for n, half in enumerate(halves(piece, most)):
                        yield {"whole": False, "more": n > 0, "pieces": [half]}
        if held:
            yield {"whole": False, "more": False, "pieces": held}

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The tokens of one piece from those of its two parts."""
        reach = FIRST_WINDOW
        while True:
            low, high = max(len(left) - reach, 0), min(reach, len(right))
            while not self.starts_character[left[low]]:
                low -= 1
            while high < len(right) and not self.starts_character[right[high]]:
                high += 1
            window = self.piece_ids(self.decode(np.concatenate([left[low:], right[:high]])))
            if (low == 0 or window[0] == left[low]) and (high == len(right) or window[-1] == right[high - 1]):
                return np.concatenate([left[:low], window, right[high:]])
            reach *= 2

    def grow(self, parts: list[np.ndarray]) -> np.ndarray:
        """Join the parts of one piece two by two until one is left."""
        while len(parts) > 1:
            pairs = [self.join(a, b) for a, b in zip(parts[::2], parts[1::2])]
            parts = pairs + parts[len(parts) - len(parts) % 2:]
        return parts[0]


def halves(piece: str, most: int) -> list[str]:
    """``piece`` halved until no part has more than ``most`` characters."""
    if len(piece) <= most:
        return [piece]
    middle = len(piece) // 2
    return halves(piece[:middle], most) + halves(piece[middle:], most)


@lru_cache(maxsize=2)
def codec(model: bytes) -> Codec:
    """One codec for each vocabulary in a Python worker."""
    return Codec(model)


def _lists(rows: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*rows, np.zeros(0, np.int32)]), pa.int32()))


def read_model(path: str) -> bytes:
    """The vocabulary file, read once by Spark's driver and sent along with the tasks."""
    with open(path, "rb") as file:
        return file.read()


def encode(docs: DataFrame, model_path: str, text: str = "text", into: str = "ids", part_chars: int = PART_CHARS) -> DataFrame:
    """``docs`` with the token ids of ``text`` as array<int> column ``into``.

    The ids equal those of the tokenizers library for the whole text, without tokens added
    at its ends. The name of a special token within a text gives that token. A null or
    empty text has no ids. A column named ``into`` is replaced; all other columns and rows,
    repeated ones too, stay as they are. Texts of up to ``part_chars`` characters are never
    moved; the parts of longer ones are dealt out to all tasks.
    """
    model = read_model(model_path)
    codec(model)  # fails here if the vocabulary doesn't fit
    row, at, part, rest = (fresh(docs, name) for name in ("row", "at", "part", "rest"))
    columns = [c for c in docs.columns if c != into]

    @F.arrow_udf("array<int>")
    def ids_of(texts: pa.Array) -> pa.Array:
        return _lists([codec(model).ids(x.as_py() or "") for x in texts])

    @F.arrow_udf(PARTS)
    def parts_of(texts: pa.Array) -> pa.Array:
        return pa.array([list(codec(model).parts(x.as_py(), part_chars)) for x in texts], pa.list_(pa.struct(
            [("whole", pa.bool_()), ("more", pa.bool_()), ("pieces", pa.list_(pa.string()))])))

    @F.arrow_udf("array<int>")
    def part_ids(parts: pa.Array) -> pa.Array:
        own, out = codec(model), []
        for part in parts:
            encoder = own.ids if part["whole"].as_py() else own.piece_ids
            out.append(np.concatenate([encoder(piece) for piece in part["pieces"].as_py()]))
        return _lists(out)

    @F.arrow_udf("array<int>")
    def joined(lists: pa.Array) -> pa.Array:
        out = []
        for parts in lists:
            pieces: list[list[np.ndarray]] = []
            for part in parts:
                ids = part["ids"].values.to_numpy(zero_copy_only=False)
                if part["more"].as_py():
                    pieces[-1].append(ids)
                else:
                    pieces.append([ids])
            out.append(np.concatenate([codec(model).grow(piece) for piece in pieces]))
        return _lists(out)

    is_long = F.coalesce(F.length(text) > part_chars, F.lit(False))
    short = docs.where(~is_long).select(*map(_quoted, columns), ids_of(F.col(text)).alias(into))
    cut = (docs.where(is_long).select(F.monotonically_increasing_id().alias(row), F.struct(*map(_quoted, columns)).alias(rest),
                                      parts_of(F.col(text)).alias(part))
           .select(row, rest, F.posexplode(part).alias(at, part))
           # The first part takes the row's columns along; the others travel alone.
           .select(row, at, part, F.when(F.col(at) == 0, F.col(rest)).alias(rest)))
    coded = cut.repartition(row, at).select(row, rest, F.struct(F.col(at).alias("at"), F.col(part)["more"].alias("more"),
                                                                part_ids(F.col(part)).alias("ids")).alias(part))
    whole = coded.groupBy(row).agg(F.first(rest, ignorenulls=True).alias(rest), F.array_sort(F.collect_list(part)).alias(part))
    return short.unionByName(whole.select(f"{rest}.*", joined(F.col(part)).alias(into)))


def _quoted(column: str):
    return F.col(f"`{column}`")


def decode(tokens: DataFrame, model_path: str, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """``tokens`` with the text of each id list in column ``into``, special tokens by name.

    Null ids give an empty text. Bytes that form no character become U+FFFD.
    """
    model = read_model(model_path)

    @F.arrow_udf("string")
    def text_of(lists: pa.Array) -> pa.Array:
        return pa.array([codec(model).decode(x.values.to_numpy(zero_copy_only=False)) if x.is_valid else "" for x in lists], pa.string())

    return tokens.withColumn(into, text_of(F.col(ids)))


@F.arrow_udf(T.BinaryType())
def little_endian(lists: pa.Array) -> pa.Array:
    """Each list of ids as unsigned 32-bit integers, the lowest byte first."""
    return pa.array([x.values.to_numpy(zero_copy_only=False).astype("<u4").tobytes() for x in lists], pa.binary())


def default_model() -> str:
    """The vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def token_digests(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document."""
    path = model_path or default_model()
    coded = encode(read(spark, data_dir, "documents").select("doc_id", "text"), path).select("doc_id", "ids")
    return decode(coded, path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(little_endian(F.col("ids")), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))
