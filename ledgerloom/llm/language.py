"""Language identification with one Bloom filter whose slots hold a bit for each language.

The filter stores the frequent character n-grams of every language. One lookup returns
all languages that contain an n-gram, as a bit mask. A text's hits are counted for each
language, corrected for the filter's false positives, and the highest count decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.corpus import read

UNKNOWN = "und"
BETWEEN_WORDS = re.compile(r"[\W\d_]+")
SIZES = (2, 3, 4, 5)
PROBES = 3
#: Odd multipliers that mix characters into an n-gram's hash, and a hash into slots.
MIX = np.uint64(0x9E3779B97F4A7C15)
SPREAD = np.array([0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], dtype=np.uint64)


def ngrams(text: str) -> np.ndarray:
    """Hashes of the n-grams of a text's words, in lower case, with one space between words."""
    points = np.frombuffer(f" {BETWEEN_WORDS.sub(' ', text.lower()).strip()} ".encode("utf-32-le"), dtype=np.uint32)
    rolled = np.zeros(len(points), dtype=np.uint64)
    found = []
    for size in range(1, max(SIZES) + 1):
        if size > len(points):
            break
        end = len(points) - size + 1
        rolled = (rolled[:end] ^ points[size - 1:]) * MIX
        rolled ^= rolled >> np.uint64(32)
        if size in SIZES:
            found.append(rolled)
    return np.concatenate(found) if found else rolled


@dataclass
class LanguageFilter:
    """``slots[i]`` holds a bit for each language; ``wrong`` is each language's false-positive rate."""

    languages: list[str]
    slots: np.ndarray
    wrong: np.ndarray

    @classmethod
    def build(cls, grams: dict[str, np.ndarray]) -> LanguageFilter:
        languages = sorted(grams)
        largest = max((len(g) for g in grams.values()), default=1)
        bits = int(np.ceil(np.log2(max(1024, 16 * largest))))
        slots = np.zeros((1 << bits, (len(languages) + 7) // 8), dtype=np.uint8)
        for i, language in enumerate(languages):
            for at in cls._slots_of(grams[language], bits):
                slots[at, i // 8] |= np.uint8(1 << i % 8)
        filled = np.unpackbits(slots, axis=1, bitorder="little")[:, :len(languages)].mean(axis=0)
        return cls(languages, slots, filled ** PROBES)

    @staticmethod
    def _slots_of(hashes: np.ndarray, bits: int) -> list[np.ndarray]:
        return [((hashes * odd) >> np.uint64(64 - bits)).astype(np.int64) for odd in SPREAD]

    def decide(self, text: str | None) -> tuple[str, float]:
        """The language and the corrected share of the text's n-grams that it contains."""
        if text is None or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        hashes = ngrams(text)
        first, *others = self._slots_of(hashes, int(len(self.slots)).bit_length() - 1)
        masks = self.slots[first]
        for at in others:
            masks &= self.slots[at]
        hits = np.unpackbits(masks, axis=1, bitorder="little")[:, :len(self.languages)].mean(axis=0)
        shares = np.clip((hits - self.wrong) / (1 - self.wrong), 0, 1)
        best = int(shares.argmax())
        return self.languages[best], float(shares[best])


def learn(labelled: DataFrame, text: str = "text", lang: str = "lang", order: str = "doc_id",
          sample_docs: int = 200, grams_per_language: int = 20_000) -> LanguageFilter:
    """Fit a filter on whole texts of at most ``sample_docs`` documents of each language.

    The sample is the same on every run: the documents come in the order of a hash of
    ``order``. Rows with a null text or language teach nothing. Only the
    ``grams_per_language`` most frequent n-grams of each language reach the driver.
    """
    first = Window.partitionBy("lang").orderBy("turn", "text")
    sample = (labelled.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang"),
                              F.xxhash64(F.col(order)).alias("turn"))
              .where("text is not null and lang is not null")
              .withColumn("place", F.row_number().over(first)).where(F.col("place") <= sample_docs))

    def frequent(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        hashes = np.concatenate([ngrams(x) for x in rows["text"].to_pylist()])
        grams, counts = np.unique(hashes, return_counts=True)
        top = grams[np.lexsort((grams, -counts))[:grams_per_language]]
        return pa.table({"lang": [key[0].as_py()], "grams": [top.view(np.int64)]},
                        schema=pa.schema([("lang", pa.string()), ("grams", pa.list_(pa.int64()))]))

    rows = sample.select("lang", "text").groupBy("lang").applyInArrow(frequent, "lang string, grams array<long>").collect()
    return LanguageFilter.build({r["lang"]: np.array(r["grams"], dtype=np.int64).view(np.uint64) for r in rows})


def identify(docs: DataFrame, model: LanguageFilter, text: str = "text", into: str = "language") -> DataFrame:
    """``docs`` with a struct column ``into``: the language (``und`` for a null text or one
    without a letter) and a score from 0 to 1.

    A column named ``into`` is replaced; all other columns and rows stay as they are. A
    model that has learned nothing answers ``und`` everywhere.
    """
    @F.arrow_udf("struct<lang: string, score: double>")
    def decide(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [model.decide(x.as_py()) if model.languages else (UNKNOWN, 0.0) for x in batch]
            yield pa.StructArray.from_arrays(
                [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                names=["lang", "score"])

    return docs.withColumn(into, decide(F.col(text)))


def held_out(doc_id: str = "doc_id"):
    """True for the quarter of documents that no model may learn from."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 4 == 2


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read(spark, data_dir, "documents")
    model = learn(docs.where(~held_out()))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"))
