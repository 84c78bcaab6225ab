"""SentencePiece token ids through a table of distinct chunks.

No piece of the vocabulary has a white-space marker after another character, so no
merge crosses the start of a run of markers. A text is therefore cut into chunks (a
run of spaces and what follows it), every distinct chunk is segmented once, and the
ids are joined back in the order of the chunks.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.corpus import read

MODEL = "piece_bpe_32k.model"
MARKER = "▁"
CHUNK = re.compile(f"[ {MARKER}]+[^ {MARKER}]*")
#: A task forgets its chunk table when it holds this many characters.
TABLE_CHARS = 1_500_000
#: Rows that a task works on at a time.
SLICE_ROWS = 256


def _model_bytes(path: str) -> bytes:
    """The vocabulary file, read once by the driver (half a megabyte) and sent along with the tasks."""
    with open(path, "rb") as file:
        return file.read()


def _processor(model: bytes):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=model)


def check_vocabulary(model: bytes) -> None:
    """Fail if a piece could cross the start of a run of white-space markers."""
    pieces = _processor(model)
    crossing = re.compile(f"[^{MARKER}]{MARKER}")
    for i in range(pieces.get_piece_size()):
        if crossing.search(pieces.id_to_piece(i)):
            raise ValueError(f"piece {i} crosses a white-space marker; chunks can't be segmented alone")


def _slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        for low in range(0, len(batch), SLICE_ROWS):
            yield batch.slice(low, SLICE_ROWS)


def encode(docs: DataFrame, model_path: str, text: str = "text", into: str = "ids") -> DataFrame:
    """``docs`` with the token ids of ``text`` and the end id, as array<int> column ``into``.

    The ids equal those of the sentencepiece library for the whole text. A null text
    counts as empty and has the end id alone. A column named ``into`` is replaced; all
    other columns and rows, repeated ones too, stay as they are.
    """
    model = _model_bytes(model_path)
    check_vocabulary(model)

    @F.arrow_udf("array<int>")
    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = _processor(model)
        end = np.array([pieces.eos_id()], dtype=np.int32).tobytes()
        alone = {marker: np.array([pieces.piece_to_id(MARKER)], dtype=np.int32).tobytes() for marker in f" {MARKER}"}
        table = dict(alone)
        held = 0
        for slice_ in _slices(batches):
            out = []
            for value in slice_:
                chunks = CHUNK.findall(" " + value.as_py()) if value.is_valid and len(value.as_py()) else []
                new = list({c for c in chunks if c not in table})
                if new:
                    if held > TABLE_CHARS:
                        table, held = dict(alone), 0
                        new = list(set(chunks) - set(table))
                    # The library puts one marker before a text: the chunk's own first one.
                    for low in range(0, len(new), 1000):
                        some = new[low:low + 1000]
                        ids = pieces.encode([c[1:] for c in some], num_threads=1)
                        table.update(zip(some, (np.array(x, dtype=np.int32).tobytes() for x in ids), strict=True))
                    held += sum(map(len, new))
                out.append(b"".join([*map(table.__getitem__, chunks), end]))
            ends = np.cumsum([0, *map(len, out)], dtype=np.int64) // 4
            values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(out))])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)

    return docs.withColumn(into, ids_of(F.col(text)))


def decode(tokens: DataFrame, model_path: str, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """``tokens`` with the text of each id list in column ``into``; null ids give an empty text."""
    model = _model_bytes(model_path)

    @F.arrow_udf("string")
    def text_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = _processor(model)
        for slice_ in _slices(batches):
            yield pa.array([pieces.decode(x.values.to_pylist()) if x.is_valid and len(x) else "" for x in slice_], pa.string())

    return tokens.withColumn(into, text_of(F.col(ids)))


def default_model() -> str:
    """The vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def token_digests(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Token count and digests of the ids and the decoded text, for every document."""
    path = model_path or default_model()
    coded = decode(encode(read(spark, data_dir, "documents").select("doc_id", "text"), path), path)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))
