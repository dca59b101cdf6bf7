"""SentencePiece encoding and decoding of whole texts, giant ones chunk by chunk.

The merges of a BPE model never cross the start of a word. So a single space between
two words is a boundary with only one possible state: chunks that end there are encoded
independently, and a running sum over their token counts puts them together again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from nosewise.llm.tables import with_package

CHUNK_CHARS = 1 << 15
REMEMBERED = 400_000
_WIDE = re.compile(r"^\s|\s\s|\s$|▁")
_CUT = re.compile(r"(?<=[^\s▁]) (?=[^\s▁])")


class Words(dict):
    """Ids (little-endian, 2 bytes each) of single words, each worked out once."""

    def __init__(self, path: str) -> None:
        import sentencepiece

        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = self.model.get_piece_size()
        self.bytes = [b"" if self.model.is_control(i) else
                      bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
                      for i, p in enumerate(map(self.model.id_to_piece, range(size)))]

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.model.encode(word), "<u2").tobytes()
        if len(self) < REMEMBERED and len(word) < 40:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, _CUT.split(text) if _WIDE.search(text) else text.split(" ")))

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.bytes.__getitem__, np.frombuffer(ids, "<u2").tolist()))[1:].decode(errors="replace")


words = lru_cache(1)(Words)


def chunks(text: str) -> list[str]:
    """Pieces of about CHUNK_CHARS that a single space between two words parts."""
    out, begin = [], 0
    while len(text) - begin > CHUNK_CHARS and (cut := _CUT.search(text, begin + CHUNK_CHARS)):
        out.append(text[begin:cut.start()])
        begin = cut.end()
    return [*out, text[begin:]]


def _encoded(batches: Iterator[pa.RecordBatch], model: str) -> Iterator[pa.RecordBatch]:
    known = words(model)
    for batch in batches:
        rows = []
        for i, text in enumerate(batch.column(1)):
            first = 0
            for k, part in enumerate(chunks(text.as_py() or "")):
                ids = known.encode(part)
                rows.append((i, k, first, len(ids) // 2, ids, known.decode(ids) == part))
                first += len(ids) // 2
        of, chunk, first, n, ids, restored = zip(*rows) if rows else [[]] * 6
        yield pa.RecordBatch.from_arrays([
            batch.column(0).take(pa.array(of, pa.int64())), pa.array(chunk, pa.int32()), pa.array(first, pa.int64()),
            pa.array(n, pa.int64()), pa.array(ids, pa.binary()), pa.array(restored, pa.bool_())],
            ["id", "chunk", "first_token", "n_tokens", "ids", "restored"])


def encode(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of whole texts, equal to the library's own for the model file at path `model` on every machine.

    Returns a row for each chunk: the id column, chunk, first_token (its place in the text's ids),
    n_tokens, ids (2 little-endian bytes each) and restored (do they decode to the chunk's text?).
    Null and empty texts have one chunk without tokens.
    """
    with_package(docs.sparkSession)
    row = StructType([StructField(id_col, docs.schema[id_col].dataType), *StructType.fromDDL(
        "chunk int, first_token long, n_tokens long, ids binary, restored boolean")])
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(partial(_encoded, model=model), row)


def _decoded(batches: Iterator[pa.RecordBatch], model: str) -> Iterator[pa.RecordBatch]:
    known = words(model)
    for batch in batches:
        texts = [known.decode(ids.as_py() or b"") for ids in batch.column(2)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["id", "chunk", "part"])


def decode(encoded: DataFrame, model: str, id_col: str = "doc_id") -> DataFrame:
    """Whole texts from the rows that `encode` gave for them, in any order: the id column and text.

    Chunks are decoded wherever their rows lie; only their characters meet, joined by the spaces that parted them.
    Texts without tokens (null or empty before) come back empty, and without rows there are no texts. A ▁ in the
    original comes back as a space, since the model takes the two for the same. Rows repeated in full count once.
    Different texts need different ids: number them first where ids repeat.
    """
    with_package(encoded.sparkSession)
    row = StructType([StructField(id_col, encoded.schema[id_col].dataType), *StructType.fromDDL("chunk int, part string")])
    parts = encoded.select(F.col(id_col), "chunk", "ids").mapInArrow(partial(_decoded, model=model), row)
    in_order = F.array_sort(F.collect_set(F.struct("chunk", "part")))
    return parts.groupBy(id_col).agg(F.array_join(F.transform(in_order, lambda p: p["part"]), " ").alias("text"))
