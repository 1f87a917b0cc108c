"""What the text operators share: row keys and word hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Odd 64-bit factors that mix the hashes of neighbouring words into one.
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


def column(name: str) -> Column:
    """The column of exactly this name, dots and spaces included."""
    return F.col("`" + name.replace("`", "``") + "`")


def packed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(row, id, h, text): the whole input row in a struct, so no other column can clash.

    ``id`` and ``h``, a hash of the text, name a document. Rows that repeat
    both are one document and get the same result. A null id is a value like
    any other; it sorts first.
    """
    return docs.select(
        F.struct(*[column(c) for c in docs.columns]).alias("row"),
        column(id_col).alias("id"),
        F.xxhash64(column(text_col)).alias("h"),
        column(text_col).alias("text"),
    )


def same_document(left: DataFrame, right: DataFrame) -> Column:
    """Join condition on the document key of two tables."""
    return left["id"].eqNullSafe(right["id"]) & (left["h"] == right["h"])


def picked(key: str, share: float) -> Column:
    """Whether a row belongs to a sample of about this share, however small, by a hash of one column."""
    return F.xxhash64(key) <= F.lit(min(max(int(share * 2**64), 1), 2**64) - 2**63 - 1)


def with_columns(df: DataFrame, **new: Column) -> DataFrame:
    """The packed input row again, with new columns in place of any of the same name."""
    lower = {n.lower() for n in new}
    kept = [c for c in df.schema["row"].dataType.names if c.lower() not in lower]
    return df.select(*[F.col("row")[c].alias(c) for c in kept], *[c.alias(n) for n, c in new.items()])


def raw_bytes(texts: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; a null text is empty."""
    return [b or b"" for b in texts.cast(pa.binary()).to_pylist()]


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of every word, the same on every machine."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words, given the words' hashes."""
    n = len(hashes) - size + 1
    out = np.zeros(max(n, 0), np.uint64)
    for i in range(size if n > 0 else 0):
        out = (out ^ hashes[i : i + n]) * _MIX[i % 3]
        out ^= out >> np.uint64(29)
    return out
