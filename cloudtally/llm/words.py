"""Words and word windows of a text as arrays, shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

_MIX = np.uint64(0x9E3779B97F4A7C15)
_FOLD = np.uint64(0xBF58476D1CE4E5B9)


def encoded(text: str | None) -> bytes:
    """UTF-8 bytes of a text; NULL counts as empty, lone surrogates are kept."""
    return (text or "").encode("utf-8", "surrogatepass")


def hash_words(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word, the same on every machine."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` consecutive words; a shorter text is one run."""
    width = min(width, len(hashes))
    if not width:
        return hashes
    count = len(hashes) - width + 1
    out = np.zeros(count, np.uint64)
    for i in range(width):
        out = (out ^ hashes[i : i + count]) * _MIX
        out ^= out >> np.uint64(29)
    out *= _FOLD
    return out ^ (out >> np.uint64(32))


def map_documents(documents: DataFrame, run: Callable, schema: str) -> DataFrame:
    """``mapInPandas`` for a schema that starts with ``doc_id long``, whose ids pass as text.

    Beside a NULL, pandas would turn whole numbers into floating-point ones and large ids into others.
    """
    made = documents.withColumn("doc_id", F.col("doc_id").cast("string")).mapInPandas(
        run, schema.replace("doc_id long", "doc_id string", 1))
    return made.withColumn("doc_id", F.col("doc_id").cast("long"))
