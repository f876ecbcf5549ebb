"""Document fingerprints from the phrases of a Lempel-Ziv parse.

A text is parsed from left to right into phrases, each the shortest run of
words that isn't yet in the dictionary, which then takes it up. Texts that
would help to compress one another share many phrases. The phrases are hashed
into BINS bins; the smallest hash of each bin is kept. The share of bins in
which two fingerprints agree estimates the likeness of the two phrase sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.words import slices

#: Bins of a fingerprint, 4 hex digits each; an estimate then errs by about 0.04.
BINS = 128
_EMPTY = 0xFFFF
#: A longer run without white space (bytes) isn't a word, as in Chinese; its characters count as words.
LONGEST_WORD = 40


def phrases(text: bytes) -> set[int]:
    """The checksums of the phrases of a UTF-8 text; each continues that of its beginning."""
    words = text.split()
    if words and len(max(words, key=len)) > LONGEST_WORD:
        words = [c for w in words for c in (
            [w] if len(w) <= LONGEST_WORD else [x.encode() for x in w.decode("utf-8", "replace")])]
    seen: set[int] = set()
    add, phrase = seen.add, 0
    for word in words:
        phrase = crc32(word, phrase)
        if phrase not in seen:
            add(phrase)
            phrase = 0
    return seen


def fingerprint(text: bytes) -> str:
    """The fingerprint of a text; equal texts have equal ones."""
    seen = phrases(text)
    h = np.fromiter(seen, np.uint64, len(seen)) * np.uint64(0x9E3779B97F4A7C15)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    least = np.full(BINS, 2 ** 64 - 1, np.uint64)
    np.minimum.at(least, (h >> np.uint64(8)) % np.uint64(BINS), h)
    # The smallest hashes agree in their first bits, so others are kept.
    kept = np.where(least == np.uint64(2 ** 64 - 1), _EMPTY, (least >> np.uint64(16)) % np.uint64(_EMPTY))
    return kept.astype(">u2").tobytes().hex()


def with_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add the fingerprint of each text column, under the name given for it.

    A null text counts as an empty one. All rows stay, repeated ones too;
    columns that have one of the new names are replaced.
    """
    docs = docs.drop(*columns.values())
    kept = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, next(iter(columns))):
            new = [pa.array([fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"") for t in batch[text]], pa.string()) for text in columns]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=[*kept, *columns.values()])

    return docs.mapInArrow(run, docs.withColumns({name: F.lit(None).cast("string") for name in columns.values()}).schema)


def likeness(a: list[str | None], b: list[str | None]) -> np.ndarray:
    """The estimated likeness (0 to 1) of each pair of fingerprints; a null is an empty text's.

    Bins that are empty in both don't count. Two empty texts are alike.
    """
    blank = "ffff" * BINS
    a, b = (np.frombuffer(bytes.fromhex("".join(x or blank for x in side)), ">u2").reshape(-1, BINS) for side in (a, b))
    full = (a != _EMPTY) | (b != _EMPTY)
    n = full.sum(axis=1)
    return np.where(n == 0, 1.0, ((a == b) & full).sum(axis=1) / np.maximum(n, 1))


def with_likeness(docs: DataFrame, pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """Add the likeness of two fingerprint columns, under the name given for the pair."""
    docs = docs.drop(*pairs)
    kept = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = [pa.array(likeness(batch[a].to_pylist(), batch[b].to_pylist())) for a, b in pairs.values()]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=[*kept, *pairs])

    return docs.mapInArrow(run, docs.withColumns({name: F.lit(0.0) for name in pairs}).schema)
