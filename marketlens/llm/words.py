"""Words of many texts at once, for functions that get Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in slices of this many bytes; a longer text is a slice alone.
SLICE_BYTES = 8 << 20


def slices(batches: Iterable[pa.RecordBatch], text: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts have bounded bytes together."""
    for batch in batches:
        upto = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(upto):
            before = upto[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(upto, before + most, "right")))
            yield batch.slice(start, end - start)
            start = end


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row of each word, index of each word into hashes, hashes of the distinct words).

    Letters A-Z become lower case; ASCII white space separates words. A null
    text has none. The hashes are 64 bits wide and the same in every process.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    coded = split.flatten().dictionary_encode()
    row = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
    index, names = coded.indices.to_numpy(), coded.dictionary.to_numpy(zero_copy_only=False)
    hashes = pd.util.hash_array(names, categorize=False) if len(names) else np.zeros(0, np.uint64)
    blank = np.flatnonzero(names == "")
    if len(blank):  # white space at either end of a text splits off an empty string
        full = index != blank[0]
        row, index = row[full], index[full]
    return row, index, hashes
