"""Token counts of whole texts, mostly without running the tokenizer's merges.

A byte-level BPE tokenizer splits a text by a pattern and merges within each
piece. Pieces that the vocabulary holds whole nearly always stay one token;
which do is proven once by encoding every vocabulary string alone. Their
tokens are counted by lookup, and only distinct other pieces are merged.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import read_table
from marketlens.llm.words import slices

VOCABULARY = "byte_bpe_50k.json"
LIMIT = 512
#: Merged pieces that a worker remembers (about 100 MB) before it starts anew.
REMEMBERED = 500_000
_SLICE = 4 << 20

#: How a byte-level BPE tokenizer splits a text; white space as Unicode defines it.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")


class PieceCounter:
    """Counts tokens by piece; ``definition`` is the content of a tokenizer's JSON file."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        strings = {self.tokenizer.decode([i], skip_special_tokens=False)
                   for i in self.tokenizer.get_vocab(with_added_tokens=False).values()} - set(special)
        self.whole = {s: 1 for s, n in self._merge(strings).items() if n == 1}
        self.known = dict(self.whole)

    def _merge(self, pieces: set[str]) -> dict[str, int]:
        listed = list(pieces)
        return dict(zip(listed, map(len, self.tokenizer.encode_batch(listed, add_special_tokens=False)), strict=True))

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text. A special token's string inside a text is that one token."""
        split, special = [], []
        for text in texts:
            parts = self.special.split(text)
            special.append(len(parts) - 1)
            split.append([piece for part in parts for piece in PIECES.findall(part)])
        if len(self.known) > REMEMBERED:
            self.known = dict(self.whole)
        new = set().union(*split).difference(self.known)
        self.known.update(self._merge(new))
        return [n + sum(map(self.known.__getitem__, pieces)) for n, pieces in zip(special, split, strict=True)]


@functools.lru_cache(1)
def piece_counter(definition: str) -> PieceCounter:
    """One counter per worker process, for all its tasks."""
    return PieceCounter(definition)


def with_token_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_tokens`` (long) to documents with a ``text``; a null text has none.

    Counts are those of the tokenizer without begin, end, padding or
    truncation. All rows and columns stay; an old n_tokens is replaced.
    """
    # Only the driver needs the file; its few MB don't depend on the corpus.
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    docs = docs.drop("n_tokens")
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(definition.value)
        for batch in slices(batches, most=_SLICE):
            counts = counter.count([t or "" for t in batch["text"].to_pylist()])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(counts, pa.int64())], names=[*names, "n_tokens"])

    return docs.mapInArrow(run, docs.withColumn("n_tokens", F.lit(None).cast("bigint")).schema)


def document_token_counts(spark, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context of LIMIT tokens."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_token_counts(docs, file).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > LIMIT).alias("over_limit"))
