"""Benchmark passages inside documents, found by Wu-Manber search over words.

All benchmark windows are searched at once. A shift table says how far the
search may jump after it has looked at the last two words under it; most word
pairs occur in no window, so most words are never looked at. Where the shift
is 0, the pair selects the few windows that end in it, and these are compared
word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import read_table, store
from marketlens.llm.words import slices

WINDOW = 10
#: Benchmark text that is searched for, and broadcast, at a time.
BLOCK_BYTES = 2 << 20

#: Lower case for A-Z; ASCII characters that are neither letter nor digit part words.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
               for b in range(256))


def plain_words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text: runs of letters, digits and non-ASCII characters."""
    return (text or b"").translate(_PLAIN).split()


class WindowSearch:
    """Wu-Manber tables for one length of windows, in words."""

    def __init__(self, length: int, windows: dict[tuple[bytes, ...], set[int]]):
        self.length, self.windows = length, windows
        self.block = min(2, length)
        self.default = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.ending: defaultdict[tuple[bytes, ...], list[tuple[bytes, ...]]] = defaultdict(list)
        for window in windows:
            for end in range(self.block, length + 1):
                pair = window[end - self.block:end]
                self.shift[pair] = min(self.shift.get(pair, self.default), length - end)
            self.ending[window[-self.block:]].append(window)

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set[int]]]:
        """(end position, items) of every window that occurs in the words."""
        shift, block, default, end, last = self.shift.get, self.block, self.default, self.length, len(words)
        while end <= last:
            pair = tuple(words[end - block:end])
            step = shift(pair, default)
            if not step:
                under = tuple(words[end - self.length:end])
                for window in self.ending[pair]:
                    if window == under:
                        yield end, self.windows[window]
                step = 1
            end += step


def searches(items: Iterable[tuple[int, bytes]], window: int = WINDOW) -> list[WindowSearch]:
    """One search per length: items shorter than a window are whole windows."""
    by_length: defaultdict[int, dict] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = tuple(plain_words(text))
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if length else 0):
            by_length[length][words[start:start + length]].add(item)
    return [WindowSearch(n, dict(found)) for n, found in by_length.items()]


def scan(words: list[bytes], tables: list[WindowSearch]) -> tuple[list[tuple[int, int]], set[int]]:
    """Word spans [start, end) of all windows that occur, and the items these are from."""
    spans, items = [], set()
    for table in tables:
        for end, found in table.find(words):
            spans.append((end - table.length, end))
            items |= found
    return spans, items


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same words as disjoint spans in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, bytes]]]:
    """The items in blocks of bounded size; at least one block, maybe empty."""
    block, size = [], 0
    for row in benchmark.select("item_id", F.col("text").cast("binary").alias("text")).toLocalIterator():
        if block and size + len(row.text or b"") > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append((row.item_id, bytes(row.text or b"")))
        size += len(row.text or b"")
    yield block


_FOUND = "n_words bigint, spans array<struct<start: int, end: int>>, items array<bigint>"


def _search(docs: DataFrame, block: list[tuple[int, bytes]], window: int) -> DataFrame:
    """One pass over the documents that adds a block's occurrences to those found before."""
    shared = docs.sparkSession.sparkContext.broadcast(block)
    new = ("n_words", "spans", "items")
    kept = docs.drop(*new).columns
    before = "spans" in docs.columns
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = searches(shared.value, window)
        for batch in slices(batches):
            n_words, spans, items = [], [], []
            for i, text in enumerate(batch["text"]):
                words = plain_words(text.as_buffer().to_pybytes() if text.is_valid else None)
                old = [(s["start"], s["end"]) for s in batch["spans"][i].as_py()] if before else []
                found, of = scan(words, tables)
                n_words.append(len(words))
                spans.append([{"start": a, "end": b} for a, b in merged([*old, *found])])
                items.append(sorted((of - {None}).union(batch["items"][i].as_py() if before else ())))
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in kept), pa.array(n_words, pa.int64()), pa.array(spans, span),
                 pa.array(items, pa.list_(pa.int64()))], names=[*kept, *new])

    schema = docs.select(*kept).schema
    for field in docs.sparkSession.createDataFrame([], _FOUND).schema:
        schema = schema.add(field)
    return docs.mapInArrow(run, schema)


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add ``n_words``, ``spans`` and ``items`` to documents with a ``text``.

    ``spans`` are disjoint ranges [start, end) of words inside occurrences of
    a benchmark window: ``window`` consecutive words of an item, or a whole
    item of fewer. ``items`` are the ids of the items these are from.

    Null and empty texts have no words, on either side. An item without an id
    marks its words but isn't listed. Repeated items count once, repeated
    documents all stay, and columns named like the new ones are replaced.
    The benchmark may have any size: each block of it takes one pass.
    """
    found = docs.drop("n_words", "spans", "items")
    for nth, block in enumerate(_blocks(benchmark)):
        found = _search(store(found, "passages") if nth else found, block, window)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that hold no benchmark window, with their own columns."""
    marked = docs.select(F.struct("*").alias("row"), "text")
    return find_passages(marked, benchmark, window).filter(F.size("spans") == 0).select("row.*")


def contamination_report(spark, tables_dir: str) -> DataFrame:
    """Words and benchmark items found in every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(names.cast("binary"), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))
