"""The documents that match each of a set of texts best, by reversed search.

The texts searched for, the items, are far fewer than the documents. So the
index is built over the items' terms and sent to every task, and the documents
stream through it: each one's term counts are looked up, which gives its score
for every item that shares a term. A task keeps a heap of the best documents so
far per item, and the heaps of all tasks are merged. Documents are never
shuffled, and a result is as small as the number of items.

A term that few documents hold weighs more. Its repeats within a document count
ever less, the more so in long documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.decontamination import plain_words
from marketlens.llm.storage import read_table
from marketlens.llm.words import slices

#: Items, and bytes of their texts, that are indexed and broadcast at a time.
BLOCK_ITEMS, BLOCK_BYTES = 1_000, 4 << 20
#: Scores, and looked-up postings, that a task holds at a time.
HELD = 4_000_000
_SLICE = 2 << 20
#: Letters A-Z become lower case, ASCII characters that are no letter or digit separate terms.
_TERM_BYTES = np.array([b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                        for b in range(256)], np.uint8)
#: Numbers under which a task reports its documents and all their terms, beside those of each term.
_DOCUMENTS, _TERMS = -1, -2


@dataclass
class Index:
    """The items of each term: those of term t are ``items[start[t]:start[t + 1]]``."""

    ids: pa.Array
    terms: pa.Array
    start: np.ndarray
    items: np.ndarray


def build_index(rows: list[tuple[object, bytes]], kind: pa.DataType) -> Index:
    """The index over the distinct terms of (item_id, text) rows."""
    held: dict[bytes, list[int]] = {}
    for at, (_, text) in enumerate(rows):
        for term in set(plain_words(text)):
            held.setdefault(term, []).append(at)
    sizes = np.array([len(x) for x in held.values()], np.int64)
    return Index(pa.array([r[0] for r in rows], kind), pa.array(list(held), pa.binary()), np.append(0, np.cumsum(sizes)).astype(np.int64),
                 np.array([i for x in held.values() for i in x], np.int64))


def found_terms(texts: pa.Array, index: Index) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(terms in each text, and for each indexed term in it: text, term, how often), by text."""
    texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64 if pa.types.is_large_string(texts.type) else np.int32)[texts.offset:][:len(texts) + 1]
    plain = _TERM_BYTES[np.frombuffer(data or b"", np.uint8)[ends[0]:ends[-1]]]
    split = pc.ascii_split_whitespace(pa.Array.from_buffers(
        texts.type, len(texts), [None, pa.py_buffer(ends - ends[0]), pa.py_buffer(plain)]))
    coded = split.flatten().dictionary_encode()
    row = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
    code, names = coded.indices.to_numpy(), coded.dictionary.cast(pa.binary())
    blank = pc.index(names, b"").as_py()  # white space at either end splits off an empty string
    if blank >= 0:
        row, code = row[code != blank], code[code != blank]
    n = np.bincount(row, minlength=len(texts))
    term = pc.fill_null(pc.index_in(names, value_set=index.terms), -1).to_numpy(zero_copy_only=False).astype(np.int64)[code]
    pairs, often = np.unique(row[term >= 0] * len(index.terms) + term[term >= 0], return_counts=True)
    return n, pairs // max(1, len(index.terms)), pairs % max(1, len(index.terms)), often


class Heaps:
    """The ``k`` best documents so far of every item; of equal scores, those with the lowest ids."""

    def __init__(self, items: int, k: int):
        self.k, self.bar = k, np.ones(items, np.int64)
        self.item, self.score, self.doc = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        """Take in a matrix of scores, one row per document and one column per item."""
        row, item = np.nonzero(scores >= self.bar)
        item, score, doc = (np.concatenate(x) for x in (
            (self.item, item), (self.score, scores[row, item]), (self.doc, docs[row])))
        order = np.lexsort((doc, -score, item))
        item = item[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        best = order[place < self.k]
        last = order[place == self.k - 1]
        self.item, self.score, self.doc = item[place < self.k], score[best], doc[best]
        self.bar[item[place == self.k - 1]] = score[last]


def _statistics(docs: DataFrame, index: Broadcast) -> tuple[int, int, np.ndarray]:
    """How many documents have terms, how many terms these have, and how many documents hold each indexed term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        many, terms, held = 0, 0, np.zeros(len(index.value.terms), np.int64)
        for batch in slices(batches, most=_SLICE):
            n, _, term, _ = found_terms(batch["text"], index.value)
            many, terms = many + int((n > 0).sum()), terms + int(n.sum())
            held += np.bincount(term, minlength=len(held))
        there = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array([_DOCUMENTS, _TERMS, *there.tolist()], pa.int64()),
                                          pa.array([many, terms, *held[there].tolist()], pa.int64())], ["term", "n"])

    sums = docs.select("text").mapInArrow(run, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    found = {r.term: r.n for r in sums.collect()}  # at most one row per indexed term
    return found.get(_DOCUMENTS, 0), found.get(_TERMS, 0), np.array([found.get(t, 0) for t in range(len(index.value.terms))], np.int64)


def _search(docs: DataFrame, index: Broadcast, k: int, item_type: str) -> DataFrame:
    """Each task's heaps as rows of item_id, doc_id and score."""
    many, terms, held = _statistics(docs, index)
    weight = np.floor(1000 * np.log((2 * many + 2) / (2 * held + 1))).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = index.value
        heaps, width = Heaps(len(items.ids), k), np.diff(items.start)
        for batch in slices(batches, most=_SLICE):
            n, doc, term, often = found_terms(batch["text"], items)
            # Nulls sort behind all ids.
            ids = pc.fill_null(batch["doc_id"], np.iinfo(np.int64).max).to_numpy()
            length = 10 + 90 * n * many // max(1, terms)
            value = weight[term] * (10 ** 9 * often // (1000 * often + 8 * length[doc]))
            # Documents are taken together as long as their scores and postings fit.
            upto = np.cumsum(np.bincount(doc, width[term], minlength=len(n)) + len(items.ids))
            start = 0
            while start < len(n):
                end = max(start + 1, int(np.searchsorted(upto, (upto[start - 1] if start else 0) + HELD, "right")))
                mine = slice(*np.searchsorted(doc, (start, end)))
                each = width[term[mine]]
                posting = np.repeat(items.start[term[mine]] - np.cumsum(each) + each, each) + np.arange(each.sum())
                cell = np.repeat((doc[mine] - start) * len(items.ids), each) + items.items[posting]
                # Sums of doubles are exact here: they stay far below 2 ** 53.
                scores = np.bincount(cell, np.repeat(value[mine], each), (end - start) * len(items.ids))
                heaps.add(scores.astype(np.int64).reshape(end - start, -1), ids[start:end])
                start = end
        known = heaps.doc != np.iinfo(np.int64).max
        yield pa.RecordBatch.from_arrays([items.ids.take(pa.array(heaps.item)), pa.array(heaps.doc, pa.int64(), mask=~known),
                                          pa.array(heaps.score, pa.int64())], ["item_id", "doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, f"item_id {item_type}, doc_id bigint, score bigint")


def _blocks(items: DataFrame) -> Iterator[list[tuple[object, bytes]]]:
    """The items in blocks of bounded size; at least one block, maybe empty."""
    block, size = [], 0
    texts = items.groupBy("item_id").agg(F.concat_ws("\n", F.collect_list("text")).cast("binary").alias("text"))
    for row in texts.toLocalIterator():
        if block and (size + len(row.text) > BLOCK_BYTES or len(block) == BLOCK_ITEMS):
            yield block
            block, size = [], 0
        block.append((row.item_id, bytes(row.text)))
        size += len(row.text)
    yield block


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item.

    ``docs`` has doc_id (an integer) and text, ``items`` has item_id and text.
    Returns item_id, rank (from 1), doc_id and score. Of equal scores the lower
    doc_id comes first, and rows without one last.

    Terms are runs of letters, digits and non-ASCII characters, A-Z in lower
    case. Null and empty texts have none: such items find nothing and such
    documents aren't found. Rows that share an item_id, or have none, are one
    item with the terms of all. Repeated documents all take part. Texts of any
    length are searched whole, other columns are ignored, and if either table
    is empty, so is the result. The items may have any number: each block of
    them takes two passes over the documents.
    """
    kind, context = items.schema["item_id"].dataType.simpleString(), docs.sparkSession.sparkContext
    arrow = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]
    found = None
    for block in _blocks(items):
        part = _search(docs, context.broadcast(build_index(block, arrow)), k, kind)
        found = part if found is None else found.unionByName(part)
    best = Window.orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    # First the heaps of some tasks each, so that no task gets those of all.
    some = found.withColumn("tasks", F.spark_partition_id() % 64).withColumn(
        "rank", F.row_number().over(best.partitionBy("item_id", "tasks"))).filter(F.col("rank") <= k)
    return (some.withColumn("rank", F.row_number().over(best.partitionBy("item_id"))).filter(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def benchmark_matches(spark, tables_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    return best_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
