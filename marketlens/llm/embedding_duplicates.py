"""Near-duplicate embeddings: binary codes find candidates, the vectors decide.

1. Iterative quantisation learns a rotation from a sample of the vectors. The
   signs of a rotated vector are its code, with about as many ones as zeros per
   bit, and close vectors differ in few bits.
2. A code is cut into blocks, and there is one Hamming table per pair of blocks.
   Codes that agree in both blocks share a bucket of it. Two codes that differ
   in up to six bits always agree in two of eight blocks, others mostly do.
3. Codes of a bucket that differ in too many bits are dropped. The vectors of
   the others are brought together once more and compared by cosine.

Only codes are sent to all tables, vectors to those where they have a candidate.
Equal vectors are one from the start. No step writes out pairs: buckets return
how many links each vector has, and one row per vector that says whom it joins.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import read_table, store
from marketlens.operators.graph import component_labels

#: Vectors that the rotation is learned from, about.
SAMPLE = 20_000
ROUNDS = 40
BITS, BLOCKS = 64, 8
#: A bucket of more codes is compared in parts of this size, each two of them in a task.
BUCKET = 8_192
#: Codes, and vector elements, that a task compares.
CODES, ELEMENTS = 500_000, 8_000_000


@dataclass
class Quantiser:
    """Turns unit vectors into codes: the signs of ``(x - mean) @ axes``."""

    mean: np.ndarray
    axes: np.ndarray

    def codes(self, x: np.ndarray) -> np.ndarray:
        bits = (x - self.mean) @ self.axes > 0
        return (bits.astype(np.uint64) << np.arange(bits.shape[1], dtype=np.uint64)).sum(1, dtype=np.uint64)

    def blocks(self) -> np.ndarray:
        """The bits of each block, as masks."""
        parts = np.array_split(np.arange(self.axes.shape[1]), min(BLOCKS, self.axes.shape[1]))
        return np.array([sum(1 << int(b) for b in part) for part in parts], np.uint64)

    def radius(self, cosine: float) -> int:
        """Bits in which vectors of that cosine differ at most, but for a few in a million."""
        n, each = self.axes.shape[1], math.acos(max(-1.0, min(1.0, cosine))) / math.pi
        return min(n, math.ceil(n * each + 6 * math.sqrt(n * each * (1 - each))))


def learn(x: np.ndarray, bits: int = BITS) -> Quantiser:
    """Iterative quantisation: the rotation of the main axes that brings vectors closest to their signs."""
    mean = x.mean(0)
    x = x - mean
    axes = np.linalg.eigh(x.T @ x)[1][:, ::-1][:, :bits]
    v = x @ axes
    rotation = np.linalg.qr(np.random.default_rng(0).normal(size=(axes.shape[1],) * 2))[0]
    for _ in range(ROUNDS):
        left, _, right = np.linalg.svd(np.where(v @ rotation > 0, 1.0, -1.0).T @ v)
        rotation = (left @ right).T
    return Quantiser(mean, axes @ rotation)


def unit_rows(lists: pa.Array, width: int) -> np.ndarray:
    """The vectors at length 1 as rows of a matrix; elements beyond its width are added from the left again."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    offsets, sizes = offsets[:-1] - offsets[0], np.diff(offsets)
    values = values / np.repeat(np.maximum.reduceat(np.abs(values), offsets), sizes)  # keeps squares finite
    values = values / np.repeat(np.sqrt(np.add.reduceat(values ** 2, offsets)), sizes)
    if (sizes == width).all():
        return values.reshape(-1, width)
    row, place = np.repeat(np.arange(len(sizes)), sizes), np.arange(len(values)) - np.repeat(offsets, sizes)
    return np.bincount(row * width + place % width, values, len(sizes) * width).reshape(-1, width)


def _fit(nodes: DataFrame) -> Quantiser | None:
    """A quantiser from about SAMPLE of the vectors, the same ones in every run."""
    n = nodes.count()
    if not n:
        return None
    share = math.ceil(min(1.0, SAMPLE / n) * 1_000_000)
    sample = nodes.filter((F.pmod("low", F.lit(1_000_000)) < share) | (F.lit(n) < 100)).select("low", "embedding").limit(2 * SAMPLE).toPandas()
    if not len(sample):
        sample = nodes.select("low", "embedding").limit(1).toPandas()
    lists = sample.sort_values("low")["embedding"]
    width = int(lists.map(len).mode()[0])
    return learn(unit_rows(pa.array(lists.tolist(), pa.list_(pa.float64())), width))


def _coded(nodes: DataFrame, quantiser: Quantiser) -> DataFrame:
    """(node, space, code, bucket): every vector once per Hamming table."""
    masks = quantiser.blocks()
    tables = list(combinations(range(len(masks)), min(2, len(masks))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            codes = quantiser.codes(unit_rows(batch["embedding"], len(quantiser.mean)))
            # Which table, and its bits of the code, scrambled into one number.
            keys = np.stack([(codes & np.bitwise_or.reduce(masks[list(t)])) * np.uint64(0x9E3779B97F4A7C15) ^ np.uint64(k)
                             for k, t in enumerate(tables)], 1).view(np.int64)
            buckets = pa.ListArray.from_arrays(pa.array(np.arange(len(codes) + 1) * len(tables), pa.int32()), keys.ravel())
            yield pa.RecordBatch.from_arrays([batch["node"], batch["space"], pa.array(codes.view(np.int64)), buckets],
                                             ["node", "space", "code", "buckets"])

    coded = nodes.select("node", "space", "embedding").mapInArrow(run, "node bigint, space bigint, code bigint, buckets array<bigint>")
    return coded.select("node", "space", "code", F.posexplode("buckets").alias("table", "bucket"))


def _cells(coded: DataFrame) -> DataFrame:
    """The codes that aren't alone in their bucket, dealt into cells of bounded size.

    Of a large bucket, each two parts share a cell: ``side`` tells them apart, and is 0 where all codes meet.
    """
    bucket = ["space", "table", "bucket"]
    crowded = coded.groupBy(*bucket).agg(F.count(F.lit(1)).alias("held")).filter("held > 1")
    mine = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    return (coded.join(crowded.select(*bucket, F.ceil(F.col("held") / BUCKET).cast("int").alias("parts")), bucket)
            .withColumn("mine", mine).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .select("node", "space", "code", "table",
                    F.xxhash64(*bucket, F.least("mine", "other"), F.greatest("mine", "other")).alias("cell"),
                    (F.signum(F.col("mine") - F.col("other")) + F.when(F.col("mine") == F.col("other"), 0).otherwise(2)).cast("int").alias("side")))


def meetings(cells: pd.DataFrame, masks: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of the candidate pairs in rows sorted by cell, each pair in one of its tables only.

    No position occurs twice on the same side of one result.
    """
    cell, space, code, table, side = (cells[c].to_numpy() for c in ("cell", "space", "code", "table", "side"))
    code = code.view(np.uint64)
    tables = np.array(list(combinations(range(len(masks)), min(2, len(masks)))))[table]
    end, i, step = np.searchsorted(cell, cell, "right"), np.arange(len(cell)), 1
    while True:
        i = i[end[i] > i + step]
        if not len(i):
            return
        j = i + step
        apart = code[i] ^ code[j]
        near = (np.bitwise_count(apart) <= radius) & (space[i] == space[j]) & ((side[i] == 0) | (side[i] != side[j]))
        a, b, apart = i[near], j[near], apart[near]
        # The first blocks in which two codes agree name the table that is to report them.
        agree = (apart[:, None] & masks) == 0
        first = np.argsort(~agree, axis=1, kind="stable")[:, :tables.shape[1]]
        here = (first == tables[a]).all(1)
        if here.any():
            yield a[here], b[here]
        step += 1


def merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of each a and b; ``label`` holds the first position of every position's group."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        label[np.maximum(x, y)] = np.minimum(x, y)
        while not np.array_equal(label, label[label]):
            label[:] = label[label]


def _candidates(cells: DataFrame, masks: np.ndarray, radius: int) -> DataFrame:
    """The rows of ``cells`` that have a candidate there."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("cell", ignore_index=True)
        found = np.zeros(len(rows), bool)
        for a, b in meetings(rows, masks, radius):
            found[a] = found[b] = True
        return rows.loc[found, names]

    names = cells.columns
    tasks = max(1, math.ceil(cells.count() / CODES))
    return cells.groupBy(F.pmod("cell", F.lit(tasks)).alias("task")).applyInPandas(run, cells.schema)


def _links(cells: DataFrame, nodes: DataFrame, masks: np.ndarray, radius: int, cosine: float) -> DataFrame:
    """(hub, node, n) for each vector and cell: whose group it joins there, and how many rows it links with."""
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("cell", ignore_index=True)
        width = len(rows["embedding"][0])
        x = unit_rows(pa.array(rows["embedding"].tolist(), pa.list_(pa.float64())), width)
        node, copies = rows["node"].to_numpy(), rows["copies"].to_numpy()
        n, label, most = np.zeros(len(rows), np.int64), np.arange(len(rows)), max(1, ELEMENTS // 4 // width)
        for a, b in meetings(rows, masks, radius):
            cosines = [np.einsum("ij,ij->i", x[a[k:k + most]], x[b[k:k + most]]) for k in range(0, len(a), most)]
            close = np.concatenate(cosines) >= cosine
            a, b = a[close], b[close]
            n[a] += copies[b]
            n[b] += copies[a]
            merge(label, a, b)
        linked = n > 0
        return pd.DataFrame({"hub": node[label][linked], "node": node[linked], "n": n[linked]})

    whole = cells.join(nodes.select("node", "copies", "embedding", F.size("embedding").alias("width")), "node")
    elements = whole.agg(F.sum("width").alias("n")).first().n or 0
    task = F.pmod("cell", F.lit(max(1, math.ceil(elements / ELEMENTS))))
    return whole.groupBy(task.alias("task"), "width").applyInPandas(compare, "hub bigint, node bigint, n bigint")


def near_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``vectors``.

    ``vectors`` has vec_id, embedding (an array of numbers) and label. Rows link
    if their labels and lengths are equal and the cosine of their vectors is at
    least ``cosine``. n_links counts the rows that a row links with,
    component_id is the smallest vec_id that links reach, itself included, and
    kept says whether it is the row's own. Nearly all links are found, and no
    other pairs: the tests measure how many.

    Null labels, and vectors that are null, empty or zero or hold a null or
    non-finite element, link with nothing. Repeated rows are rows of their own
    that link with each other. Ids may be null: these are passed over as
    component_id unless a component has no others. Other columns are ignored,
    and an empty table gives an empty result.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("label").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0)
    key = {"low": F.when(usable, F.xxhash64("label", "embedding")),
           "high": F.when(usable, F.xxhash64(F.lit("high"), "label", "embedding"))}
    rows = vectors.select("vec_id", "label", "embedding").withColumns(key)
    nodes = store(rows.filter("low is not null").groupBy("low", "high").agg(
        F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding"),
        F.first(F.xxhash64("label", F.size("embedding"))).alias("space"))
        .withColumn("node", F.monotonically_increasing_id()), "embedding-nodes")
    quantiser = _fit(nodes)
    if quantiser is None:
        own = F.col("vec_id")
        return rows.select(own, F.lit(0).cast("bigint").alias("n_links"), own.alias("component_id"), F.lit(True).alias("kept"))
    masks, radius = quantiser.blocks(), quantiser.radius(cosine)
    cells = store(_cells(_coded(nodes, quantiser)), "embedding-cells")
    candidates = store(_candidates(cells, masks, radius), "embedding-candidates")
    links = store(_links(candidates, nodes, masks, radius, cosine), "embedding-links")
    labels = component_labels(links.select("hub", "node"))
    linked = nodes.join(links.groupBy("node").agg(F.sum("n").alias("n")), "node", "left").join(labels, "node", "left")
    told = linked.filter("copies > 1 or n is not null").select(
        "low", "high", "first", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("label", "node").alias("group"))
    least = told.groupBy("group").agg(F.min("first").alias("least"))
    result = store(told.join(least, "group").select("low", "high", "n", "least"), "embedding-told")
    component = F.coalesce("least", "vec_id")
    return rows.drop("embedding", "label").join(result, ["low", "high"], "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))


def linked_embeddings(spark, tables_dir: str) -> DataFrame:
    """Links and component of every stored embedding."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"))
