"""Near-duplicate documents: an exact join on the Jaccard likeness of word n-grams.

Two documents link when their n-gram sets share at least a given part of their
union. Every link is found, without comparing all pairs:

1. Most n-grams of most documents occur nowhere else. A document can only link
   if enough of its n-grams also occur in others, which counting them tells.
2. N-grams are put into one global order, rarest first. Two sets that link
   share an n-gram within a short beginning of each, so the components over
   these shared beginnings hold every link. They are small families.
3. Each family's sets go into a trie, commonest n-grams first, where similar
   sets share their path. One walk down the trie adds up a set's overlap with
   all others at once, and leaves a subtree as soon as the n-grams that remain
   can't make a link any more, or when all below is in the set's component.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.storage import read_table, store
from marketlens.llm.words import hashed_words, slices
from marketlens.operators.graph import component_labels

#: N-gram rows that one task counts (about 100 MB), and that one trie may hold.
COUNTED, IN_TRIE = 2_000_000, 400_000
_SLICE = 4 << 20
#: What a slice tells a counting task.
_MESSAGE = {"part": pa.int32(), "slice": pa.int64()} | dict.fromkeys(
    ("keys", "low", "high", "alone", "owner", "all_keys", "n", "known"), pa.binary())
#: Sets whose ids are broadcast to pick them from the documents (about 32 MB).
BROADCAST_SETS = 1_000_000


def ngrams(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of the distinct word n-grams of each text, ordered by hash.

    A text of fewer words is one n-gram as a whole; one without words has none.
    """
    row, index, hashes = hashed_words(texts)
    word, last = hashes[index], np.searchsorted(row, row, "right")
    place = np.arange(len(row))
    first = np.append(True, row[1:] != row[:-1])[:len(row)]
    starts = np.flatnonzero((place + size <= last) | first)
    h = np.zeros(len(starts), np.uint64)
    for k in range(size):
        at = starts + k
        there = at < last[starts]
        h = (h ^ np.where(there, word[np.minimum(at, len(word) - 1)], np.uint64(0))) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(29)
    row = row[starts]
    order = np.lexsort((row, h))
    row, h = row[order], h[order]
    new = np.append(True, (row[1:] != row[:-1]) | (h[1:] != h[:-1]))[:len(row)]
    return row[new], h[new]


def _count_shared(docs: DataFrame, size: int) -> DataFrame:
    """(key, n, shared): summed over the rows of a key, how many n-grams each has,
    and how many of these occur in another row too.

    Each slice of documents sends a counting task one packed message: its
    distinct n-grams in order, as 32 bits within the task's part of the hash
    space, and whose they are. An n-gram that several rows of the slice have is
    known to be shared, so it has no owner and only tells other slices: however
    common it is, it is one entry of each slice. N-grams that collide in their
    32 bits only seem to be shared.
    """
    total = docs.agg(F.sum(F.octet_length("text")).alias("n")).first().n or 0
    parts = max(1, math.ceil(total / 6 / COUNTED))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for number, batch in enumerate(slices(batches, most=_SLICE)):
            row, h = ngrams(batch["text"], size)
            key = batch["key"].to_numpy()
            start = np.flatnonzero(np.append(True, h[1:] != h[:-1])[:len(h)])
            held = np.diff(np.append(start, len(h)))
            n = np.bincount(row, minlength=len(key))
            known = np.bincount(row[np.repeat(held > 1, held)], minlength=len(key))
            # What the slice knows by itself goes along with its first message.
            worded = np.flatnonzero(n)
            local = [key[worded], n[worded].astype(np.uint32), known[worded].astype(np.uint32)]
            row, h, alone = row[start], h[start], held == 1
            part = (h >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)  # ascending, as h is
            ends = np.searchsorted(part, np.arange(parts + 1).astype(np.uint64))
            cells = ((h * np.uint64(parts)) >> np.uint64(32)).astype(np.uint32)
            out = {name: [] for name in _MESSAGE}
            for k in np.flatnonzero(np.diff(ends)):
                mine = slice(ends[k], ends[k + 1])
                present, owner = np.unique(row[mine][alone[mine]], return_inverse=True)
                steps = np.diff(cells[mine], prepend=np.uint32(0))
                # Steps are small, so their upper halves compress to nearly nothing.
                packed = (key[present], (steps & np.uint32(0xFFFF)).astype(np.uint16), (steps >> np.uint32(16)).astype(np.uint16),
                          np.packbits(alone[mine]), owner.astype(np.uint16 if len(present) <= 65536 else np.uint32), *local)
                local = [values[:0] for values in local]
                out["part"].append(int(k))
                out["slice"].append(task << 32 | number)  # only says where the answers meet
                for name, values in zip(list(_MESSAGE)[2:], packed, strict=True):
                    out[name].append(values.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(v, _MESSAGE[c]) for c, v in out.items()], list(out))

    def count(messages: pd.DataFrame) -> pd.DataFrame:
        cells, single, owners, base = [], [], [], [0]
        for m in messages.itertuples():
            low, high = np.frombuffer(m.low, np.uint16), np.frombuffer(m.high, np.uint16)
            cells.append(np.cumsum(low.astype(np.uint32) | high.astype(np.uint32) << np.uint32(16), dtype=np.uint32))
            single.append(np.unpackbits(np.frombuffer(m.alone, np.uint8), count=len(low)).astype(bool))
            owners.append(np.frombuffer(m.owner, np.uint16 if len(m.keys) <= 8 * 65536 else np.uint32) + np.int64(base[-1]))
            base.append(base[-1] + len(m.keys) // 8)
        cell = np.concatenate(cells)
        order = np.argsort(cell, kind="stable")
        same = np.diff(cell[order]) == 0
        again = np.zeros(len(cell), bool)
        again[order] = np.append(same, False) | np.append(False, same)
        shared = np.bincount(np.concatenate(owners)[again[np.concatenate(single)]], minlength=base[-1]).astype(np.uint32)
        rows = [(m.slice, m.all_keys + m.keys, m.n + bytes(4 * (b - a)), m.known + shared[a:b].tobytes())
                for m, a, b in zip(messages.itertuples(), base, base[1:])]
        return pd.DataFrame(rows, columns=["slice", "keys", "n", "shared"])

    def add_up(answers: pd.DataFrame) -> pd.DataFrame:
        join = lambda name, kind: np.frombuffer(b"".join(answers[name]), kind)
        key, at = np.unique(join("keys", np.int64), return_inverse=True)
        n, shared = (np.bincount(at, join(name, np.uint32), len(key)).astype(np.int64) for name in ("n", "shared"))
        return pd.DataFrame({"key": key, "n": n, "shared": shared})

    messages = docs.select("key", "text").mapInArrow(
        send, "part int, slice bigint, " + ", ".join(f"{name} binary" for name in list(_MESSAGE)[2:]))
    answers = messages.groupBy("part").applyInPandas(count, "slice bigint, keys binary, n binary, shared binary")
    counts = answers.groupBy("slice").applyInPandas(add_up, "key bigint, n bigint, shared bigint")
    return counts.groupBy("key").agg(*[F.sum(c).alias(c) for c in ("n", "shared")])


@dataclass
class Node:
    """A run of n-grams that the sets from ``low`` up to ``high`` have in common."""

    start: int  # n-grams from the root to the beginning and to the end of this run
    depth: int
    low: int
    high: int
    longest: int  # the largest of the sets
    children: list[Node]


def build_trie(sets: list[tuple[int, ...]]) -> Node:
    """The root over sorted sets, which are distinct tuples in one global order."""
    root = Node(0, 0, 0, len(sets), max(map(len, sets)), [])
    work = [root]
    while work:
        node = work.pop()
        low = node.low + (len(sets[node.low]) == node.depth)  # the first may end here
        while low < node.high:
            first, end = sets[low], low + 1
            while end < node.high and sets[end][node.depth] == first[node.depth]:
                end += 1
            last, to = sets[end - 1], node.depth + 1
            while to < min(len(first), len(last)) and first[to] == last[to]:
                to += 1
            node.children.append(Node(node.depth, to, low, end, max(map(len, sets[low:end])), []))
            work.append(node.children[-1])
            low = end
    return root


def join_trie(root: Node, sets: list[tuple[int, ...]], component: np.ndarray, percent: int) -> None:
    """Merge the components of the sets that link, in ``component``.

    One walk serves all sets: each node takes on the sets that may still link
    with one below it, and their overlaps with the path so far. A set only
    looks for those before it, so each pair meets once.
    """
    sizes = np.array([len(s) for s in sets])
    flat = np.concatenate([np.array(s, np.int64) for s in sets])
    holders = np.repeat(np.arange(len(sets)), sizes)[np.argsort(flat, kind="stable")]
    upto = np.append(0, np.cumsum(np.bincount(flat)))
    held = np.zeros(len(sets), np.int64)
    everyone = np.arange(len(sets))
    work = [(root, everyone, np.zeros(len(sets), np.int64))]
    while work:
        node, which, overlap = work.pop()
        after = np.searchsorted(which, node.low, "right")
        which, overlap = which[after:], overlap[after:]
        # Of the union so far, which can only grow, and of the overlap at its best.
        apart = sizes[which] + node.start - overlap
        may = 100 * np.minimum(sizes[which], overlap + node.longest - node.start) >= percent * apart
        below = component[node.low:node.high]
        if (below == below[0]).all():
            may &= component[which] != below[0]
        which, overlap = which[may], overlap[may]
        if not len(which):
            continue
        run = sets[node.low][node.start:node.depth]
        if run:
            hits = np.concatenate([holders[upto[gram]:upto[gram + 1]] for gram in run])
            np.add.at(held, hits, 1)
            overlap = overlap + held[which]
            held[hits] = 0
        if sizes[node.low] == node.depth:
            found = which[100 * overlap >= percent * (sizes[which] + node.depth - overlap)]
            labels = np.unique(component[np.append(found, node.low)])
            if len(labels) > 1:
                component[np.isin(component, labels)] = labels[0]
        work += [(child, which, overlap) for child in node.children]


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set of its component."""
    grams, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(grams), np.int64)
    rank[np.argsort(-count, kind="stable")] = np.arange(len(grams))
    ordered = [tuple(np.sort(part).tolist()) for part in np.split(rank[place], np.cumsum([len(s) for s in sets])[:-1])]
    order = sorted(range(len(sets)), key=ordered.__getitem__)
    component, ordered = np.array(order), [ordered[i] for i in order]
    join_trie(build_trie(ordered), ordered, component, percent)
    out = np.empty(len(sets), np.int64)
    out[order] = component
    return out


def _families(sets: DataFrame, percent: int) -> DataFrame:
    """(set, family) for sets that may link with another; every link lies inside a family."""
    grams = sets.select("set", F.explode("grams").alias("gram"))
    shared = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("held")).filter("held > 1")
    each = Window.partitionBy("set")
    # Linked sets of n and m share at least percent of n, so they share one of the first
    # n - that + 1. N-grams that no other set has come first of all and are only counted.
    first = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    placed = (grams.join(shared, "gram").withColumn("nth", F.row_number().over(each.orderBy("held", "gram")))
              .withColumn("of", F.count(F.lit(1)).over(each)).join(sets.select("set", "n"), "set")
              .filter(F.col("n") - F.col("of") + F.col("nth") <= first))
    links = store(placed.select(F.col("gram").alias("hub"), F.col("set").alias("node")), "near-links")
    return component_labels(links).select(F.col("node").alias("set"), F.col("label").alias("family"))


def _set_links(sets: DataFrame, percent: int) -> DataFrame:
    """(hub, node) rows that join the sets of each component of linked sets."""
    families = store(_families(sets, percent), "near-families")
    sizes = (families.join(sets.select("set", "n"), "set").groupBy("family")
             .agg(F.sum("n").alias("grams"), F.count(F.lit(1)).alias("held")).filter("held > 1"))
    # A family too large for one trie is cut into blocks, and each two of them share a trie.
    blocks = F.greatest(F.lit(1), F.ceil(2 * F.col("grams") / IN_TRIE)).cast("int")
    mine = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int")
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("mine")))
    tries = (families.join(sizes.select("family", blocks.alias("blocks")), "family").withColumn("mine", mine)
             .withColumn("other", F.explode(others))
             .select("set", "family", F.least("mine", "other").alias("a"), F.greatest("mine", "other").alias("b")))
    total = sizes.agg(F.sum("grams").alias("n")).first().n or 0
    tasks = max(1, math.ceil(2 * total / IN_TRIE), sets.sparkSession.sparkContext.defaultParallelism)

    def search(part: pd.DataFrame) -> pd.DataFrame:
        hubs, nodes = [], []
        for _, trie in part.groupby(["family", "a", "b"], sort=False):
            ids = trie["set"].to_numpy()
            hubs.append(ids[linked(trie["grams"].tolist(), percent)])
            nodes.append(ids)
        return pd.DataFrame({"hub": np.concatenate(hubs), "node": np.concatenate(nodes)})

    return (tries.join(sets, "set").withColumn("task", F.pmod(F.xxhash64("family", "a", "b"), F.lit(tasks)))
            .groupBy("task").applyInPandas(search, "hub bigint, node bigint"))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row per distinct text: ``key``, ``n_shingles``, ``component_id`` and ``kept_key``.

    ``docs`` has doc_id and text; ``key`` is ``text_key`` of the text.
    n_shingles counts its distinct n-grams of ``size`` words (A-Z in lower
    case), and component_id is the smallest doc_id that links reach from it,
    links being ``percent`` or more of likeness. Null ids are passed over
    unless a component has no others. kept_key is the key of the text that
    stands for the component, one with that doc_id. Texts without words link
    with nothing, not even each other, and have neither.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", text_key("text"))
    firsts = docs.groupBy("key").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    texts = store(firsts.join(_count_shared(docs, size), "key", "left").select(
        "key", "first", F.coalesce(F.col("n") / F.col("copies"), F.lit(0)).cast("bigint").alias("n_shingles"),
        (F.col("n").isNotNull() & (100 * F.col("shared") >= percent * F.col("n"))).alias("may_link")), "near-texts")
    chosen = texts.filter("may_link").select("key", "first")
    if chosen.count() <= BROADCAST_SETS:
        chosen = F.broadcast(chosen)

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=_SLICE):
            row, h = ngrams(batch["text"], size)
            order = np.argsort(row, kind="stable")
            ends = np.searchsorted(row[order], np.arange(len(batch) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch["key"], pa.ListArray.from_arrays(ends, h[order].view(np.int64))], ["key", "grams"])

    picked = docs.join(chosen, (docs["key"] == chosen["key"]) & docs["doc_id"].eqNullSafe(chosen["first"]), "left_semi")
    # Repeated rows share even the doc_id, so one row of each text is taken.
    held = store(picked.select("key", "text").dropDuplicates(["key"]).mapInArrow(grams, "key bigint, grams array<bigint>")
                 .withColumn("n", F.size("grams")).withColumn("same", F.xxhash64("grams")), "near-sets")
    # Texts with equal sets are one set from here on.
    members = held.select("key", "same", "n").join(held.groupBy("same", "n").agg(F.min("key").alias("set")), ["same", "n"])
    sets = store(held.join(members.filter("key = set").select("key").distinct(), "key", "left_semi")
                 .select(F.col("key").alias("set"), "n", "grams"), "near-distinct")
    links = store(_set_links(sets, percent), "near-found")
    labels = component_labels(links).select(F.col("node").alias("set"), "label")
    groups = members.select("key", "set").distinct().join(labels, "set", "left").select(
        "key", F.coalesce("label", "set").alias("group"))
    whole = texts.join(groups, "key", "left").withColumn("group", F.coalesce("group", "key"))
    # Ids before nulls; the key decides between texts that share an id or have none.
    least = whole.filter("n_shingles > 0").groupBy("group").agg(
        F.min(F.struct(F.col("first").isNull().alias("no_id"), "first", "key")).alias("least"))
    worded = lambda name: F.when(F.col("n_shingles") > 0, F.col("least")[name])
    return whole.join(least, "group", "left").select(
        "key", "n_shingles", worded("first").alias("component_id"), worded("key").alias("kept_key"))


def text_key(text: str) -> Column:
    """What tells one text from another; a null is an empty text."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def document_components(spark, tables_dir: str, size: int = 4, percent: int = 85) -> DataFrame:
    """The n-gram count and the component of linked near duplicates of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = store(near_duplicates(docs, size, percent), "near-components")
    return (docs.select("doc_id", text_key("text").alias("key")).join(found, "key")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def keep_one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near duplicates: of each component the one with the smallest doc_id stays.

    Texts without words all stay. Of repeated rows with that doc_id, and of
    components without any doc_id, one row stays.
    """
    found = store(near_duplicates(docs, size, percent), "near-components")
    rows = docs.select(F.struct("*").alias("row"), "doc_id", text_key("text").alias("key"))
    chosen = found.filter("key = kept_key").select("key", "component_id")
    kept = (rows.join(chosen, "key").filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .select("key", "row").dropDuplicates(["key"]))
    wordless = rows.join(found.filter("kept_key is null"), "key", "left_semi")
    return kept.select("row.*").union(wordless.select("row.*"))
