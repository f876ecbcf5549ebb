"""Spelling variants: words that differ by one letter from a far more frequent one.

Words are compared through pairs of neighbouring letters, their grams. One edit
can't destroy both of two grams that don't overlap. So of each word two such
grams, its pivots, are looked up among the grams of the others, and words that
share none are never compared. To keep the lists short, pivots are the rarest
pair, found by dynamic programming, and words are only listed under their
rarest grams, their prefix.

Places narrow the search further. An edit lies right of the first pivot or left
of the second, in one of two halves there, and all letters outside that half stay
as they are. Only words that agree in all these letters are compared in the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import store

#: Slots for the frequencies of grams, which are sent to every task. Grams that share one count as equally rare.
SLOTS = 1 << 16
#: Words whose keys a task works out.
WORDS = 50_000
#: Words must have three grams, of which two can't overlap.
SHORTEST = 4
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def letter_runs(docs: DataFrame, shortest: int = 1) -> DataFrame:
    """(doc_id, word) for each run of ``shortest`` or more Latin letters in the texts, with A-Z in lower case.

    Null texts have none.
    """
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(f"[A-Za-zÀ-ÿ]{{{shortest},}}"), F.lit(0))).alias("word"))
    ascii_only = F.octet_length("word") == F.length("word")  # lower() is fast, but also changes accented letters
    return runs.withColumn("word", F.when(ascii_only, F.lower("word")).otherwise(F.translate("word", _UPPER, _UPPER.lower())))


def pivots(grams: list[tuple[int, int]], number: int = 2, size: int = 2) -> list[int]:
    """Positions in ``grams`` of ``number`` that don't overlap and weigh least together.

    ``grams`` are (place, weight) by place; the places of disjoint ones are ``size`` or more apart.
    """
    # best[i][k]: the least weight of k disjoint grams among the first i, and which they are.
    best: list[list[tuple[float, tuple[int, ...]]]] = [[(0, ())] + [(float("inf"), ())] * number]
    for i, (place, weight) in enumerate(grams):
        before = next((k for k in range(i, 0, -1) if grams[k - 1][0] + size <= place), 0)
        row = [(0, ())]
        for k in range(1, number + 1):
            total, chosen = best[before][k - 1]
            row.append(min(best[i][k], (total + weight, (*chosen, i))))
        best.append(row)
    return list(best[-1][number][1])


def _slot(gram: str) -> int:
    return int.from_bytes(gram.encode()[-4:].rjust(4, b"\0")) * 2654435761 % (1 << 32) * SLOTS >> 32


def _gram_counts(words: DataFrame) -> np.ndarray:
    """How many grams of the words fall into each slot."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(SLOTS, np.int64)
        for frame in frames:
            for word in frame["word"]:
                for place in range(len(word) - 1):
                    counts[_slot(word[place:place + 2])] += 1
        there = np.flatnonzero(counts)
        yield pd.DataFrame({"slot": there, "n": counts[there]})

    counts = np.zeros(SLOTS, np.int64)
    for row in words.select("word").mapInPandas(run, "slot int, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).collect():
        counts[row.slot] = row.n
    return counts


def unedited(word: str, length: int, place: int, left: bool) -> set[str]:
    """What a word and its pivot's word share if one edit left or right of the pivot turns one into the other.

    ``length`` is that of the pivot's word, ``place`` is where the pivot begins in it. There is
    one text for each half of the letters in which the edit can be: all letters outside it.
    """
    low, high = (0, place) if left else (place + 2, length)
    middle = (low + high) // 2
    return {f"{length}:{word[:a]}:{word[len(word) - length + b:]}" for a, b in ((low, middle), (middle, high))}


def _keys(words: DataFrame, counts: np.ndarray) -> DataFrame:
    """(word, last, pivot, key): under which keys each word is listed and which it looks up for its pivots.

    Slots are ranked by their counts, and ``last`` is the rank up to which the word's prefix reaches.
    """
    shared = words.sparkSession.sparkContext.broadcast(counts)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weight = shared.value
        rank = np.empty(SLOTS, np.int64)
        rank[np.argsort(weight, kind="stable")] = np.arange(SLOTS)
        for frame in frames:
            rows = []
            for word in frame["word"]:
                size = len(word)
                slots = [_slot(word[k:k + 2]) for k in range(size - 1)]
                ranks = rank[slots]
                last = int(np.sort(ranks)[2])
                prefix = np.flatnonzero(ranks <= last).tolist()  # with all that tie with the third
                first, second = (prefix[k] for k in pivots([(p, int(weight[slots[p]])) for p in prefix]))
                rows += [(word, last, True, key) for key in unedited(word, size, first, False) | unedited(word, size, second, True)]
                listed = set()
                for length in (size - 1, size, size + 1):
                    for place in prefix:
                        listed |= unedited(word, length, place, False)
                        if place + length >= size:  # left of a pivot, an edit moves it
                            listed |= unedited(word, length, place + length - size, True)
                rows += [(word, last, False, key) for key in listed]
            yield pd.DataFrame(rows, columns=["word", "last", "pivot", "key"])

    return (words.select("word").mapInPandas(run, "word string, last int, pivot boolean, key string")
            .withColumn("key", F.xxhash64("key")))


def near_words(words: DataFrame) -> DataFrame:
    """(word, other) for all words of which one is the other with a letter inserted, deleted or replaced.

    ``words`` has distinct words of SHORTEST or more letters. Each pair comes in both orders.
    """
    # Few bytes make many keys, so words are dealt by their number.
    tasks = max(words.sparkSession.sparkContext.defaultParallelism, math.ceil(words.count() / WORDS))
    words = words.select("word").repartition(tasks)
    keys = store(_keys(words, _gram_counts(words)), "spelling-keys")
    asked = keys.filter("pivot").select(F.col("word").alias("other"), F.col("last").alias("upto"), "key")
    # Of two near words, the one whose prefix ends first has a pivot in the prefix of the other.
    found = (keys.filter("not pivot").join(asked, "key")
             .filter((F.col("upto") <= F.col("last")) & (F.levenshtein("word", "other") == 1)).select("word", "other"))
    return found.union(found.select("other", "word")).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the forms lead from each word. Each round doubles the steps taken."""
    roots = store(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = store(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        roots = stepped.select("word", "root")
        if stepped.filter("moved").isEmpty():
            return roots


def spelling_variants(occurrences: DataFrame, shortest: int = 6, least: int = 5, ratio: int = 5) -> DataFrame:
    """The usual form of every word: word, form, root, n, n_near, form_n.

    ``occurrences`` has a row with a ``word`` for each time it was used. Words of
    ``shortest`` or more code points (at least 4) count if they occur ``least``
    times or more, n being how often. n_near is how many others differ by one
    code point, inserted, deleted or replaced. The most frequent of these (of
    several, the first by code point) is the word's form if it occurs ``ratio``
    times as often or more, otherwise form and form_n are null. The root is
    where forms lead in the end: the word itself if it has none.

    Words compare exactly, so case matters. Nulls and empty words don't count,
    words may have any length, other columns are ignored, and without words
    the result is empty.
    """
    if shortest < SHORTEST:
        raise ValueError(f"words need at least {SHORTEST} code points")
    if ratio < 2:
        raise ValueError("a form must be more frequent than its variants")
    words = store(occurrences.filter(F.length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                  .filter(F.col("n") >= least), "spelling-words")
    others = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    best = F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("word")))
    near = near_words(words).join(others, "other").groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    frequent = -F.col("best.n") >= ratio * F.col("n")
    forms = store(near.join(words, "word").select("word", "n_near", F.when(frequent, F.col("best.word")).alias("form"),
                              F.when(frequent, -F.col("best.n")).alias("form_n")), "spelling-forms")
    return (words.join(forms, "word", "left").join(_roots(forms.filter("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), "form_n"))
