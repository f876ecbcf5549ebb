"""A Katz back-off n-gram model over a corpus, and the score of every text in it.

Seen n-grams keep a Good-Turing discounted share of their context h. What the
discounts leave over goes to the words not seen after that context, in
proportion to their probability after the context without its first word, h':

    P(w | h) = d(c(hw)) c(hw) / c(h)   if hw was seen in training
             = a(h) P(w | h')          otherwise
    a(h) = (1 - sum of P(w | h) over seen w) / (1 - sum of P(w | h') over seen w)

The recursion ends at single words, whose frequencies are discounted likewise.
An unseen context has a(h) = 1. Contexts begin at the start of their text, which
counts as one word, so the first words of a text have shorter ones.

No table fits one task, so counts are kept apart by hash. The corpus is stored
as slices of word numbers. A slice asks each part of a count table once for all
the n-grams it has in it, with its own training counts, and is answered with
the totals. A frequent word is thus one entry of each slice, however often it
occurs, and never a group of rows in one task. Back-off weights are only worked
out for contexts that occur in texts outside training: within it, all is seen.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.samples import id_remainder
from marketlens.llm.storage import read_table, store
from marketlens.llm.words import hashed_words, slices

#: Counts up to this are discounted by Good-Turing; all above lose as much as this one does.
FEW = 5
#: Entries that one part of a table is asked for (about 100 MB in its task).
ASKED = 1_500_000
_SLICE = 6 << 20
#: The end of a text, which is also the context of the first word of the next.
_END = np.uint64(0x9E3779B97F4A7C15)

_ARRAYS = "slice bigint, part int, name string, data binary"
#: Arrays of a table for n-grams have the n added to their name.
_TYPES = {"hash": np.uint64, "word": np.uint16, "word_high": np.uint16, "doc": np.int64, "known_id": np.bool_, "train": np.bool_, "ends": np.int64,
          "asked": np.uint64, "count": np.uint32, "total": np.uint32, "owner": np.bool_, "wanted": np.bool_,
          "kept": np.float64, "lower": np.float64, "needed": np.bool_, "left": np.float64, "seen": np.int64}
#: These ascend, so only their steps are kept.
_ASCENDING = ("hash", "asked")
#: The upper bytes of these are nearly all zero, so they compress well when kept apart.
_BY_BYTE = (*_ASCENDING, "count", "total")

#: What a slice of the corpus is stored as.
_STORED = ("hash", "word", "word_high", "doc", "known_id", "train", "ends")


def _packed(name: str, values: np.ndarray) -> bytes:
    kind = name.rstrip("0123456789")
    values = values.astype(_TYPES[kind])
    if kind in _ASCENDING:
        values = np.diff(values, prepend=np.uint64(0))
    if kind in _BY_BYTE:
        values = values.view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.compress(values.tobytes(), 1)


def _unpacked(name: str, data: bytes) -> np.ndarray:
    kind, data = name.rstrip("0123456789"), zstandard.decompress(data)
    if kind in _BY_BYTE:
        size = np.dtype(_TYPES[kind]).itemsize
        data = np.frombuffer(data, np.uint8).reshape(size, -1).T.tobytes()
    values = np.frombuffer(data, _TYPES[kind])
    return np.cumsum(values, dtype=np.uint64) if kind in _ASCENDING else values


def _rows(arrays: dict[str, np.ndarray], slice_id: int = 0, part: int = 0) -> list[tuple]:
    return [(slice_id, part, name, _packed(name, values)) for name, values in arrays.items()]


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["slice", "part", "name", "data"])


def _arrays(named: Iterable[tuple[str, bytes]]) -> dict[str, np.ndarray]:
    """The arrays of one slice; those that came from several parts are joined in the order given."""
    held: dict[str, list[np.ndarray]] = {}
    for name, data in named:
        held.setdefault(name, []).append(_unpacked(name, data))
    out = {name: np.concatenate(parts) for name, parts in held.items()}
    # Few words have high numbers, so the upper halves compress well when kept apart.
    out["word"] = out["word"].astype(np.int64) | out.pop("word_high").astype(np.int64) << 16
    return out | {name: values.astype(np.int64) for name, values in out.items() if name.startswith("total")}


def discounts(of_count: np.ndarray) -> np.ndarray:
    """Good-Turing discount factors for counts 0 to FEW; ``of_count[r]``: things seen r times.

    Where a small corpus has none of some count, the formula fails and a
    fixed discount stands in. All lie below 1, so some mass is always left.
    """
    d = np.ones(FEW + 1)
    n = np.asarray(of_count, float)
    rest = (FEW + 1) * n[FEW + 1] / n[1] if n[1] else 0.0
    for r in range(1, FEW + 1):
        good = (r + 1) * n[r + 1] / (r * n[r]) if n[r] else 0.0
        d[r] = (good - rest) / (1 - rest) if rest < 1 else 0.0
        if not 0.01 < d[r] < 0.999:
            d[r] = r / (r + 0.5)
    return d


def kept_count(c: np.ndarray, d: np.ndarray) -> np.ndarray:
    """What discounting leaves of each count."""
    return np.where(c <= FEW, d[np.minimum(c, FEW)] * c, c - FEW * (1 - d[FEW]))


def _grams(s: dict[str, np.ndarray], order: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For n from 1 to ``order``: distinct n-gram hashes in order, and the n-gram that ends at each word.

    The end of the text before is the first word of a text's first pair. Longer
    n-grams don't reach further back: words without one have -1.
    """
    word, lengths = s["word"], np.diff(s["ends"], prepend=0)
    place = np.arange(len(word)) - np.repeat(s["ends"] - lengths, lengths)
    out, h = [(s["hash"], word)], s["hash"][word]
    for n in range(2, order + 1):
        h = np.roll(h, 1)
        h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9) + s["hash"][word]
        h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
        h ^= h >> np.uint64(32)
        whole, gram = place >= n - 2, np.full(len(word), -1)
        distinct, gram[whole] = np.unique(h[whole], return_inverse=True)
        out.append((distinct, gram))
    return out


def _trained(s: dict[str, np.ndarray]) -> np.ndarray:
    """Which words belong to texts for training."""
    return np.repeat(s["train"], np.diff(s["ends"], prepend=0))


def _by_part(hashes: np.ndarray, parts: int) -> list[tuple[int, slice]]:
    """The non-empty parts of the hash space and where each lies in the sorted hashes."""
    ends = np.searchsorted((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32), np.arange(parts + 1).astype(np.uint64))
    return [(int(k), slice(ends[k], ends[k + 1])) for k in np.flatnonzero(np.diff(ends))]


def _per_slice(rows: DataFrame, work: Callable[[dict[str, np.ndarray], int], list[tuple]], schema: str = _ARRAYS) -> DataFrame:
    """Run ``work`` on the arrays of every slice."""
    names = [c.split()[0] for c in schema.split(", ")]

    def run(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("part")
        return pd.DataFrame(work(_arrays(zip(part["name"], part["data"], strict=True)), int(key[0])), columns=names)

    return rows.groupBy("slice").applyInPandas(run, schema)


def _ask(corpus: DataFrame, question: Callable[[dict[str, np.ndarray], int], list[tuple]]) -> DataFrame:
    """What every stored slice asks, which takes no shuffle."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for r in frame.itertuples():
                yield _frame(question(_arrays(zip(_STORED, r.data, strict=True)), r.slice))

    return corpus.mapInPandas(run, _ARRAYS)


def _slices(docs: DataFrame) -> DataFrame:
    """The corpus as slices: distinct word hashes in order, and each text as numbers of these."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=_SLICE):
            row, index, hashes = hashed_words(batch["text"])
            n = np.bincount(row, minlength=len(batch))
            ends = np.cumsum(n + 1)
            all_hashes = np.insert(hashes[index], np.cumsum(n), _END)
            distinct, word = np.unique(all_hashes, return_inverse=True)
            arrays = {"hash": distinct, "word": word & 0xFFFF, "word_high": word >> 16, "doc": batch["doc_id"].fill_null(0).to_numpy(),
                      "known_id": batch["doc_id"].is_valid().to_numpy(zero_copy_only=False),
                      "train": batch["train"].fill_null(False).to_numpy(zero_copy_only=False), "ends": ends}
            yield pa.RecordBatch.from_pydict({"data": [[_packed(k, v) for k, v in arrays.items()]]},
                                             pa.schema([("data", pa.list_(pa.binary()))]))

    return docs.mapInArrow(run, "data array<binary>").withColumn("slice", F.monotonically_increasing_id())


def _totals(asked: DataFrame, n: int) -> tuple[DataFrame, np.ndarray]:
    """Answer what slices ask of the count table of n-grams.

    Each entry gets its training total, whether the slice owns it (one does),
    and whether any slice wants its back-off weight. Also returns [entries, all
    counts, entries seen once, twice, ... FEW + 1 times].
    """
    def total(rows: pd.DataFrame) -> pd.DataFrame:
        part, ids = int(rows["part"].iloc[0]), sorted(set(rows["slice"]))
        by = {(r.slice, r.name): _unpacked(r.name, r.data) for r in rows.itertuples()}
        hashes, counts, wanted = (np.concatenate([by[i, f"{name}{n}"] for i in ids]) for name in ("asked", "count", "wanted"))
        distinct, entry = np.unique(hashes, return_inverse=True)
        sums = np.bincount(entry, counts, len(distinct)).astype(np.int64)
        trained = np.flatnonzero(counts)
        owner = np.zeros(len(hashes), bool)
        owner[trained[np.unique(entry[trained], return_index=True)[1]]] = True
        wanted = np.bincount(entry[wanted], minlength=len(distinct)) > 0
        cut = np.cumsum([len(by[i, f"asked{n}"]) for i in ids])[:-1]
        answers = [np.split(values, cut) for values in (sums[entry], owner, wanted[entry])]
        out = [row for i, t, o, w in zip(ids, *answers, strict=True)
               for row in _rows({f"total{n}": t, f"owner{n}": o, f"wanted{n}": w}, i, part)]
        seen = np.bincount(np.minimum(sums, FEW + 2), minlength=FEW + 3)
        return _frame([*out, *_rows({"seen": np.array([(sums > 0).sum(), sums.sum(), *seen[1:FEW + 2]])}, -1, part)])

    answers = store(asked.groupBy("part").applyInPandas(total, _ARRAYS), "lm-totals")

    def numbers(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for data in frame["data"]:
                yield pd.DataFrame({"place": np.arange(FEW + 3), "n": _unpacked("seen", data)})

    sums = np.zeros(FEW + 3, np.int64)
    for row in (answers.filter("slice = -1").select("data").mapInPandas(numbers, "place int, n bigint")
                .groupBy("place").agg(F.sum("n").alias("n")).collect()):  # FEW + 3 rows
        sums[row.place] = row.n
    return answers.filter("slice >= 0"), sums


def score_texts(docs: DataFrame, order: int = 3) -> DataFrame:
    """Score texts by a model of n-grams up to ``order`` words in those whose ``train`` is true.

    ``docs`` has doc_id, text and train. Returns doc_id, train, n_tokens,
    n_known, train_tokens, base_score (single words, one added to each count)
    and score, both as log10 probabilities. Words are as in ``hashed_words``;
    each text ends in one more token. All words unseen in training are one
    unknown word to the model.

    A null text is an empty one, a null ``train`` is false, and every row is
    scored, repeated ones and those without an id too. Without any training
    text all scores are 0.
    """
    docs = docs.select("doc_id", "text", "train")
    size = docs.agg(F.sum(F.octet_length("text")).alias("n")).first().n or 0
    parts = max(1, math.ceil(size / 6 / ASKED))
    corpus = store(_slices(docs), "lm-slices")

    def ask(n: int) -> Callable[[dict[str, np.ndarray], int], list[tuple]]:
        def question(s: dict[str, np.ndarray], i: int) -> list[tuple]:
            grams, trained = _grams(s, min(n + 1, order)), _trained(s)
            distinct, gram = grams[n - 1]
            count = np.bincount(gram[trained & (gram >= 0)], minlength=len(distinct))
            wanted = np.zeros(len(distinct), bool)
            if n < order:
                wanted[np.roll(gram, 1)[~trained & (grams[n][1] >= 0)]] = True
            return [row for k, at in _by_part(distinct, parts)
                    for row in _rows({f"asked{n}": distinct[at], f"count{n}": count[at], f"wanted{n}": wanted[at]}, i, k)]
        return question

    tables, seen = zip(*[_totals(_ask(corpus, ask(n)), n) for n in range(1, order + 1)], strict=True)
    types, tokens, *of_count = seen[0]
    d = [discounts(np.array([0, *of])) for _, _, *of in seen]
    d1 = d[0]
    few = np.arange(FEW + 1)
    once = np.array([0, *of_count[:FEW]])
    lost = (once * few * (1 - d1)).sum() + (types - once.sum()) * FEW * (1 - d1[FEW])
    unknown = lost / tokens if tokens else 1.0

    def word_share(total: np.ndarray) -> np.ndarray:
        """P(w), from a word's count in training."""
        return np.where(total > 0, kept_count(total, d1) / max(tokens, 1), unknown)

    def shares(s: dict[str, np.ndarray], grams: list[tuple[np.ndarray, np.ndarray]], n: int) -> np.ndarray:
        """P(w | h) of each word whose n-gram hw was seen in training, and 0 for others."""
        if n == 1:
            return word_share(s["total1"][s["word"]])
        (distinct, gram), context = grams[n - 1], np.roll(grams[n - 2][1], 1)
        total = np.where(gram >= 0, s[f"total{n}"][gram], 0) if len(distinct) else np.zeros(len(gram), np.int64)
        return np.where(total > 0, kept_count(total, d[n - 1]) / np.maximum(s[f"total{n - 1}"][context], 1), 0.0)

    def needed(s: dict[str, np.ndarray], grams: list[tuple[np.ndarray, np.ndarray]], share: np.ndarray, n: int) -> np.ndarray:
        """Which seen contexts of n-grams have an unseen word after them here."""
        out = np.zeros(len(grams[n - 2][0]), bool)
        out[np.roll(grams[n - 2][1], 1)[(grams[n - 1][1] >= 0) & (share == 0)]] = True
        return out & (s[f"total{n - 1}"] > 0)

    def ask_left(n: int) -> Callable[[dict[str, np.ndarray], int], list[tuple]]:
        def question(s: dict[str, np.ndarray], i: int) -> list[tuple]:
            grams = _grams(s, n)
            (contexts, before), (distinct, gram) = grams[n - 2:]
            if not len(distinct):
                return []
            share, shorter = shares(s, grams, n), shares(s, grams, n - 1)
            at = np.empty(len(distinct), np.int64)
            whole = np.flatnonzero(gram >= 0)
            at[gram[whole]] = whole  # one place where each n-gram occurs
            at = at[s[f"owner{n}"]]  # every n-gram counts in one slice only
            context = np.roll(before, 1)[at]
            kept, lower = (np.bincount(context, x[at], len(contexts)) for x in (share, shorter))
            need = needed(s, grams, share, n)
            told = np.flatnonzero(need | (kept > 0) & s[f"wanted{n - 1}"])
            return [row for k, part in _by_part(contexts[told], parts) for row in _rows(
                {f"asked{n}": contexts[told[part]], f"kept{n}": kept[told[part]], f"lower{n}": lower[told[part]],
                 f"needed{n}": need[told[part]]}, i, k)]
        return question

    def left(n: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
        """The back-off weight a(h) of each context, for every slice that needs it."""
        def weigh(rows: pd.DataFrame) -> pd.DataFrame:
            part, ids, out = int(rows["part"].iloc[0]), sorted(set(rows["slice"])), []
            by = {(r.slice, r.name): r.data for r in rows.itertuples()}
            asked, kept, lower, need = ([_unpacked(name, by[i, f"{name}{n}"]) for i in ids] for name in ("asked", "kept", "lower", "needed"))
            distinct, entry = np.unique(np.concatenate(asked), return_inverse=True)
            kept, lower = (np.bincount(entry, np.concatenate(x), len(distinct)) for x in (kept, lower))
            weight = (np.maximum(1 - kept, 1e-12) / np.maximum(1 - lower, 1e-12))[entry]
            for i, w, mine in zip(ids, np.split(weight, np.cumsum([len(x) for x in asked])[:-1]), need, strict=True):
                out += _rows({f"left{n}": w[mine]}, i, part)
            return _frame(out)
        return weigh

    stored = F.explode(F.arrays_zip(F.array(*map(F.lit, _STORED)).alias("name"), "data")).alias("x")
    known = corpus.select("slice", F.lit(0).alias("part"), stored).select("slice", "part", "x.*")

    def with_answers(names: list[str]) -> DataFrame:
        """The corpus with these answers from the tables, and no others: all of it is shuffled."""
        rows = known
        for n, table in enumerate(tables, 1):
            mine = [name for name in names if name.rstrip("0123456789") + str(n) == name]
            if mine:
                rows = rows.unionByName(table.filter(F.col("name").isin(mine)))
        return rows

    # One order at a time, so that the questions of only one lie on disk.
    weights = []
    for n in range(2, order + 1):
        names = [f"total{k}" for k in range(max(1, n - 2), n + 1)] + [f"owner{n}", f"wanted{n - 1}"]
        weights.append(store(_per_slice(with_answers(names), ask_left(n)).groupBy("part").applyInPandas(left(n), _ARRAYS), "lm-weights"))

    def score(s: dict[str, np.ndarray], _: int) -> list[tuple]:
        grams, c = _grams(s, order), s["total1"][s["word"]]
        p = shares(s, grams, 1)
        for n in range(2, order + 1):
            share = shares(s, grams, n)
            weight, need = np.ones(len(grams[n - 2][0])), needed(s, grams, share, n)
            if need.any():
                weight[need] = s[f"left{n}"]
            backed = np.where(grams[n - 1][1] >= 0, weight[np.roll(grams[n - 2][1], 1)], 1.0) * p
            p = np.where(share > 0, share, backed)
        base = np.log10((c + 1) / (tokens + types + 1))
        starts = np.append(0, s["ends"][:-1])
        sums = [np.add.reduceat(x, starts) for x in ((c > 0).astype(np.int64), base, np.log10(p))]
        ids = [int(d) if ok else None for d, ok in zip(s["doc"], s["known_id"], strict=True)]
        return list(zip(ids, s["train"].tolist(), np.diff(s["ends"], prepend=0).tolist(), *[x.tolist() for x in sums], strict=True))

    rows = with_answers([f"total{n}" for n in range(1, order + 1)])
    for table in weights:
        rows = rows.unionByName(table)
    scored = _per_slice(rows, score,
                        "doc_id bigint, train boolean, n_tokens bigint, n_known bigint, base_score double, score double")
    return scored.withColumn("train_tokens", F.lit(int(tokens)).cast("bigint"))


def document_scores(spark, tables_dir: str) -> DataFrame:
    """The score of every document by a three-word model of six sevenths of the ids."""
    docs = read_table(spark, tables_dir, "documents")
    scored = score_texts(docs.select("doc_id", "text", (id_remainder(7) != 2).alias("train")))
    return scored.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
