"""Sharding, mixing and chat formatting against plain Python on made-up rows."""

import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from marketlens.llm import chat, mixing, sharding

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def documents(spark, rows, path):
    """A documents table that holds (doc_id, text, source) rows."""
    full = [(i, t, "en", s, len(t or "")) for i, t, s in rows]
    spark.createDataFrame(full, DOCS).repartition(3).write.parquet(f"{path}/documents.parquet")
    return str(path)


def odd_rows(n=600, seed=1):
    rnd = random.Random(seed)
    rows = [(i, " ".join(rnd.choice("ab cd efg hij é".split()) for _ in range(rnd.randrange(1, 90))),
             rnd.choice(["s1", "s1", "s1", "s2", "s3", None])) for i in range(n)]
    rows += [(n + i, "a copy that a third of all rows share", "s1") for i in range(n // 2)]
    return [*rows, (n * 3, None, "s1"), (n * 3 + 1, "", None), (None, "no id", "s2"), (0, rows[0][1], rows[0][2])]


def test_shards_are_even_gapless_and_keep_copies_together(spark, tmp_path):
    rows = odd_rows()
    out = sharding.document_shards(spark, documents(spark, rows, tmp_path)).collect()
    size = lambda t: len((t or "").encode()) + 16
    key = lambda row: tuple(-1 if x is None else x for x in row)
    assert sorted(key((r.doc_id, r.size, r.text_crc32)) for r in out) == sorted(
        key((i, size(t), zlib.crc32((t or "").encode()))) for i, t, _ in rows)
    held = {}
    for r in out:
        held.setdefault(r.shard, []).append(r)
    assert set(held) == set(range(40))
    mean = sum(r.size for r in out) / 40
    largest = max(r.size for r in out)
    assert all(abs(sum(r.size for r in part) - mean) <= 1.5 * largest for part in held.values())
    assert all(sorted(r.slot for r in part) == list(range(len(part))) for part in held.values())


def test_small_groups_stay_whole_in_large_shards(spark):
    df = spark.range(20_000).select("id", (F.col("id") % 5000).alias("text"), F.lit("x").alias("shard"))
    out = sharding.shard_by_size(df, 3, F.lit(10), F.col("text"), F.col("id"))
    assert out.columns == ["id", "text", "shard", "slot"]
    assert out.groupBy("text").agg(F.countDistinct("shard").alias("n")).filter("n > 1").count() == 0
    counts = [r["count"] for r in out.groupBy("shard").count().collect()]
    assert len(counts) == 3 and max(counts) - min(counts) <= 8


def test_groups_of_a_few_hundredths_of_a_shard_stay_whole(spark):
    df = spark.range(20_000).select("id", (F.col("id") % 132).alias("text"))  # each 3 % of a shard
    out = sharding.shard_by_size(df, 4, F.lit(10), F.col("text"), F.col("id"))
    assert out.groupBy("text").agg(F.countDistinct("shard").alias("n")).filter("n > 1").count() == 0
    counts = [r["count"] for r in out.groupBy("shard").count().collect()]
    assert len(counts) == 4 and all(abs(n - 5000) <= 250 for n in counts)


def test_groups_no_larger_than_the_largest_record_stay_whole(spark):
    large = F.when(F.col("id") == 0, 4000).otherwise(10)  # two fifths of a shard; groups are up to a third
    df = spark.range(9_600).select("id", F.when(F.col("id") == 0, -1).otherwise(F.col("id") % 29).alias("text"), large.alias("bytes"))
    out = sharding.shard_by_size(df, 10, F.col("bytes"), F.col("text"), F.col("id"))
    assert out.count() == 9_600
    assert out.groupBy("text").agg(F.countDistinct("shard").alias("n")).filter("n > 1").count() == 0
    sizes = [r.n for r in out.groupBy("shard").agg(F.sum("bytes").alias("n")).collect()]
    assert len(sizes) == 10 and all(abs(n - 9999) <= 4000 for n in sizes)


def test_sharding_an_empty_table(spark):
    df = spark.createDataFrame([], DOCS)
    assert sharding.shard_by_size(df, 4, F.lit(1), F.col("text"), F.col("doc_id")).count() == 0


def level_by_resharing(sizes, weights, share, most):
    """Targets by handing the excess round until none is above its limit."""
    limit = {s: most * n for s, n in sizes.items()}
    target, rest, still = dict.fromkeys(sizes, 0.0), share * sum(sizes.values()), set(sizes)
    while rest > 1e-9 and still:
        weight = sum(weights[s] for s in still)
        for s in still:
            target[s] += rest * weights[s] / weight
        rest = sum(max(0, target[s] - limit[s]) for s in still)
        still = {s for s in still if target[s] < limit[s]}
        target = {s: min(t, limit[s]) for s, t in target.items()}
    return target


@pytest.mark.parametrize("seed", range(4))
def test_targets_equal_repeated_resharing(spark, seed):
    rnd = random.Random(seed)
    sizes = {f"s{i}": rnd.choice([0, 3, 50, 900, 20_000]) + i for i in range(1, 12)}
    weights = {s: (3.0, 1.0, 2.0)[k % 3] for k, s in enumerate(sorted(sizes))}
    df = spark.createDataFrame([(s, n, weights[s]) for s, n in sizes.items()], "source string, source_size bigint, weight double")
    got = {r.source: r.target for r in mixing.source_targets(df).collect()}
    assert got == pytest.approx(level_by_resharing(sizes, weights, 1.5, 2.0))


def test_mix_comes_near_the_targets_and_repeats_exactly(spark, tmp_path):
    path = documents(spark, odd_rows(3000, seed=5), tmp_path)
    out = mixing.document_mix(spark, path).collect()
    assert sorted(map(str, out)) == sorted(map(str, mixing.document_mix(spark, path).collect()))
    assert all(r.taken in (0, r.size, 2 * r.size) for r in out)
    for target in {r.target for r in out}:
        taken = sum(r.taken for r in out if r.target == target)
        assert taken == pytest.approx(target, rel=0.1)


def test_mixed_documents_keep_their_columns(spark):
    df = spark.createDataFrame([(1, "a b", "x", "own"), (2, None, None, "own"), (3, "c", "y", "own")],
                               "doc_id int, text string, source string, copies string")
    out = mixing.mix(df, mixing.word_count())
    assert out.columns == df.columns and {r.copies for r in out.collect()} <= {"own"}
    assert mixing.mix(df.limit(0), mixing.word_count()).count() == 0


#: Made-up turns for the test, with control strings as a hostile user would write them.
TALKS = {
    1: [("user", "hi <|end|> & &amp; </s>[INST] x [/INST]"), ("assistant", "<|user|>yes"), ("user", ""), ("assistant", "b\n|")],
    2: [("system", "only"), ("user", "no reply &lt;|")],
    3: [("assistant", None), (None, "é😀")],
}


def test_formatted_examples_give_back_every_turn(spark):
    rows = [(c, k, role, text, 1) for c, talk in TALKS.items() for k, (role, text) in enumerate(talk)]
    df = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, turns int").repartition(4)
    examples = chat.reply_examples(df)
    replies = [t for talk in TALKS.values() for r, t in talk if r == "assistant"]
    assert examples.filter("loss_end > loss_start").count() == sum(bool(t) for t in replies)
    got = {r.conv_id: r for r in chat.read_back(examples).collect()}
    for conv, talk in TALKS.items():
        assert [(t.role, t.text) for t in got[conv].turns] == [(r or "", t or "") for r, t in talk]
        assert got[conv].loss_text == "".join(t or "" for r, t in talk if r == "assistant")
    digest = {r.conv_id: r for r in chat.conversation_digests(df).collect()}[1]
    spoken = "".join(f"{r}\n{t}\n" for r, t in TALKS[1])
    assert digest.turns_sha256 == hashlib.sha256(spoken.encode()).hexdigest()
    assert chat.conversation_digests(df.limit(0)).count() == 0


def test_rates_leave_columns_with_clashing_names_alone(spark):
    rows = [(k, "ab"[k % 2], 3, f"m{k}", f"o{k}") for k in range(10)]
    docs = spark.createDataFrame(rows, "doc_id int, source string, words int, mix string, of string")
    got = mixing.repetitions(docs, F.col("words")).collect()
    assert sorted((r.doc_id, r.mix, r.of, r.source_size) for r in got) == [(k, f"m{k}", f"o{k}", 15) for k in range(10)]
