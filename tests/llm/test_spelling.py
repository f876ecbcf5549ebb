"""Spelling variants of made-up words against comparing all pairs."""

import random
from itertools import combinations

import pytest

from marketlens.llm import spelling


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def brute(counts, ratio=5):
    near = {w: [o for o in counts if o != w and one_edit(w, o)] for w in counts}
    best = {w: min(o, key=lambda x: (-counts[x], x)) for w, o in near.items() if o}
    form = {w: b for w, b in best.items() if counts[b] >= ratio * counts[w]}
    out = {}
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        out[w] = (form.get(w), root, n, len(near[w]), counts.get(form.get(w)))
    return out


def made_up_counts(letters, seed):
    """Words over few letters, so that many are near, with repeated grams and edits at either end."""
    rnd, words = random.Random(seed), set()
    while len(words) < 300:
        word = "".join(rnd.choice(letters) for _ in range(rnd.randrange(6, 11)))
        words.add(word)
        for _ in range(3):
            k, new = rnd.randrange(len(word) + 1), rnd.choice(letters)
            words |= {w for w in (word[:k] + new + word[k:], word[:k] + new + word[k + 1:], word[:k] + word[k + 1:]) if len(w) >= 6}
            word = word[:k] + new + word[k:]
    return {w: rnd.choice([5, 5, 6, 25, 30, 126, 700]) for w in sorted(words | {"a" * 6, "a" * 7, "a" * 8, "ab" * 2_000, "ab" * 2_000 + "a"})}


@pytest.mark.parametrize("letters", ["ab", "abcdefgh", "aßéÉzÿ𝒳"])
def test_forms_equal_all_pairs(spark, letters):
    counts = made_up_counts(letters, len(letters))
    words = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, times int, n string")
    used = words.selectExpr("word", "n", "explode(sequence(1, times)) AS form")
    got = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(used).collect()}
    assert got == brute(counts)


def test_rare_short_and_missing_words_do_not_count(spark):
    rows = [(None,)] * 9 + [("",)] * 9 + [("short",)] * 9 + [("seldom",)] * 4 + [("letter",)] * 5
    words = spark.createDataFrame(rows, "word string")
    assert [tuple(r) for r in spelling.spelling_variants(words).collect()] == [("letter", None, "letter", 5, 0, None)]
    assert spelling.spelling_variants(words.limit(0)).count() == 0
    with pytest.raises(ValueError, match="4"):
        spelling.spelling_variants(words, shortest=3)


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Éa-BÀ×ÿ 1ab2CD ŁOdź é"), (2, None), (3, "")], "doc_id bigint, text string")
    assert [r.word for r in spelling.letter_runs(docs).collect()] == ["Éa", "bÀ×ÿ", "ab", "cd", "od", "e"]
    assert [r.word for r in spelling.letter_runs(docs, 3).collect()] == ["bÀ×ÿ"]


def test_pivots_are_the_lightest_disjoint_grams():
    rnd = random.Random(1)
    for _ in range(300):
        grams = [(p, rnd.randrange(9)) for p in sorted(rnd.sample(range(12), rnd.randrange(3, 9)))]
        chosen = spelling.pivots(grams)
        disjoint = [c for c in combinations(range(len(grams)), 2) if grams[c[1]][0] - grams[c[0]][0] >= 2]
        assert tuple(chosen) in disjoint
        assert sum(grams[k][1] for k in chosen) == min(grams[a][1] + grams[b][1] for a, b in disjoint)
