"""Passage search and token counts against brute force on made-up rows."""

import os
import random
import re

import pytest

from marketlens.llm import decontamination as dec
from marketlens.llm import token_counts, words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain(text):
    return WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def brute(text, items):
    doc, hit, found = plain(text), set(), set()
    for item, passage in items:
        words_ = plain(passage)
        n = min(10, len(words_))
        for a in range(len(words_) - n + 1 if n else 0):
            for at in range(len(doc) - n + 1):
                if doc[at:at + n] == words_[a:a + n]:
                    hit |= set(range(at, at + n))
                    found.add(item)
    return len(doc), len(hit), found


def test_every_window_is_found(spark, monkeypatch):
    rnd = random.Random(3)
    some = lambda n: " ".join(rnd.choice("A b, c-D é3 f".split()) for _ in range(n))
    items = [(1, some(25)), (2, some(12)), (3, "B c"), (4, some(10)), (5, None), (6, " .,"), (4, some(11)), (7, "Zz")]
    docs = [(i, some(rnd.randrange(60)) + rnd.choice(["", items[0][1], items[3][1][5:], " zz! "])) for i in range(150)]
    docs += [(900, None), (901, ""), (902, "x " * 50_000 + items[0][1]), (0, docs[0][1])]
    df = spark.createDataFrame([(i, t, "mine") for i, t in docs], "doc_id bigint, text string, spans string").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    expected = sorted((i, *brute(t, items)[:2], *sorted(brute(t, items)[2])) for i, t in docs if i != 902)

    def got():
        found = dec.find_passages(df, benchmark).collect()
        long = next(r for r in found if r.doc_id == 902)
        assert long.n_words == 50_000 + len(plain(items[0][1])) and 1 in long["items"]
        return sorted((r.doc_id, r.n_words, sum(s.end - s.start for s in r.spans), *r["items"]) for r in found if r.doc_id != 902)

    assert got() == expected
    monkeypatch.setattr(dec, "BLOCK_BYTES", 40)  # several passes give the same
    assert got() == expected
    clean = dec.drop_contaminated(df, benchmark)
    assert clean.columns == df.columns
    assert {r.doc_id for r in clean.collect()} == {i for i, t in docs if i != 902 and not brute(t, items)[2]}
    assert dec.drop_contaminated(df, benchmark.limit(0)).count() == len(docs)
    assert dec.find_passages(df.limit(0), benchmark).count() == 0


def test_token_counts_equal_the_tokenizer(spark):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)
    plain_tokenizer = Tokenizer.from_file(file)
    rnd = random.Random(0)
    parts = ["<|endoftext|>", "<|endoftext", " ", "  ", "\n", "\t", "\x1c", "\x85", " ", "​", "　", "é", "é", "'s", "'S",
             "can't", "12", "½", "٣", "ª", "中文", "😀", "the", " The", "thonting", "%%%", "_", "\x00", "ſ", "''ll", "\r\n"]
    texts = ["".join(rnd.choice(parts) for _ in range(rnd.randrange(40))) for _ in range(3000)] + [None, "", "word " * 100_000]
    df = spark.createDataFrame([(t, "old") for t in texts], "text string, n_tokens string").repartition(3)
    got = token_counts.with_token_counts(df, file).collect()
    assert len(got) == len(texts)
    for r in got:
        assert r.n_tokens == len(plain_tokenizer.encode(r.text or "", add_special_tokens=False)), repr(r.text)[:200]


def test_slices_keep_every_row():
    import pyarrow as pa

    batch = pa.RecordBatch.from_pydict({"text": ["a" * n for n in (5, 3, 50, 0, 2, 9)] + [None]})
    parts = list(words.slices([batch], most=8))
    assert [t for p in parts for t in p["text"].to_pylist()] == batch["text"].to_pylist()
    assert [len(p) for p in parts] == [2, 1, 2, 1, 1]


@pytest.mark.parametrize("texts", [[], [None], ["", " ", " A b  a B "]])
def test_hashed_words(texts):
    import pyarrow as pa

    row, index, hashes = words.hashed_words(pa.array(texts, pa.string()))
    expected = [(i, w) for i, t in enumerate(texts) for w in re.findall(r"[^\x20\x09-\x0D]+", (t or "").replace("A", "a").replace("B", "b"))]
    assert row.tolist() == [i for i, _ in expected]
    seen = {}
    assert all(seen.setdefault(w, h) == h for (_, w), h in zip(expected, hashes[index].tolist(), strict=True))
    assert len(set(seen.values())) == len(seen)
