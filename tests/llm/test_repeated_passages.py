"""Repeated strings of made-up texts, compared with a search through all of them."""

import random

import numpy as np

from placeweave.llm import repeated_passages
from placeweave.llm.suffix_order import Suffixes


def plainly_kept(rows, length=50):
    """Each text without the strings that also stand in a text with a smaller id."""
    texts, least = [(doc, (text or "").encode()) for doc, text in rows], {}
    for doc, text in texts:
        for i in range(len(text) - length + 1):
            least[text[i : i + length]] = min(doc, least.get(text[i : i + length], doc))
    out = []
    for doc, text in texts:
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            if least[text[i : i + length]] < doc:
                gone[i : i + length] = [True] * length
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        out.append((doc, len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone) if not g)))
    return sorted(out)


def made_up_texts(count, seed=9):
    """Texts that quote, cut and repeat stretches of one another."""
    pick = random.Random(seed)
    texts = []
    for _ in range(count):
        text = "".join(pick.choice("abcdeé \n") for _ in range(pick.randrange(120)))
        for _ in range(pick.randrange(4) if texts else 0):
            other = pick.choice(texts)
            a = pick.randrange(len(other) + 1)
            text += other[a : a + pick.randrange(40, 160)] + pick.choice(["", "x", "ab" * 40])
        texts.append(text)
    return texts


def as_rows(df):
    return sorted(tuple(r)[:4] + (bytes(r["text"]),) for r in df.collect())


def test_suffixes_are_sorted_and_equal_ones_meet():
    for alphabet, seed in ((b"ab", 1), (b"a", 2), (bytes(range(256)), 3)):
        pick = np.random.Generator(np.random.PCG64(seed))
        text = np.frombuffer(alphabet, np.uint8)[pick.integers(0, len(alphabet), 3000)]
        text = np.concatenate((text, text[500:900], text[480:900]))
        for depth in (16, 21, 50):
            starts = pick.permutation(len(text) - depth + 1)
            got = Suffixes(text, starts, depth)
            strings = [text[s : s + depth].tobytes() for s in starts[got.order]]
            assert strings == sorted(strings)
            assert got.new.tolist() == [True, *(a != b for a, b in zip(strings, strings[1:]))]


def test_removed_bytes_are_those_of_a_search_through_all_texts(spark):
    rows = list(enumerate(made_up_texts(300)))
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert as_rows(repeated_passages.drop_repeated_passages(docs)) == plainly_kept(rows)


def test_many_copies_are_sorted_a_few_at_a_time(spark, monkeypatch):
    text = "".join(chr(97 + k * k % 23) for k in range(400))
    rows = [(k, text[k % 7 :] + str(k) * 3) for k in range(200)]
    monkeypatch.setattr(repeated_passages, "SORTED_ANCHORS", 16)
    pieces = repeated_passages.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert as_rows(pieces) == plainly_kept(rows)


def test_long_texts_are_cut_without_loss():
    text = np.frombuffer(b"".join(b"%d," % (k * k) for k in range(60000)), np.uint8)
    start, count, _, _ = repeated_passages.anchored_pieces(text, np.array([0, 30, 1000, len(text)]), 50)
    covered = np.concatenate([np.arange(a, a + c) for a, c in zip(start, count)])
    assert covered.tolist() == [*range(30, 951), *range(1000, len(text) - 49)]


def test_a_text_has_the_same_pieces_wherever_it_lies_in_a_batch():
    text = np.frombuffer(b"".join(b"%d," % (k * k) for k in range(60000)), np.uint8)
    alone = repeated_passages.anchored_pieces(text, np.array([0, len(text)]), 50)
    for before in (7, 60, 1001):
        behind = np.concatenate((text[:before], text))
        start, *others = repeated_passages.anchored_pieces(behind, np.array([0, before, len(behind)]), 50)
        own = start >= before
        assert (start[own] - before).tolist() == alone[0].tolist()
        assert all(a[own].tolist() == b.tolist() for a, b in zip(others, alone[1:]))


def test_odd_rows(spark):
    long = "some words that stand in several of these rows, more than fifty bytes"
    rows = [(1, None, "a"), (2, "", "a"), (3, long, None), (3, long, None), (3, "x" + long, None), (4, long, "b"), (4, "é", "b"), (None, long, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shared string")
    got = sorted((r["doc_id"] or 0, r["n_removed"], bytes(r["text"]).decode()) for r in repeated_passages.drop_repeated_passages(docs).collect())
    assert got == [(0, 0, long), (1, 0, ""), (2, 0, ""), (3, 0, long), (3, 0, long), (3, 0, "x" + long), (4, 0, "é"), (4, len(long), "")]
    assert repeated_passages.drop_repeated_passages(docs.limit(0)).count() == 0
