"""Runs of made-up words, compared with a search that tries every stretch."""

import random

from placeweave.llm.periodic_runs import collapse_runs, run_report


def plain_runs(words):
    """All runs, from the stretches that agree with themselves one period later."""
    n, found = len(words), {}
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def without_repeats(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts(count, seed=5):
    """Texts over few words, many with repeated phrases inside other phrases."""
    pick = random.Random(seed)
    for _ in range(count):
        words = [pick.choice("abcd")[: 1 + pick.randrange(2)] for _ in range(pick.randrange(40))]
        for _ in range(pick.randrange(4)):
            phrase = words[: pick.randrange(1, 9)]
            words += phrase * pick.randrange(2, 7) + phrase[: pick.randrange(4)]
        yield words


def test_runs_are_those_of_a_search_over_all_stretches(spark):
    texts = dict(enumerate(made_up_texts(600)))
    docs = spark.createDataFrame([(k, "\n " + " \t".join(w) + " ") for k, w in texts.items()], "doc_id long, text string")
    got = collapse_runs(docs).collect()
    assert len(got) == len(texts)
    for row in got:
        words = texts[row["doc_id"]]
        runs = plain_runs(words)
        assert [tuple(r) for r in row["runs"]] == runs
        assert row["text"] == without_repeats(words, runs)
        assert row["n_words"] == len(words)


def test_one_long_text_of_one_word_and_odd_rows(spark):
    rows = [(1, "no " * 50000), (2, None), (3, ""), (4, " \n"), (5, "é É é É é É é É"), (5, "é É é É é É é É"), (6, "a b a b")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, runs string")
    got = sorted((r["doc_id"], [tuple(x) for x in r["runs"]], r["text"]) for r in collapse_runs(docs).collect())
    assert got == [
        (1, [(0, 50000, 1)], "no"), (2, [], ""), (3, [], ""), (4, [], ""),
        (5, [(0, 8, 2)], "é É"), (5, [(0, 8, 2)], "é É"), (6, [], "a b a b"),
    ]
    assert collapse_runs(docs.limit(0)).count() == 0


def test_the_report_names_the_run_with_the_most_periods(spark):
    docs = spark.createDataFrame([(1, "a b " * 4 + "c " * 7 + "d e " * 3 + "f " * 7), (2, "one")], "doc_id long, text string")
    one, two = sorted(run_report(collapse_runs(docs)).collect())
    assert tuple(one)[:6] == (1, 3, 8, 7, 1, 7000)
    assert tuple(two)[:6] == (2, 0, None, None, None, None) and two["runs_sha256"] is not None
