"""Small rows, made up for these tests, with each operator's odd cases."""

import collections
import itertools
import os
import random
import re

import numpy as np
import pytest

from placeweave.llm import benchmark_leaks, byte_pairs, exact_copies, personal_data, quality, repeated_lines
from placeweave.llm import shingle_join, token_counts, toxicity, url_templates

SCHEMA = "doc_id long, text string, source string, n long"
ODD = [(1, None, "a", 1), (2, "", "a", 2), (3, " \n\t ", None, None), (4, "é x " * 3000, "b", 4), (5, "one", "b", 5), (5, "one", "b", 5)]


@pytest.fixture(scope="module")
def odd_rows(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module")
def no_rows(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


def plain_classes(rows, n, percent):
    """Components by comparing all pairs that share a shingle."""
    sets = {}
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda found: found[0].lower(), text or ""))
        sets[doc] = {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()
    least = {doc: doc for doc in sets}
    held = collections.defaultdict(list)
    for doc, shingles in sets.items():
        for shingle in shingles:
            held[shingle].append(doc)
    common = collections.Counter(pair for docs in held.values() for pair in itertools.combinations(sorted(docs), 2))
    links = [p for p, c in common.items() if 100 * c >= percent * (len(sets[p[0]]) + len(sets[p[1]]) - c)]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if least[a] != least[b]:
                least[a] = least[b] = min(least[a], least[b])
                changed = True
    return sorted((doc, len(sets[doc]), least[doc]) for doc in sets)


def test_similar_documents_equal_the_comparison_of_all_pairs(spark):
    base = [f"w{k}" for k in range(40)]
    texts = [" ".join(base[: 40 - k % 7] + [f"x{k % 5}"] * (k % 3)) for k in range(120)] + ["", None, "one two", "One two"]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for n, percent in ((3, 90), (1, 80)):
        got = sorted(map(tuple, shingle_join.similar_documents(docs, n, percent).collect()))
        assert got == plain_classes(rows, n, percent)


def test_similar_documents_among_many_that_share_a_passage(spark):
    # Made-up texts: most share one of two passages, and copies differ by about as much as the limit allows.
    pick, passages = random.Random(8), [" ".join(f"p{k}x{j}" for j in range(12)) for k in range(2)]
    rows, texts = [], []
    for doc in range(500):
        if texts and pick.random() < 0.6:
            words = pick.choice(texts).split()
            for _ in range(pick.randrange(1, 8)):
                words[pick.randrange(len(words))] = f"new{pick.randrange(10**6)}"
        else:
            words = [f"w{pick.randrange(10**6)}" for _ in range(pick.randrange(20, 160))]
            words[10:10] = pick.choice(passages).split()
        texts.append(" ".join(words))
        rows.append((doc, texts[-1]))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for n, percent in ((5, 80), (3, 90)):
        expected = plain_classes(rows, n, percent)
        assert sorted(map(tuple, shingle_join.similar_documents(docs, n, percent).collect())) == expected
        assert 50 < len({c for _, _, c in expected}) < 480


def test_copies_of_one_text_are_joined_before_the_full_search(spark, monkeypatch):
    # Made-up texts: every copy is similar to the first text, but hardly any to another copy.
    pick, base = random.Random(3), [f"w{k}" for k in range(200)]
    texts = [" ".join(base)]
    for copy in range(150):
        words = list(base)
        for place in pick.sample(range(5, 195), 4):
            words[place] = f"new{copy}x{place}"
        texts.append(" ".join(words))
    rows, classes, search = list(enumerate(texts)), [], shingle_join._open_pairs

    def searched(buckets, labels, points, percent):
        classes.append(labels.select("label").distinct().count())
        return search(buckets, labels, points, percent)

    monkeypatch.setattr(shingle_join, "_open_pairs", searched)
    found = shingle_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect())) == plain_classes(rows, 5, 80)
    assert classes == [1]


def test_finer_groups_never_rule_out_similar_sets():
    pick = np.random.default_rng(5)
    for size in (1, 3, 40, 700, 20_000):
        pool = pick.permutation(np.unique(pick.integers(0, 2**64, 2 * size, dtype=np.uint64)))
        for gone in (0, 1, size // 19, size // 9, size // 2):
            sets = np.sort(pool[:size]), np.sort(pool[gone : size + gone])
            words = shingle_join.odd_groups(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))
            differing = int(np.bitwise_count(words[0] ^ words[1]).sum())
            apart = len(np.setxor1d(*sets))
            assert differing <= apart and (apart - differing) % 2 == 0
            assert apart > 100 or apart - differing <= 12


def test_encoding_is_that_of_the_public_library(tokenizers):
    import tiktoken

    vocabulary = byte_pairs.Vocabulary.from_file(f"{tokenizers}/byte_bpe_50k.tiktoken")
    public = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    codec = byte_pairs.Codec(vocabulary)
    for text in ["", " ", "a", "don't  stop\n\n now ", "aaaaaaaaaaaaaaaaaaaaaaaa", "é😀 x\t\ty", "<|endoftext|>"]:
        ids = codec.encode(text)
        assert [*map(int, ids.split())] == public.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_a_codec_can_free_what_it_remembers(tokenizers):
    codec = byte_pairs.Codec(byte_pairs.Vocabulary.from_file(f"{tokenizers}/byte_bpe_50k.tiktoken"))
    before = codec.encode("some wordlets to remember")
    codec.forget()
    assert not codec.pieces and not codec.spaced and not codec.vocabulary.apart
    assert codec.encode("some wordlets to remember") == before


def test_edits_give_the_encoding_of_the_edited_bytes(tokenizers):
    vocabulary = byte_pairs.Vocabulary.from_file(f"{tokenizers}/byte_bpe_50k.tiktoken")
    grown = byte_pairs.PrefixEncoding(vocabulary, b"the inner thing " * 30)
    grown.replace(5, 8, b"outermost")
    grown.append(b"ing")
    assert grown.last == byte_pairs.PrefixEncoding(vocabulary, grown.data).last


def test_token_counts_are_those_of_whole_texts(tokenizers):
    import pyarrow as pa

    texts = ["A.B, (c) x_y _", "<|endoftext|> <|ENDOFTEXT|>, x.", "a… b'", None, "don't!!!!!!!!!!!!", "x" * 500 + " y"]
    counter = token_counts._counter(f"{tokenizers}/word_bpe_49k.json")
    whole = counter.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert counter.count(pa.array(texts))[1].tolist() == [len(x.ids) for x in whole]


def test_longest_copy_stays(spark):
    docs = spark.createDataFrame([(3, "a b"), (1, "ab"), (2, "a  b"), (4, "c"), (5, None), (6, " ")], "doc_id long, text string")
    got = {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in exact_copies.exact_copies(docs).collect()}
    assert got == {1: (2, 3), 2: (2, 3), 3: (2, 3), 4: (4, 1), 5: (6, 2), 6: (6, 2)}


def test_shared_lines_go_and_others_stay(spark):
    docs = spark.createDataFrame([(k, f" Menu \nline {k}\n") for k in range(12)] + [(99, None)], "doc_id long, text string")
    got = {r["doc_id"]: tuple(r)[1:] for r in repeated_lines.drop_repeated_lines(docs).collect()}
    assert got[3] == ("line 3\n", 3, 1) and got[99] == ("", 1, 0)


def test_entities_and_words_that_disclose_them(spark):
    assert personal_data.entity_spans("a@b.c 1.2.3.400 +1 (555) 123-4567, 4111 1111 1111 1111") == [(0, 0, 5), (16, 3, 33), (35, 2, 54)]
    rows = [(k, f"number{'abc'[k]} zorblax reach me at ann@x.example {'pqr'[k]}") for k in range(3)] + [(9, "ask zorblax today"), (10, None)]
    got = {r["doc_id"]: r for r in personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(s["start"], s["end"]) for s in got[9]["disclosing"]] == [(4, 11)]
    assert personal_data.sanitise(rows[3][1], [(4, 4, 11)]) == "ask  today"


def test_misspelled_terms_match_and_others_do_not():
    lexicon = toxicity.FuzzyLexicon(["nastyword", "bad", "grum*"])
    kinds = [lexicon.match(w) for w in ("nastyword", "nastywrd", "nastyxword", "nastywxrd", "nice", "bat", "grumble", "")]
    assert kinds == [toxicity.EXACT, *[toxicity.FUZZY] * 3, toxicity.NONE, toxicity.NONE, toxicity.STEM, toxicity.NONE]


def test_toxicity_of_held_out_documents(spark, sf001):
    got = toxicity.document_toxicity(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").where("held_out")
    rows = got.select("toxic", "predicted").collect()
    assert sum(a == b for a, b in rows) >= 0.9 * len(rows)


def test_copied_and_rephrased_passages_are_found(spark):
    passage = "what colour does the quiet harbour lamp show when every northern boat returns answer deep green"
    texts = [f"unrelated words here {passage} and more", passage.replace("quiet", "silent").replace("boat", "ship"), "what colour does it show", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, passage), (8, None), (9, "")], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in benchmark_leaks.benchmark_leaks(docs, benchmark).collect()} == {(0, 7), (1, 7)}
    assert {r["doc_id"] for r in benchmark_leaks.drop_leaking_documents(docs, benchmark).collect()} == {2, 3, 4}


def made_up_passages(count, length, seed=3):
    """Passages of invented words, made up for the test."""
    pick = random.Random(seed)
    return [" ".join(f"w{int(20000 * pick.random() ** 2)}" for _ in range(length)) for _ in range(count)]


def test_copies_are_found_among_two_thousand_passages(spark):
    passages = made_up_passages(2000, 30)
    around = made_up_passages(2000, 10, seed=4)
    docs = spark.createDataFrame([(k, f"{around[k]} {passages[k]} {around[k - 1]}") for k in range(0, 2000, 5)], "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(passages)), "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in benchmark_leaks.benchmark_leaks(docs, benchmark).collect()}
    assert got == {(k, k) for k in range(0, 2000, 5)}


def test_a_passage_that_a_third_of_the_documents_hold_is_found(spark):
    passages, around = made_up_passages(50, 30), made_up_passages(90, 20, seed=4)
    docs = spark.createDataFrame([(k, f"{a} {passages[0]} {a}" if k < 30 else a) for k, a in enumerate(around)], "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(passages)), "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in benchmark_leaks.benchmark_leaks(docs, benchmark).collect()} == {(k, 0) for k in range(30)}


def test_a_long_passage_hides_no_short_one(spark):
    # Invented words; each document holds one short passage before words of the long one, out of order.
    passages, long = made_up_passages(40, 15), [f"x{k}" for k in range(5000)]
    docs = [(k, f"{p} {' '.join((long * 2)[125 * k : 125 * k + 240][::-1])}") for k, p in enumerate(passages)]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate([*passages, " ".join(long)])), "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in benchmark_leaks.benchmark_leaks(docs, benchmark).collect()} == {(k, k) for k in range(40)}


def test_rules_decide_before_templates(spark):
    urls = ["http://A.org/x?q", "https://sub.example.org/en/12", "http://x.com/de/1", "http://x.net", "no url", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_templates.judge_urls(pages, url_templates.PAGE_RULES).collect()}
    assert got[0] == ("a.org", "/x", "org/", "allow")
    assert got[1] == ("sub.example.org", "/en/12", "example.org/en/1", "block")
    assert got[2][2:] == ("com/de/", "block") and got[3][:3] == ("x.net", "", None) and got[4][:2] == got[5][:2] == ("", "")


def test_unlabelled_branches_are_not_judged_by_their_siblings(spark):
    # Made-up pages: labels lie below /de (blocked) and /fr (allowed) only.
    urls = [f"http://a.com/{kind}/{k}" for kind in ("de", "fr", "en", "es") for k in range(60)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = url_templates.judge_urls(pages, url_templates.PAGE_RULES).collect()
    assert len(got) == len(urls)
    assert {(r["path"][:4], r["verdict"], r["template"]) for r in got} == {
        ("/de/", "block", "/de/*"), ("/fr/", "allow", "/fr/*"), ("/en/", "allow", "/en/*"), ("/es/", "allow", "/es/*")
    }
    assert all((r["purity"] is None) == (r["path"][:3] in ("/en", "/es")) for r in got)


def test_templates_with_mostly_blocked_urls_are_rejected(spark):
    # Made-up pages: under /shop and /sale the rule knows most pages as bad, under /news none.
    rules = [url_templates.Rule("block", "a.com", f"/{kind}/{k}") for kind in ("shop", "sale") for k in range(1, 9)]
    rules.append(url_templates.Rule("allow", "a.com", "/news/1"))
    urls = [f"http://a.com/{kind}/{k}" for kind in ("shop", "sale", "news") for k in range(100, 1000, 7)]
    pages = spark.createDataFrame(list(enumerate(urls)) * 2 + [(None, None)], "page_id long, url string")
    got = url_templates.judge_urls(pages, rules).collect()
    assert len(got) == 2 * len(urls) + 1
    learned = {(r["path"][:5], r["verdict"], r["template"]) for r in got if r["rule"] is None and r["host"]}
    alike = f"/{url_templates.MERGED_BAD}/*"
    assert learned == {("/shop", "block", alike), ("/sale", "block", alike), ("/news", "allow", "/news/*")}


def test_votes_make_labels():
    likely = quality.label_probabilities({"ggg": 80, "ggp": 5, "ppp": 15, "ppg": 3})
    assert likely["ggg"] > 0.9 > 0.1 > likely["ppp"]
    assert quality.label_probabilities({}) == {}


@pytest.mark.parametrize("table", ["odd_rows", "no_rows"])
def test_odd_and_missing_rows_give_whole_results(spark, request, tokenizers, table):
    docs = request.getfixturevalue(table)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    results = [
        exact_copies.exact_copies(docs), shingle_join.similar_documents(docs), personal_data.personal_data(docs),
        repeated_lines.drop_repeated_lines(docs), quality.score_quality(docs), toxicity.score_toxicity(docs, labels),
        token_counts.count_tokens(docs, f"{tokenizers}/word_bpe_49k.json"),
        byte_pairs.encode_texts(docs, f"{tokenizers}/byte_bpe_50k.tiktoken"),
    ]
    ids = sorted(r["doc_id"] for r in docs.collect())
    for result in results:
        assert sorted({r["doc_id"] for r in result.collect()}) == sorted(set(ids))
