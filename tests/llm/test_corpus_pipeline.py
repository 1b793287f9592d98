"""The stages that drop documents, and all of them in a row."""

import re

import corpus_pipeline
from placeweave.llm import exact_copies, shingle_join, toxicity

WORDS = " ".join(f"word{k}" for k in range(60))


def ids(df):
    return sorted(r["doc_id"] for r in df.collect())


def test_one_document_of_each_group_stays(spark):
    rows = [(5, WORDS, "a"), (2, WORDS.replace(" ", "  "), "b"), (3, WORDS.replace("word59", "other"), None), (7, "short", "a"), (8, None, "a"), (9, "", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert ids(exact_copies.drop_exact_copies(docs)) == [2, 3, 7, 8]
    kept = shingle_join.drop_similar_documents(docs)
    assert ids(kept) == [2, 7, 8, 9] and kept.columns == docs.columns


def test_toxic_documents_go_and_clean_ones_stay(spark, data_root):
    # Smaller tables have too few labels to learn most toxic terms from.
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    kept = toxicity.drop_toxic_documents(docs, labels)
    marked = {r["doc_id"]: r["toxic"] for r in labels.collect()}
    left = {r["doc_id"] for r in kept.collect()}
    toxic = [doc for doc, mark in marked.items() if mark == 1]
    clean = [doc for doc, mark in marked.items() if mark == 0]
    assert kept.columns == docs.columns
    assert sum(doc in left for doc in toxic) <= 0.1 * len(toxic) and sum(doc in left for doc in clean) >= 0.95 * len(clean)


def test_all_stages_leave_one_encoding_of_each_text(spark, sf0001):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    got = [r["doc_id"] for r in corpus_pipeline.run(spark, sf0001).collect()]
    plain = [re.sub(r"[\x20\x09-\x0D]", "", texts[doc]) for doc in got]
    assert len(set(got)) == len(got) == len(set(plain)) and 0.5 * len(texts) < len(got) < len(texts)
