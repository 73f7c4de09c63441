"""Operators that give every text a count or a score."""

import math
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lotprice.llm.language_model import score_texts
from lotprice.llm.quality_rank import quality_score, train_quality_rank
from lotprice.llm.quality_rules import quality_rules, train_ngram_classifier
from lotprice.llm.token_counts import token_counter
from lotprice.llm.toxicity import toxicity, train_toxicity

WORDS = "the river runs past old mills and under stone bridges where children fish in summer evenings".split()
ODD = [None, "", " \n\t", "one", "Ünïcode Σας İ 中文 😀\x1c\x85x", "<|endoftext|>a<|startoftext|>", "aaaaaaaaaaa" * 30,
       "don't we'll 12,345 ***", "a b " * 3000]


def prose(seed, n=60):
    choose = random.Random(seed)
    return " ".join(choose.choice(WORDS) for _ in range(n)).capitalize() + "."


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_token_counts_equal_the_library(spark, documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = ODD + [prose(1), prose(1)]
    rows = documents(texts).select("doc_id", token_counter(spark, path)("text").alias("c")).select("doc_id", "c.*").collect()
    expected = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids))
                for i, t in enumerate(texts)]
    assert sorted(map(tuple, rows)) == expected
    assert documents([]).select(token_counter(spark, path)("text")).count() == 0


@pytest.fixture()
def judged(spark, documents):
    """Made-up good texts, and bad ones full of symbols, with their labels."""
    texts = [prose(i) if i % 3 else " ".join(w + "$$$" for w in prose(i).split()) for i in range(120)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(120)] + [(None, 1), (5000, 0), (3, None)],
                                   "doc_id long, quality int")
    return documents(texts), labels


def test_quality_rank_separates_held_out_texts(spark, documents, judged):
    docs, labels = judged
    score = quality_score(train_quality_rank(docs, labels.where("doc_id < 80")))
    rows = docs.where("doc_id >= 80").select("doc_id", score("text").alias("score")).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 3 > 0) for r in rows)
    assert all(0 <= r[0] <= 1 for r in documents(ODD).select(score("text")).collect())


def test_quality_rules_match_brute_force(documents, judged):
    docs, labels = judged
    judge = quality_rules(train_ngram_classifier(docs, labels))
    repeated = ("alpha beta gamma delta one two three four five\n" * 3) + prose(4)
    texts = ODD + [repeated, prose(5), "x\nx\n\nx y\n x\nx"]
    for text, row in zip(texts, documents(texts).orderBy("doc_id").select(judge("text").alias("r")).select("r.*").collect()):
        words, places, seen, repeats = words_of(text), {}, set(), 0
        for i in range(len(words) - 7):
            places.setdefault(tuple(words[i: i + 8]), []).append(i)
        covered = {k for found in places.values() if len(found) > 1 for i in found for k in range(i, i + 8)}
        for line in (text or "").split("\n"):
            repeats += bool(words_of(line)) and line in seen
            seen.add(line)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeats, len(covered))
        assert row.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert not (row.base_failed and row.kept)
    verdicts = docs.select("doc_id", judge("text").alias("r")).select("doc_id", "r.kept").collect()
    assert sum(r.kept == (r.doc_id % 3 > 0) for r in verdicts) >= 118


def test_language_scores_match_brute_force_and_beat_word_counts(documents):
    french = "la vie est belle et le soleil brille sur les toits de la ville".split()
    texts = [prose(i) if i % 2 else " ".join(random.Random(i).choice(french) for _ in range(50)) for i in range(80)]
    docs = documents(texts + [None, "", "Unseen words only"])
    training = F.col("doc_id") % 4 != 0
    rows = {r.doc_id: r for r in score_texts(docs, training, share=20).collect()}
    lowered = {i: [w.lower() for w in words_of(t)] + ["\n"] for i, t in enumerate(texts + [None, "", "Unseen words only"])}
    counts = Counter(w for i, found in lowered.items() if i % 4 for w in found)
    n, v = sum(counts.values()), len(counts)
    for i, found in lowered.items():
        base = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in found)
        assert rows[i].base_score == pytest.approx(base)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(found), sum(w in counts for w in found), n)
    held_out = [rows[i] for i in range(0, 80, 4)]
    assert all(r.held_out for r in held_out) and sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_toxic_texts_get_higher_severity(spark, documents):
    # Made-up insults.
    insults = ["blorgface", "blorghead", "snarkwit"]
    texts = [prose(i) + (" " + " ".join(insults[: 1 + i % 3]) if i % 4 == 0 else "") for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(120)], "doc_id long, toxic int")
    score = toxicity(train_toxicity(documents(texts), labels))
    rows = [r for r in documents(texts).select("doc_id", score("text").alias("s")).select("doc_id", "s.*").collect()
            if r.doc_id >= 120]
    assert all(r.toxic == (r.doc_id % 4 == 0) for r in rows)
    assert not any(r[0] for r in documents(ODD).select(score("text")["toxic"]).collect())
