"""Each operator applied to a data folder's whole tables.

Every function takes the session and the folder and returns one result table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotprice.llm.decontaminate import benchmark_matches
from lotprice.llm.labelled import id_remainder
from lotprice.llm.language_model import score_texts
from lotprice.llm.main_text import main_texts
from lotprice.llm.mixing import mix_sources, tempered_weights
from lotprice.llm.near_duplicates import near_duplicate_groups
from lotprice.llm.quality_rank import quality_score, train_quality_rank
from lotprice.llm.quality_rules import quality_rules, train_ngram_classifier
from lotprice.llm.repeated_passages import repeated_passages
from lotprice.llm.storage import new_folder
from lotprice.llm.token_alignment import align_tokens
from lotprice.llm.token_counts import token_counter
from lotprice.llm.token_files import read_token_files, write_token_files
from lotprice.llm.toxicity import toxicity, train_toxicity
from lotprice.session import ship_package
from lotprice.sources.tables import read_table


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    return read_table(spark, data_dir, name)


def token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None,
                 limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the context limit.

    ``tokenizer_dir`` holds ``word_bpe_49k.json`` and defaults to the folder
    that the environment variable TOKENIZER_DIR names.
    """
    count = token_counter(spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return (_table(spark, data_dir, "documents").select("doc_id", count("text").alias("counts"))
            .select("doc_id", "counts.*").withColumn("over_limit", F.col("n_tokens") > limit))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from two thirds of the labels; the
    documents of the last third are marked as held out."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = train_quality_rank(docs, labels.where(id_remainder("doc_id", 3) != 1))
    return (docs.select("doc_id", (id_remainder("doc_id", 3) == 1).alias("held_out"),
                        quality_score(model)("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return main_texts(_table(spark, data_dir, "pages"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose word pairs overlap by at least 80 %."""
    return near_duplicate_groups(_table(spark, data_dir, "documents"), words=2, percent=80)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counting rules and the n-gram classifier's verdict for every document."""
    docs = _table(spark, data_dir, "documents")
    model = train_ngram_classifier(docs, _table(spark, data_dir, "labels"))
    return docs.select("doc_id", quality_rules(model)("text").alias("found")).select("doc_id", "found.*")


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a word-count baseline and the
    log-bilinear model, both learnt from nine tenths of the documents."""
    return score_texts(_table(spark, data_dir, "documents"), id_remainder("doc_id", 10) != 0)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in a mix whose source weights are the square
    roots of the sources' sizes."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source")
    return mix_sources(docs, tempered_weights(docs))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected toxicity severity of every document."""
    docs = _table(spark, data_dir, "documents")
    model = train_toxicity(docs, _table(spark, data_dir, "labels"))
    return docs.select("doc_id", toxicity(model)("text").alias("found")).select("doc_id", "found.*")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its edit distance."""
    matches = benchmark_matches(_table(spark, data_dir, "benchmark"))
    return (_table(spark, data_dir, "documents").select("doc_id", F.explode(matches("text")).alias("match"))
            .select("doc_id", "match.*"))


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage that stands already in an earlier document or further up."""
    return repeated_passages(_table(spark, data_dir, "documents"))


def token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of all documents, each ended by id 2, to files in the
    order of ``doc_id`` and return what the files hold for each document."""
    path = new_folder(spark, "token-files")
    write_token_files(_table(spark, data_dir, "documents"),
                      os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), path, end_id=2)
    return read_token_files(spark, path)


def token_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary overlap in
    every document. ``tokenizer_dir`` holds both files."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align_tokens(_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                        os.path.join(folder, "piece_bpe_32k.model"))
