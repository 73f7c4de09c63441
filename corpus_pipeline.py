"""Turn raw documents into a training corpus, stage by stage.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps,
with the columns of ``docs``; ``data_dir`` holds the tables ``labels`` and
``benchmark``. ``run`` writes every stage's result and starts the next from the
written files.

An empty table gives an empty result. Columns beside ``doc_id``, ``text`` and
``source`` may be null and have any name; they are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotprice.llm.decontaminate import benchmark_matches
from lotprice.llm.mixing import mix_sources, tempered_weights
from lotprice.llm.near_duplicates import without_near_duplicates
from lotprice.llm.quality_rank import quality_score, train_quality_rank
from lotprice.llm.repeated_passages import cut_passages, repeated_passages
from lotprice.llm.storage import stored
from lotprice.session import ship_package
from lotprice.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality ranking rejects. A null text is judged
    like an empty one; without any labels no document is dropped."""
    ship_package(spark)
    model = train_quality_rank(docs, read_table(spark, data_dir, "labels"))
    return docs.where(quality_score(model)("text") >= 0.5)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles.
    Documents without words belong to no group and stay."""
    ship_package(spark)
    return without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that stand already in an earlier document or further up; drop
    documents left empty."""
    ship_package(spark)
    return cut_passages(docs, repeated_passages(docs))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item. Null and empty texts hold none."""
    ship_package(spark)
    matches = benchmark_matches(read_table(spark, data_dir, "benchmark"))
    return docs.where(F.size(matches("text")) == 0)


def mix_by_weight(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Order all documents so that sources follow their target weights; adds
    ``mix_position`` and writes the files in this order. Null is a source too."""
    mixed = mix_sources(docs, tempered_weights(docs))
    return mixed.repartitionByRange("mix_position").sortWithinPartitions("mix_position")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_by_weight),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
