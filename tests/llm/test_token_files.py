"""Token ids in files: exact round trips and access to single tokens."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lotprice.llm.token_files import CodedIds, encode_ids, ids_at, read_token_files, write_token_files

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("top", [1, 255, 256, 70_000, 2**32 - 1])
def test_codes_give_back_every_id(top):
    ids = np.random.default_rng(top).integers(0, top, 3000, dtype=np.uint32, endpoint=True)
    for size in (0, 1, 7, 8, 511, 512, 513, 1024, 3000):
        coded = CodedIds(encode_ids(ids[:size]))
        assert len(coded) == size and (coded.span(0, size) == ids[:size]).all()
        assert [coded[i] for i in range(0, size, 37)] == ids[:size:37].tolist()
        assert all((coded.span(a, size) == ids[a:size]).all() for a in range(0, size, 101))


def test_files_hold_the_ids_of_the_library(spark, documents, tmp_path):
    # Made-up texts with odd characters and the strings of special tokens.
    texts = ["It's 2024, isn't it?", None, "", " \t\n", "a<|endoftext|>b <|startoftext|>", "ΟΔΟΣ Σ école école İstanbul",
             "tab\tnbsp narrow end", "word " * 3000, "x" * 5000, "日本語 テスト 👩‍👩‍👧 ½ ²", "́ alone", "It's 2024, isn't it?"]
    docs = documents(texts).unionByName(documents(["no id"]).withColumn("doc_id", F.lit(None).cast("long")))
    docs = docs.unionByName(documents(["again", "twice"], first_id=3)).repartition(5)
    path = str(tmp_path / "ids")
    write_token_files(docs, VOCABULARY, path, end_id=2)
    rows = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 0, 1, 2, 3, 3, 4, 4, *range(5, 12)]
    library = Tokenizer.from_file(VOCABULARY)
    own = {i: [library.encode(text or "", add_special_tokens=False).ids + [2]] for i, text in enumerate(texts)}
    own[3].append(library.encode("again", add_special_tokens=False).ids + [2])
    own[4].append(library.encode("twice", add_special_tokens=False).ids + [2])
    own[None] = [library.encode("no id", add_special_tokens=False).ids + [2]]
    at = 0
    for row in rows:
        fits = [ids for ids in own[row.doc_id] if zlib.crc32(np.array(ids, "<u4").tobytes()) == row.ids_crc32]
        assert row.start == at and len(fits) == 1 and row.n_tokens == len(fits[0])
        at += row.n_tokens
    shards = spark.read.parquet(path)
    last = shards.orderBy(F.desc("part"), F.desc("number")).select(ids_at("codes", F.col("size") - 4, F.lit(9)).alias("ids")).first()
    assert last.ids == own[11][0][-4:]


def test_files_of_an_empty_table(spark, documents, tmp_path):
    write_token_files(documents(["x"]).where("false"), VOCABULARY, str(tmp_path / "ids"))
    assert read_token_files(spark, str(tmp_path / "ids")).collect() == []
