from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hostlens.llm.id_coder import decode_ids, encode_ids
from hostlens.llm.token_files import END_ID, read_token_files, stored_token_digests, write_token_files
from hostlens.sources.tables import scratch_dir


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 65534), max_size=40), st.integers(1, 200))
def test_coder_gives_back_every_list(ids, times):
    ids = np.array(ids * times, np.int64)
    assert (decode_ids(encode_ids(ids)) == ids).all()


def test_coder_gives_back_skewed_and_even_ids():
    r = np.random.default_rng(1)
    for n in (511, 512, 513, 40_000):
        for ids in (r.integers(0, 65535, n), np.minimum(r.zipf(1.2, n), 65534), np.full(n, 65534), np.arange(n) % 3):
            assert (decode_ids(encode_ids(ids)) == ids).all()


def test_coder_learns_what_repeats():
    ids = np.random.default_rng(2).integers(0, 40_000, 1_000)
    assert len(encode_ids(np.tile(ids, 50))) < len(encode_ids(np.random.default_rng(3).permutation(np.tile(ids, 50)))) / 2


def expected(rows, tokenizer_path):
    """The stored form of (doc_id, text) rows, by the tokenizer alone."""
    tokenizer, out, start = Tokenizer.from_file(tokenizer_path), [], 0
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [END_ID]
        out.append((doc_id, start, np.array(ids, "<u4").tobytes()))
        start += len(ids)
    return out


@pytest.mark.parametrize("block_ids", [1, 50, 1 << 21])
def test_documents_come_back_in_order(spark, tokenizer_path, block_ids):
    rows = [(i, f"text {i} " * (i % 7)) for i in range(200)] + [(10**18 + 1, "# a text with the end id"), (-5, None)]
    path = scratch_dir(spark, "token-test")
    write_token_files(spark.createDataFrame(rows[::-1], "doc_id long, text string").repartition(5), path, tokenizer_path, block_ids=block_ids)
    got = [(r["doc_id"], r["start"], bytes(r["ids"])) for r in read_token_files(spark, path).collect()]
    assert sorted(got) == expected(sorted(rows, key=lambda r: r[0]), tokenizer_path)


def test_odd_rows_are_all_stored(spark, odd_docs, odd_rows, tokenizer_path):
    path = scratch_dir(spark, "token-test")
    write_token_files(odd_docs, path, tokenizer_path)
    got = sorted(((r["doc_id"], bytes(r["ids"])) for r in read_token_files(spark, path).collect()), key=repr)
    want = [(doc_id, ids) for doc_id, _, ids in expected([r[:2] for r in odd_rows], tokenizer_path)]
    assert got == sorted(want, key=repr)


def test_no_documents(spark, no_docs, tokenizer_path):
    path = scratch_dir(spark, "token-test")
    write_token_files(no_docs, path, tokenizer_path)
    assert read_token_files(spark, path).count() == 0


def test_damage_is_found(spark, tokenizer_path):
    path = scratch_dir(spark, "token-test")
    write_token_files(spark.createDataFrame([(1, "some text")], "doc_id long, text string"), path, tokenizer_path)
    damaged = scratch_dir(spark, "token-test")
    spark.read.parquet(path).withColumn("data", F.concat("data", F.lit(b"x"))).write.parquet(damaged)
    with pytest.raises(Exception, match="damaged block"):
        read_token_files(spark, damaged).collect()


def test_digests_of_a_table(spark, data_dir, tokenizer_path):
    root = os.path.join(data_dir, "odd")
    docs = spark.read.parquet(os.path.join(root, "documents.parquet")).select("doc_id", "text").orderBy("doc_id").collect()
    want = [(doc_id, start, len(ids) // 4, zlib.crc32(ids)) for doc_id, start, ids in expected(docs, tokenizer_path)]
    assert sorted(map(tuple, stored_token_digests(spark, root).collect())) == want
