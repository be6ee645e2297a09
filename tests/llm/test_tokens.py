"""Token counts, ids and packing against the tokenizer libraries."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starweave.llm.byte_bpe import ByteEncoder, read_ranks, token_bytes, token_ids
from starweave.llm.packing import OpenSequences, text_encoder, pack, token_pieces
from starweave.llm.pretokens import SPLIT_PATTERN, WordCache
from starweave.llm.token_counts import token_count

JSON = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")

pytestmark = pytest.mark.skipif(not os.path.exists(JSON), reason="TOKENIZER_DIR has no vocabulary")


def odd_texts() -> list[str | None]:
    """Invented texts with the cases that splitting and merging may get wrong."""
    rng = random.Random(1)
    signs = " \n\t'stabcé12.!<|>😀　​\x85\xa0՘"
    mixed = ["".join(rng.choice(signs) for _ in range(rng.randint(1, 40))) for _ in range(300)]
    return [None, "", " ", "\n", "  a  b\n\n c ", "don't they'll 'S", "日本語 テスト 👩‍👩‍👧",
            "<|endoftext|>hi<|endoftext|>", "a" * 5000, "ab" * 3000 + "\r\n x", "same", "same", *mixed]


@pytest.fixture(scope="module")
def texts(spark):
    rows = list(enumerate(odd_texts()))
    return spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, ids string")


def test_counts_equal_the_library(texts):
    library = Tokenizer.from_file(JSON)
    for row in texts.select("text", token_count(F.col("text"), JSON).alias("n")).collect():
        assert row.n == len(library.encode(row.text or "", add_special_tokens=False).ids), row.text


def test_ids_equal_the_library_and_decode_to_the_text(texts):
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(RANKS),
                                special_tokens={})
    encoded = texts.select("text", token_ids(F.col("text"), RANKS).alias("ids"))
    for row in encoded.withColumn("decoded", token_bytes(F.col("ids"), RANKS)).collect():
        text = row.text or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text), text
        assert bytes(row.decoded) == text.encode()


def test_each_text_is_encoded_once(texts):
    encoded = texts.select(token_ids(F.col("text"), RANKS).alias("ids"))
    plan = (encoded.select("ids", token_bytes(F.col("ids"), RANKS))
            ._jdf.queryExecution().executedPlan().toString())
    assert plan.count("encode(text") == 1


def test_leftmost_of_equal_pairs_merges_first():
    table = {bytes([b]): b for b in range(256)} | {b"aa": 256, b"aaa": 257}
    assert ByteEncoder(table).encode_piece(b"aaaaa").tolist() == [256, 257]


def test_word_cache_forgets_but_stays_right():
    cache = WordCache(len, limit=3)
    words = ["a", "bb", "ccc", "dddd", "a", "eeeee", "bb", "x" * 100] * 3
    assert list(cache.of(words)) == list(map(len, words))
    assert len(cache) + len(cache.older) <= 6


def test_pieces_hold_all_ids(texts):
    library = Tokenizer.from_file(JSON)
    for row in texts.select("text", token_pieces(F.col("text"), JSON, 2, 16).alias("pieces")).collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids + [2]
        found = [np.frombuffer(p.ids, "<u4").tolist() for p in row.pieces]
        assert sum(found, []) == ids
        assert [p.start for p in row.pieces] == np.cumsum([0, *map(len, found)])[:-1].tolist()
        assert all(len(f) == 16 for f in found[1:]) and 0 < len(found[0]) <= 16


def test_pieces_of_long_white_space():
    encoder, library = text_encoder(JSON), Tokenizer.from_file(JSON)
    for text in ("a" + " " * 12_000 + "b", " \n\u3000" * 5_000 + "\nend" + "\t" * 10_001, " " * 10_000):
        assert encoder.encode(text) == library.encode(text, add_special_tokens=False).ids
    assert len(encoder.encode("x" + " " * 2_000_000 + "y")) > 2


def test_packed_sequences_have_no_gaps_and_little_waste(spark):
    rng = random.Random(5)
    rows = [(i if i % 50 else None, rng.randint(1, 100), zlib.crc32(b"%d" % i), 7) for i in range(3000)]
    pieces = spark.createDataFrame(rows, "doc_id long, length long, other long, offset long")
    packed = pack(pieces, capacity=100).toPandas()
    assert sorted(packed["other"]) == sorted(r[2] for r in rows)
    for _, group in packed.groupby("sequence_id"):
        group = group.sort_values("offset")
        assert group["offset"].tolist() == [0, *group["length"].cumsum().tolist()[:-1]]
        assert group["length"].sum() <= 100
    assert packed["sequence_id"].nunique() < 1.05 * sum(r[1] for r in rows) / 100


def test_pack_of_nothing(spark):
    assert pack(spark.createDataFrame([], "doc_id long, length long")).count() == 0


def test_fullest_sequence_closes_first():
    sequences = OpenSequences(capacity=10, most=2)
    assert [sequences.place(n) for n in (9, 8, 7)] == [(0, 0), (1, 0), (2, 0)]
    # The first, with one place left, has closed.
    assert [sequences.place(n) for n in (1, 3)] == [(1, 8), (2, 7)]
