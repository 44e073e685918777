"""Test BPE encoding against tiktoken, and decoding with round trips."""

import base64
import hashlib
import random

import pytest
import tiktoken

from shelfrank.llm import bpe, queries
from shelfrank.sources.literal import literal_table
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    make_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return queries.read_vocabulary()


def tiktoken_encoder(vocabulary: bpe.Vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    options = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **options).encode_ordinary


def assert_round_trip(spark, vocabulary: bpe.Vocabulary, rows: list[tuple]) -> None:
    encode = tiktoken_encoder(vocabulary)
    docs = with_clashing_columns(make_documents(spark, rows))
    actual = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    expected = [
        (doc_id, encode(text or ""), (text or "").encode(), "mine")
        for doc_id, text in rows
    ]
    assert_same_rows(actual.select("doc_id", "token_ids", "decoded", "size"), expected)


def test_encoding_matches_tiktoken_on_edge_cases(spark, vocabulary):
    rng = random.Random(0)
    fragments = [
        *" \t\r\n\x00\x1c\x85\xa0 \u200b\u3000\ufeff'.!_07\xb2\u0663aZ\xdf\u4e2d"
    ]
    fragments += [
        "'s",
        "'LL",
        "'re",
        "  ",
        "the",
        "\xe9",
        "\U0001f45f",
        "<|endoftext|>",
        "aaa",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(1500)]
    texts += [
        char * length for char in "a =0é" for length in (2, 3, 7, 8, 9, 63, 64, 2001)
    ]
    texts.append(make_text(1, 1000).replace(" ", ""))
    assert_round_trip(spark, vocabulary, [*enumerate(texts), *edge_case_rows()])
    assert_round_trip(spark, vocabulary, [(1, None), (2, "")])
    assert_round_trip(spark, vocabulary, [])


def test_encoding_respects_arbitrary_merge_ranks(spark, tmp_path):
    rng = random.Random(1)
    multibyte = {
        "".join(rng.choices("ab", k=rng.randint(2, 6))).encode() for _ in range(40)
    }
    tokens = [
        *rng.sample(sorted(multibyte), len(multibyte)),
        b"xyz",
        *(bytes([n]) for n in range(256)),
    ]
    lines = [
        b"%s %d\n" % (base64.b64encode(token), rank)
        for rank, token in enumerate(tokens)
    ]
    (tmp_path / "ranks").write_bytes(b"".join(lines))
    texts = [
        "xyz",
        "xyzz",
        *("".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(300)),
    ]
    assert_round_trip(
        spark, bpe.Vocabulary.read(tmp_path / "ranks"), list(enumerate(texts))
    )

    (tmp_path / "ranks").write_bytes(b"".join(lines[:-1]))
    with pytest.raises(ValueError, match="each single byte"):
        bpe.Vocabulary.read(tmp_path / "ranks")


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    cases = [([], b""), ([64, 65], b"ab")]
    cases += [(ids, None) for ids in (None, [64, None], [-1], [10**6])]
    df = literal_table(spark, cases, "token_ids array<bigint>, decoded binary")
    assert_same_rows(bpe.decode(df, vocabulary), cases)


def test_sample_corpus_digests_match_tiktoken(spark, vocabulary, small_dir):
    def hash_text(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    encode = tiktoken_encoder(vocabulary)
    rows = collect_rows(
        queries.read_table(spark, small_dir, "documents").select("doc_id", "text")
    )
    expected = [
        (
            doc_id,
            len(ids := encode(text)),
            hash_text(" ".join(map(str, ids))),
            hash_text(text),
        )
        for doc_id, text in rows
    ]
    assert_same_rows(queries.token_round_trip(spark, small_dir), expected)
