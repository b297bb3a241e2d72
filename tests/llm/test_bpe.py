"""Test that BPE encoding and decoding match the tokenizers library."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from riskloom.llm.bpe import (
    DEFAULT_TOKENIZER_FILE,
    ByteTokenizer,
    decode_tokens,
    encode_and_decode,
    encode_texts,
)
from riskloom.session import create_small_dataframe
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, random_text
from tests.support import collect_rows

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def tokenizer():
    return ByteTokenizer()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(TOKENIZER_DIR / DEFAULT_TOKENIZER_FILE))


def step_by_step(docs, tokenizer):
    return decode_tokens(encode_texts(docs, tokenizer), tokenizer)


@pytest.mark.parametrize("round_trip", [step_by_step, encode_and_decode])
def test_round_trip_matches_library_ids_and_preserves_text(
    spark, tokenizer, library, round_trip
):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "I'LL say it's   here,\n\n\tisn't it?  1234567 ٣½ \x85\x1f᠎﻿ ",
        "<|endoftext|>a <|endoftext|><|endoftext|> <|endoftext",
        "a" * 50_001 + "=" * 999 + " " * 300,
        random_text(random.Random(6), 50_000, "bb"),
    ]
    docs = documents(spark, ((i % 5 or None, text) for i, text in enumerate(texts)))
    rows = collect_rows(round_trip(docs, tokenizer))
    assert len(rows) == len(texts)
    for row in rows:
        assert (
            row["token_ids"]
            == library.encode(row["text"] or "", add_special_tokens=False).ids
        )
        assert row["decoded"] == (row["text"] or "")


def test_encoding_matches_library_across_vocabulary_and_unicode(tokenizer, library):
    rng = random.Random(7)
    vocab_size = library.get_vocab_size()
    texts = library.decode_batch(
        [[token_id, rng.randrange(vocab_size)] for token_id in range(vocab_size)]
    )
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x110000, 97),
    ]
    texts += [f"{chr(code_point)}'s" for code_point in code_points]
    expected = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == expected


def test_decoding_matches_library_for_invalid_and_unknown_ids(
    spark, tokenizer, library
):
    rng = random.Random(8)
    id_sequences = [[rng.randrange(300) for _ in range(9)] for _ in range(200)] + [
        [],
        [50256, 70000],
    ]
    df = create_small_dataframe(
        spark, zip([*id_sequences, None, [None, -1, 64]]), "token_ids array<int>"
    )
    expected = [*library.decode_batch(id_sequences, skip_special_tokens=False), "", "a"]
    assert [
        row["decoded"] for row in collect_rows(decode_tokens(df, tokenizer))
    ] == expected


@pytest.mark.parametrize("round_trip", [step_by_step, encode_and_decode])
def test_empty_input_returns_no_rows(spark, tokenizer, round_trip):
    assert collect_rows(round_trip(documents(spark, []), tokenizer)) == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteTokenizer(TOKENIZER_DIR / "word_bpe_49k.json")
