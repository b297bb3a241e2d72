"""Byte-level BPE encoding and decoding of full texts using a tokenization automaton."""

import json
import os
import re
import sys
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers.pre_tokenizers import ByteLevel

from riskloom.llm.execution import make_chunked_udf, limit_arrow_batches
from riskloom.llm.texts import as_lists, list_offsets, lengths_to_offsets
from riskloom.llm.token_automaton import TokenAutomaton

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# The byte-level format's pre-tokenization regex, and the bytes that it maps to themselves.
PRETOKENIZE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{digit}+| ?[^\s{letter}{digit}]+|\s+(?!\S)|\s+"
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

WORD_CACHE_SIZE = 300_000
MAX_CACHED_WORD_LENGTH = 48


class _WordTokenCache(dict):
    """Bounded per-task cache mapping recently seen words to their packed token ids."""

    def __init__(self, automaton: TokenAutomaton):
        self.automaton = automaton

    def __missing__(self, word: str) -> bytes:
        packed = array("i", self.automaton.path(word.encode())).tobytes()
        if len(self) >= WORD_CACHE_SIZE:
            self.clear()
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            self[word] = packed
        return packed


class Encoder:
    """Splits texts on special tokens, pre-tokenizes, and encodes each word with the automaton."""

    def __init__(self, automaton: TokenAutomaton, special_tokens: dict[str, int]):
        self.paths = _WordTokenCache(automaton)
        self.specials = {
            text: array("i", [token_id]).tobytes()
            for text, token_id in special_tokens.items()
        }
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self.special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self.split = regex.compile(
            PRETOKENIZE_PATTERN.format(letter=r"\p{L}", digit=r"\p{N}")
        )
        self.cautious_split = self.split
        self.too_new = re.compile(r"\A(?!)")
        if unsupported := _unsupported_unicode_ranges():
            char_classes = {
                "letter": rf"[\p{{L}}--[{unsupported}]]",
                "digit": rf"[\p{{N}}--[{unsupported}]]",
            }
            self.cautious_split = regex.compile(
                PRETOKENIZE_PATTERN.format(**char_classes), regex.VERSION1
            )
            self.too_new = re.compile(
                f"[{unsupported[0]}-{unsupported[-1]}](?<=[{unsupported}])"
            )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        raw_texts = (
            texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
        )
        packed = [self._encode(text.decode(errors="replace")) for text in raw_texts]
        token_ids = np.frombuffer(b"".join(packed), np.int32)
        return as_lists(
            lengths_to_offsets(
                [len(buffer) // token_ids.itemsize for buffer in packed]
            ),
            token_ids,
        )

    def _encode(self, text: str) -> bytes:
        has_unsupported_chars = not text.isascii() and self.too_new.search(text)
        pretokenize = (
            self.cautious_split if has_unsupported_chars else self.split
        ).findall
        parts = self.special.split(text)
        parts[::2] = [
            b"".join(map(self.paths.__getitem__, pretokenize(part)))
            for part in parts[::2]
        ]
        parts[1::2] = [self.specials[part] for part in parts[1::2]]
        return b"".join(parts)


def _unsupported_unicode_ranges() -> str:
    """Return regex ranges of letters and digits newer than the Unicode tables in ``tokenizers``."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    candidates = re.sub(r"\w+", "", "".join(regex.findall(r"[\p{L}\p{N}]+", all_chars)))
    pretokenizer = ByteLevel(add_prefix_space=False)
    unsupported = {
        ord(char)
        for char in candidates
        if len(pretokenizer.pre_tokenize_str(f"!{char}")) == 1
    }
    starts = sorted(
        codepoint for codepoint in unsupported if codepoint - 1 not in unsupported
    )
    ends = sorted(
        codepoint for codepoint in unsupported if codepoint + 1 not in unsupported
    )
    return "".join(f"{chr(start)}-{chr(end)}" for start, end in zip(starts, ends))


class Decoder:
    """Maps token ids to their byte sequences and decodes the result as UTF-8."""

    def __init__(self, token_bytes: list[bytes]):
        self.labels = pa.array([*token_bytes, b""], pa.binary())

    def __call__(self, token_lists: pa.Array) -> pa.Array:
        ids = token_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self.labels) - 1
        token_bytes = self.labels.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        joined = pc.binary_join(as_lists(list_offsets(token_lists), token_bytes), b"")
        texts = [
            text.decode(errors="replace")
            for text in joined.to_numpy(zero_copy_only=False)
        ]
        return pa.array(texts, pa.string())


class ByteTokenizer:
    """A compiled byte-level BPE tokenizer. Its size depends only on the vocabulary."""

    def __init__(self, path: str | Path | None = None):
        """Load a ``tokenizers`` JSON file, by default the byte BPE file in ``$TOKENIZER_DIR``."""
        path = Path(path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER_FILE)
        config = json.loads(path.read_text(encoding="utf-8"))
        _validate_byte_level_bpe(config)
        vocabulary = config["model"]["vocab"]
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

        unprintable_bytes = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
        unicode_to_byte = dict(enumerate(unprintable_bytes, start=256))
        token_bytes = {
            token_id: text.translate(unicode_to_byte).encode("latin-1")
            for text, token_id in vocabulary.items()
            if text not in special_tokens
        }
        token_bytes |= {
            token_id: text.encode() for text, token_id in special_tokens.items()
        }
        token_bytes = [
            token_bytes.get(token_id, b"") for token_id in range(max(token_bytes) + 1)
        ]

        merge_pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        merges = [
            (vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merge_pairs
        ]
        self.encode = Encoder(TokenAutomaton(token_bytes, merges), special_tokens)
        self.decode = Decoder(token_bytes)


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pretokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pretokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pretokenizer["add_prefix_space"]
        or not pretokenizer.get("use_regex", True)
        or any(map(model.get, model_options))
        or any(any(map(token.get, token_options)) for token in config["added_tokens"])
    ):
        raise ValueError("only plain byte-level BPE without a normaliser is supported")


def encode_texts(docs: DataFrame, tokenizer: ByteTokenizer) -> DataFrame:
    """Encode ``text`` into a ``token_ids`` column. Null or empty texts produce no tokens.

    Special token strings map to their ids. No extra tokens, truncation or padding are applied.
    """
    limit_arrow_batches(docs.sparkSession)
    return docs.withColumn(
        "token_ids", make_chunked_udf(tokenizer.encode, "array<int>")("text")
    )


def decode_tokens(df: DataFrame, tokenizer: ByteTokenizer) -> DataFrame:
    """Decode ``token_ids``, including special tokens, into a ``decoded`` column.

    A null array decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8
    bytes are replaced with U+FFFD.
    """
    limit_arrow_batches(df.sparkSession)
    return df.withColumn(
        "decoded", make_chunked_udf(tokenizer.decode, "string")("token_ids")
    )


def encode_and_decode(docs: DataFrame, tokenizer: ByteTokenizer) -> DataFrame:
    """Encode and decode in a single UDF, using one Python worker per task instead of two.

    Also adds ``packed_ids``, the ids as little-endian 32-bit integers, for training shards.
    """
    column_types = {
        "token_ids": "array<int>",
        "packed_ids": "binary",
        "decoded": "string",
    }
    encode = tokenizer.encode
    decode = tokenizer.decode

    def round_trip(texts: pa.Array) -> pa.StructArray:
        token_lists = encode(texts)
        token_ids = token_lists.flatten().to_numpy().astype("<u4")
        packed = [
            ids.tobytes()
            for ids in np.split(token_ids, list_offsets(token_lists))[1:-1]
        ]
        columns = [token_lists, pa.array(packed, pa.binary()), decode(token_lists)]
        return pa.StructArray.from_arrays(columns, list(column_types))

    limit_arrow_batches(docs.sparkSession)
    fields = ", ".join(
        f"{name}: {data_type}" for name, data_type in column_types.items()
    )
    encoded_df = docs.withColumn(
        "token_ids", make_chunked_udf(round_trip, f"struct<{fields}>")("text")
    )
    return encoded_df.withColumns(
        {name: col("token_ids")[name] for name in column_types}
    )
