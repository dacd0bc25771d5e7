"""Helpers for tokenizer files in the JSON format of the ``tokenizers`` library."""

import os
import string
from collections.abc import Callable
from itertools import cycle
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from boutbook.llm.batches import (
    EncodedWords,
    lengths_to_bounds,
    concat_ranges,
    split_words,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"
MAX_FILE_BYTES = 64 * 2**20
# A plain word consists of LATIN_LETTERS, optionally followed by TRAILING_PUNCTUATION.
LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
LOWERCASE_LETTERS = "".join(filter(str.islower, LATIN_LETTERS))
TRAILING_PUNCTUATION = ".,;:!?"


def broadcast_tokenizer_definition(spark: SparkSession, path: str | None) -> Broadcast:
    """Broadcast a tokenizer file's contents, defaulting to the word-level one in $TOKENIZER_DIR."""
    file = (
        Path(path)
        if path
        else Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_TOKENIZER_FILE)
    )
    if file.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(
            f"{file} has over {MAX_FILE_BYTES} bytes, too many for a tokenizer"
        )
    return spark.sparkContext.broadcast(file.read_text("utf-8"))


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer from its JSON definition, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _ignores_whitespace(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer treats whitespace only as a word separator."""
    expected_ids = _ids(tokenizer, "a", "b", ".", ".")
    return all(
        _ids(tokenizer, f"{ws}a{ws}b{ws}{ws}.{ws}.{ws}") == expected_ids
        for ws in string.whitespace
    )


def build_lowercase_tokenizer(tokenizer: Tokenizer) -> Tokenizer | None:
    """Build a faster tokenizer for space-separated words made of ``LOWERCASE_LETTERS``.

    Return None if whitespace is significant, or if such words need normalization or could match a
    special token.
    """
    special_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    if not _ignores_whitespace(tokenizer) or not all(
        token.strip(LATIN_LETTERS + " ") for token in special_tokens
    ):
        return None
    minimal_tokenizer = Tokenizer(tokenizer.model)
    minimal_tokenizer.pre_tokenizer = tokenizer.pre_tokenizer
    probe = " ".join([LOWERCASE_LETTERS, *LOWERCASE_LETTERS])
    return (
        minimal_tokenizer
        if _ids(minimal_tokenizer, probe) == _ids(tokenizer, probe)
        else None
    )


def make_text_splitter(tokenizer: Tokenizer) -> Callable[[pa.Array], EncodedWords]:
    """Return a function that splits texts into chunks that can be tokenized independently.

    The more the tokenizer ignores, the fewer distinct chunks there are to process. Chunks are whole
    texts, unmodified words, or lowercased words with trailing punctuation split off.
    """
    if not _ignores_whitespace(tokenizer):
        return lambda texts: EncodedWords(
            texts, np.arange(len(texts)), np.arange(len(texts) + 1)
        )
    can_normalize = all(
        _ids(tokenizer, letter + punctuation)
        == _ids(tokenizer, letter.lower(), punctuation)
        for letter, punctuation in zip(LATIN_LETTERS, cycle(TRAILING_PUNCTUATION))
    )
    special_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    if can_normalize and all(
        token.strip(LATIN_LETTERS + TRAILING_PUNCTUATION) for token in special_tokens
    ):
        return _split_and_lowercase
    return split_words


def _ids(tokenizer: Tokenizer, *texts: str) -> list[int]:
    return [
        token_id
        for text in texts
        for token_id in tokenizer.encode(text, add_special_tokens=False).ids
    ]


def _split_and_lowercase(texts: pa.Array) -> EncodedWords:
    """Split texts into words, lowercasing plain words and splitting off their trailing punctuation.

    Other words are left unchanged, since normalization or special tokens may be case-sensitive.
    """
    words = split_words(texts)
    stems = pc.ascii_rtrim(words.vocabulary, TRAILING_PUNCTUATION)
    suffixes = pc.utf8_ltrim(words.vocabulary, LATIN_LETTERS)
    is_plain = pc.equal(pc.ascii_rtrim(suffixes, TRAILING_PUNCTUATION), "")
    normalized = pc.binary_join_element_wise(
        pc.utf8_lower(stems), suffixes, pa.scalar(" ", texts.type)
    )
    parts = split_words(pc.if_else(is_plain, normalized, words.vocabulary))
    counts = np.diff(parts.bounds)
    codes = parts.codes[concat_ranges(parts.bounds[words.codes], counts[words.codes])]
    return EncodedWords(
        parts.vocabulary, codes, lengths_to_bounds(words.totals(counts))
    )
