"""Count BPE tokens without materializing them, as each word's symbol count minus its merges."""

import json
import re
from collections.abc import Callable
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from boutbook.llm.batches import apply_text_kernel
from boutbook.llm.vocabulary import (
    broadcast_tokenizer_definition,
    make_text_splitter,
    load_tokenizer,
)
from boutbook.schemas import LONG, record

# Limits for the per-task token count cache: number of words, and characters per word.
MAX_CACHED_WORDS = 500_000
MAX_CACHED_WORD_LENGTH = 64


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add ``n_tokens``, the number of byte-pair encoding (BPE) tokens in the full text.

    No BOS or EOS token is added, and a special token within a text counts as one. Null or empty
    text has zero tokens. Other columns and duplicate rows pass through, and nothing is shuffled.
    """
    definition = broadcast_tokenizer_definition(docs.sparkSession, tokenizer_path)
    _validate_plain_bpe(json.loads(definition.value))
    counts = apply_text_kernel(
        lambda: TokenCounter(definition.value), record(n_tokens=LONG)
    )
    return docs.withColumn("n_tokens", counts["n_tokens"])


def _validate_plain_bpe(config: dict) -> None:
    model = config["model"]
    options = "dropout unk_token continuing_subword_prefix byte_fallback ignore_merges".split()
    unsupported = [option for option in options if model.get(option)]
    for option in ("single_word", "lstrip", "rstrip"):
        unsupported += {option for token in config["added_tokens"] if token[option]}
    if config["normalizer"] and any(
        token["normalized"] for token in config["added_tokens"]
    ):
        unsupported.append("normalized")
    if model["type"] != "BPE" or unsupported:
        raise ValueError(
            f"only plain byte-pair merging is counted, not {model['type']} {unsupported}"
        )


class BytePairMerger:
    """Applies a BPE model's merge rules to one word at a time in O(n log n)."""

    def __init__(self, model: dict) -> None:
        self._symbols = vocab = model["vocab"]
        self._word_end = model.get("end_of_word_suffix") or ""
        # Sentinel symbol that terminates every word and never merges.
        self._edge = max(vocab.values()) + 1
        self._ranks: list[dict[int, int]] = [{} for _ in range(self._edge + 1)]
        self._results = []
        for rank, rule in enumerate(model["merges"]):
            left, right = rule.split(" ") if isinstance(rule, str) else rule
            self._ranks[vocab[left]][vocab[right]] = rank
            self._results.append(vocab[left + right])

    def count(self, word: str) -> int:
        """Return the number of symbols left in the word after all merges are applied."""
        symbol_ids = map(self._symbols.get, [*word[:-1], word[-1:] + self._word_end])
        symbols = [symbol for symbol in symbol_ids if symbol is not None]
        return len(symbols) - self._merges([*symbols, self._edge])

    def _merges(self, symbols: list[int]) -> int:
        """Repeatedly merge the lowest-ranked pair, leftmost first, and return the merge count.

        ``prev_pos`` and ``next_pos`` form a doubly linked list of the remaining symbols. A heap
        entry is stale once the rank of the pair starting at its position has changed.
        """
        ranks, merged_ids = self._ranks, self._results
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols)))
        pair_ranks = [ranks[left].get(right) for left, right in pairwise(symbols)]
        heap = [(rank, pos) for pos, rank in enumerate(pair_ranks) if rank is not None]
        heapify(heap)
        n_merges = 0
        while heap:
            rank, pos = heappop(heap)
            if pair_ranks[pos] != rank:
                continue
            n_merges += 1
            merged = symbols[pos] = merged_ids[rank]
            left, removed = prev_pos[pos], next_pos[pos]
            right = next_pos[pos] = next_pos[removed]
            prev_pos[right], pair_ranks[removed] = pos, None
            rank = pair_ranks[pos] = ranks[merged].get(symbols[right])
            if rank is not None:
                heappush(heap, (rank, pos))
            if left >= 0:
                rank = pair_ranks[left] = ranks[symbols[left]].get(merged)
                if rank is not None:
                    heappush(heap, (rank, left))
        return n_merges


class TokenCounter:
    """Pre-tokenizes texts with the tokenizer's own rules and caches the token count per word."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        tokenizer = load_tokenizer(definition)
        self._cut = make_text_splitter(tokenizer)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._special = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )
        self._words = _BoundedCache(BytePairMerger(config["model"]).count)
        self._chunks = _BoundedCache(self._count_chunk)

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        chunks = self._cut(texts)
        counts = np.fromiter(map(self._chunks.__getitem__, chunks.distinct()), np.int64)
        return [chunks.totals(counts)]

    def _count_chunk(self, chunk: str) -> int:
        parts = self._special.split(chunk)
        count = len(parts) - 1
        for part in filter(None, parts):
            text = self._normalizer.normalize_str(part) if self._normalizer else part
            for word, _ in (
                self._splitter.pre_tokenize_str(text) if self._splitter else [(text, 0)]
            ):
                count += self._words[word]
        return count


class _BoundedCache(dict):
    """Memoizes a function's results for short strings, evicting all entries when full."""

    def __init__(self, compute: Callable[[str], int]) -> None:
        self._compute = compute

    def __missing__(self, text: str) -> int:
        count = self._compute(text)
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        if len(text) <= MAX_CACHED_WORD_LENGTH:
            self[text] = count
        return count
