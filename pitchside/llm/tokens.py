"""Fast byte-level BPE token ids for whole columns of text.

Text is cut where the tokenizer's own split always cuts: around the last white
space before a word. Many pieces recur, so a worker keeps their ids and looks
them up by the piece's 64-bit hash. A piece that does not recur is dropped
again, so the table stays small however much text a worker sees.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchside.llm.wordhash import SPACE, TextBlock, blocks

# How the vocabulary splits text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = 1
# The vocabulary's one added token, numbered after all others. It is found before text is split.
ADDED_TOKEN = "<|endoftext|>"
CACHED_TOKENS = 2_000_000

# Bytes after white space that surely begin no further white space: not ASCII
# white space, and not the first byte of a Unicode space.
_WORD_START = ~SPACE
_WORD_START[[0xC2, 0xE1, 0xE2, 0xE3]] = False


def default_vocabulary() -> str:
    """The rank file of the 50k byte-level vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class TokenTable:
    """Token ids of the pieces seen so far; piece 0 is the end-of-text token."""

    def __init__(self, vocabulary: str):
        with open(vocabulary, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks,
                                          special_tokens={ADDED_TOKEN: len(ranks)})
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.rows = np.zeros(0, np.int64)
        self.recurred = np.zeros(0, bool)
        self.starts = np.array([0, 1], np.int64)
        self.ids = np.array([END_OF_TEXT], np.uint32)

    def shrink(self) -> None:
        """Keep only the pieces that came up again since they were added or last kept."""
        rows, keys = self.rows[self.recurred], self.keys[self.recurred]
        sizes = np.diff(self.starts)[rows]
        if sizes.sum() > CACHED_TOKENS // 2:
            self.clear()
            return
        ends = np.cumsum(sizes)
        places = np.repeat(self.starts[rows] - ends + sizes, sizes) + np.arange(sizes.sum())
        self.keys, self.rows, self.recurred = keys, np.arange(1, len(keys) + 1), np.zeros(len(keys), bool)
        self.ids = np.concatenate((self.ids[:1], self.ids[places]))
        self.starts = np.concatenate(([0, 1], 1 + ends))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, an end token after each text, and where each text begins."""
        if len(self.ids) > CACHED_TOKENS:
            self.shrink()
        block = TextBlock(texts)
        starts = _cuts(block)
        ends = np.append(starts[1:], len(block.data))
        distinct, first, which = np.unique(block.hashes(starts, ends), return_index=True, return_inverse=True)
        rows = self._rows(block.data, distinct, starts[first], ends[first])[which]
        closing = np.searchsorted(starts, block.bounds[1:])
        rows = np.insert(rows, closing, 0)
        lengths = np.diff(self.starts)[rows]
        before = np.concatenate(([0], np.cumsum(lengths)))
        ids = self.ids[np.repeat(self.starts[rows] - before[:-1], lengths) + np.arange(before[-1])]
        text_ends = before[closing + np.arange(1, len(closing) + 1)]
        return ids, np.concatenate(([0], text_ends))

    def _rows(self, data: np.ndarray, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Table rows of distinct pieces, encoding those not seen before."""
        at = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), bool)
        if len(self.keys):
            known = self.keys[np.minimum(at, len(self.keys) - 1)] == keys
        self.recurred[at[known]] = True
        new = np.flatnonzero(~known)
        if len(new):
            raw = data.tobytes()
            ids = [self.encoding.encode(raw[a:b].decode("utf-8"), allowed_special="all") for a, b in
                   zip(starts[new].tolist(), ends[new].tolist(), strict=True)]
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            self.keys = np.insert(self.keys, at[new], keys[new])
            self.rows = np.insert(self.rows, at[new], len(self.starts) - 1 + np.arange(len(new)))
            self.recurred = np.insert(self.recurred, at[new], False)
            self.starts = np.concatenate((self.starts, self.starts[-1] + np.cumsum(sizes)))
            self.ids = np.concatenate((self.ids, np.array([i for part in ids for i in part], np.uint32)))
            at = np.searchsorted(self.keys, keys)
        return self.rows[at]


def _cuts(block: TextBlock) -> np.ndarray:
    """Where pieces begin: at each text, before the white space in front of a word, and after a non-space one.

    A text with the added token stays whole: white space before the token is not split as before a word.
    """
    data = block.data
    last = np.flatnonzero(SPACE[data[:-1]] & _WORD_START[data[1:]]) if len(data) else np.zeros(0, np.int64)
    begins = np.zeros(len(data) + 1, bool)
    begins[last] = True
    begins[last[data[last] != 32] + 1] = True
    for found in re.finditer(re.escape(ADDED_TOKEN.encode()), data.tobytes()):
        text = np.searchsorted(block.bounds, found.start(), side="right") - 1
        begins[block.bounds[text]:block.bounds[text + 1]] = False
    begins[block.bounds] = True
    return np.flatnonzero(begins[:-1])


@lru_cache(maxsize=1)
def token_table(vocabulary: str) -> TokenTable:
    """One table per worker process and vocabulary."""
    return TokenTable(vocabulary)


def token_count(text: Column, vocabulary: str) -> Column:
    """Number of tokens of each text, without an end token; 0 for a null text."""
    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        table = token_table(vocabulary)
        sizes = [np.diff(table.encode(texts.slice(start, stop - start))[1]) - 1 for start, stop in blocks(texts)]
        return pa.array(np.concatenate([np.zeros(0, np.int64), *sizes]), pa.int64())

    return count(F.coalesce(text, F.lit("")))
