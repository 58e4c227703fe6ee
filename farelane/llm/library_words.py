"""Token ids of whole texts from tokenizer libraries, asked once per distinct word.

Where a tokenizer never joins characters across a word's start, a text's ids are
those of its words, one after another. Most words of a corpus repeat, so the
library sees each distinct word of a batch once and known words not at all.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from farelane.llm.piece_codec import KnownWords, ragged


def load_tokenizer(path: str, special_as_text: bool) -> Tokenizer:
    """The tokenizer at ``path``, on one thread, as Spark runs one task per core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = special_as_text
    return tokenizer


#: Larger blocks hold more repeated words.
BLOCK_BYTES = 1 << 22


def ids_of(tokenizer: Tokenizer, as_one_token_run: Callable[[str], str | None]) -> Callable[[list[str]], list[list[int]]]:
    """A function that gives the ids of many words.

    ``as_one_token_run`` says how the tokenizer spells a word that it passes to
    its merge model unsplit, or None for any other word. The former go to the
    model at once, which is three times as fast as the whole tokenizer.
    """
    model = tokenizer.model

    def encode(words: list[str]) -> list[list[int]]:
        spelled = list(map(as_one_token_run, words))
        ids = [None if s is None else [t.id for t in model.tokenize(s)] for s in spelled]
        others = [i for i, s in enumerate(spelled) if s is None]
        for i, encoding in zip(others, tokenizer.encode_batch_fast([words[i] for i in others], add_special_tokens=False), strict=True):
            ids[i] = encoding.ids
        return ids

    return encode


def cut_out(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.StringArray:
    """The texts between ``starts`` and ``ends`` of UTF-8 bytes."""
    lengths = ends - starts
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[ragged(starts, lengths)]))


class RememberedWords(KnownWords):
    """About 100 bytes per word."""

    MOST_WORDS = 2_000_000


class LibraryWords:
    """Ids that ``encode`` gives distinct words, remembered between batches of one process."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]):
        self.encode, self.known = encode, RememberedWords()

    def ids(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words with these distinct, sorted hashes, one after another, and how many each word has."""
        new = np.flatnonzero(self.known.missing(hashes))
        if len(new):
            found = self.encode(cut_out(data, starts[new], ends[new]).to_pylist())
            counts = np.fromiter(map(len, found), np.int64, len(found))
            ids = np.fromiter(chain.from_iterable(found), np.int32, int(counts.sum()))
            self.known.add(hashes[new], ids, np.append(0, np.cumsum(counts)))
        at = np.searchsorted(self.known.hashes, hashes)
        return self.known.ids[ragged(self.known.starts[at], self.known.counts[at])], self.known.counts[at]
