"""Counts over whole texts that quality decisions are based on."""

from __future__ import annotations

import numpy as np

from farelane.llm.textarrays import IS_SPACE, Block, SpanHasher, mix, per_text, repeated, spans, windows, words

REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"


def _marked(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


IS_SYMBOL = _marked(SYMBOLS)
#: The first byte of each UTF-8 character.
IS_CHARACTER = (np.arange(256) & 0xC0) != 0x80


def basic_counts(block: Block) -> dict[str, np.ndarray]:
    """Per text: words, characters in words, symbols, repeated lines and repeated words.

    ``n_dup_lines`` counts lines that hold a word and equal an earlier line of
    the text. ``n_repeat_words`` counts the words covered by five-word windows
    that occur at least twice in the text, the first occurrence included.
    """
    starts, ends, text = words(block)
    n = block.n_texts
    hasher = SpanHasher(block.data)
    at, hashes = windows(hasher(starts, ends), text, REPEAT_WINDOW)
    again = at[repeated(mix(hashes ^ (text[at].astype(np.uint64) << np.uint64(40))))]
    covered = np.zeros(len(starts) + REPEAT_WINDOW, bool)
    for step in range(REPEAT_WINDOW):
        covered[again + step] = True
    # Lines are runs of bytes between line feeds; keep those in which a word starts.
    line_start, line_end, line_text = spans(block, block.data != 10)
    has_word = np.searchsorted(starts, line_end) > np.searchsorted(starts, line_start)
    line_start, line_end, line_text = line_start[has_word], line_end[has_word], line_text[has_word]
    lines = mix(hasher(line_start, line_end) ^ (line_text.astype(np.uint64) << np.uint64(40)))
    first = np.zeros(len(lines), bool)
    first[np.unique(lines, return_index=True)[1]] = True
    return {
        "n_words": np.bincount(text, minlength=n),
        "word_chars": per_text(block, IS_CHARACTER[block.data] & ~IS_SPACE[block.data]),
        "n_symbols": per_text(block, IS_SYMBOL[block.data]),
        "n_dup_lines": np.bincount(line_text[~first], minlength=n),
        "n_repeat_words": np.bincount(text[covered[: len(text)]], minlength=n),
    }
