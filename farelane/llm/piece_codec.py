"""Encoding and decoding with SentencePiece models whose pieces come from merges.

A text's characters are its first symbols. An agenda holds all neighbouring
symbols whose union is a piece; the pair with the best score is merged, the
leftmost on ties, until none is left. No piece continues past the start of a
word, so every word can be merged alone. The distinct words of an Arrow batch
are merged together, one merge per word at a time, with array operations; words
of unusual length get an agenda of their own. Each distinct word's ids are then
compared with those of the ``sentencepiece`` library.
"""

from __future__ import annotations

import hashlib
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from farelane.llm.documents import map_texts, read_table
from farelane.llm.textarrays import Block, SpanHasher, text_blocks

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
LONG_WORD = 200
SYMBOLS_AT_ONCE = 1 << 15
SLOT_BITS = 18
_NONE = np.iinfo(np.int64).max


def _slot(keys: np.ndarray) -> np.ndarray:
    return ((keys ^ keys >> 21) * 0x2545F4914F6CDD1D >> (63 - SLOT_BITS)) & ((1 << SLOT_BITS) - 1)


class PieceModel:
    """Pieces of one model file and the table of pairs that can be merged.

    A symbol is a piece's id, or the number of pieces plus the code point for a
    character that is no piece.
    """

    def __init__(self, path: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        size = self.size = self.library.get_piece_size()
        pieces = [self.library.id_to_piece(i) for i in range(size)]
        special = [self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i) for i in range(size)]
        if any(self.library.is_unused(i) for i in range(size)) or any(
                SPACE in p.lstrip(SPACE) for p, s in zip(pieces, special, strict=True) if not s):
            raise ValueError(f"{path}: only merge-type models whose pieces end with a word are supported")
        own = {p: i for i, (p, s) in enumerate(zip(pieces, special, strict=True)) if not s}
        self.of_character = np.arange(0x110000, dtype=np.int64) + size
        for piece, i in own.items():
            if len(piece) == 1:
                self.of_character[ord(piece)] = i
        self.of_character[32] = self.of_character[ord(SPACE)]
        self.of_byte = np.array([self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int64)
        symbol = lambda s: own.get(s, int(self.of_character[ord(s)]) if len(s) == 1 else None)
        best = sorted(own.values(), key=lambda i: -self.library.get_score(i))
        rank = {i: r for r, i in enumerate(best)}
        pairs = {}
        for piece, i in own.items():
            for cut in range(1, len(piece)):
                left, right = symbol(piece[:cut]), symbol(piece[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = (rank[i], i)
        self.keys = np.array(sorted(pairs), np.int64)
        self.ranks, self.merged = np.array([pairs[k] for k in self.keys.tolist()], np.int64).reshape(-1, 2).T.copy()
        self.pairs = pairs
        # Pairs whose slot is taken go to the next table; the third is empty or nearly so.
        self.tables, left_over = [], np.arange(len(self.keys))
        while len(left_over):
            slots = np.zeros(1 << SLOT_BITS, np.int32)
            slots[_slot(self.keys[left_over])] = left_over
            self.tables.append(slots)
            left_over = left_over[slots[_slot(self.keys[left_over])] != left_over]
        self.known = KnownWords()

    def look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Place of each pair in the merge table, or -1."""
        wanted = left << 32 | right
        found = np.full(len(wanted), -1)
        for slots in self.tables:
            at = slots[_slot(wanted)]
            np.copyto(found, at, where=self.keys[at] == wanted)
        return found


@lru_cache(maxsize=2)
def load_model(path: str) -> PieceModel:
    """The model at ``path``, read once per Python process."""
    return PieceModel(path)


def merge_one(model: PieceModel, symbols: list[int]) -> list[int]:
    """Merge the symbols of one word with an agenda of its own (a heap over linked symbols)."""
    after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
    symbols, agenda = list(symbols), []

    def propose(left: int) -> None:
        right = after[left]
        if left >= 0 and right < len(symbols) and (found := model.pairs.get(symbols[left] << 32 | symbols[right])):
            heapq.heappush(agenda, (found[0], left, symbols[left], symbols[right], found[1], right))

    for i in range(len(symbols) - 1):
        propose(i)
    while agenda:
        _, left, a, b, merged, right = heapq.heappop(agenda)
        if symbols[left] != a or symbols[right] != b or after[left] != right:
            continue
        symbols[left], symbols[right] = merged, -1
        after[left] = after[right]
        if after[left] < len(symbols):
            before[after[left]] = left
        if before[left] >= 0:
            propose(before[left])
        propose(left)
    return [s for s in symbols if s >= 0]


def merge_words(model: PieceModel, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge many words at once; ``word`` numbers the word of each symbol, in order."""
    done_symbols, done_words = [], []
    counts = np.bincount(word)
    for w in np.flatnonzero(counts > LONG_WORD):
        a, b = np.searchsorted(word, [w, w + 1])
        done_symbols.append(np.array(merge_one(model, symbols[a:b].tolist()), np.int64))
        done_words.append(np.full(len(done_symbols[-1]), w))
    short = counts[word] <= LONG_WORD if len(word) else np.zeros(0, bool)
    symbols, word = symbols[short], word[short]
    pair = np.full(len(symbols), -1)
    pair[:-1] = np.where(word[1:] == word[:-1], model.look_up(symbols[:-1], symbols[1:]), -1)
    while len(symbols):
        place = np.arange(len(symbols))
        order = np.where(pair >= 0, model.ranks[pair] << 32 | place, _NONE)
        starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
        best = np.minimum.reduceat(order, starts)
        settled = np.repeat(best == _NONE, np.diff(np.append(starts, len(symbols))))
        done_symbols.append(symbols[settled])
        done_words.append(word[settled])
        left = best[best != _NONE] & 0xFFFFFFFF
        symbols[left] = model.merged[pair[left]]
        keep = ~settled
        keep[left + 1] = False
        moved = (np.cumsum(keep) - 1)[left]
        symbols, word, pair = symbols[keep], word[keep], pair[keep]
        for at in (moved, moved[moved > 0] - 1):
            following = np.minimum(at + 1, len(symbols) - 1)
            joined = (at + 1 < len(symbols)) & (word[at] == word[following])
            pair[at] = np.where(joined, model.look_up(symbols[at], symbols[following]), -1)
    if not done_symbols:
        return symbols, word
    symbols, word = np.concatenate(done_symbols), np.concatenate(done_words)
    order = np.argsort(word, kind="stable")
    return symbols[order], word[order]


def characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of UTF-8 bytes, and the byte at which each starts."""
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    wide = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.int64)
    lead = wide[starts]
    points = lead.copy()
    for size, floor, bits in ((2, 0xC0, 0x1F), (3, 0xE0, 0x0F), (4, 0xF0, 0x07)):
        at = np.flatnonzero(lead >= floor)
        value = lead[at] & bits
        for step in range(1, size):
            value = value << 6 | wide[starts[at] + step] & 0x3F
        points[at] = value
    return points, starts


def spell_out(model: PieceModel, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace characters that are no piece by the pieces of their UTF-8 bytes."""
    odd = np.flatnonzero(symbols >= model.size)
    if not len(odd):
        return symbols, word
    spelled = [model.of_byte[list(chr(s).encode())] for s in (symbols[odd] - model.size).tolist()]
    lengths = np.ones(len(symbols), np.int64)
    lengths[odd] = [len(s) for s in spelled]
    out, word = np.repeat(symbols, lengths), np.repeat(word, lengths)
    out[np.repeat(symbols >= model.size, lengths)] = np.concatenate(spelled)
    return out, word


class KnownWords:
    """Ids of the words met so far in this process, forgotten once there are ``MOST_WORDS``."""

    MOST_WORDS = 500_000

    def __init__(self):
        self.hashes, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.starts, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def missing(self, hashes: np.ndarray) -> np.ndarray:
        """Which of the sorted ``hashes`` are new."""
        if len(self.hashes) > self.MOST_WORDS:
            self.__init__()
        if not len(self.hashes):
            return np.ones(len(hashes), bool)
        return self.hashes[np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)] != hashes

    def add(self, hashes: np.ndarray, ids: np.ndarray, bounds: np.ndarray) -> None:
        """Remember the ids of new words, given in order of their hashes."""
        at = np.searchsorted(self.hashes, hashes)
        self.starts = np.insert(self.starts, at, bounds[:-1] + len(self.ids))
        self.counts = np.insert(self.counts, at, np.diff(bounds))
        self.hashes = np.insert(self.hashes, at, hashes)
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Places ``start`` to ``start + count`` of every run, one run after another."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


def encode_words(model: PieceModel, data: np.ndarray, lengths: np.ndarray, check: bool) -> tuple[np.ndarray, np.ndarray]:
    """Ids of distinct words, given as bytes one after another, and where each word's ids start."""
    points, at = characters(data)
    word = np.repeat(np.arange(len(lengths)), lengths)[at]
    parts, begin = [], 0
    while begin < len(at):
        # Few symbols at a time stay in the processor's cache.
        end = int(np.searchsorted(word, word[min(begin + SYMBOLS_AT_ONCE, len(at)) - 1], "right"))
        ids, owner = merge_words(model, model.of_character[points[begin:end]], word[begin:end] - word[begin])
        parts.append((ids, owner + word[begin]))
        begin = end
    ids, owner = spell_out(model, np.concatenate([i for i, _ in parts]), np.concatenate([o for _, o in parts]))
    bounds = np.searchsorted(owner, np.arange(len(lengths) + 1))
    if check:
        # The library puts the first blank before a text itself; a word of one lone blank leaves it nothing to encode.
        texts, cuts = bytes(data).decode(), np.searchsorted(word, np.arange(len(lengths) + 1)).tolist()
        expected = model.library.encode([texts[a + 1: b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)], num_threads=1)
        for alone in np.flatnonzero(lengths == 1).tolist():
            expected[alone] = ids[bounds[alone]: bounds[alone + 1]].tolist()
        if list(map(len, expected)) != np.diff(bounds).tolist() or list(chain.from_iterable(expected)) != ids.tolist():
            raise ValueError("ids differ from those of the sentencepiece library")
    return ids, bounds


def encode_block(model: PieceModel, block: Block, check: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts of a block, one after another, and where each text starts.

    Texts must start with the blank that marks their first word. With ``check``
    a difference from the library's ids raises ``ValueError``.
    """
    if not len(block.data):
        return np.zeros(0, np.int32), np.zeros(block.n_texts + 1, np.int64)
    blank = block.data == 32
    opens = blank.copy()
    opens[1:] &= ~blank[:-1]
    opens[block.offsets[:-1][np.diff(block.offsets) > 0]] = True
    starts = np.flatnonzero(opens)
    ends = np.append(starts[1:], len(block.data))
    hashes, first, which = np.unique(SpanHasher(block.data)(starts, ends), return_index=True, return_inverse=True)
    known = model.known
    new = np.flatnonzero(known.missing(hashes))
    if len(new):
        lengths = (ends - starts)[first[new]]
        known.add(hashes[new], *encode_words(model, block.data[ragged(starts[first[new]], lengths)], lengths, check))
    at = np.searchsorted(known.hashes, hashes)[which]
    counts = known.counts[at]
    return known.ids[ragged(known.starts[at], counts)], np.append(0, np.cumsum(counts))[np.searchsorted(starts, block.offsets)]


def encode_texts(model: PieceModel, texts: pa.Array, check: bool = True) -> Iterator[np.ndarray]:
    """Yield the ids of each text of a column; null and empty texts have none."""
    texts = pc.replace_substring(texts.fill_null(""), SPACE, " ")
    texts = pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, pc.binary_join_element_wise(" ", texts, ""))
    for block in text_blocks(texts):
        ids, bounds = encode_block(model, block, check)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            yield ids[a:b]


def _digests(texts: pa.Array, path: str) -> dict[str, np.ndarray | pa.Array]:
    model = load_model(path)
    numbers = [str(i) for i in range(model.size)]
    counts, ids_digests, text_digests = [], [], []
    for ids in map(np.ndarray.tolist, encode_texts(model, texts)):
        counts.append(len(ids))
        ids_digests.append(hashlib.sha256(",".join([numbers[i] for i in ids]).encode()).hexdigest())
        text_digests.append(hashlib.sha256(model.library.decode(ids).encode()).hexdigest())
    return {"n_tokens": np.array(counts, np.int64), "ids_sha256": pa.array(ids_digests, pa.string()),
            "decoded_sha256": pa.array(text_digests, pa.string())}


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Each document's ids under the model at ``model_path`` (a path every executor can open).

    Null and empty texts have no ids. Only ``doc_id`` and ``text`` are read.
    """
    return map_texts(docs, lambda texts: {"ids": pa.array(list(encode_texts(load_model(model_path), texts)), pa.list_(pa.int32()))},
                     "ids array<int>")


def digest_encodings(docs: DataFrame, model_path: str) -> DataFrame:
    """Each document's number of ids and digests of its ids and of the text they decode to."""
    return map_texts(docs, lambda texts: _digests(texts, model_path), "n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def default_model() -> str:
    """The model file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def document_piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's ids and decoded text."""
    return digest_encodings(read_table(spark, data_dir, "documents"), default_model())


def encode_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' ids, ready for training."""
    return encode_documents(docs, default_model())
