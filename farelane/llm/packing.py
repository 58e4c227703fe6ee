"""Packing token ids into training sequences of bounded length, in the order of the documents.

All documents of a batch form one stream of ids. A sequence is a window of that
stream, so documents stay in order and every id lies in exactly one sequence.
Windows may end where a document or a sentence ends. Dynamic programming picks
the ends that cost least: padding costs one per missing id, and an end inside a
document has a price of its own. The cheapest start for each end is the front of
a monotone queue, so the work grows in proportion to the number of ends.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm.documents import arrow_parts, read_table
from farelane.llm.library_words import BLOCK_BYTES, LibraryWords, ids_of, load_tokenizer
from farelane.llm.piece_codec import ragged
from farelane.llm.textarrays import Block, SpanHasher, text_blocks, words
from farelane.session import ship_package

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
LENGTH = 4096
#: Price of ending a sequence inside a document, in padded ids: after a sentence, and elsewhere.
SENTENCE_CUT, FORCED_CUT = 16, 64
#: A sentence longer than this may also be cut inside, each time after so many ids.
LONGEST_SENTENCE = 256
PIECE_SCHEMA = ("start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")


IS_LETTER, IS_STOP = np.zeros(256, bool), np.zeros(256, bool)
IS_LETTER[[*range(65, 91), *range(97, 123)]] = True
IS_STOP[list(b",.;:!?")] = True


def chunks(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words as ``words`` finds them, with a stop after a letter taken as a word of its own, so that more words are equal."""
    starts, ends, _ = words(block)
    stops = np.flatnonzero(IS_STOP[block.data[1:]] & IS_LETTER[block.data[:-1]]) + 1
    stops = stops[~np.isin(stops, starts)]
    starts, ends = np.sort(np.concatenate([starts, stops])), np.sort(np.concatenate([ends, stops]))
    return starts, ends, np.searchsorted(block.offsets, starts, "right") - 1


class Encoder:
    """Ids of whole texts by the tokenizer at ``path``, which must drop white space, and which ids end a sentence."""

    def __init__(self, path: str):
        tokenizer = load_tokenizer(path, special_as_text=False)
        self.words = LibraryWords(ids_of(tokenizer, lambda w: w.lower() if w.isascii() and w.isalpha() else None))
        self.ends_sentence = np.zeros(max(tokenizer.get_vocab().values()) + 1, bool)
        self.ends_sentence[[i for t, i in tokenizer.get_vocab().items() if t.endswith("</w>") and set(t[:-4]) & set(".!?")]] = True

    def __call__(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by ``end_id``, and where each text starts; null counts as empty."""
        parts, lengths = [], []
        for block in text_blocks(texts, BLOCK_BYTES):
            starts, ends, text = chunks(block)
            hashes, first, which = np.unique(SpanHasher(block.data)(starts, ends), return_index=True, return_inverse=True)
            ids, counts = self.words.ids(hashes, block.data, starts[first], ends[first])
            begins, sizes = (np.cumsum(counts) - counts)[which], counts[which]
            total = np.bincount(text, sizes, block.n_texts).astype(np.int64)
            # One place more per text, for the id that ends it.
            out = np.full(int(total.sum()) + block.n_texts, end_id, np.uint32)
            last = np.cumsum(total + 1) - 1
            inside = np.ones(len(out), bool)
            inside[last] = False
            out[inside] = ids[ragged(begins, sizes)]
            parts.append(out)
            lengths.append(total + 1)
        if not parts:
            return np.zeros(0, np.uint32), np.zeros(1, np.int64)
        return np.concatenate(parts), np.append(0, np.cumsum(np.concatenate(lengths)))


@lru_cache(maxsize=2)
def load_encoder(path: str) -> Encoder:
    """The encoder for the tokenizer at ``path``, read once per Python process."""
    return Encoder(path)


def possible_cuts(docs: np.ndarray, sentences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where a sequence may end, with their prices; no two are further apart than ``LONGEST_SENTENCE``.

    ``docs`` holds the starts of all documents and the end of the last one,
    ``sentences`` the places after which a sentence ends.
    """
    places = np.union1d(docs, sentences)
    extra = (np.diff(places) - 1) // LONGEST_SENTENCE
    forced = np.repeat(places[:-1], extra) + (ragged(np.zeros(len(extra), np.int64), extra) + 1) * LONGEST_SENTENCE
    places = np.union1d(places, forced)
    price = np.full(len(places), SENTENCE_CUT)
    price[np.searchsorted(places, forced)] = FORCED_CUT
    price[np.searchsorted(places, docs)] = 0
    return places, price


def choose_cuts(places: np.ndarray, price: np.ndarray, length: int) -> np.ndarray:
    """The cheapest way to cut a stream into sequences of at most ``length`` ids; both ends are among the cuts.

    A sequence of fewer ids is padded to ``length``, unless their number is a
    power of two. ``places`` ascend from 0, at most ``length`` apart.
    """
    exact: dict[int, list[int]] = {}
    size = length // 2
    while size >= LONGEST_SENTENCE:
        from_place = np.searchsorted(places, places - size)
        for end in np.flatnonzero((places >= size) & (places[from_place] == places - size)).tolist():
            exact.setdefault(end, []).append(int(from_place[end]))
        size //= 2
    at, prices = places.tolist(), price.tolist()
    cost, came_from, queue = [0] * len(at), [0] * len(at), deque([0])
    # A window from i to j costs cost[i] + length - (at[j] - at[i]), so starts compare by cost[i] + at[i] whatever the end.
    rank = [0] * len(at)
    for j in range(1, len(at)):
        end = at[j]
        while at[queue[0]] < end - length:
            queue.popleft()
        start = queue[0]
        best = rank[start] + length - end
        for i in exact.get(j, ()):
            if cost[i] < best:
                best, start = cost[i], i
        cost[j], came_from[j] = best + prices[j], start
        rank[j] = cost[j] + end
        while queue and rank[queue[-1]] >= rank[j]:
            queue.pop()
        queue.append(j)
    cuts, j = [], len(at) - 1
    while j:
        cuts.append(at[j])
        j = came_from[j]
    return np.array([0, *reversed(cuts)], np.int64)


def split_rest(cuts: np.ndarray, length: int) -> np.ndarray:
    """Cut the last sequence, which nothing follows that could fill it, into powers of two if that is cheaper than padding."""
    if len(cuts) < 2:
        return cuts
    rest = int(cuts[-1] - cuts[-2])
    powers = [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]
    return np.append(cuts[:-1], cuts[-2] + np.cumsum(powers)) if (len(powers) - 1) * FORCED_CUT < length - rest else cuts


def pack_ids(ids: np.ndarray, docs: np.ndarray, ends_sentence: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Pieces of documents with the sequence and place where each lies; sequences count from 0."""
    cuts = split_rest(choose_cuts(*possible_cuts(docs, np.flatnonzero(ends_sentence[ids]) + 1), length), length)
    bounds = np.union1d(docs, cuts)
    begins, sizes = bounds[:-1], np.diff(bounds)
    doc, sequence = (np.searchsorted(edges, begins, "right") - 1 for edges in (docs, cuts))
    return {"doc": doc, "start": begins - docs[doc], "length": sizes, "begins": begins, "doc_tokens": np.diff(docs)[doc],
            "sequence": sequence, "offset": begins - cuts[sequence]}


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """One row per piece: doc_id, start, length, ids, doc_tokens, sequence_id and offset.

    ``ids`` are little-endian unsigned 32-bit numbers. A document is its text's
    ids and ``end_id``; a null or empty text is ``end_id`` alone. Repeated rows
    are packed once each. An empty table gives no rows. Only ``doc_id`` and
    ``text`` are read. Texts are encoded and packed where they are read, in the
    order of the table, so nothing is shuffled. As with
    ``monotonically_increasing_id``, sequence numbers have gaps and depend on
    how the table is split into tasks: write the result before using it twice.
    """
    ship_package(docs.sparkSession)
    sent = docs.select("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, next_sequence = load_encoder(tokenizer_path), TaskContext.get().partitionId() << 33
        for batch in arrow_parts(batches):
            ids, starts = encoder(batch.column(1), end_id)
            piece = pack_ids(ids, starts, encoder.ends_sentence, length)
            offsets = np.append(piece["begins"], len(ids)).astype(np.int64) * 4
            raw = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(piece["doc"])), pa.array(piece["start"]), pa.array(piece["length"]), raw.cast(pa.binary()),
                 pa.array(piece["doc_tokens"]), pa.array(piece["sequence"] + next_sequence), pa.array(piece["offset"])],
                names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            next_sequence += int(piece["sequence"][-1]) + 1

    return sent.mapInArrow(run, f"doc_id {sent.schema['doc_id'].dataType.simpleString()}, {PIECE_SCHEMA}")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 4096 ids, with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
