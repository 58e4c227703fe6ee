"""Aligning the tokens of two tokenizers over a corpus.

Both tokenizers cut the same bytes, a text behind a blank. Wherever tokens of
both end, a group of tokens ends. Tokens whose bytes overlap are linked, and
every pair of ids is counted by the documents that hold it linked.

Most groups are one token of each kind with the same bytes. For those, a table
built from the two vocabularies names the partner of every id, and their counts
lie in one vector as long as the vocabulary. Only the other pairs are counted
one by one and shuffled. Neither tokenizer joins a word to the next, so distinct
words are aligned once per batch.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm.documents import arrow_parts, map_texts, read_table
from farelane.llm.library_words import BLOCK_BYTES, LibraryWords, ids_of, load_tokenizer
from farelane.llm.piece_codec import SPACE, ragged
from farelane.llm.textarrays import Block, SpanHasher, text_blocks
from farelane.session import checkpoint_dir, ship_package

BYTE_TOKENIZER, PIECE_MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: At most so many pairs are looked up in memory, the most frequent ones; the others are joined.
MOST_COMMON = 1 << 20


class Vocabulary:
    """The bytes of every token, one after another."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        return self.data[ragged(self.starts[ids], self.lengths[ids])]


def byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner:
    """The two tokenizers, and the id of B that has the same bytes as each id of A (-1: none)."""

    def __init__(self, a_path: str, b_path: str):
        tokenizer = load_tokenizer(a_path, special_as_text=True)
        byte = byte_of_character()
        names = [tokenizer.id_to_token(i) or "" for i in range(max(tokenizer.get_vocab().values()) + 1)]
        self.a = Vocabulary([bytes(byte[c] for c in n) for n in names])
        library = sentencepiece.SentencePieceProcessor(model_file=b_path)
        pieces = [library.id_to_piece(i) for i in range(library.get_piece_size())]
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError(f"{b_path}: only models whose pieces end with a word are supported")
        self.b = Vocabulary([bytes([int(p[3:5], 16)]) if library.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)])
        # Where two ids of B have the same bytes, the lower one is a byte and the higher one its own piece.
        partner = {token: i for i, token in enumerate(self.b.tokens)}
        self.same = np.array([partner.get(token, -1) for token in self.a.tokens])
        plain = lambda word: "Ġ" + word[1:] if word[1:].isascii() and word[1:].isalpha() else None
        blank = library.piece_to_id(SPACE)
        # The library puts the first blank before a text itself; of a lone blank it would see nothing.
        pieces_of = lambda words: [ids if word != " " else [blank] for word, ids in zip(
            words, library.encode([w[1:] for w in words], num_threads=1), strict=True)]
        self.a_words, self.b_words = LibraryWords(ids_of(tokenizer, plain)), LibraryWords(pieces_of)
        self.a_names, self.b_names = (pa.array(map(str, range(len(v.tokens))), pa.string()) for v in (self.a, self.b))


@lru_cache(maxsize=1)
def load_aligner(a_path: str, b_path: str) -> Aligner:
    """Both tokenizers, read once per Python process."""
    return Aligner(a_path, b_path)


def chunk_starts(block: Block) -> np.ndarray:
    """Where a blank follows a character that neither tokenizer takes for white space, and where texts start.

    After other characters than ASCII and those of two bytes, texts stay in one chunk.
    """
    data = block.data
    wide = np.concatenate([np.zeros(2, np.uint8), data])
    last, before = wide[1:-1], wide[:-2]
    opens = (data == 32) & ((last > 32) & (last < 127) | (last >= 0x80) & (last < 0xC0) & (before >= 0xC3) & (before < 0xE0))
    opens[block.offsets[:-1][np.diff(block.offsets) > 0]] = True
    return np.flatnonzero(opens)


class Chunks(NamedTuple):
    """The distinct chunks of a block, aligned, and the chunks that make up its texts."""

    which: np.ndarray  # the distinct chunk at each place of the texts
    bounds: np.ndarray  # where each text starts among the places
    sound: np.ndarray  # per text: do both tokenizers give back its bytes?
    a_ids: np.ndarray
    b_ids: np.ndarray
    counts: np.ndarray  # per distinct chunk: tokens of A, tokens of B, groups, links
    groups: tuple[np.ndarray, np.ndarray]  # where each group starts in a_ids and in b_ids
    links: np.ndarray  # linked ids, A's in the upper half, in order of the chunks

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum one value per distinct chunk over each sound text."""
        return np.where(self.sound, np.diff(np.append(0, np.cumsum(values[self.which]))[self.bounds]), 0)

    def documents_per_pair(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct linked pairs, and how many sound texts hold each."""
        pairs, link = np.unique(self.links, return_inverse=True)
        size, documents, seen_at = self.counts[3], np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
        begins = np.cumsum(size) - size
        for text in np.flatnonzero(self.sound).tolist():
            own = self.which[self.bounds[text]: self.bounds[text + 1]]
            held = link[ragged(begins[own], size[own])]
            place = np.arange(len(held))
            seen_at[held] = place
            documents[held[seen_at[held] == place]] += 1
        return pairs, documents

    def group_texts(self, aligner: Aligner) -> pa.Array:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        sides = []
        for names, ids, starts in ((aligner.a_names, self.a_ids, self.groups[0]), (aligner.b_names, self.b_ids, self.groups[1])):
            sides.append(_join(names.take(pa.array(ids)), np.append(starts, len(ids)), ","))
        chunks = _join(pc.binary_join_element_wise(*sides, "|"), np.append(0, np.cumsum(self.counts[2])), ";")
        places = np.repeat(self.sound, np.diff(self.bounds))
        sizes = np.where(self.sound, np.diff(self.bounds), 0)
        return _join(chunks.take(pa.array(self.which[places])), np.append(0, np.cumsum(sizes)), ";")


def _join(texts: pa.Array, bounds: np.ndarray, separator: str) -> pa.Array:
    return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(bounds, pa.int64()), texts), separator)


def align_block(aligner: Aligner, block: Block) -> Chunks:
    """Align the distinct chunks of texts that start with a blank."""
    starts = chunk_starts(block)
    bounds, ends = np.searchsorted(starts, block.offsets), np.append(starts[1:], len(block.data))
    hashes, first, which = np.unique(SpanHasher(block.data)(starts, ends), return_index=True, return_inverse=True)
    starts, ends = starts[first], ends[first]
    lengths, size, sound, tokens = ends - starts, len(hashes), np.ones(len(hashes), bool), []
    for vocabulary, words in ((aligner.a, aligner.a_words), (aligner.b, aligner.b_words)):
        ids, counts = words.ids(hashes, block.data, starts, ends)
        chunk = np.repeat(np.arange(size), counts)
        right_size = np.bincount(chunk, vocabulary.lengths[ids], size) == lengths
        differs = vocabulary.spell(ids[right_size[chunk]]) != block.data[ragged(starts[right_size], lengths[right_size])]
        sound &= right_size
        sound[np.repeat(np.flatnonzero(right_size), lengths[right_size])[differs]] = False
        tokens.append((ids, chunk))
    (a_ids, a_chunk), (b_ids, b_chunk) = ((ids[sound[chunk]], chunk[sound[chunk]]) for ids, chunk in tokens)

    # Sound chunks one after another: here both tokenizers cut the same bytes.
    a_sizes, b_sizes = aligner.a.lengths[a_ids], aligner.b.lengths[b_ids]
    a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
    shared = np.intersect1d(a_ends, b_ends, assume_unique=True)
    groups = tuple(np.append(0, np.searchsorted(e, shared, "right"))[:-1] for e in (a_ends, b_ends))
    from_b = np.searchsorted(b_ends, a_ends - a_sizes, "right")
    n_links = np.searchsorted(b_ends - b_sizes, a_ends, "left") - from_b
    links = np.repeat(a_ids.astype(np.int64), n_links) << 32 | b_ids[ragged(from_b, n_links)]
    counts = np.stack([np.bincount(c, minlength=size) for c in (a_chunk, b_chunk, a_chunk[groups[0]], np.repeat(a_chunk, n_links))])
    unsound = np.append(0, np.cumsum(~sound[which]))[bounds]
    return Chunks(which, bounds, np.diff(unsound) == 0, a_ids, b_ids, counts, groups, links)


def align_texts(aligner: Aligner, texts: pa.Array) -> Iterator[Chunks]:
    """Align a text column block by block; null and empty texts have no tokens."""
    texts = texts.fill_null("")
    texts = pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, pc.binary_join_element_wise(" ", texts, ""))
    return (align_block(aligner, block) for block in text_blocks(texts, BLOCK_BYTES))


def count_linked_pairs(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """One row per pair of linked ids: pair (A's id in the upper half), a_id and documents, the number that hold it linked.

    Repeated rows count once each.
    """
    ship_package(docs.sparkSession)

    def rows(pairs: np.ndarray, documents: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(documents)], names=["pair", "documents"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = load_aligner(a_path, b_path)
        same_bytes = np.zeros(len(aligner.same), np.int64)
        for batch in arrow_parts(batches):
            for chunks in align_texts(aligner, batch.column(0)):
                pairs, documents = chunks.documents_per_pair()
                a_ids = pairs >> 32
                alike = aligner.same[a_ids] == pairs & 0xFFFFFFFF
                same_bytes[a_ids[alike]] += documents[alike]
                yield rows(pairs[~alike], documents[~alike])
        met = np.flatnonzero(same_bytes)
        yield rows(met << 32 | aligner.same[met], same_bytes[met])

    counted = docs.select("text").mapInArrow(run, "pair bigint, documents bigint").groupBy("pair").agg(F.sum("documents").alias("documents"))
    return counted.withColumn("a_id", F.shiftright("pair", 32))


def token_groups(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Each document's groups as text: ids of A, ``|``, ids of B, with ``;`` between groups."""
    def groups(texts: pa.Array) -> dict[str, pa.Array]:
        aligner = load_aligner(a_path, b_path)
        return {"groups": pa.chunked_array([c.group_texts(aligner) for c in align_texts(aligner, texts)], pa.string()).combine_chunks()}

    ship_package(docs.sparkSession)
    return map_texts(docs, groups, "groups string")


def align_documents(docs: DataFrame, a_path: str, b_path: str, most_common: int = MOST_COMMON) -> DataFrame:
    """How the tokens of A and B line up in each document, and how usual its links are in the corpus.

    Columns: doc_id, n_a, n_b (tokens), n_groups, n_links, n_best (links whose
    pair is in as many documents as any pair of its A id), count_sum (documents
    per pair, summed over the links) and groups_sha256 (digest of the text that
    ``token_groups`` gives). A text that is null or empty, or whose bytes one of
    the tokenizers changes, has zeros and an empty digest. Repeated rows count
    once each. Only ``doc_id`` and ``text`` are read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_dir(spark)
    counted = count_linked_pairs(docs, a_path, b_path).checkpoint()
    best = counted.groupBy("a_id").agg(F.max("documents").alias("best"))
    # The lowest limit that leaves few enough pairs above it; pairs up to the limit are in so few documents that none is a hot key.
    limits = [0, *(1 << b for b in range(62))]
    above = counted.agg(*(F.count_if(F.col("documents") > limit) for limit in limits)).first()
    limit = next(limit for limit, n in zip(limits, above, strict=True) if n <= most_common)
    common = counted.where(F.col("documents") > limit).select("pair", "documents").orderBy("pair").toArrow()
    best_rows = best.orderBy("a_id").toArrow()
    looked_up = spark.sparkContext.broadcast(tuple(
        table.column(i).to_numpy() for table in (common, best_rows) for i in (0, 1)))

    def describe(texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        aligner, (pairs, documents, a_ids, most) = load_aligner(a_path, b_path), looked_up.value
        sums, digests, rare, rare_counts = [np.zeros((6, 0), np.int64)], [], [], [np.zeros(0, np.int64)]
        for chunks in align_texts(aligner, texts):
            at = np.minimum(np.searchsorted(pairs, chunks.links), max(len(pairs) - 1, 0))
            known = pairs[at] == chunks.links if len(pairs) else np.zeros(len(chunks.links), bool)
            count = np.where(known, documents[at], 0) if len(pairs) else np.zeros(len(chunks.links), np.int64)
            is_best = known & (count == most[np.searchsorted(a_ids, chunks.links >> 32)])
            edges = np.append(0, np.cumsum(chunks.counts[3]))
            per_chunk = lambda values: np.diff(np.append(0, np.cumsum(values))[edges])
            sums.append(np.stack([chunks.per_text(v) for v in (*chunks.counts, per_chunk(is_best), per_chunk(count))]))
            digests += [hashlib.sha256(bytes(g.as_buffer())).hexdigest() if n else "" for g, n in zip(chunks.group_texts(aligner), sums[-1][0])]
            left = per_chunk(~known)
            places = chunks.which[np.repeat(chunks.sound, np.diff(chunks.bounds))]
            rare.append(chunks.links[~known][ragged((np.cumsum(left) - left)[places], left[places])])
            rare_counts.append(chunks.per_text(left))
        names = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
        bounds = np.append(0, np.cumsum(np.concatenate(rare_counts))).astype(np.int32)
        rare = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(rare) if rare else np.zeros(0, np.int64)))
        return dict(zip(names, np.concatenate(sums, axis=1), strict=True)) | {"groups_sha256": pa.array(digests, pa.string()), "rare": rare}

    columns = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string, rare array<bigint>"
    found = map_texts(docs, describe, columns).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    links = found.select("row", F.explode("rare").alias("pair"))
    others = counted.where(F.col("documents") <= limit).join(best, "a_id").select("pair", "documents", (F.col("documents") == F.col("best")).alias("is_best"))
    late = links.join(others, "pair").groupBy("row").agg(F.count_if("is_best").alias("late_best"), F.sum("documents").alias("late_sum"))
    plus = lambda name, late: (F.col(name) + F.coalesce(late, F.lit(0))).alias(name)
    return found.join(late, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", "n_links", plus("n_best", "late_best"),
                                                  plus("count_sum", "late_sum"), "groups_sha256")


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alignment of a byte-level and a piece vocabulary over all documents."""
    a_path, b_path = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_TOKENIZER, PIECE_MODEL))
    return align_documents(read_table(spark, data_dir, "documents"), a_path, b_path)
