"""Packing against the tokenizers library and a plain dynamic programme; all texts are made up."""

import itertools
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farelane.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
ODD = [None, "", " \n", "One. Two! Three?", "don't I'll WE'VE", "<|endoftext|> <|ENDOFTEXT|> end.", "éa ́ café", "a.b,c;d 3.14 ...", "ΑΣ ΣΑ",
       "word" * 3000, "Sentence number one is here. " * 900, "no stop at all " * 2000, "日本語。テキスト", "x y　z"]


@pytest.fixture(scope="module")
def pieces(spark):
    rng = random.Random(5)
    texts = ODD + [" ".join(rng.choice(["the", "River", "stone.", "light,", "42"]) for _ in range(rng.randint(0, 400))) for _ in range(150)]
    rows = [(i if i else None, t, "clash") for i, t in enumerate(texts)] + [(3, ODD[3], "repeated row")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset string").coalesce(2)
    return rows, packing.pack_documents(docs, PATH).collect()


def test_every_id_lies_in_one_piece(pieces):
    rows, found = pieces
    library, by_doc = Tokenizer.from_file(PATH), defaultdict(list)
    for p in found:
        by_doc[p.doc_id].append(p)
    for doc_id, text, _ in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        copies = 2 if doc_id == 3 else 1
        own = sorted(by_doc[doc_id], key=lambda p: p.start)
        assert sum(p.length for p in own) == copies * len(ids) and {p.doc_tokens for p in own} == {len(ids)}
        for p in own:
            assert np.frombuffer(p.ids, "<u4").tolist() == ids[p.start: p.start + p.length]


def test_sequences_are_gapless_and_hardly_padded(pieces):
    sequences = defaultdict(list)
    for p in pieces[1]:
        sequences[p.sequence_id].append((p.offset, p.length))
    padded = total = 0
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= packing.LENGTH
        total += end
        padded += packing.LENGTH - end if end & (end - 1) else 0
    assert padded < 0.02 * total


def test_cuts_cost_as_little_as_a_full_search():
    rng = random.Random(2)
    for _ in range(60):
        docs = np.cumsum([0, *(rng.randint(1, 900) for _ in range(12))])
        sentences = np.array(sorted(rng.sample(range(1, int(docs[-1])), 20)))
        places, price = packing.possible_cuts(docs, sentences)
        cuts = packing.choose_cuts(places, price, 1024).tolist()
        price_at = dict(zip(places.tolist(), price.tolist(), strict=True))
        cost = lambda start, end: price_at[end] + (0 if end - start in (256, 512, 1024) else 1024 - (end - start))
        best = {0: 0}
        for end in places[1:].tolist():
            best[end] = min(best[start] + cost(start, end) for start in best if end - start <= 1024)
        assert cuts[0] == 0 and max(np.diff(cuts)) <= 1024
        assert sum(cost(*ends) for ends in itertools.pairwise(cuts)) == best[int(docs[-1])]


def test_rest_is_cut_into_powers_of_two():
    assert packing.split_rest(np.array([0, 4096, 4796]), 4096).tolist() == [0, 4096, 4608, 4736, 4768, 4784, 4792, 4796]
    assert packing.split_rest(np.array([0, 4090]), 4096).tolist() == [0, 4090]


def test_empty_table(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0


def test_checksums(spark):
    docs = spark.createDataFrame([(1, "Made up words.")], "doc_id long, text string")
    row = packing.pack_documents(docs, PATH).select("ids", F.crc32("ids").alias("crc")).first()
    assert row.crc == zlib.crc32(bytes(row.ids))
