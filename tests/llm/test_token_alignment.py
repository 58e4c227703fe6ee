"""Token alignment against a plain version that encodes every text alone; all texts are made up."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from farelane.llm import token_alignment

A_PATH, B_PATH = (os.path.join(os.environ["TOKENIZER_DIR"], n) for n in (token_alignment.BYTE_TOKENIZER, token_alignment.PIECE_MODEL))
ODD = ["", None, " ", "  ", "a ", "a  b", "é ü", "ab▁c d", "x  　y", "aaa aaaa aaaaaa", "<|endoftext|> hi", "</s> <unk>", "tab\t x\n\n y", "日本語 テキスト",
       "don't I'll", "🙂 🙂🙂", "́ a", "naïve café au lait", "1234 3.14", "Привет мир", "a\r\n b", "same text", "same text", "x" * 3000]
PARTS = ["a", "b", " ", "  ", "é", "\n", "'s", "1", "!", "ß", "я", "語", " ", "▁", "ing", "the", "🙂", "​"]


def tokens(ids, spell):
    out, at = [], 0
    for i in ids:
        out.append((at, at + len(spell(i)), i))
        at += len(spell(i))
    return out


def align(text, a_library, b_library):
    """Tokens, groups and links of one text, or None where it has no tokens."""
    byte = token_alignment.byte_of_character()
    a_bytes = lambda i: bytes(byte[c] for c in a_library.id_to_token(i))
    b_bytes = lambda i: bytes([int(b_library.id_to_piece(i)[3:5], 16)]) if b_library.is_byte(i) else b_library.id_to_piece(i).replace("▁", " ").encode()
    if not text:
        return None
    a, b = tokens(a_library.encode(" " + text, add_special_tokens=False).ids, a_bytes), tokens(b_library.encode(text), b_bytes)
    if any(b"".join(spell(t[2]) for t in side) != (" " + text).encode() for side, spell in ((a, a_bytes), (b, b_bytes))):
        return None
    begin, groups, links = 0, [], []
    for end in sorted({t[1] for t in a} & {t[1] for t in b}):
        left, right = ([t for t in side if begin <= t[0] and t[1] <= end] for side in (a, b))
        groups.append("|".join(",".join(str(t[2]) for t in side) for side in (left, right)))
        links += [(x[2], y[2]) for x in left for y in right if x[0] < y[1] and y[0] < x[1]]
        begin = end
    return len(a), len(b), groups, links


@pytest.mark.parametrize("most_common", [1 << 20, 50, 0])
def test_alignment_equals_plain_version(spark, most_common):
    rng = random.Random(3)
    texts = ODD + ["".join(rng.choice(PARTS) for _ in range(rng.randint(1, 14))) for _ in range(300)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    a_library, b_library = Tokenizer.from_file(A_PATH), sentencepiece.SentencePieceProcessor(model_file=B_PATH)
    a_library.encode_special_tokens = True
    plain = [align(t, a_library, b_library) for t in texts]
    count, best = Counter(pair for p in plain if p for pair in set(p[3])), defaultdict(int)
    for pair, n in count.items():
        best[pair[0]] = max(best[pair[0]], n)
    expected = [(i, 0, 0, 0, 0, 0, 0, "") if p is None else (
        i, p[0], p[1], len(p[2]), len(p[3]), sum(count[x] == best[x[0]] for x in p[3]), sum(count[x] for x in p[3]),
        hashlib.sha256(";".join(p[2]).encode()).hexdigest()) for i, p in enumerate(plain)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pair string").repartition(3)
    found = token_alignment.align_documents(docs, A_PATH, B_PATH, most_common).collect()
    assert sorted(map(tuple, found)) == expected


def test_groups_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "hello"), (None, None)], "doc_id long, text string")
    groups = {r.doc_id: r.groups for r in token_alignment.token_groups(docs, A_PATH, B_PATH).collect()}
    assert groups[None] == "" and groups[1].count("|") >= 1
    assert token_alignment.align_documents(docs.limit(0), A_PATH, B_PATH).count() == 0
