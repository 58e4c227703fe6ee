"""Each corpus operator against a plain Python version, an exact round trip or held-out rows; all texts are made up."""

import glob
import gzip
import hashlib
import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from farelane.llm import (embedding_duplicates, language_id, near_duplicates, piece_codec, quality_classifier, quality_rules,
                          source_mixing, token_counts, toxicity, warc)
from farelane.llm.components import connected_components, joined_components

DOC_SCHEMA = "doc_id long, text string, lang string, source string, score string"
WORDS = "river stone light over under winter garden letter music window silver morning the of and to".split()


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed", "ing"]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    base = [sentence(rng, 60) for _ in range(12)]
    texts = list(base)
    for text in base[:6]:
        for _ in range(4):
            own = text.split()
            for at in rng.sample(range(60), rng.choice([1, 2, 4, 8])):
                own[at] = "new"
            texts.append(" ".join(own))
    texts += [base[0], base[0].upper(), "", None, " \n\t", "word", "Word", "two words", "a b\na b\na b\n\na b c d e f a b c d e f",
              "é ü x | $5 #a", "x" * 300_000, " ".join(["long"] * 30_000)]
    return [(i, t, "en" if i % 3 else None, ["a", "b", None][i % 3], "own column") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOC_SCHEMA)


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_all_pairs(docs, rows, size):
    sets, group = {i: shingles(t, size) for i, t, *_ in rows}, {i: i for i, *_ in rows}
    links = [(a, b) for a, b in itertools.combinations(sets, 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in rows:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.find_near_duplicates(docs, size).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_components_take_further_links(spark):
    first, more = (spark.createDataFrame(rows, "a bigint, b bigint") for rows in ([(1, 2), (4, 3), (8, 9)], [(2, 4), (6, 5), (7, 4), (3, 4)]))
    found = joined_components(connected_components(first, "a", "b"), more, "a", "b").collect()
    assert sorted(map(tuple, found)) == [(1, 1), (2, 1), (3, 1), (4, 1), (5, 5), (6, 5), (7, 1), (8, 8), (9, 8)]


def test_near_duplicates_stage_keeps_one_row_of_each_group(spark, docs, rows):
    repeated = docs.union(docs.where("doc_id < 3"))
    kept = near_duplicates.keep_one_of_each_group(spark, repeated, "")
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.select("doc_id").collect()]
    assert len(ids) == len(set(ids)) and 0 in ids and 36 not in ids


def test_quality_counts_equal_plain_python(docs, rows):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        counts, covered, seen, again = Counter(runs), set(), set(), 0
        for i, run in enumerate(runs):
            covered.update(range(i, i + 5) if counts[run] > 1 else ())
        for line in filter(str.strip, (text or "").split("\n")):
            again += line in seen
            seen.add(line)
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(covered)

    found = quality_rules.judge_documents(docs, np.zeros(1 << quality_rules.BUCKET_BITS)).collect()
    for r in found:
        expected = plain(rows[r.doc_id][1])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0]) and r.kept == (not r.base_failed)


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up documents: clean sentences, lines of symbols (low quality), and sentences with an invented insult."""
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(600):
        kind, text = i % 3, sentence(rng, rng.randint(15, 60))
        if kind == 1:
            text = " ".join(f"{w}$$$ |" for w in text.upper().split())
        if kind == 2:
            text = text.replace(" ", f" zorblax{rng.choice(['', 'en', 'ish'])} ", 1)
        rows.append((i, text, ["en", "xx"][kind == 1], "s", ""))
        labels.append((i, int(kind != 1), int(kind == 2)))
    return spark.createDataFrame(rows, DOC_SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_models_predict_held_out_rows(labelled):
    docs, labels = labelled
    truth = {r.doc_id: r for r in labels.collect()}
    scores = quality_classifier.score_documents(docs, quality_classifier.fit_classifier(docs, labels)).where("held_out").collect()
    assert scores and all(r.predicted == truth[r.doc_id].quality for r in scores)
    scores = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).where("held_out").collect()
    assert scores and all(r.predicted == truth[r.doc_id].toxic for r in scores)
    found = language_id.identify_languages(docs, language_id.fit_languages(docs)).where("held_out").collect()
    assert found and all((r.lang_pred == "xx") == (truth[r.doc_id].quality == 0) for r in found)
    rules = quality_rules.judge_documents(docs, quality_rules.fit_ratios(docs, labels)).collect()
    assert all(r.kept == bool(truth[r.doc_id].quality) for r in rules if not r.base_failed)


@pytest.mark.parametrize("n_labels", [0, 1, 5])
def test_quality_rules_keep_clean_texts_with_few_labels(labelled, n_labels):
    docs, labels = labelled
    few = labels.where("quality = 1").orderBy("doc_id").limit(n_labels)
    found = quality_rules.judge_documents(docs.where("lang = 'en'"), quality_rules.fit_ratios(docs, few)).collect()
    assert found and all(r.kept for r in found if not r.base_failed)


def test_quality_rules_count_all_trusted_texts(spark, monkeypatch):
    n = 20_500
    docs = spark.range(n).select(F.col("id").alias("doc_id"), F.lit("abc").alias("text"))
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    monkeypatch.setattr(quality_rules, "log_ratios", lambda corpus, trusted: (corpus.sum(), trusted.sum()))
    assert quality_rules.fit_ratios(docs, labels.union(labels.limit(10))) == (n, n)


def test_models_take_odd_and_empty_tables(spark, docs, labelled):
    _, labels = labelled
    for table in (docs, docs.limit(0)):
        n = table.count()
        assert quality_classifier.score_documents(table, quality_classifier.fit_classifier(table, labels.limit(0))).count() == n
        assert toxicity.score_toxicity(table, toxicity.fit_toxicity(table, labels.limit(0))).count() == n
        found = language_id.identify_languages(table, language_id.fit_languages(table)).collect()
        assert len(found) == n and all(r.lang_pred == "und" and r.score == 0 for r in found if r.doc_id in (38, 39, 40))
        documents = source_mixing.sized_documents(table)
        assert source_mixing.with_copies(documents, source_mixing.mix_sources(documents)[0]).count() == near_duplicates.find_near_duplicates(table).count() == n


def test_stems_are_learned_beside_a_much_copied_text(spark):
    """All words are made up: one long toxic text is copied often, and a few short ones share an invented insult."""
    rng = random.Random(9)
    copied = " ".join("".join(rng.choices("bcdfghjklm", k=11)) for _ in range(320))
    rows = [(1, copied)] * 5 + [(1, f"{sentence(rng, 8)} zorblax")] * 3 + [(0, sentence(rng, 40)) for _ in range(20)]
    labelled = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, label int, text string")
    found = [toxicity.learn_stems(labelled), *(toxicity.learn_stems(labelled, at_once) for at_once in (1, 2))]
    for stems in found:
        assert {k: v.tolist() for k, v in stems.items()} == {k: v.tolist() for k, v in found[0].items()}
        weights = toxicity.text_weights(pa.array(["zorblax", copied, sentence(rng, 40)]), stems)
        assert sum(map(len, stems.values())) == 2 and weights[0] > 0 and weights[1] > 0 and weights[2] == 0


def test_grammar_weighs_context():
    table = toxicity.grammar()

    def worth(*symbols):
        state, total = 0, 0.0
        for symbol in symbols:
            total, state = total + table.weight[state, symbol], table.after[state, symbol]
        return total

    t = toxicity
    assert worth(t.TARGET, t.INSULT) > worth(t.INSULT) > worth(t.NEGATION, t.INSULT) > worth(t.REPORT, t.NEGATION, t.INSULT) > 0
    assert worth(t.THREAT) == worth(t.TARGET) == worth(t.EVERYDAY) == 0 < worth(t.OBJECT, t.THREAT) == worth(t.THREAT, t.TARGET)
    assert worth(t.TARGET, t.THREAT) == worth(t.THREAT, t.OTHER, t.TARGET) == worth(t.TARGET, t.OTHER, t.EVERYDAY) == 0
    assert worth(t.TARGET, t.EVERYDAY) == worth(t.TARGET, t.IS, t.OTHER, t.EVERYDAY) == worth(t.CALLED, t.OTHER, t.EVERYDAY) == 1


def test_sentences_are_judged_in_context(spark, labelled):
    """The sentences are made up. The first of each pair is toxic, the second uses the same word otherwise."""
    pairs = [("you idiot", "She said he is not an idiot."), ("You are garbage.", "The garbage truck comes on Monday."),
             ("I will beat you", "You can beat the eggs."), ("Ich werde dich umbringen", "I will not kill you."),
             ("He is an idiot.", "He wrote that you are an idiot."), ("You're such a clown!", "The clown bowed. You laughed.")]
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(text for pair in pairs for text in pair)], "doc_id long, text string")
    for labels in (labelled[1], labelled[1].limit(0)):
        found = toxicity.score_toxicity(docs, toxicity.fit_toxicity(labelled[0], labels)).collect()
        assert {r.doc_id: r.predicted for r in found} == {i: 1 - i % 2 for i in range(2 * len(pairs))}


def test_mix_meets_targets_and_repeats(spark, tmp_path):
    rng = random.Random(5)
    rows = [(i, sentence(rng, rng.randint(0, 50)), None, rng.choice(["a", "b", "c", "d", None]), "") for i in range(500)]
    docs = spark.createDataFrame(rows, DOC_SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    mixed = source_mixing.document_source_mix(spark, str(tmp_path)).toPandas().set_index("doc_id").sort_index()
    assert len(mixed) == len(rows) and (mixed.taken <= 2 * mixed["size"]).all()
    repeated = Counter(r.doc_id for r in source_mixing.repeat_by_mix(spark, docs.repartition(7), "").collect())
    assert all(mixed.taken[i] == mixed["size"][i] * repeated[i] for i in mixed.index)
    by = mixed.assign(source=[row[3] for row in rows]).groupby("source", dropna=False).agg(
        size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert (abs(by.taken - by.target) <= 2).all()
    # Sharing out again and again by weight, in plain Python.
    weights, limit, targets = dict(zip(by.index, [5, 2, 1, 5, 2], strict=True)), 2 * by["size"], {}
    left = 1.5 * by["size"].sum()
    while True:
        share = {s: left * w / sum(weights.values()) for s, w in weights.items()}
        full = [s for s in share if share[s] > limit[s]]
        if not full:
            targets |= share
            break
        for s in full:
            targets[s] = limit[s]
            left -= limit[s]
            del weights[s]
    assert np.allclose(by.target, [targets[s] for s in by.index])


def test_overlapping_targets_equal_a_plain_solution(spark):
    rng = random.Random(8)
    rows = [(i, rng.randint(1, 90), ["source=" + rng.choice("abc"), "lang=" + rng.choice(["en", "de"])]) for i in range(400)]
    size, total = {}, sum(n for _, n, _ in rows)
    for _, n, groups in rows:
        size[tuple(groups)] = size.get(tuple(groups), 0) + n
    wanted = {"source=a": 0.6, "source=b": 0.3, "source=c": 0.1, "lang=en": 0.7, "lang=de": 0.3}
    documents = spark.createDataFrame(rows, "doc_id long, size long, groups array<string>")
    table = lambda shares: spark.createDataFrame([(k, v * total) for k, v in shares.items()], "name string, target double")
    found = {tuple(r.groups): r.rate for r in source_mixing.balanced_rates(documents, table(wanted)).collect()}
    # The plain solution scales sources and languages in turn until both fit.
    factor = dict.fromkeys(wanted, 1.0)
    for _ in range(500):
        for kind in (0, 1):
            taken = Counter()
            for cell, n in size.items():
                taken[cell[kind]] += n * factor[cell[0]] * factor[cell[1]]
            for name, n in taken.items():
                factor[name] *= wanted[name] * total / n
    assert found == {cell: pytest.approx(factor[cell[0]] * factor[cell[1]], rel=1e-6) for cell in size}
    free = {tuple(r.groups): r.rate for r in source_mixing.balanced_rates(documents, table({"source=a": 0.0})).collect()}
    assert free == {cell: float(cell[0] != "source=a") for cell in size}
    with pytest.raises(ValueError):
        source_mixing.balanced_rates(documents, table(wanted | {"lang=de": 0.9}))


def test_stages_take_any_column_name(spark, labelled, tmp_path):
    """Column names hold dots and clash with names that the stages use themselves."""
    docs, labels = labelled
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    named = docs.select("*", *(F.col("doc_id").alias(name) for name in ("meta.url", "mix_note", "size", "copies", "kept", "a`b", "own_1")))
    for stage in (quality_rules.keep_by_rules, quality_classifier.keep_by_classifier, near_duplicates.keep_one_of_each_group,
                  source_mixing.repeat_by_mix):
        found = stage(spark, named, str(tmp_path))
        assert found.schema.names == named.schema.names
        rows = found.collect()
        assert rows and all(set(row[5:]) == {row[0]} for row in rows)
    assert piece_codec.encode_stage(spark, named, "").count() == named.count()


def test_similar_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(8, 16))
    vectors = [(i, (base[i % 8] + rng.normal(size=16) * 0.15).tolist(), i % 3) for i in range(300)]
    vectors += [(300, vectors[0][1], 0), (301, None, 0), (302, [0.0] * 16, 0), (303, [float("nan")] * 16, 0), (304, vectors[0][1], None),
                (305, [1.0], 0), (306, [None] * 16, 0)]
    found = embedding_duplicates.find_similar_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int"))
    units = {i: (np.array(v) / np.linalg.norm(v), label) for i, v, label in vectors[:301]}
    links = {i: {j for j in units if j != i and units[i][1] == units[j][1] and units[i][0] @ units[j][0] >= 0.93} for i in units}
    group = {i: i for i, *_ in vectors}
    for _ in range(20):
        for i in links:
            group[i] = min([group[i], *(group[j] for j in links[i])])
    assert sum(map(len, links.values())) > 100
    assert {r.vec_id: (r.n_links, r.component_id) for r in found.collect()} == {i: (len(links.get(i, ())), group[i]) for i in group}


def test_archives_round_trip_and_salvage(spark, tmp_path):
    page = "<p>" + "same page " * 20
    rows = [(5, "u5", page), (3, "u3", page), (9, None, page), (1, "u\n1", "short"), (2, "u2", "short"), (4, "u4", None), (7, "é", "ü" * 500)]
    folder = str(tmp_path / "warc")
    warc.write_pages(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), folder)
    records = {r.record_id: r for r in warc.read_archives(spark, folder).collect()}
    for i, _, html in rows:
        body, r = (html or "").encode(), records[f"<urn:page:{i}>"]
        assert (r.payload_bytes, r.payload_digest, r.problem) == (len(body), hashlib.sha256(body).hexdigest(), None)
        assert (r.record_type, r.refers_to) == (("revisit", "<urn:page:3>") if i in (5, 9) else ("response", None))
    # Deliberately corrupt one record in the middle, in a compressed and in a plain copy.
    [path] = [p for p in glob.glob(f"{folder}/part-*") if os.path.getsize(p)]
    packed = open(path, "rb").read()
    whole = [r for r in warc.salvage(path)]
    hit = whole[3]["offset"]
    for name, data, at in (("a.gz", packed, hit + 40), ("b.warc", gzip.decompress(packed), len(gzip.decompress(packed[:hit])) + 3)):
        (tmp_path / name).write_bytes(data[:at] + b"\x00\x01\x02\x03" + data[at + 4:])
        found = list(warc.salvage(str(tmp_path / name)))
        assert [r["record_id"] for r in found if "problem" not in r] == [r["record_id"] for r in whole if r is not whole[3]]
        assert len([r for r in found if "problem" in r]) == 1 and sum(r["length"] for r in found) >= len(data) - 20 * (len(rows) + 1)


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_token_counts_across_blocks(spark, tmp_path, block):
    lengths = [[3, 0, 7, 1, 12], [5], [0, 0]]
    for i, own in enumerate(lengths):
        tokens = [t for n in own for t in [*range(1, n + 1), 99]] + ([1, 2] if i == 1 else [])
        (tmp_path / f"{i}.bin").write_bytes(np.array(tokens, "<u2").tobytes())
    found = token_counts.count_document_tokens(spark, str(tmp_path), 99, block_tokens=block).collect()
    assert sorted((r.path[-5], r.document, r.n_tokens, r.closed) for r in found) == sorted(
        [(str(i), d, n, True) for i, own in enumerate(lengths) for d, n in enumerate(own)] + [("1", 1, 2, False)])


def test_piece_ids_equal_the_library(docs, rows):
    path = piece_codec.default_model()
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    found = {r.doc_id: r.ids for r in piece_codec.encode_documents(docs, path).collect()}
    assert found == {i: library.encode(t or "") for i, t, *_ in rows}
    for r in piece_codec.digest_encodings(docs, path).collect():
        ids = library.encode(rows[r.doc_id][1] or "")
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest() and r.n_tokens == len(ids)
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
