"""Toxicity from a weighted pattern grammar over clauses.

Words become symbols: insult, everyday word, threat, someone addressed, negation,
reported speech, or any other word. Small weighted transducers each follow one
thing through a clause (who is addressed, what is threatened, what is negated,
what is someone else's speech) and are composed into one transition table. What
an insult or a threat is worth depends on the state it is met in:

* "you idiot" is worth more than "an idiot";
* "she said he is not an idiot" is worth next to nothing;
* an everyday word insults only someone it is said to: "you are garbage", but
  not "the garbage truck";
* a threat needs someone it is aimed at: "beat you", but not "you beat the eggs".

To the listed insults come word stems that labelled toxic documents use and
clean ones don't.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm.documents import in_fold, labelled_sample, map_texts, read_table
from farelane.llm.textarrays import Block, SpanHasher, mix, spans, text_blocks
from farelane.session import checkpoint_dir, ship_package

FOLDS = 5
MAX_TRAINING_ROWS = 20_000
STEM_BYTES = range(4, 11)
#: A stem is learned if this many toxic documents use it, and at most this share of its documents is clean.
LEAST_DOCUMENTS = 2
MOST_CLEAN = 0.02
#: So many stems are brought to the driver at once; the choice doesn't depend on it.
STEMS_AT_ONCE = 500
THRESHOLD = 0.5

#: A negation reaches this many words; longer runs of words that mean nothing here are cut to this length.
NEGATION_REACH = 4
#: What negation or reported speech leaves of an insult or a threat.
TAKEN_BACK = 0.02
#: Clause weight, from 0 to 1, at which a text may count as toxic at the lowest and at the highest.
LOWEST_LIMIT, HIGHEST_LIMIT = 0.5, 0.9

OTHER, INSULT, EVERYDAY, THREAT, TARGET, OBJECT, CALLED, IS, NEGATION, REPORT = range(10)
WORDS = {
    INSULT: "idiot idiots idiotic moron morons imbecile imbeciles loser losers stupid scum scumbag worthless pathetic bastard bastards "
            "asshole assholes bitch dickhead dumbass retard dummkopf trottel vollidiot arschloch versager crétin imbécile abruti connard "
            "salaud gilipollas estúpido estúpida pendejo",
    EVERYDAY: "trash garbage rubbish clown clowns vermin disgusting dumb fool fools jerk creep freak pig pigs rat rats snake dirt "
              "abschaum müll schwein ordure porc clown basura escoria cerdo tonto tonta",
    THREAT: "kill hurt destroy beat strangle stab shoot töten umbringen verprügeln tuer frapper matar golpear",
    TARGET: "you u yourself du ihr tu vous vosotros usted ustedes tú",
    OBJECT: "dich dir euch te toi os",
    CALLED: "you're youre ur",
    IS: "are r were is bist seid es êtes eres sois son",
    NEGATION: "not never no isn't aren't wasn't don't doesn't didn't won't wouldn't can't couldn't nicht kein keine keinen nie pas jamais nunca",
    REPORT: "said says say wrote writes claimed claims quoted alleged called sagte sagt schrieb behauptete déclaré écrit dit dijo dice escribió",
}
N_SYMBOLS = len(WORDS) + 1

_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256), ord("'")]] = True
_TOP_BIT = np.uint64(1 << 63)
_ENDS_CLAUSE = np.zeros(256, bool)
_ENDS_CLAUSE[list(b".!?;\n")] = True


class Transducer(NamedTuple):
    """``after[state, symbol]`` is the next state, ``weight[state, symbol]`` what reading the symbol is worth."""

    after: np.ndarray
    weight: np.ndarray


def transducer(states: int, moves: dict[tuple[int, int], int], weighs: dict[tuple[int, int], float]) -> Transducer:
    """A transducer that stays where it is and weighs 1, but for the given (state, symbol) pairs."""
    after, weight = np.repeat(np.arange(states)[:, None], N_SYMBOLS, axis=1), np.ones((states, N_SYMBOLS))
    for at, state in moves.items():
        after[at] = state
    for at, value in weighs.items():
        weight[at] = value
    return Transducer(after, weight)


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Run two transducers side by side: states pair up, weights multiply."""
    n = len(second.after)
    return Transducer((first.after[:, None] * n + second.after[None]).reshape(-1, first.after.shape[1]),
                      (first.weight[:, None] * second.weight[None]).reshape(-1, first.weight.shape[1]))


def insults() -> Transducer:
    """Insults count more once someone is addressed; everyday words only right after "you" or anywhere after "you are"."""
    nobody, just_now, called, earlier = range(4)
    moves = {(state, word): just_now for state in range(4) for word in (TARGET, OBJECT)}
    moves |= {(state, CALLED): called for state in range(4)}
    moves |= {(just_now, IS): called, (just_now, OTHER): earlier}
    return transducer(4, moves, {(nobody, EVERYDAY): 0, (earlier, EVERYDAY): 0, **{(s, INSULT): 1.5 for s in (just_now, called, earlier)}})


def threats() -> Transducer:
    """A threat counts if the next word is its target, or if an object form ("dich", "te") came before it."""
    nothing, threat, aimed = range(3)
    moves = {(nothing, THREAT): threat, **{(threat, s): nothing for s in range(N_SYMBOLS) if s != THREAT},
             **{(state, OBJECT): aimed for state in range(3)}}
    silent = {(state, s): 0.0 for state in range(3) for s in range(N_SYMBOLS) if s not in (INSULT, EVERYDAY)}
    return transducer(3, moves, silent | {(threat, TARGET): 1.5, (threat, OBJECT): 1.5, (aimed, THREAT): 1.5})


def negations() -> Transducer:
    """What follows a negation within its reach is taken back."""
    states = range(NEGATION_REACH + 1)
    moves = {(state, s): max(state - 1, 0) for state in states for s in range(N_SYMBOLS)} | {(s, NEGATION): NEGATION_REACH for s in states}
    return transducer(len(states), moves, {(state, s): TAKEN_BACK for state in states[1:] for s in range(N_SYMBOLS)})


def reports() -> Transducer:
    """What follows a reporting word in its clause is someone else's speech."""
    return transducer(2, {(0, REPORT): 1}, {(1, s): TAKEN_BACK for s in range(N_SYMBOLS)})


def grammar() -> Transducer:
    """The composed grammar; its start state is 0."""
    return compose(compose(insults(), threats()), compose(negations(), reports()))


class ToxicityModel(NamedTuple):
    """Hashes of insult stems by length in bytes, and the logistic curve from clause weights to a probability."""

    stems: dict[int, np.ndarray]
    slope: float
    shift: float


def _hash_words(text: str) -> np.ndarray:
    block = next(text_blocks(pa.array([text])))
    starts, ends, _ = spans(block, _IS_LETTER[block.data])
    return np.sort(SpanHasher(block.data, fold_case=True)(starts, ends))


def _among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def clause_weights(block: Block, stems: dict[int, np.ndarray], table: Transducer, listed: dict[int, np.ndarray]) -> np.ndarray:
    """Sum of what the grammar matches in the clauses of each text."""
    starts, ends, text = spans(block, _IS_LETTER[block.data])
    hasher = SpanHasher(block.data, fold_case=True)
    whole, symbol = hasher(starts, ends), np.full(len(starts), OTHER)
    for size, ordered in stems.items():
        long = np.flatnonzero(ends - starts >= size)
        symbol[long[_among(hasher(starts[long], starts[long] + size), ordered)]] = INSULT
    for kind, ordered in listed.items():
        symbol[_among(whole, ordered)] = kind
    used = np.flatnonzero(symbol)
    total = np.zeros(block.n_texts)
    if not len(used):
        return total
    clause = np.cumsum(_ENDS_CLAUSE[block.data])[starts[used]]
    opens = np.concatenate([[True], (clause[1:] != clause[:-1]) | (text[used[1:]] != text[used[:-1]])])
    # Other words between two symbols of a clause are read too, but no more of them than can matter.
    between = np.where(opens, 0, np.minimum(np.diff(used, prepend=-1) - 1, NEGATION_REACH))
    places = np.cumsum(between + 1) - 1
    read_all, text = np.full(places[-1] + 1, OTHER), np.repeat(text[used], between + 1)
    read_all[places] = symbol[used]
    symbol, opens = read_all, places[opens]
    sizes = np.diff(np.append(opens, len(symbol)))
    order = np.argsort(-sizes, kind="stable")
    opens, sizes = opens[order], sizes[order]
    state = np.zeros(len(opens), np.int64)
    for step in range(sizes[0]):
        # All clauses that have a symbol left read it together.
        n = np.searchsorted(-sizes, -step, "left")
        read = symbol[opens[:n] + step]
        np.add.at(total, text[opens[:n]], table.weight[state[:n], read])
        state[:n] = table.after[state[:n], read]
    return total


def text_weights(texts: pa.Array, stems: dict[int, np.ndarray]) -> np.ndarray:
    """Clause weights of each text, brought into the range 0 to 1."""
    table, listed = grammar(), {kind: _hash_words(words) for kind, words in WORDS.items()}
    parts = [clause_weights(block, stems, table, listed) for block in text_blocks(texts)]
    return 1 - np.exp(-3 * np.concatenate(parts)) if parts else np.zeros(0)


def _stem_sets(block: Block) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each stem length: hashes of the distinct stems of each text, and their texts; listed words have none."""
    starts, ends, text = spans(block, _IS_LETTER[block.data])
    hasher = SpanHasher(block.data, fold_case=True)
    unlisted = ~_among(hasher(starts, ends), _hash_words(" ".join(WORDS.values())))
    starts, ends, text = starts[unlisted], ends[unlisted], text[unlisted]
    for size in STEM_BYTES:
        long = np.flatnonzero(ends - starts >= size)
        stem, owner = hasher(starts[long], starts[long] + size), text[long]
        once = np.unique(mix(stem ^ owner.astype(np.uint64) << np.uint64(40)), return_index=True)[1]
        yield size, stem[once], owner[once]


def _candidate_stems(labelled: DataFrame) -> DataFrame:
    """Stems that clean documents hardly use: size, stem, and docs, the toxic documents with no listed word that have it.

    Of stems found in the same documents only the first by length is returned, as no other can add anything to it.
    ``stem`` is the hash with its top bit flipped, so that it sorts like the unsigned number.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch.column(0).to_numpy()
            toxic = batch.column(1).to_numpy(zero_copy_only=False) == 1
            unexplained = toxic & (text_weights(batch.column(2), {}) == 0)
            for block in text_blocks(batch.column(2)):
                own = slice(block.first, block.first + block.n_texts)
                for size, stem, owner in _stem_sets(block):
                    distinct, which = np.unique(stem, return_inverse=True)
                    uses = [np.bincount(which, of[own][owner], len(distinct)).astype(np.int64) for of in (toxic, ~toxic)]
                    order = np.argsort(which, kind="stable")
                    order = order[unexplained[own][owner[order]]]
                    bounds = np.searchsorted(which[order], np.arange(len(distinct) + 1)).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(distinct), size)), pa.array((distinct ^ _TOP_BIT).view(np.int64)), *map(pa.array, uses),
                         pa.ListArray.from_arrays(pa.array(bounds), pa.array(row[own][owner[order]]))],
                        names=["size", "stem", "toxic", "clean", "docs"])

    return (labelled.select(F.monotonically_increasing_id().alias("row"), "label", "text")
            .mapInArrow(count, "size bigint, stem bigint, toxic bigint, clean bigint, docs array<bigint>").groupBy("size", "stem")
            .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.sort_array(F.flatten(F.collect_list("docs"))).alias("docs"))
            .where((F.size("docs") >= LEAST_DOCUMENTS) & (F.col("clean") <= MOST_CLEAN * F.col("toxic")))
            .groupBy("docs").agg(F.min(F.struct((-F.col("size")).alias("shorter"), "stem")).alias("first"))
            .select((-F.col("first.shorter")).alias("size"), "first.stem", "docs"))


def _without(candidates: DataFrame, explained: np.ndarray) -> DataFrame:
    """The candidates that are still of use once some documents are explained, with their other documents."""
    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch.column(2)
            values, sizes = docs.flatten().to_numpy(), docs.value_lengths().to_numpy()
            left = ~np.isin(values, explained)
            bounds = np.concatenate([[0], np.cumsum(left)])[np.concatenate([[0], np.cumsum(sizes)])].astype(np.int32)
            docs = pa.ListArray.from_arrays(pa.array(bounds), pa.array(values[left]))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), docs], names=["size", "stem", "docs"])

    return candidates.mapInArrow(drop, "size bigint, stem bigint, docs array<bigint>").where(F.size("docs") >= LEAST_DOCUMENTS)


def learn_stems(labelled: DataFrame, at_once: int = STEMS_AT_ONCE) -> dict[int, np.ndarray]:
    """The fewest stems that tell toxic documents (label 1) from clean ones (label 0), where no listed word does.

    Candidates are stems that clean documents hardly use. They are picked one by
    one, each time the stem found in most toxic documents that have none yet,
    the longest on ties. So the other words of a much copied document aren't
    taken for insults. The driver sees the ``at_once`` best candidates and picks
    among them for as long as none of the others can be better.
    """
    ship_package(labelled.sparkSession)
    checkpoint_dir(labelled.sparkSession)
    candidates = _candidate_stems(labelled).checkpoint()
    kept: dict[int, list[int]] = {}
    explained = np.zeros(0, np.int64)
    while True:
        best = (_without(candidates, explained).withColumn("uses", F.size("docs"))
                .orderBy(F.desc("uses"), F.desc("size"), "stem").limit(at_once).toPandas())
        if best.empty:
            return {size: np.sort(np.array(own, np.int64).view(np.uint64) ^ _TOP_BIT) for size, own in kept.items()}
        sizes, stems = best["size"].to_numpy(np.int64), best["stem"].to_numpy(np.int64)
        docs, column = np.unique(np.concatenate(best["docs"].to_list()), return_inverse=True)
        uses = np.zeros((len(best), len(docs)), bool)
        uses[np.repeat(np.arange(len(best)), best["uses"]), column] = True
        # Candidates only lose documents, so the others stay behind what the last one here has now.
        others = (int(best["uses"].iloc[-1]), int(sizes[-1]), -int(stems[-1])) if len(best) == at_once else (LEAST_DOCUMENTS,)
        while True:
            gain = uses.sum(1)
            at = int(np.lexsort((stems, -sizes, -gain))[0])
            if (int(gain[at]), int(sizes[at]), -int(stems[at])) < others:
                break
            kept.setdefault(int(sizes[at]), []).append(int(stems[at]))
            explained = np.append(explained, docs[uses[at]])
            docs, uses = docs[~uses[at]], uses[:, ~uses[at]]


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Learn stems and the logistic curve from at most ``max_rows`` labelled documents outside the held-out fold."""
    sample = labelled_sample(labels.where(~in_fold(F.col("doc_id"), FOLDS, 0)), "toxic", max_rows)
    checkpoint_dir(docs.sparkSession)
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").checkpoint()
    stems = learn_stems(labelled)
    rows = map_texts(labelled, lambda texts: {"weight": text_weights(texts, stems)}, "weight double", keep=("label",))
    counts = rows.groupBy("label", F.round("weight", 3).alias("weight")).agg(F.count("*").alias("n")).toPandas()
    x, y, n = counts["weight"].to_numpy(float), counts["label"].to_numpy(float), counts["n"].to_numpy(float)
    # A weak prior around a curve that crosses one half at a single mild match keeps separable labels finite.
    prior, strength = np.array([8.0, -4.0]), np.array([0.05, 0.05])
    curve, inputs = prior.copy(), np.stack([x, np.ones(len(x))], 1)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-inputs @ curve))
        gradient = inputs.T @ (n * (y - chance)) - strength * (curve - prior)
        curve = curve + np.linalg.solve((inputs * (n * chance * (1 - chance))[:, None]).T @ inputs + np.diag(strength), gradient)
    # The curve may not cross one half where only what was taken back counts, nor above a plain insult.
    slope = max(float(curve[0]), 1.0)
    return ToxicityModel(stems, slope, -slope * float(np.clip(-curve[1] / slope, LOWEST_LIMIT, HIGHEST_LIMIT)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Toxicity of every document by its whole text, from 0 to 1.

    Null and empty texts match nothing and get the lowest score. Only ``doc_id``
    and ``text`` are read.
    """
    def score(texts: pa.Array) -> dict[str, np.ndarray]:
        return {"score": 1 / (1 + np.exp(-(model.slope * text_weights(texts, model.stems) + model.shift)))}

    return map_texts(docs, score, "score double").select(
        "doc_id", in_fold(F.col("doc_id"), FOLDS, 0).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, fit_toxicity(docs, read_table(spark, data_dir, "labels")))
