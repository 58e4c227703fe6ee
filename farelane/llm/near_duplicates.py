"""Near-duplicate documents, found through the coordinates of their MinHash signatures.

A document is the set of its distinct word shingles. Its signature holds, for
each of several hash functions, the lowest hash of the set. Documents are posted
under every coordinate and its value; two documents that are alike meet in many
of these lists.

* Documents with equal sets collapse into one representative first.
* Values that only one document has are skipped: they cannot match.
* Two signatures with at least ``MIN_MATCHES`` equal coordinates share one among
  the ``n - MIN_MATCHES + 1`` rarest of either, so only that prefix is posted.
* In each list all documents are compared with the one whose values are shared
  most, then with one picked by hash. Only documents still apart after that are
  compared with each other, so a large group of near copies costs a number of
  comparisons in proportion to its size.
* A pair becomes a link only if the full shingle sets are similar enough.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm.components import connected_components, joined_components
from farelane.llm.documents import map_texts, plainly_named, read_table
from farelane.llm.textarrays import Block, SpanHasher, mix, text_blocks, windows, words
from farelane.session import checkpoint_dir, work_dir
from farelane.sources.files import remove_folder

COORDINATES = 32
#: A pair at similarity 0.8 has fewer equal coordinates than this about once in 7,000 times, one at 0.85 once in 500,000.
MIN_MATCHES = 17
SIMILAR_PERCENT = 80
#: Changes of a document against its hub are kept up to this many shingles; beyond, full sets are compared.
MOST_CHANGES = 128

_FACTORS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(block: Block, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of each text, one text after another, and where each text starts.

    Words are folded to lower case from A to Z. A text with fewer words than a
    shingle is one shingle as a whole; a text without words has none.
    """
    starts, ends, text = words(block)
    hashes = SpanHasher(block.data, fold_case=True)(starts, ends)
    at, shingles = windows(hashes, text, shingle_words)
    owner = text[at]
    counts = np.bincount(text, minlength=block.n_texts)
    for short in np.flatnonzero((counts > 0) & (counts < shingle_words)):
        own = hashes[np.searchsorted(text, short): np.searchsorted(text, short, "right")]
        place = np.searchsorted(owner, short)
        whole = mix(np.array([sum(int(h) * (2 * i + 3) for i, h in enumerate(own)) % (1 << 64)], np.uint64))
        shingles, owner = np.insert(shingles, place, whole), np.insert(owner, place, short)
    bounds = np.searchsorted(owner, np.arange(block.n_texts + 1))
    parts = [np.unique(shingles[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return (np.concatenate(parts) if parts else shingles), np.cumsum([0, *map(len, parts)])


def _list_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.view(np.int64)))


def _signatures(texts: pa.Array, shingle_words: int) -> dict[str, np.ndarray | pa.Array]:
    sizes, prints, found = [], [], []
    for block in text_blocks(texts):
        sets, bounds = shingle_sets(block, shingle_words)
        size = np.diff(bounds)
        some = bounds[:-1][size > 0]
        lowest = np.zeros((len(some), COORDINATES), np.uint64)
        total = np.zeros((2, block.n_texts), np.uint64)
        if len(some):
            for k, factor in enumerate(_FACTORS):
                lowest[:, k] = mix(np.minimum.reduceat(sets * factor, some) ^ np.uint64(k))
            total[0, size > 0] = np.add.reduceat(sets, some)
            total[1, size > 0] = np.add.reduceat(mix(sets), some)
        sizes.append(size)
        prints.append(total)
        found.append((lowest, size > 0))
    if not sizes:
        return {"n_shingles": np.zeros(0, np.int64), "print_a": np.zeros(0, np.int64), "print_b": np.zeros(0, np.int64),
                "signature": pa.array([], pa.list_(pa.int64()))}
    has = np.concatenate([h for _, h in found])
    prints = np.concatenate(prints, axis=1).view(np.int64)
    return {"n_shingles": np.concatenate(sizes), "print_a": prints[0], "print_b": prints[1],
            "signature": _list_array(np.concatenate([x for x, _ in found]).ravel(),
                                     np.concatenate([[0], np.cumsum(has * COORDINATES)]))}


def _sets_one_by_one(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    for block in text_blocks(texts):
        sets, bounds = shingle_sets(block, shingle_words)
        yield from (sets[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True))


def _compare(batch: pa.RecordBatch, shingle_words: int) -> dict[str, pa.Array]:
    """Compare the whole shingle sets of each pair of texts in ``batch``."""
    both, together, hub_size, lacks, adds = [], [], [], [], []
    for left, right, hub_is_left in zip(_sets_one_by_one(batch["left_text"], shingle_words), _sets_one_by_one(batch["right_text"], shingle_words),
                                        batch["hub_is_left"].to_pylist(), strict=True):
        hub, own = (left, right) if hub_is_left else (right, left)
        missing, added = (np.setdiff1d(x, y, assume_unique=True) for x, y in ((hub, own), (own, hub)))
        both.append(len(hub) - len(missing))
        together.append(len(hub) + len(added))
        hub_size.append(len(hub))
        few = len(missing) + len(added) <= MOST_CHANGES
        lacks.append((missing >> np.uint64(32)).astype(np.uint32).view(np.int32) if few else None)
        adds.append((added >> np.uint64(32)).astype(np.uint32).view(np.int32) if few else None)
    counts = {"both": both, "together": together, "hub_size": hub_size}
    return {name: pa.array(values, pa.int64()) for name, values in counts.items()} | {
        "lacks": pa.array(lacks, pa.list_(pa.int32())), "adds": pa.array(adds, pa.list_(pa.int32()))}


def _shared_values(classes: DataFrame) -> DataFrame:
    """Documents that share enough signature values with others to be similar to one.

    Columns: doc_id, n_shingles, shared (those values, shortened to 32 bits),
    prefix (the rarest of them, under which the document is posted) and heat
    (how many documents use its values in all).
    """
    values = classes.select("doc_id", F.explode("signature").alias("value"))
    common = values.groupBy("value").agg(F.count("*").alias("uses")).where("uses > 1")
    ranked = (values.join(common, "value").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("uses", "value"))).alias("ranked"))
              .where(F.size("ranked") >= MIN_MATCHES))
    return ranked.join(classes.select("doc_id", "n_shingles"), "doc_id").select(
        "doc_id", "n_shingles", F.transform("ranked.value", lambda v: F.shiftright(v, 32).cast("int")).alias("shared"),
        F.slice(F.col("ranked.value"), 1, F.size("ranked") - MIN_MATCHES + 1).alias("prefix"),
        F.aggregate("ranked", F.lit(0).cast("bigint"), lambda total, x: total + x["uses"]).alias("heat"))


def _sizes_fit(a: Column | str, b: Column | str, percent: int) -> Column:
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def _enough_matches(a: str, b: str) -> Column:
    return F.size(F.array_intersect(a, b)) >= MIN_MATCHES


def _hub_pairs(facts: DataFrame, order: Column, percent: int) -> DataFrame:
    """Likely pairs of a document and the hub of one of its lists, the member that comes last by ``order``."""
    postings = facts.select("doc_id", "n_shingles", "heat", F.explode("prefix").alias("value"))
    hubs = (postings.groupBy("value").agg(F.max(F.struct(order.alias("order"), "doc_id", "n_shingles")).alias("hub"), F.count("*").alias("members"))
            .where("members > 1").select("value", F.col("hub.doc_id").alias("hub"), F.col("hub.n_shingles").alias("hub_shingles")))
    pairs = (postings.join(hubs, "value").where("doc_id != hub").where(_sizes_fit("n_shingles", "hub_shingles", percent))
             .groupBy(F.least("doc_id", "hub").alias("left"), F.greatest("doc_id", "hub").alias("right")).agg(F.max("hub").alias("hub")))
    a = facts.select(F.col("doc_id").alias("left"), F.col("shared").alias("left_shared"))
    b = facts.select(F.col("doc_id").alias("right"), F.col("shared").alias("right_shared"))
    return pairs.join(a, "left").join(b, "right").where(_enough_matches("left_shared", "right_shared")).select("left", "right", "hub")


@contextmanager
def _texts_of(docs: DataFrame, ids: DataFrame) -> Iterator[DataFrame]:
    """Whole texts (doc_id, text) of some documents, for all comparisons made in the block.

    They are written once, in buckets of doc_id, so a comparison moves one text
    of each pair to where the other lies. The table is deleted afterwards.
    """
    spark = docs.sparkSession
    folder, name = work_dir(spark, "compared-texts"), f"compared_texts_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    chosen = docs.select("doc_id", "text").repartition(buckets, "doc_id").join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    chosen.write.format("parquet").option("path", folder).bucketBy(buckets, "doc_id").saveAsTable(name)
    try:
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")
        remove_folder(spark, folder)


def _measured(pairs: DataFrame, texts: DataFrame, shingle_words: int) -> DataFrame:
    """Compare the documents of each pair (left, right, hub), where hub is one of the two.

    Adds how many shingles they share (both) and have together, the size of the
    hub's set, and what the other document lacks and adds against it, null where
    that is much. Texts are shuffled, not their sets, as they compress well.
    """
    a, b = (texts.select(F.col("doc_id").alias(side), F.col("text").alias(f"{side}_text")) for side in ("left", "right"))
    ids = ["left", "right", "hub"]
    fields = ", ".join(f"`{name}` {pairs.schema[name].dataType.simpleString()}" for name in ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _compare(batch, shingle_words)
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in ids), *found.values()], names=[*ids, *found])

    return (pairs.join(a, "left").join(b, "right").select(*ids, (F.col("left") == F.col("hub")).alias("hub_is_left"), "left_text", "right_text")
            .mapInArrow(run, f"{fields}, both bigint, together bigint, hub_size bigint, lacks array<int>, adds array<int>"))


def _links(measured: DataFrame, percent: int) -> DataFrame:
    """The pairs that share enough of their shingles."""
    return measured.where(F.col("both") * 100 >= F.col("together") * percent).select("left", "right").distinct()


def _landmarks(measured: DataFrame) -> DataFrame:
    """For each compared document the hub that most others were compared with, and its changes against it."""
    known = measured.where("lacks is not null").join(measured.groupBy("hub").agg(F.count("*").alias("compared")), "hub")
    other = F.when(F.col("left") == F.col("hub"), F.col("right")).otherwise(F.col("left"))
    return known.groupBy(other.alias("doc_id")).agg(F.max(F.struct("compared", "hub", "hub_size", "lacks", "adds")).alias("mark"))


def _still_apart(pairs: DataFrame, measured: DataFrame, percent: int) -> DataFrame:
    """The pairs of which both documents aren't known to be linked with the same hub."""
    linked = measured.where(F.col("both") * 100 >= F.col("together") * percent).select("left", "right", "hub")
    stars = (linked.join(linked.groupBy("hub").agg(F.count("*").alias("links")), "hub")
             .select(F.explode(F.array("left", "right")).alias("doc_id"), F.struct("links", "hub").alias("star"))
             .groupBy("doc_id").agg(F.max("star").alias("star")))
    for side in ("left", "right"):
        pairs = pairs.join(stars.select(F.col("doc_id").alias(side), F.col("star.hub").alias(f"{side}_hub")), side, "left")
    return pairs.where("left_hub is null or right_hub is null or left_hub != right_hub").select("left", "right", "hub")


def _remaining_pairs(facts: DataFrame, groups: DataFrame, measured: DataFrame, percent: int) -> DataFrame:
    """Likely pairs among all members of each list that aren't in the same one of ``groups`` yet.

    A pair is reported once, by the list of the rarest value it shares. Where
    both documents are known by their changes against the same hub, these give
    their similarity, and only pairs that are or may be similar are reported.
    """
    members = (facts.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").join(_landmarks(measured), "doc_id", "left")
               .select("doc_id", "n_shingles", "shared", F.coalesce("component", "doc_id").alias("label"), "mark.*",
                       F.explode("prefix").alias("value")))
    common = F.array_intersect("a.shared", "b.shared")
    both = (F.col("a.hub_size") - F.size(F.array_union("a.lacks", "b.lacks")) + F.size(F.array_intersect("a.adds", "b.adds")))
    # Changes are shortened to 32 bits; two more shingles make up for any that fall together. Links are confirmed on full sets.
    unlike = (F.col("a.hub") == F.col("b.hub")) & ((both + 2) * (100 + percent) < (F.col("a.n_shingles") + F.col("b.n_shingles")) * percent)
    return (members.alias("a").join(members.alias("b"), "value")
            .where("a.label != b.label and a.doc_id < b.doc_id").where(_sizes_fit("a.n_shingles", "b.n_shingles", percent))
            .where((F.size(common) >= MIN_MATCHES) & (F.get(common, F.lit(0)) == F.shiftright("value", 32).cast("int")))
            .where(~F.coalesce(unlike, F.lit(False)))
            .select(F.col("a.doc_id").alias("left"), F.col("b.doc_id").alias("right"), F.col("a.doc_id").alias("hub")).distinct())


def find_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Documents are linked if they share at least ``percent`` of the shingles they
    have together. ``component_id`` is the smallest id that can be reached over
    links, and the document that has it is kept. Null, empty and blank texts
    have no shingles and link with nothing; a null id stays alone, with a null
    component, and is kept. Rows that repeat an id are one document with several
    texts. Only ``doc_id`` and ``text`` are read.
    """
    checkpoint_dir(docs.sparkSession)
    signed = map_texts(docs, lambda texts: _signatures(texts, shingle_words),
                       "n_shingles bigint, print_a bigint, print_b bigint, signature array<bigint>").checkpoint()
    same = ["n_shingles", "print_a", "print_b"]
    classes = (signed.where("n_shingles > 0 and doc_id is not null").groupBy(*same, "signature")
               .agg(F.min("doc_id").alias("doc_id")))
    facts = _shared_values(classes).checkpoint()
    central = _hub_pairs(facts, F.col("heat"), percent).checkpoint()
    scattered = _hub_pairs(facts, F.xxhash64("value", "doc_id"), percent).checkpoint()
    with _texts_of(docs, facts.select("doc_id")) as texts:
        measured = _measured(central, texts, shingle_words).checkpoint()
        links = _links(measured, percent).union(_links(_measured(_still_apart(scattered, measured, percent), texts, shingle_words), percent))
        groups = connected_components(links, "left", "right")
        rest = _remaining_pairs(facts, groups, measured, percent).join(central, ["left", "right"], "left_anti")
        late = _links(_measured(rest, texts, shingle_words), percent).checkpoint()
    groups = joined_components(groups, late, "left", "right").withColumnRenamed("node", "first_id")
    named = (classes.withColumnRenamed("doc_id", "first_id").join(groups, "first_id", "left")
             .select(*same, F.coalesce("component", "first_id").alias("component_id")))
    found = signed.join(named, same, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on pairs of neighbouring words."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=2)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without their near copies (five-word shingles), with their own columns."""
    found = find_near_duplicates(docs).checkpoint()
    dropped = found.where("not kept").select("doc_id").distinct()
    repeated = found.where("kept").groupBy("doc_id").agg(F.count("*").alias("copies")).where("copies > 1").select("doc_id")
    plain = plainly_named(docs)
    kept = plain.join(dropped, "doc_id", "left_anti").select(plain.columns)
    if not repeated.isEmpty():
        kept = kept.join(repeated, "doc_id", "left_anti").unionByName(
            kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(plain.columns)
    return kept.toDF(*docs.columns)
