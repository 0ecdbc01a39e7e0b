"""Near-duplicate join on word n-grams with Bayesian pruning of candidates.

Texts are sets of five-word shingles; two of them are linked if their Jaccard similarity is
at least 0.8. The join takes these steps:

1. Every text gets a MinHash signature. Texts that agree in four values of it at the same
   places are candidates: the smallest text of each such bucket leads a group, and a text
   joins the groups of its leaders, which come to far fewer rows than its buckets.
2. Within a group, signatures are compared a few values at a time. After each step a pair is
   dropped if the chance that it still reaches 0.8, given the values that agreed so far, is
   below a small tolerance.
3. The pairs that are left are verified on their whole shingle sets.

Links are counted and joined into classes where they are found, so what leaves a task is one
row for each text and never one for each pair. A group too large for one task is cut into
blocks, and each pair of blocks is a task of its own. Equal texts are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlake.llm.bits import among
from admitlake.llm.components import connected_components
from admitlake.llm.tables import checkpointed, read_table, row_and, text_key, with_results
from admitlake.llm.words import mix, slices, split_words

SHINGLE = 5
SIMILARITY = 0.8
# 24 bands of 4 values miss a pair at exactly 0.8 once in 300,000 times.
BANDS, BAND_VALUES = 24, 4
VALUES = BANDS * BAND_VALUES
STEP = 16
TOLERANCE = 1e-7
# A task compares at most about this many texts, and texts of this many words, with as many others.
BLOCK_TEXTS, BLOCK_WORDS = 2_000, 4_000_000

_FACTORS = np.random.default_rng(5).integers(1, 2**62, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Row and sorted distinct shingle hashes of each text with a word.

    A text of fewer than five words has one shingle, of all its words.
    """
    for a, b in slices(texts):
        words = split_words(texts.slice(a, b - a))
        first, hashes = words.ngrams(SHINGLE)
        begins = np.searchsorted(words.row[first], np.arange(b - a + 1))
        word_begins = np.searchsorted(words.row, np.arange(b - a + 1))
        for i in range(b - a):
            if begins[i + 1] > begins[i]:
                yield a + i, np.unique(hashes[begins[i] : begins[i + 1]])
            elif word_begins[i + 1] > word_begins[i]:
                own = words.hash[word_begins[i] : word_begins[i + 1]]
                yield a + i, mix(np.array([sum(int(h) * 31**k for k, h in enumerate(own)) % 2**64], dtype=np.uint64))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of `VALUES` hash functions, cut to 32 bits."""
    least = np.empty(VALUES, dtype=np.uint64)
    for k, factor in enumerate(_FACTORS):
        least[k] = (shingles * factor).min()
    return (mix(least) >> np.uint64(32)).astype(np.uint32)


def least_agreeing(compared: int, similarity: float = SIMILARITY, tolerance: float = TOLERANCE) -> int:
    """The fewest agreeing values, of so many compared, with which a pair stays a candidate.

    With every similarity equally likely beforehand, m agreements in n values leave the
    similarity Beta(m + 1, n - m + 1) distributed; the chance that it is at least s is that of
    at most m successes in n + 1 trials of probability s.
    """
    n, chance = compared + 1, 0.0
    for m in range(compared + 1):
        chance += comb(n, m) * similarity**m * (1 - similarity) ** (n - m)
        if chance >= tolerance:
            return m
    return compared


_LEAST = {n: least_agreeing(n) for n in range(STEP, VALUES + 1, STEP)}


def _common(left: np.ndarray, right: np.ndarray, sets: list[np.ndarray]) -> np.ndarray:
    """How many elements the sets of each pair share."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, element, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Elements of one set only can't be shared; the others are numbered anew.
    number = np.cumsum(times > 1) - 1
    use = times[element] > 1
    owner, element = owner[use], number[element[use]]
    shared = np.zeros(len(left), dtype=np.int64)
    width = 1 << 14
    order = np.argsort(element, kind="stable")
    owner, element = owner[order], element[order]
    for low in range(0, int(element[-1]) + 1 if len(element) else 0, width):
        a, b = np.searchsorted(element, [low, low + width])
        table = np.zeros((len(sets), width), dtype=bool)
        table[owner[a:b], element[a:b] - low] = True
        bits = np.packbits(table, axis=1).view(np.uint64)
        bits = bits[:, : -(-(int(element[b - 1]) - low + 1) // 64)] if b > a else bits[:, :0]
        for i in range(0, len(left), 1 << 14):
            part = slice(i, i + (1 << 14))
            shared[part] += np.bitwise_count(bits[left[part]] & bits[right[part]]).sum(axis=1, dtype=np.int64)
    return shared


def similar_pairs(sets: list[np.ndarray], signatures: np.ndarray, split: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of set numbers that reach the similarity; with `split`, one of each side of it."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    rows = 256
    for top in range(0, n if split is None else split, rows):
        end = min(top + rows, n if split is None else split)
        begin = top if split is None else split
        if begin >= n:
            return
        agree = np.zeros((end - top, n - begin), dtype=np.uint8)
        for k in range(STEP):
            agree += signatures[top:end, k, None] == signatures[None, begin:, k]
        left, right = np.nonzero(agree >= _LEAST[STEP])
        agreed = agree[left, right].astype(np.int64)
        left, right = left + top, right + begin
        keep = (left < right) & (np.minimum(sizes[left], sizes[right]) >= SIMILARITY * np.maximum(sizes[left], sizes[right]))
        left, right, agreed = left[keep], right[keep], agreed[keep]
        for k in range(STEP, VALUES, STEP):
            agreed += (signatures[left, k : k + STEP] == signatures[right, k : k + STEP]).sum(axis=1)
            keep = agreed >= _LEAST[k + STEP]
            left, right, agreed = left[keep], right[keep], agreed[keep]
        if len(left):
            used, places = np.unique(np.concatenate([left, right]), return_inverse=True)
            shared = _common(places[: len(left)], places[len(left) :], [sets[i] for i in used])
            # Whole numbers: shared / (a + b - shared) >= 4 / 5.
            keep = 9 * shared >= 4 * (sizes[left] + sizes[right])
            left, right = left[keep], right[keep]
            if len(left):
                yield left, right


def _compare(rows: list[dict]) -> pa.RecordBatch | None:
    """Links within one group, or between two of its blocks, as one row for each linked text."""
    rows.sort(key=lambda r: (r["side"], r["key"]))
    split = sum(r["side"] == 0 for r in rows) if rows[0]["across"] else None
    sets = [np.frombuffer(r["shingles"], dtype=np.uint64) for r in rows]
    signatures = np.stack([np.frombuffer(r["signature"], dtype=np.uint32) for r in rows])
    # A pair that meets in several groups counts in that of the smallest leader.
    leaders = sorted({x for r in rows for x in r["leaders"] if x < rows[0]["leader"]})
    number = {x: i for i, x in enumerate(leaders)}
    others = np.zeros((len(rows), 8 * (len(leaders) // 64 + 1) * 8), dtype=bool)
    for i, r in enumerate(rows):
        others[i, [number[x] for x in r["leaders"] if x in number]] = True
    others = np.packbits(others, axis=1).view(np.uint64)
    links, root = np.zeros(len(rows), dtype=np.int64), np.arange(len(rows))
    for left, right in similar_pairs(sets, signatures, split):
        while True:
            low = np.minimum(root[left], root[right])
            was = root.copy()
            for side in (left, right):
                np.minimum.at(root, was[side], low)
                np.minimum.at(root, side, low)
            root = root[root]
            if (root == was).all():
                break
        for i in range(0, len(left), 1 << 14):
            a, b = left[i : i + (1 << 14)], right[i : i + (1 << 14)]
            first = ~(others[a] & others[b]).any(axis=1)
            links += np.bincount(a[first], minlength=len(rows)) + np.bincount(b[first], minlength=len(rows))
    while (root[root] != root).any():
        root = root[root]
    linked = np.flatnonzero((links > 0) | (root != np.arange(len(rows))))
    if not len(linked):
        return None
    columns = [pa.array([rows[i]["key"] for i in linked]), pa.array([rows[root[i]]["key"] for i in linked]), pa.array(links[linked])]
    return pa.RecordBatch.from_arrays(columns, ["key", "root", "links"])


def _signed(texts: DataFrame) -> DataFrame:
    """Columns other than `text`, with number of shingles and one hash for each band."""
    names = [c for c in texts.columns if c != "text"]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, sizes, bands = [], [], []
            for row, shingles in shingle_sets(batch.column("text")):
                values = signature(shingles).reshape(BANDS, BAND_VALUES).astype(np.uint64)
                band = np.arange(BANDS, dtype=np.uint64)
                for k in range(BAND_VALUES):
                    band = mix(band ^ values[:, k])
                rows.append(row)
                sizes.append(len(shingles))
                bands.append(band.view(np.int64))
            kept = [batch.column(n).take(pa.array(rows, pa.int64())) for n in names]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(sizes, pa.int64()), pa.array(bands, pa.list_(pa.int64()))], [*names, "size", "bands"]
            )

    return texts.mapInArrow(sign, ", ".join(f"`{n}` {t}" for n, t in texts.dtypes if n != "text") + ", size long, bands array<long>")


def _links(members: DataFrame) -> DataFrame:
    """Links among texts of the same group: `key`, `root` and `links`.

    `members` has key, text and the array `groups` of leader and number of blocks.
    """

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, shingles, signatures = [], [], []
            for row, own in shingle_sets(batch.column("text")):
                rows.append(row)
                shingles.append(own.tobytes())
                signatures.append(signature(own).tobytes())
            kept = [batch.column(n).take(pa.array(rows, pa.int64())) for n in ("key", "groups")]
            columns = [*kept, pa.array(shingles, pa.binary()), pa.array(signatures, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["key", "groups", "shingles", "signature"])

    groups = "groups array<struct<leader:binary,blocks:int>>"
    prepared = members.select("key", "groups", "text").mapInArrow(prepare, f"key binary, {groups}, shingles binary, signature binary")
    # Block b of n meets every block: as the first side those after it, as the second those before.
    own = F.pmod(F.xxhash64("key"), F.col("group.blocks")).cast("int")
    cells = (
        prepared.withColumn("leaders", F.col("groups.leader"))
        .withColumn("group", F.explode("groups"))
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("group.blocks") - 1)))
        .select(
            F.col("group.leader").alias("leader"),
            F.least("own", "other").alias("first"),
            F.greatest("own", "other").alias("second"),
            (F.col("own") != F.col("other")).alias("across"),
            (F.col("own") > F.col("other")).cast("int").alias("side"),
            "key",
            "leaders",
            "shingles",
            "signature",
        )
    )
    place = ["leader", "first", "second"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows = None, []
        for batch in batches:
            for row in batch.to_pylist():
                cell = tuple(row[c] for c in place)
                if cell != current:
                    if len(rows) > 1 and (found := _compare(rows)):
                        yield found
                    current, rows = cell, []
                rows.append(row)
        if len(rows) > 1 and (found := _compare(rows)):
            yield found

    return cells.repartition(*place).sortWithinPartitions(*place).mapInArrow(compare, "key binary, root binary, links long")


def _classes(docs: DataFrame) -> DataFrame:
    """One row for each different text: `of_key`, `class_id`, `links`, `copies` and `first`."""
    texts = docs.select(text_key().alias("key"), "doc_id", "text")
    signed = _signed(texts).groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.first("size").alias("size"), F.first("bands").alias("bands"))
    signed = checkpointed(signed)
    banded = signed.select("key", "size", F.explode("bands").alias("band"))
    leading = banded.groupBy("band").agg(F.min("key").alias("leader"), F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    joined = checkpointed(banded.join(leading, "band").select("leader", "key", "size").distinct())
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_TEXTS, F.sum("size") / BLOCK_WORDS)).cast("int")
    groups = (
        joined.join(joined.groupBy("leader").agg(blocks.alias("blocks")), "leader")
        .groupBy("key")
        .agg(F.collect_set(F.struct("leader", "blocks")).alias("groups"))
    )
    one_each = signed.select("key", "doc_id").join(groups, "key").withColumnRenamed("doc_id", "one")
    one_each = checkpointed(one_each)
    grouped = among(F.xxhash64("key"), one_each.select(F.xxhash64("key").alias("hash")))
    members = texts.where(grouped).join(one_each, "key").where(F.col("doc_id").eqNullSafe(F.col("one"))).dropDuplicates(["key"])
    found = checkpointed(_links(members))
    counted = found.groupBy("key").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col("key").alias("a"), F.col("root").alias("b")))

    own = docs.groupBy(text_key().alias("key")).agg(F.min("doc_id").alias("low_id"), F.count(F.lit(1)).alias("copies"))
    classed = own.join(roots.withColumnRenamed("node", "key"), "key", "left").join(counted, "key", "left")
    classed = checkpointed(classed.withColumn("root", F.coalesce("root", "key")))
    firsts = classed.groupBy("root").agg(F.min(F.struct(F.col("low_id").isNull(), "low_id", "key")).alias("least"))
    return classed.join(firsts, "root").select(
        F.col("key").alias("of_key"),
        F.col("least.low_id").alias("class_id"),
        F.coalesce("links", F.lit(0)).alias("links"),
        "copies",
        (F.col("key").eqNullSafe(F.col("least.key"))).alias("first"),
    )


def link_similar(docs: DataFrame) -> DataFrame:
    """Adds `class_id`, `links`, `copies` and `first` to documents with doc_id and text.

    `class_id` is the smallest doc_id among all documents connected by links or equal texts,
    `links` the number of other texts at a similarity of 0.8 or more, `copies` the number of
    rows with the same text, and `first` tells the text that stands for its class. Texts
    without words are alike to nothing but equal ones; null counts as empty. Null doc_ids
    come last. Repeated rows get equal results, an empty table stays empty, and input
    columns of the added names are replaced.
    """
    joined = row_and(docs, key=text_key()).join(_classes(docs), F.col("key") == F.col("of_key"), "left")
    return with_results(joined, ["class_id", "links", "copies", "first"])


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each class of equal and similar texts: the one with the smallest doc_id."""
    classes = checkpointed(_classes(docs))
    packed = row_and(docs, key=text_key(), doc_id=F.col("doc_id"))
    # Most documents are alone in their class and stay without being moved.
    shared = classes.where((F.col("copies") > 1) | (F.col("links") > 0)).select(F.xxhash64("of_key").alias("hash"))
    packed = packed.withColumn("shared", among(F.xxhash64("key"), shared))
    same = (F.col("key") == F.col("of_key")) & F.col("doc_id").eqNullSafe(F.col("class_id"))
    chosen = packed.where("shared").join(classes.where("first"), same, "left_semi").dropDuplicates(["key", "doc_id"])
    return with_results(packed.where(~F.col("shared")).unionByName(chosen), [])


def document_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of equal and similar texts and its number of links."""
    return link_similar(read_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "class_id", "links", "copies")
