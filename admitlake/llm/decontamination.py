"""Finds benchmark questions in documents, also with changed numbers, names and units.

Texts are read as templates: numbers, names and units become typed placeholders, all other
words stay. A value of several words, such as 1,200 or New York, is one placeholder.
Windows of template words are hash-joined between benchmark and documents. Where windows meet, the values behind the placeholders must map consistently: if "12" of the
question stands as "40" in the document, it must do so everywhere in that occurrence. That
catches a question asked anew with other values and spares prose that shares a pattern.

Templates say little about short questions and those made of numbers or names. So windows of
the words as they stand are joined too, which finds every question that is copied word for word.
Very short ones, like "Yes.", are common in any text and count only where they stand alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from admitlake.llm.bits import bit_table, marked
from admitlake.llm.tables import broadcast_up_to, checkpointed, read_table, row_and, with_results
from admitlake.llm.words import WHITE_SPACE, Words, mix, run_hashes, slices, split_words

WINDOW = 8
# Questions with fewer words than this can't be told from chance. They are looked for as they stand, and alone.
LEAST_WORDS = 5
# A window counts if at least this share of its words are no placeholders.
LITERAL_SHARE = 0.5
# A document holds a question if it has this share of the question's windows.
COVERAGE = 0.4
MAX_BROADCAST_LEAKS = 1_000_000

NUMBER, NAME, UNIT = 1, 2, 3
UNITS = (
    "mm cm m km in ft yd mi mg g kg t oz lb ml cl l gal s min h hr hrs ms second seconds minute minutes hour hours "
    "day days week weeks month months year years meter meters metre metres kilometer kilometers mile miles inch inches "
    "foot feet gram grams kilogram kilograms pound pounds ounce ounces liter liters litre litres percent degrees "
    "dollar dollars euro euros cent cents usd eur w kw v a hz khz mhz ghz kb mb gb tb kmh mph"
).split()

_PUNCTUATION = np.frombuffer(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", dtype=np.uint8)
_POINTS = np.frombuffer(b".,", dtype=np.uint8)
_SEPARATORS = WHITE_SPACE.copy()
_SEPARATORS[_PUNCTUATION] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_UNIT_HASHES = np.sort(split_words(pa.array(UNITS), _SEPARATORS, _LOWER).hash)
_PLACEHOLDERS = np.array([0, 0x1111111111111111, 0x2222222222222222, 0x3333333333333333], dtype=np.uint64)


def template(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Template words of all rows, each word's kind (0 for a literal) and the hash of its value."""
    words = split_words(texts, _SEPARATORS, _LOWER)
    if not len(words.row):
        return words, np.zeros(0, dtype=np.int64), words.hash
    data, start = words.data, words.start
    first, second = data[start], data[np.minimum(start + 1, len(data) - 1)]
    upper = ((first >= 65) & (first <= 90)) | ((first == 0xC3) & (second >= 0x80) & (second <= 0x9E))
    # A capital tells a name only inside a sentence.
    ends = np.concatenate([[0], np.cumsum(np.isin(data, np.frombuffer(b".!?\n", dtype=np.uint8)))])
    before = np.concatenate([[0], words.end[:-1]])
    opens = (ends[start] > ends[before]) | np.concatenate([[True], words.row[1:] != words.row[:-1]])
    kind = np.where((first >= 48) & (first <= 57), NUMBER, np.where(upper & ~opens, NAME, 0))
    same_row = words.row[1:] == words.row[:-1]
    after_number = np.concatenate([[False], (kind[:-1] == NUMBER) & same_row])
    kind[after_number & np.isin(words.hash, _UNIT_HASHES)] = UNIT
    # Digits around a point or comma are one number, and names in a row one name.
    joint = (words.start[1:] == words.end[:-1] + 1) & np.isin(data[np.minimum(words.end[:-1], len(data) - 1)], _POINTS)
    more = same_row & (kind[1:] == kind[:-1]) & ((kind[1:] == NAME) | ((kind[1:] == NUMBER) & joint))
    begin = np.flatnonzero(np.concatenate([[True], ~more]))
    end = np.append(begin[1:], len(kind))
    kind, value = kind[begin], run_hashes(words.hash, begin, end)
    hashes = np.where(kind > 0, _PLACEHOLDERS[kind], words.hash[begin])
    return replace(words, row=words.row[begin], start=start[begin], end=words.end[end - 1], hash=hashes), kind, value


@dataclass(frozen=True)
class Size:
    """Windows of `n` words, as they stand or of a template."""

    verbatim: bool
    n: int

    def mark(self, hashes: np.ndarray) -> np.ndarray:
        """Window hashes that differ between sizes."""
        return mix(hashes ^ np.uint64(2 * self.n + self.verbatim))


def _closed(words: Words) -> np.ndarray:
    """Whether a line or sentence, or what leads up to one, ends between each word and the next, and at both ends of all."""
    ends = np.concatenate([[0], np.cumsum(np.isin(words.data, np.frombuffer(b".!?:\n", dtype=np.uint8)))])
    inside = (ends[words.start[1:]] > ends[words.end[:-1]]) | (words.row[1:] != words.row[:-1])
    return np.concatenate([[True], inside, [True]])


def text_windows(texts: pa.Array, sizes: list[Size], wanted: np.ndarray | None = None) -> list[pa.Array]:
    """Every window of the given sizes: row, position in the row, hash, and values behind placeholders.

    `wanted` is a bit table of hashes; windows that it doesn't hold are left out early.
    """
    plain = split_words(texts, _SEPARATORS, _LOWER)
    closed = _closed(plain)
    templates, kind, own = template(texts)
    literals = np.concatenate([[0], np.cumsum(kind == 0)])
    found = []
    for size in sizes:
        words, n = plain if size.verbatim else templates, size.n
        first, hashes = words.ngrams(n)
        hashes = size.mark(hashes)
        if not size.verbatim:
            use = literals[first + n] - literals[first] >= LITERAL_SHARE * n
        else:
            use = closed[first] & closed[first + n] if n < LEAST_WORDS else np.ones(len(first), dtype=bool)
        if wanted is not None:
            use &= marked(wanted, hashes)
        first, hashes = first[use], hashes[use]
        at = first - np.searchsorted(words.row, words.row[first])
        slots = [[]] * len(first) if size.verbatim else [own[i : i + n][kind[i : i + n] > 0].view(np.int64) for i in first]
        found.append((words.row[first], at, hashes.view(np.int64), pa.array(slots, pa.list_(pa.int64()))))
    rows, at, hashes, slots = zip(*found, strict=True)
    return [*(pa.array(np.concatenate(x), pa.int64()) for x in (rows, at, hashes)), pa.concat_arrays(slots)]


def _windows_of(df: DataFrame, sizes: list[Size] | None = None, wanted: np.ndarray | None = None) -> DataFrame:
    """Windows of the column `text`, beside the other columns; without `sizes`, each text has windows of its own sizes."""
    keys = [c for c in df.columns if c != "text"]
    names = [*keys, "verbatim", "n", "at", "window", "slots"] if sizes is None else [*keys, "at", "window", "slots"]
    schema = df.select(*keys).schema
    schema = schema.add("verbatim", "boolean").add("n", "long") if sizes is None else schema
    schema = schema.add("at", "long").add("window", "long").add("slots", T.ArrayType(T.LongType()))

    def of_batch(batch: pa.RecordBatch, sizes: list[Size], more: list) -> Iterator[pa.RecordBatch]:
        for a, b in slices(batch["text"]):
            rows, *found = text_windows(batch["text"].slice(a, b - a), sizes, wanted)
            at = pa.array(rows.to_numpy() + a)
            yield pa.RecordBatch.from_arrays([*(batch[k].take(at) for k in keys), *(pa.repeat(x, len(at)) for x in more), *found], names)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if sizes is not None:
                yield from of_batch(batch, sizes, [])
                continue
            for size, rows in _own_sizes(batch["text"]).items():
                yield from of_batch(batch.take(pa.array(rows)), [size], [size.verbatim, size.n])

    return df.mapInArrow(find, schema)


def _own_sizes(texts: pa.Array) -> dict[Size, np.ndarray]:
    """Window sizes for benchmark items, each with the items that have it: WINDOW words, or all of a shorter item."""
    found = {}
    for words, verbatim, least in ((split_words(texts, _SEPARATORS, _LOWER), True, 1), (template(texts)[0], False, LEAST_WORDS)):
        n = np.minimum(np.bincount(words.row, minlength=len(texts)), WINDOW)
        found |= {Size(verbatim, int(size)): np.flatnonzero(n == size) for size in np.unique(n[n >= least])}
    return found


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item that it holds.

    Reads doc_id and text, item_id and text. Returns doc_id, text_hash (doc_id may repeat),
    item_id, coverage (share of the item's windows) and `changed`, true if values behind
    placeholders differ from the benchmark's. Null and empty texts hold nothing; items shorter
    than a window are matched whole. Items of fewer than 5 words are found only where they are a
    whole line, or whole sentences. Items without an id are found like others, and an id with
    two texts stands for two items.
    """
    # An id may be missing, or stand for several texts.
    items = benchmark.select("item_id", F.coalesce("text", F.lit("")).alias("text")).distinct()
    items = checkpointed(items.withColumn("item", F.xxhash64(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text")))
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    own = checkpointed(_windows_of(items.select("item", "text")))
    totals = own.groupBy("item", "verbatim").agg(F.countDistinct("at").alias("windows"))
    # At most one size for each length up to a window, of either kind.
    sizes = [Size(*size) for size in own.select("verbatim", "n").distinct().collect()] or [Size(True, WINDOW)]
    met = _windows_of(texts, sizes, bit_table(own.select(F.col("window").alias("hash")))).join(
        own.select("item", "verbatim", F.col("at").alias("item_at"), "window", F.col("slots").alias("item_slots")), "window"
    )
    # One occurrence keeps its distance between position in the document and in the item.
    pairs = F.flatten(F.collect_set(F.arrays_zip("item_slots", "slots")))
    occurrences = (
        met.groupBy("doc_id", "text_hash", "item", "verbatim", (F.col("at") - F.col("item_at")).alias("shift"))
        .agg(F.collect_set("item_at").alias("places"), F.array_distinct(pairs).alias("pairs"))
        .where(F.size("pairs") == F.size(F.array_distinct(F.transform("pairs", lambda p: p["item_slots"]))))
    )
    leaks = (
        occurrences.groupBy("doc_id", "text_hash", "item", "verbatim")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("met"),
            F.max(F.exists("pairs", lambda p: p["item_slots"] != p["slots"])).alias("changed"),
        )
        .join(totals, ["item", "verbatim"])
        .withColumn("coverage", F.col("met") / F.col("windows"))
        .where(F.col("coverage") >= COVERAGE)
    )
    found = leaks.groupBy("doc_id", "text_hash", "item").agg(F.max("coverage").alias("coverage"), F.max("changed").alias("changed"))
    return found.join(items.select("item", "item_id"), "item").select("doc_id", "text_hash", "item_id", "coverage", "changed")


def remove_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with the columns they came with."""
    leaks = checkpointed(find_leaks(docs, benchmark).select(F.col("doc_id").alias("leak_id"), F.col("text_hash").alias("leak_hash")).distinct())
    packed = row_and(docs, doc_id=F.col("doc_id"), text_hash=F.xxhash64("text"))
    same = F.col("doc_id").eqNullSafe(F.col("leak_id")) & (F.col("text_hash") == F.col("leak_hash"))
    return with_results(packed.join(broadcast_up_to(leaks, MAX_BROADCAST_LEAKS), same, "left_anti"), [])


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, as it stands or with other values."""
    leaks = find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return leaks.select("doc_id", "item_id", "coverage", "changed")
