"""Removes passages that occur earlier in the corpus, word by word.

A window of 20 consecutive words is a repeat if the same words also start earlier: in a
document of smaller doc_id, or further up in the same one. Every word inside a repeat goes.

1. Each window is filed under its anchor, the eight-word run inside it with the smallest
   hash. Equal windows have equal anchors, so only windows whose anchor recurs can recur.
   Neighbouring windows share anchors, which leaves about one row for seven words.
2. The parts of documents with recurring anchors are cut out as regions. The first document
   that has an anchor leads it, and regions go to the shard of their leader.
3. Windows that do recur are confirmed by a count over the regions, with their first place.
4. Each shard compiles its confirmed windows into an Aho-Corasick automaton over whole words
   and streams its regions through it. That finds every occurrence and compares real words,
   so hashes alone never remove anything.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlake.llm.bits import among
from admitlake.llm.tables import checkpointed, read_table, row_and, with_results
from admitlake.llm.words import slices, split_words

WINDOW, ANCHOR = 20, 8
# The regions of one leader are dealt to another task for every so many words.
TASK_WORDS = 2_000_000

_GRAMS = WINDOW - ANCHOR + 1
_SPACES = "\x20\x09\x0a\x0b\x0c\x0d"
_TO_SPACE = str.maketrans(dict.fromkeys(_SPACES, " "))


def words_of(text: str | None) -> list[str]:
    return [w for w in (text or "").translate(_TO_SPACE).split(" ") if w]


def _single_spaced(text: str) -> Column:
    """The words of a text joined by single spaces; null is empty."""
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "))


def _spaced_words(text: str) -> Column:
    """The number of words that single spaces join in a text."""
    spaces = F.length(text) - F.length(F.replace(F.col(text), F.lit(" "), F.lit("")))
    return F.when(F.col(text) == "", 0).otherwise(spaces + 1).cast("long")


def anchors(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, anchor hash, first window and number of windows of every run of windows with one anchor."""
    words = split_words(texts)
    at, hashes = words.ngrams(ANCHOR)
    starts, _ = words.ngrams(WINDOW)
    if not len(starts):
        none = np.zeros(0, dtype=np.int64)
        return none, none, none, none
    grams = np.full(len(words.row), 2**64 - 1, dtype=np.uint64)
    grams[at] = hashes
    best = np.lib.stride_tricks.sliding_window_view(grams, _GRAMS)[starts].argmin(axis=1) + starts
    new = np.flatnonzero(np.concatenate([[True], (best[1:] != best[:-1])]))
    row = words.row[starts[new]]
    begins = np.searchsorted(words.row, row)
    return row, grams[best[new]].view(np.int64), starts[new] - begins, np.diff(np.append(new, len(starts)))


def _anchored(texts: DataFrame) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column("text")):
                row, anchor, first, n = anchors(batch.column("text").slice(a, b - a))
                rows = pa.array(row + a, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc").take(rows),
                        batch.column("part").take(rows),
                        pa.array(anchor),
                        pa.array(first.astype(np.int32)),
                        pa.array(n.astype(np.int32)),
                    ],
                    ["doc", "part", "anchor", "at", "n"],
                )

    return texts.mapInArrow(find, "doc long, part long, anchor long, at int, n int")


def _regions(texts: DataFrame) -> DataFrame:
    """Runs of windows with recurring anchors of one leader, as text: `at`, `n` windows, `words`."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["lead_doc", "lead_part", "doc", "part", "at", "n", "words"]
        # A few documents at a time: their words take many times the memory of their text.
        for batch in (b.slice(i, 100) for b in batches for i in range(0, len(b), 100)):
            rows = []
            for doc, part, text, spans in zip(*(batch.column(c).to_pylist() for c in ("doc", "part", "text", "spans")), strict=True):
                words, last = words_of(text), None
                for at, n, leader in sorted((s["at"], s["n"], (s["lead"]["doc"], s["lead"]["part"])) for s in spans):
                    if last and last[0] == leader and last[1] + last[2] == at:
                        last[2] += n
                    else:
                        last = [leader, at, n]
                        rows.append((doc, part, words, last))
            columns = zip(*((*r[0], doc, part, r[1], r[2], " ".join(words[r[1] : r[1] + r[2] + WINDOW - 1])) for doc, part, words, r in rows))
            types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.string()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return texts.mapInArrow(cut, "lead_doc long, lead_part long, doc long, part long, at int, n int, words string")


def _confirmed(regions: DataFrame) -> DataFrame:
    """For each region the windows (`firsts`) that recur and have their first place there."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column("words")):
                words = split_words(batch.column("words").slice(a, b - a))
                first, hashes = words.ngrams(WINDOW)
                row = words.row[first]
                rows = pa.array(row + a, pa.int64())
                begins = np.searchsorted(words.row, row)
                columns = [batch.column(c).take(rows) for c in ("doc", "part", "at")]
                shift = pa.array((first - begins).astype(np.int32))
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), *columns, shift], ["window", "doc", "part", "at", "shift"])

    each = regions.select("doc", "part", "at", "words").mapInArrow(windows, "window long, doc long, part long, at int, shift int")
    return (
        each.groupBy("window")
        .agg(F.min(F.struct("doc", "part", "at", "shift")).alias("first"), F.count(F.lit(1)).alias("times"))
        .where(F.col("times") > 1)
        .groupBy("first.doc", "first.part", "first.at")
        .agg(F.collect_list("first.shift").alias("firsts"))
    )


def _looked_up(regions: DataFrame, table: DataFrame, key: list[str]) -> DataFrame:
    """A left join that moves only the regions whose key may be in the table; the others stay where they are."""
    of_key = F.xxhash64(*key)
    flagged = regions.withColumn("listed", among(of_key, table.select(of_key.alias("hash"))))
    joined = flagged.where("listed").join(table, key, "left")
    return joined.unionByName(flagged.where(~F.col("listed")), allowMissingColumns=True).drop("listed")


def _repeats(regions: DataFrame) -> DataFrame:
    """Runs of words [start, end) of each document that lie in repeats."""
    leader, region = ["lead_doc", "lead_part"], ["doc", "part", "at"]
    tasks = F.ceil(F.sum(F.col("n") + WINDOW) / TASK_WORDS).cast("int").alias("tasks")
    confirmed = checkpointed(_confirmed(regions))
    large = checkpointed(regions.groupBy(*leader).agg(tasks).where(F.col("tasks") > 1))
    regions = _looked_up(regions, large, leader).fillna(1, ["tasks"])
    phrases = _looked_up(regions, confirmed, region).where(F.col("firsts").isNotNull())
    phrases = phrases.withColumn("task", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)))
    streamed = regions.withColumn("task", F.pmod(F.xxhash64("doc", "part"), "tasks").cast("int"))
    both = phrases.unionByName(streamed, allowMissingColumns=True).drop("tasks", "n")
    group = [*leader, "task"]
    together = both.repartition(*group).sortWithinPartitions(*group, F.col("firsts").isNull())

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, numbers, automaton, ready = None, {}, None, False
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                shard = tuple(row[c] for c in group)
                if shard != current:
                    current, numbers, ready = shard, {}, False
                    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
                words = row["words"].split(" ")
                place = (row["doc"], row["part"])
                if row["firsts"] is not None:
                    ids = [numbers.setdefault(w, len(numbers) + 1) for w in words]
                    for shift in row["firsts"]:
                        automaton.add_word(tuple(ids[shift : shift + WINDOW]), (*place, row["at"] + shift))
                    continue
                if not len(automaton):
                    continue
                if not ready:
                    automaton.make_automaton()
                    ready = True
                last = None
                for end, first in automaton.iter(tuple(numbers.get(w, 0) for w in words)):
                    start = row["at"] + end - WINDOW + 1
                    if first == (*place, start):
                        continue
                    if last and start <= last[3]:
                        last[3] = start + WINDOW
                    else:
                        last = [*place, start, start + WINDOW]
                        found.append(last)
            if found:
                types = [pa.int64(), pa.int64(), pa.int32(), pa.int32()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], ["doc", "part", "start", "end"])

    return together.mapInArrow(stream, "doc long, part long, start int, end int")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Replaces `text` by the words that stay, joined by single spaces; adds `n_words` and `n_removed`.

    Documents come in order of doc_id, null first. Rows of one doc_id with different texts
    are parts of a document in a fixed order; repeated rows are one document and get equal
    results. A null or empty text has no words, an empty table stays empty, and input columns
    of the added names are replaced.
    """
    doc, part = F.coalesce("doc_id", F.lit(-(2**63))).cast("long"), F.xxhash64("text")
    texts = docs.select(doc.alias("doc"), part.alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    filed = _anchored(texts)
    leaders = filed.groupBy("anchor").agg(F.min(F.struct("doc", "part")).alias("lead"), F.count(F.lit(1)).alias("times"))
    spans = (
        filed.join(leaders.where(F.col("times") > 1).drop("times"), "anchor")
        .groupBy("doc", "part")
        .agg(F.collect_set(F.struct("at", "n", "lead")).alias("spans"))
    )
    spans = checkpointed(spans)
    of_row = F.xxhash64("doc", "part")
    anchored = texts.where(among(of_row, spans.select(of_row.alias("hash")))).dropDuplicates(["doc", "part"])
    regions = checkpointed(_regions(anchored.join(spans, ["doc", "part"])))
    repeats = checkpointed(_repeats(regions).groupBy("doc", "part").agg(F.collect_list(F.struct("start", "end")).alias("repeats")))

    @F.arrow_udf("text string, n_words long, n_removed long")
    def without(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, runs in batches:
            parts = []
            # A few texts at a time: as words they take many times their memory.
            for i in range(0, max(1, len(texts)), 100):
                rows = []
                for text, spans in zip(texts.slice(i, 100).to_pylist(), runs.slice(i, 100).to_pylist(), strict=True):
                    words = words_of(text)
                    stays = np.ones(len(words), dtype=bool)
                    for span in spans or []:
                        stays[span["start"] : span["end"]] = False
                    kept = np.flatnonzero(stays)
                    rows.append({"text": " ".join([words[k] for k in kept]), "n_words": len(words), "n_removed": len(words) - len(kept)})
                parts.append(pa.array(rows, pa.struct([("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())])))
            yield pa.concat_arrays(parts)

    # Documents without a repeat need no join and no Python: they stay where they are.
    packed = row_and(docs, doc=doc, part=part, content=F.col("text"))
    packed = packed.withColumn("touched", among(of_row, repeats.select(of_row.alias("hash"))))
    joined = packed.where("touched").join(repeats, ["doc", "part"], "left")
    cut = joined.select("row", without("content", "repeats").alias("kept")).select("row", "kept.*")
    whole = packed.where(~F.col("touched")).select("row", _single_spaced("content").alias("text"))
    whole = whole.select("row", "text", _spaced_words("text").alias("n_words"), F.lit(0).cast("long").alias("n_removed"))
    kept = cut.unionByName(whole)
    return with_results(kept, ["text", "n_words", "n_removed"])


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of words, how many lie in repeated passages, and a digest of the rest."""
    kept = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
