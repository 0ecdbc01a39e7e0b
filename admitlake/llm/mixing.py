"""Mixes overlapping sources to target weights, repeating documents where a source is short.

Documents are first summed by membership pattern, the set of sources that hold them. A
minimum-cost flow then routes the patterns' words to the sources' targets: a pattern offers
its words once cheaply, a second time at a higher price and so on, so nothing is repeated
while fresh text is left. Each pattern's share becomes a number of copies per document: all
get the whole passes, and a seeded part of them one more.
"""

from __future__ import annotations

from collections import defaultdict, deque

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from admitlake.llm.tables import WORD, checkpointed, read_table, row_and, with_results

MAX_REPEATS = 3
BASE_WEIGHTS = (5.0, 2.0, 1.0)
# Documents of a pattern are ordered by a seeded hash with this many values, so the running
# sums that find the cut see a bounded number of rows whatever the size of a source.
HASH_STEPS = 1 << 16
# The plan for all patterns is broadcast if its names have at most this many characters, else joined by shuffle.
BROADCAST_CHARACTERS = 10_000_000


def capped_targets(sizes: dict, weights: dict, total: float, max_repeats: int = MAX_REPEATS) -> dict:
    """Shares `total` by weight; what a source can't fill at `max_repeats` goes to the others by weight."""
    targets: dict = {}
    free = {s for s in sizes if weights[s] > 0}
    while free:
        left, weight = total - sum(targets.values()), sum(weights[s] for s in sizes if s in free)
        share = {s: left * weights[s] / weight for s in free}
        full = {s for s in free if share[s] > max_repeats * sizes[s]}
        if not full:
            return dict.fromkeys(sizes, 0.0) | targets | share
        targets |= {s: float(max_repeats * sizes[s]) for s in full}
        free -= full
    return dict.fromkeys(sizes, 0.0) | targets


def _use_all_ways(to: list[int], room: list[int], leaving: list[list[int]], start: int, end: int) -> None:
    """Sends as much as fits from start to end (Dinic's algorithm); the arc back of arc i is i ^ 1."""
    while True:
        level, queue = {start: 0}, deque([start])
        while queue:
            node = queue.popleft()
            for i in leaving[node]:
                if room[i] and to[i] not in level:
                    level[to[i]] = level[node] + 1
                    queue.append(to[i])
        if end not in level:
            return
        # Next arc to try at each node: one that led nowhere is not tried again at these levels.
        tried, way, node = [0] * len(leaving), [], start
        while True:
            if node == end:
                amount = min(room[i] for i in way)
                for i in way:
                    room[i] -= amount
                    room[i ^ 1] += amount
                full = next(k for k, i in enumerate(way) if not room[i])
                node = to[way[full] ^ 1]
                del way[full:]
            elif tried[node] < len(leaving[node]):
                i = leaving[node][tried[node]]
                if room[i] and level.get(to[i]) == level[node] + 1:
                    way.append(i)
                    node = to[i]
                else:
                    tried[node] += 1
            elif way:
                node = to[way.pop() ^ 1]
                tried[node] += 1
            else:
                break


def route(patterns: dict[tuple, int], targets: dict, max_repeats: int = MAX_REPEATS) -> dict[tuple, int]:
    """Words to take from each pattern so that sources reach their targets at the least repetition.

    The n-th pass over a pattern's words costs n and nothing else costs anything. The cheapest
    flow therefore comes pass by pass: as much as first passes allow, then what second passes
    add, and so on, where later flow may turn earlier flow to another source.
    """
    names = sorted(patterns, key=lambda p: [(s is None, s or "") for s in p])
    start, end = 0, 1
    source_node = {s: 2 + len(names) + i for i, s in enumerate(targets)}
    to: list[int] = []
    room: list[int] = []
    leaving: list[list[int]] = [[] for _ in range(2 + len(names) + len(targets))]

    def arc(a: int, b: int, size: int) -> None:
        leaving[a].append(len(to))
        leaving[b].append(len(to) + 1)
        to.extend((b, a))
        room.extend((size, 0))

    for node, pattern in enumerate(names, 2):
        arc(start, node, 0)
        for source in pattern:
            arc(node, source_node[source], patterns[pattern] * max_repeats)
    for source, target in targets.items():
        arc(source_node[source], end, round(target))
    for _ in range(max_repeats):
        for i, pattern in zip(leaving[start], names, strict=True):
            room[i] += patterns[pattern]
        _use_all_ways(to, room, leaving, start, end)
    return {pattern: room[i ^ 1] for i, pattern in zip(leaving[start], names, strict=True)}


def mix_sources(
    docs: DataFrame,
    size: Column,
    sources: Column,
    key: Column,
    weights: tuple[float, ...] = BASE_WEIGHTS,
    share: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """Adds `copies` (INT, 0 to `max_repeats`), `mix_size`, `mix_target` and `mix_source_size`.

    `size` is a document's number of words and `sources` the array of sources that hold it
    (null stands for an unnamed source). `key` tells documents apart in the seeded choice; rows
    of equal key get equal copies. Sources in order of their names, the unnamed last,
    get the weights in turn. `share` of all words is dealt out by weight, at most
    `max_repeats` times what a source holds. The two source figures are those of the
    document's first source. An empty table stays empty, and input columns of the added names
    are replaced.

    The driver holds one entry for each distinct set of sources, never one for a document.
    """
    spark = docs.sparkSession
    packed = row_and(
        docs,
        mix_size=F.coalesce(size, F.lit(0)).cast("long"),
        key=F.xxhash64(F.lit(seed), key),
        pattern=F.array_sort(F.array_distinct(F.coalesce(sources, F.array(F.lit(None).cast("string"))))),
    ).withColumn("step", F.pmod("key", F.lit(HASH_STEPS)))
    steps = checkpointed(packed.groupBy("pattern", "step").agg(F.sum("mix_size").alias("words")))
    patterns = {tuple(r.pattern): r.words for r in steps.groupBy("pattern").agg(F.sum("words").alias("words")).collect()}

    held: dict = defaultdict(int)
    for pattern, words in patterns.items():
        for source in pattern:
            held[source] += words
    names = sorted(held, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets = capped_targets(held, weight, share * sum(patterns.values()), max_repeats)
    taken = route(patterns, targets, max_repeats)

    plan = spark.createDataFrame(
        [
            (list(p), taken[p] // n if n else 0, float(taken[p] % n if n else 0), targets[p[0]] if p else 0.0, held[p[0]] if p else 0)
            for p, n in patterns.items()
        ],
        T.StructType()
        .add("pattern", T.ArrayType(T.StringType()))
        .add("passes", "long")
        .add("rest", "double")
        .add("mix_target", "double")
        .add("mix_source_size", "long"),
    )
    small = sum(len(s or "") + 1 for p in patterns for s in p) <= BROADCAST_CHARACTERS
    so_far = F.sum("words").over(Window.partitionBy("pattern").orderBy("step"))
    # The last step of the additional pass is the one after which the sum is nearest to the rest.
    cuts = (
        steps.withColumn("before", so_far - F.col("words"))
        .join(F.broadcast(plan) if small else plan, "pattern")
        .where(F.col("before") + F.col("words") / 2 <= F.col("rest"))
        .groupBy("pattern")
        .agg(F.max("step").alias("last_step"))
    )
    plan = plan.join(cuts, "pattern", "left")
    copies = F.col("passes") + F.when((F.col("rest") > 0) & (F.col("step") <= F.col("last_step")), 1).otherwise(0)
    mixed = packed.join(F.broadcast(plan) if small else plan, "pattern").withColumn("copies", copies.cast("int"))
    return with_results(mixed, ["copies", "mix_size", "mix_target", "mix_source_size"])


def take_mix(docs: DataFrame, key: Column) -> DataFrame:
    """The documents of a mix by `source`, each repeated as often as the mix takes it."""
    mixed = mix_sources(docs, word_count(), F.array("source"), key).where(F.col("copies") > 0)
    repeated = mixed.select(F.struct(*docs.columns).alias("row"), F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
    return repeated.select("row.*")


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix weighted by source takes, repeats counted."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", word_count().alias("size"), F.xxhash64("text").alias("text_hash"))
    mixed = mix_sources(docs, F.col("size"), F.array("source"), F.struct("doc_id", "text_hash"), seed=9)
    return mixed.select(
        "doc_id",
        "size",
        F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"),
        (F.col("size") * F.col("copies")).alias("taken"),
    )
