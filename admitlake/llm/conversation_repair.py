"""Finds faults in the structure of conversations and mends them at the lowest cost.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn, each of them once, with text, and not broken off. What can be done to a turn,
and what it costs, is in `turn_edits`; missing turns are inserted without text.

For the search only a turn's role and fault matter, so it becomes one of nine symbols. For any
run of symbols a transfer matrix says, for each state before and after it, what the cheapest
edits cost and which they are; the matrix of two runs in a row is the min-plus product of
theirs. Re-Pair finds the runs that come up again and again in the conversations of a batch and
makes each a rule, whose matrix is worked out once, from those of its halves, for all of them.
A conversation of any length can so be cut anywhere and searched by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admitlake.llm.tables import text_key

WHITE_SPACE = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, BROKEN_OFF_COST = 1, 2, 5, 5

# What a conversation has had so far: nothing, a system turn, a question, or an answer.
STATES = START, SYSTEM, ASKED, ANSWERED = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): ASKED, (SYSTEM, "u"): ASKED, (ASKED, "a"): ANSWERED, (ANSWERED, "u"): ASKED}
SOUND = (START, ANSWERED)
FULL_ROLE = {"u": "user", "a": "assistant"}

# The edits of a run are a rope: a string, or a pair of ropes that follow one another.
Rope = str | tuple
Matrix = list[list[tuple[int, Rope] | None]]


def spell(rope: Rope) -> str:
    """The text of a rope."""
    parts, left = [], [rope]
    while left:
        part = left.pop()
        if isinstance(part, str):
            parts.append(part)
        else:
            left += (part[1], part[0])
    return "".join(parts)


def cheaper(a: tuple[int, Rope] | None, b: tuple[int, Rope] | None) -> tuple[int, Rope] | None:
    """The cheaper of two ways; of equally cheap ones, that whose edits come first in the alphabet."""
    if a is None or b is None:
        return b if a is None else a
    if a[0] != b[0]:
        return min(a, b, key=lambda way: way[0])
    return min(a, b, key=lambda way: spell(way[1]))


def product(first: Matrix, second: Matrix) -> Matrix:
    """The transfer matrix of two runs in a row."""
    out: Matrix = []
    for row in first:
        ways: list[tuple[int, Rope] | None] = [None] * len(STATES)
        for before, after in zip(row, second, strict=True):
            if before is not None:
                for to, way in enumerate(after):
                    if way is not None:
                        ways[to] = cheaper(ways[to], (before[0] + way[0], (before[1], way[1])))
        out.append(ways)
    return out


def matrix(steps: list[tuple[int, int, int, str]]) -> Matrix:
    """A transfer matrix from steps (state before, state after, cost, edit)."""
    out: Matrix = [[None] * len(STATES) for _ in STATES]
    for before, after, cost, edit in steps:
        out[before][after] = cheaper(out[before][after], (cost, edit))
    return out


def insertions() -> Matrix:
    """Any number of turns inserted at one place; more than two never pay."""
    none = [(s, s, 0, "") for s in STATES]
    one = matrix([*none, *((s, to, INSERT_COST, INSERT) for (s, role), to in NEXT.items() if role in FULL_ROLE)])
    return product(one, one)


def turn_edits(role: str, broken_off: bool, must_go: bool) -> Matrix:
    """What can be done to one turn: keep it, make it a user or assistant turn, or delete it."""
    steps = [(s, s, DELETE_COST, DELETE) for s in STATES]
    if not must_go:
        extra = BROKEN_OFF_COST if broken_off else 0
        steps += [(s, to, extra, KEEP) for (s, r), to in NEXT.items() if r == role]
        steps += [(s, to, extra + REROLE_COST, REROLE) for (s, r), to in NEXT.items() if r in FULL_ROLE]
    return matrix(steps)


# Symbol 0 is a turn that must go; the others are 1 + 2 * (place of the role in ROLES) + broken off.
ROLES = ["", "s", "u", "a"]
GAP = insertions()
SYMBOLS = [product(GAP, turn_edits("", False, True))] + [
    product(GAP, turn_edits(role, broken, False)) for role in ROLES for broken in (False, True)]


def re_pair(symbols: np.ndarray, rare: int = 4) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Replaces the most frequent pair of neighbours by a new symbol until every pair is rare.

    Returns what is left of the sequence and the pair that each new symbol, from 9 on, stands
    for. Negative symbols separate conversations and are never part of a pair.
    """
    rules: list[tuple[int, int]] = []
    while len(symbols) > 1:
        pairs = np.where((symbols[:-1] >= 0) & (symbols[1:] >= 0), (symbols[:-1] << 32) | symbols[1:], -1)
        found, counts = np.unique(pairs[pairs >= 0], return_counts=True)
        if not len(found) or counts.max() < rare:
            break
        pair = found[counts.argmax()]
        at = np.flatnonzero(pairs == pair)
        # Where a symbol is paired with itself, every second pair of a run overlaps the one before.
        run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, np.arange(len(at)), 0))
        at = at[(np.arange(len(at)) - run) % 2 == 0]
        symbols[at] = len(SYMBOLS) + len(rules)
        symbols = np.delete(symbols, at + 1)
        rules.append((int(pair >> 32), int(pair & 0xFFFFFFFF)))
    return symbols, rules


def run_matrices(symbols: np.ndarray, starts: np.ndarray) -> list[Matrix]:
    """The transfer matrix of each run of symbols; `starts` are the places where runs begin."""
    left, rules = re_pair(np.insert(symbols.astype(np.int64), starts, -1))
    known = list(SYMBOLS)
    for a, b in rules:
        known.append(product(known[a], known[b]))
    shared: dict[tuple, Matrix] = {}
    found = []
    for run in np.split(left, np.flatnonzero(left < 0))[1:]:
        key = tuple(run[1:].tolist())
        if key not in shared:
            whole = known[key[0]]
            for symbol in key[1:]:
                whole = product(whole, known[symbol])
            shared[key] = whole
        found.append(shared[key])
    return found


def turn_order(turns: DataFrame) -> DataFrame:
    """Turns with `text_key`; by conv_id, turn, role and it, a conversation is in order."""
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", text_key())


ORDER = ["conv_id", "turn", "role", "text_key"]


def judged_turns(turns: DataFrame) -> DataFrame:
    """One row for equal turns of one number, with the count of `copies` and the first one's faults."""
    told = F.rtrim("text", F.lit(WHITE_SPACE))
    rows = turn_order(turns).select(*ORDER, (told == "").alias("blank"), (~F.right(told, F.lit(1)).isin(".", "!", "?")).alias("broken_off"))
    rows = rows.groupBy(*ORDER).agg(F.count(F.lit(1)).alias("copies"), F.first("blank").alias("blank"), F.first("broken_off").alias("broken_off"))
    place = F.struct(F.col("turn").isNotNull(), F.col("turn"))
    firsts = rows.groupBy("conv_id", "role", "text_key").agg(F.min(place)["turn"].alias("turn"))
    firsts = firsts.select(*[F.col(c).alias(f"first_{c}") for c in ORDER])
    # Both sides have each of these keys once, so no conversation is too large for the join.
    same = [F.col(c).eqNullSafe(F.col(f"first_{c}")) for c in ORDER]
    return rows.join(firsts, same, "left").select(*rows.columns, F.col("first_role").isNotNull().alias("first"))


def turn_symbol() -> Column:
    role = F.greatest(F.array_position(F.array(*map(F.lit, ROLES)), F.left("role", F.lit(1))) - 1, F.lit(0))
    return F.when(F.col("blank") | ~F.col("first"), 0).otherwise(1 + 2 * role + F.col("broken_off").cast("int")).cast("long")


def pieces_of_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each conversation's turns in a batch: where they begin, and the matrix of all of them."""
    for batch in batches:
        if not len(batch):
            continue
        conv = batch["conv_id"].fill_null(0).to_numpy() * 2 + batch["conv_id"].is_null().to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.diff(conv, prepend=conv[0] - 1))
        copies = batch["copies"].to_numpy()
        begin = np.cumsum(copies) - copies
        # Copies of a turn must go.
        symbols = np.zeros(copies.sum(), dtype=np.int64)
        symbols[begin] = batch["symbol"].to_numpy()
        matrices = run_matrices(symbols, begin[starts])
        initials = np.array(batch["initial"].to_pylist(), dtype=object)
        pairs = np.append("", initials[:-1] + initials[1:])
        bad = copies - 1 + ~np.isin(pairs, ["su", "ua", "au"])
        bad[starts] = copies[starts] - 1
        cells = [[cell for row in m for cell in row] for m in matrices]
        yield pa.RecordBatch.from_arrays([
            *(batch[c].take(pa.array(starts)) for c in ORDER),
            pa.array(initials[starts], pa.string()),
            pa.array(initials[np.append(starts[1:], len(batch)) - 1], pa.string()),
            pa.array(np.add.reduceat(bad, starts), pa.int64()),
            pa.array([[c and c[0] for c in row] for row in cells], pa.list_(pa.int64())),
            pa.array([[c and spell(c[1]) for c in row] for row in cells], pa.list_(pa.string())),
        ], [*ORDER, "first", "last", "illegal", "costs", "audits"])


PIECE = "conv_id long, turn long, role string, text_key binary, first string, last string, illegal long, costs array<long>, audits array<string>"


def joined_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its pieces, which come in order."""
    names = ["edited", "illegal", "cost", "audit"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
    current, ways, illegal, last = None, None, 0, ""

    def finished() -> tuple:
        end = product([ways], GAP)[0]
        cost, audit = cheaper(*(end[s] for s in SOUND))
        return current, illegal, cost, spell(audit)

    for batch in batches:
        done = []
        columns = (batch[c].to_pylist() for c in ("conv_id", "first", "last", "illegal", "costs", "audits"))
        for conv_id, begins, ends, bad, costs, audits in zip(*columns, strict=True):
            cells = [None if c is None else (c, a) for c, a in zip(costs, audits, strict=True)]
            piece = [cells[i : i + len(STATES)] for i in range(0, len(cells), len(STATES))]
            if ways is not None and conv_id == current:
                ways = product([ways], piece)[0]
                illegal += bad + (last + begins not in ("su", "ua", "au"))
            else:
                if ways is not None:
                    done.append(finished())
                current, ways, illegal = conv_id, piece[START], bad
            last = ends
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done, strict=True), types, strict=True)], names)
    if ways is not None:
        yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(finished(), types, strict=True)], names)


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and the cheapest edits that mend it.

    Reads conv_id, turn, role and text; other columns are ignored. Null roles and texts count as
    empty, a null conv_id is a conversation of its own, and turns come in order of turn (nulls
    first), role and a digest of the text. `gaps` are missing turn numbers. Each turn counts for
    its first fault: `blank`, `duplicate` (role and text as in an earlier turn, also in a repeated
    row) or `truncated` (the text doesn't end in . ! or ?). `illegal` are neighbours in a wrong
    order. `audit` has a letter for each edit in order (K keep, R other role, D delete, I insert)
    and `cost` their sum. An empty table gives no rows.
    """
    rows = judged_turns(turns)
    faults = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        F.sum(F.when(F.col("blank"), F.col("copies")).otherwise(0)).alias("blank"),
        F.sum(F.when(~F.col("blank"), F.col("copies") - F.col("first").cast("int")).otherwise(0)).alias("duplicate"),
        F.count_if(~F.col("blank") & F.col("first") & F.col("broken_off")).alias("truncated"),
    )
    in_order = rows.select(*ORDER, "copies", turn_symbol().alias("symbol"), F.left("role", F.lit(1)).alias("initial"))
    in_order = in_order.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)
    pieces = in_order.mapInArrow(pieces_of_conversations, PIECE)
    edits = pieces.repartition("conv_id").sortWithinPartitions(*ORDER).mapInArrow(joined_pieces, "edited long, illegal long, cost long, audit string")
    return faults.join(edits, F.col("conv_id").eqNullSafe(F.col("edited"))).drop("edited")


def repaired_turns(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str, str]]:
    """Edit, role and text of each turn that the edits leave or add."""
    state = START
    for edit in audit:
        role, text = ("", "") if edit == INSERT else next(turns)
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = next(full for initial, full in FULL_ROLE.items() if (state, initial) in NEXT)
        state = NEXT[state, role[:1]]
        yield edit, role, text


def repair_turns(turns: DataFrame, plan: DataFrame) -> DataFrame:
    """The mended conversations: conv_id, `position` from 0, role, text and the edit that each turn had.

    `plan` is what `plan_repairs` returns for the same turns. The turns of a conversation come in
    order within one partition. They are written one by one, so long conversations need no memory.
    """
    rows = turn_order(turns).withColumn("audit", F.lit(None).cast("string"))
    audits = plan.select("conv_id", *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in ("turn", "role", "text", "text_key")], "audit")
    in_order = rows.unionByName(audits).repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER[1:])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given = ((b, row) for b in batches for row in zip(*(b[c].to_pylist() for c in ("conv_id", "role", "text", "audit")), strict=True))
        done: list[tuple] = []
        size = 0

        def flushed() -> pa.RecordBatch:
            types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done, strict=True), types, strict=True)], names)

        names = ["conv_id", "position", "role", "text", "edit"]
        for _, (conv_id, _, _, audit) in given:
            own = ((role, text) for _, (_, role, text, _) in given)
            for position, (edit, role, text) in enumerate(repaired_turns(audit, own)):
                done.append((conv_id, position, role, text, edit))
                size += len(text)
                if len(done) >= 10_000 or size > 1 << 24:
                    yield flushed()
                    done, size = [], 0
        if done:
            yield flushed()

    return in_order.mapInArrow(write, "conv_id long, position long, role string, text string, edit string")


def digest_turns(repaired: DataFrame) -> DataFrame:
    """SHA-256 over the `role:text` lines of each mended conversation, as `repaired_sha256`."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            done = []
            for conv_id, position, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "position", "role", "text")), strict=True):
                if position == 0:
                    if running:
                        done.append((current, running.hexdigest()))
                    current, running = conv_id, sha256()
                else:
                    running.update(b"\n")
                running.update(f"{role}:{text}".encode())
            if done:
                yield rows_of(done)
        if running:
            yield rows_of([(current, running.hexdigest())])

    def rows_of(done: list[tuple]) -> pa.RecordBatch:
        ids, digests = zip(*done, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(digests)], ["conv_id", "repaired_sha256"])

    return repaired.mapInArrow(digest, "conv_id long, repaired_sha256 string")
