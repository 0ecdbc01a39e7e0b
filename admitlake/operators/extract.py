"""Selecting raw admissions for replay: bounds, extract order, cycles, sequence and chunks.

The replay publishes the selection in a fixed order, repeating it in numbered
cycles, with a sequence number that keeps counting across cycles and fixed-size
chunks per cycle. All positions come from `number_rows`, never from a
single-partition window.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admitlake.functions.text import strip_whitespace
from admitlake.operators.numbering import number_rows

# The default extract order: billing period, admission and discharge dates, admission number.
DEFAULT_SORT_SPEC = "ano_cmpt,mes_cmpt,dt_inter,dt_saida,n_aih"
# Up to this many rows per cycle, the cycle is selected as a top-k instead of numbering the table.
MAX_TOP_K = 100_000
COMPACT_DATE = re.compile(r"^[0-9]{8}$")


def parse_sort_spec(spec: str | None, columns: list[str]) -> list[tuple[str, bool]]:
    """(column, descending) pairs from `a,-b,c`; an empty spec is the default; unknown columns are refused."""
    text = (spec or "").strip() or DEFAULT_SORT_SPEC
    out = []
    for part in text.split(","):
        part = part.strip()
        if not part:
            continue
        descending = part.startswith("-")
        name = part[1:].strip() if descending else part
        if name not in columns:
            raise ValueError(f"unknown sort column: {name!r}")
        out.append((name, descending))
    if not out:
        raise ValueError("empty sort specification")
    return out


def extract_order(spec: str | None, columns: list[str]) -> list[Column]:
    """The sort columns of the spec (nulls last both ways), then every other column ascending as tie-breakers."""
    keys = parse_sort_spec(spec, columns)
    named = {name for name, _ in keys}
    order = [F.col(n).desc_nulls_last() if desc else F.col(n).asc_nulls_last() for n, desc in keys]
    order += [F.col(c).asc_nulls_last() for c in columns if c not in named]
    return order


def filter_billing_year(df: DataFrame, start: int | None = None, end: int | None = None) -> DataFrame:
    """Rows whose billing year lies within the optional inclusive bounds; a null year fails any bound."""
    if start is not None:
        df = df.where(F.col("ano_cmpt") >= F.lit(int(start)))
    if end is not None:
        df = df.where(F.col("ano_cmpt") <= F.lit(int(end)))
    return df


def check_compact_date(bound: str | None, what: str) -> str | None:
    if bound is not None and not COMPACT_DATE.match(str(bound)):
        raise ValueError(f"{what} must be 8 digits (yyyyMMdd): {bound!r}")
    return bound


def filter_admission_date(df: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Rows whose raw admission-date text lies within inclusive bounds, compared as text, untrimmed."""
    check_compact_date(start, "start date")
    check_compact_date(end, "end date")
    if start is not None:
        df = df.where(F.col("dt_inter") >= F.lit(start))
    if end is not None:
        df = df.where(F.col("dt_inter") <= F.lit(end))
    return df


def ordered_extract(df: DataFrame, spec: str | None = None, out: str = "pos", sort: bool = True,
                    keep: list[str] | None = None) -> DataFrame:
    """Every row, or its `keep` columns, with its 1-based position in the extract order.

    With `sort=False` the rows keep the order in which the source delivers them
    (file and row-group order), numbered without sorting by any column.
    """
    if not sort:
        arrival = df.withColumn("_arrival", F.monotonically_increasing_id())
        return number_rows(arrival, [F.col("_arrival").asc()], out=out, keep=keep or df.columns)
    return number_rows(df, extract_order(spec, df.columns), out=out, keep=keep)


def backfill_cycles(df: DataFrame, cycles: int) -> DataFrame:
    """The bag union of `cycles` passes over the rows, each tagged with its 1-based `replay_cycle`."""
    if cycles < 1:
        raise ValueError("cycles must be at least 1")
    cycle = F.explode(F.sequence(F.lit(1), F.lit(int(cycles)))).alias("replay_cycle")
    return df.select("*", cycle)


def replay_positions(positioned: DataFrame, rows_per_cycle: int, cycles: int, pos: str = "position") -> DataFrame:
    """Every positioned row once per cycle, with `replay_sequence = (cycle - 1) * rows_per_cycle + position`."""
    return backfill_cycles(positioned, cycles).withColumn(
        "replay_sequence",
        ((F.col("replay_cycle") - 1).cast("long") * F.lit(int(rows_per_cycle)) + F.col(pos)).cast("long"),
    )


def chunk_of(pos: str | Column, size: int) -> Column:
    """The 0-based chunk of a 1-based position within its cycle."""
    p = F.col(pos) if isinstance(pos, str) else pos
    return F.floor((p - 1) / F.lit(int(size))).cast("int")


def chunk_summary(positioned: DataFrame, rows_per_cycle: int, cycles: int, size: int,
                  pos: str = "position") -> DataFrame:
    """Per cycle and chunk: rows, running total sent, and the range of non-blank admission dates.

    Chunks are identical in every cycle, so they are summarised once and then repeated per cycle.
    """
    dt = strip_whitespace("dt_inter")
    dt = F.when(dt != "", dt)
    chunks = (
        positioned.withColumn("chunk", chunk_of(pos, size))
        .groupBy("chunk")
        .agg(F.count(F.lit(1)).alias("rows"), F.max(pos).alias("_last"),
             F.min(dt).alias("dt_inter_min"), F.max(dt).alias("dt_inter_max"))
    )
    return backfill_cycles(chunks, cycles).select(
        "replay_cycle", "chunk", "rows",
        ((F.col("replay_cycle") - 1).cast("long") * F.lit(int(rows_per_cycle)) + F.col("_last"))
        .cast("long").alias("sent_total"),
        "dt_inter_min", "dt_inter_max",
    )


def limit_extract(df: DataFrame, spec: str | None, limit: int = 0, total: int = 0) -> DataFrame:
    """Ordered rows with a per-cycle limit and a run total; 0 means unlimited.

    Each cycle takes the first L = min(limit, N) rows (with no limit, the total caps
    the selection); cycles repeat until `total` rows are emitted. Output row s is the
    ((s - 1) mod L + 1)-th row with `replay_sequence` s and `replay_cycle` floor((s - 1) / L) + 1.
    """
    n_rows = df.count()
    cap = limit if limit > 0 else total
    per_cycle = min(cap, n_rows) if cap > 0 else n_rows
    if per_cycle == 0:
        empty = df.where(F.lit(False))
        return empty.withColumn("replay_sequence", F.lit(None).cast("long")).withColumn(
            "replay_cycle", F.lit(None).cast("int"))
    order = extract_order(spec, df.columns)
    if per_cycle <= MAX_TOP_K:
        chosen = number_rows(df.orderBy(*order).limit(per_cycle), order, out="_p")
    else:
        chosen = number_rows(df, order, out="_p").where(F.col("_p") <= per_cycle)
    run_total = total if total > 0 else per_cycle
    last_cycle = F.floor((F.lit(run_total) - F.col("_p")) / F.lit(per_cycle)) + 1
    out = (
        chosen.where(F.col("_p") <= run_total)
        .withColumn("replay_cycle", F.explode(F.sequence(F.lit(1), last_cycle.cast("int"))))
        .withColumn("replay_sequence",
                    ((F.col("replay_cycle") - 1).cast("long") * F.lit(per_cycle) + F.col("_p")).cast("long"))
    )
    return out.select(*df.columns, "replay_sequence", "replay_cycle")
