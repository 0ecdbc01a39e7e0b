"""Monthly rollups over events: the batch layer's measures and their breakdowns.

All of them group by state and admission month with hash aggregation, so Spark
combines partial results on the map side before the shuffle; a state holding a
large share of the rows costs no more than any other.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from admitlake.functions.dates import admission_period
from admitlake.functions.demographics import death_count
from admitlake.schemas import MONTHLY_METRICS

PERIOD_KEY = ["uf", "ano", "mes"]

# Relative standard deviation of the distinct-facility estimate.
FACILITY_RSD = 0.02
# Accuracy of the cost quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def with_period(events: DataFrame, date_col: str = "data_internacao") -> DataFrame:
    """Adds `ano` and `mes`, the year and month of the admission date (null when not a real date)."""
    ano, mes = admission_period(date_col)
    return events.withColumn("ano", ano).withColumn("mes", mes)


def monthly_metrics() -> list[Column]:
    """The four monthly measures: admissions, deaths, total cost and mean stay."""
    return [
        F.count(F.lit(1)).alias("total_internacoes"),
        F.sum(death_count("obito")).cast("long").alias("total_obitos"),
        F.sum("valor_aih").cast("double").alias("total_valor"),
        F.avg("dias_permanencia").cast("double").alias("tempo_medio_permanencia"),
    ]


def monthly_rollup(events: DataFrame) -> DataFrame:
    """Admissions, deaths, cost and mean stay per state and admission month.

    Every row counts, repeats and all-null rows included; null keys form their own
    groups. `events` needs uf, data_internacao, obito, valor_aih and dias_permanencia.
    """
    return with_period(events).groupBy(*PERIOD_KEY).agg(*monthly_metrics())


def has_full_key(key: list[str] = PERIOD_KEY) -> Column:
    cond = F.lit(True)
    for k in key:
        cond = cond & F.col(k).isNotNull()
    return cond


def keyed_groups(rollup: DataFrame, key: list[str] = PERIOD_KEY) -> DataFrame:
    """The groups a keyed serving table can hold: no key column is null."""
    return rollup.where(has_full_key(key))


def null_key_groups(rollup: DataFrame, key: list[str] = PERIOD_KEY) -> DataFrame:
    """The groups a keyed serving table cannot hold because some key column is null."""
    return rollup.where(~has_full_key(key))


def run_counts(events: DataFrame) -> DataFrame:
    """One row: records read, monthly groups produced (null keys counted), and their admissions."""
    rollup = monthly_rollup(events)
    return rollup.agg(
        F.sum("total_internacoes").cast("long").alias("_admissions"),
        F.count(F.lit(1)).alias("groups"),
    ).select(
        F.coalesce(F.col("_admissions"), F.lit(0)).cast("long").alias("records_read"),
        F.col("groups").cast("long"),
        F.coalesce(F.col("_admissions"), F.lit(0)).cast("long").alias("admissions_total"),
    )


def first_archived_copies(events: DataFrame, columns: list[str]) -> DataFrame:
    """One row per non-null event id: the earliest archived copy, then the smallest sequence.

    Rows without an id are all kept. The choice is a `min_by` aggregate, combined
    on the map side, so an event replayed very many times does not land in one task.
    """
    carried = [c for c in columns if c != "id"]
    order = F.struct(F.col("_ingestao_timestamp"), F.col("replay_sequence"))
    chosen = (
        events.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min_by(F.struct(*[F.col(c) for c in carried]), order).alias("_first"))
        .select("id", *[F.col("_first").getField(c).alias(c) for c in carried])
    )
    without_id = events.where(F.col("id").isNull()).select("id", *carried)
    return chosen.unionByName(without_id)


def monthly_rollup_dedup(events: DataFrame) -> DataFrame:
    """The monthly rollup with every archived event counted once."""
    needed = ["id", "uf", "data_internacao", "obito", "valor_aih", "dias_permanencia"]
    return monthly_rollup(first_archived_copies(events, needed))


def monthly_counts_by(events: DataFrame, attribute: str, out: str = "internacoes") -> DataFrame:
    """Admissions per state, month and value of `attribute`; rows with a null key or value left out."""
    return (
        with_period(events)
        .where(has_full_key(PERIOD_KEY) & F.col(attribute).isNotNull())
        .groupBy(*PERIOD_KEY, attribute)
        .agg(F.count(F.lit(1)).alias(out))
    )


def counts_as_map(counts: DataFrame, key: list[str], attribute: str, count_col: str, out: str) -> DataFrame:
    """Folds (key, attribute, count) rows into one map per key, entries sorted by attribute.

    The collected list holds one entry per distinct attribute value of a group, so it
    is bounded by the code space (age bands, diagnosis codes), not by the row count.
    """
    return counts.groupBy(*key).agg(
        F.map_from_entries(
            F.array_sort(F.collect_list(F.struct(F.col(attribute).alias("k"), F.col(count_col).alias("v"))))
        ).alias(out)
    )


def empty_count_map() -> Column:
    return F.create_map().cast("map<string,bigint>")


BREAKDOWNS = {"faixa_etaria": "internacoes_por_faixa_etaria", "cid_principal": "internacoes_por_cid"}


def monthly_grouping_sets(events: DataFrame) -> DataFrame:
    """Monthly measures and per-band and per-diagnosis counts from one scan.

    Grouping sets (state, month), (state, month, band) and (state, month, diagnosis)
    run as one aggregation over the expanded rows, with map-side partial aggregates;
    `_set` tells the sets apart (0 monthly, 1 band, 2 diagnosis).
    """
    needed = events.select("uf", "data_internacao", "obito", "valor_aih", "dias_permanencia",
                           *BREAKDOWNS.keys())
    dims = [*PERIOD_KEY, *BREAKDOWNS.keys()]
    sets = [PERIOD_KEY, [*PERIOD_KEY, "faixa_etaria"], [*PERIOD_KEY, "cid_principal"]]
    grouped = with_period(needed).groupingSets(sets, *dims).agg(*monthly_metrics(), F.grouping_id().alias("_gid"))
    # grouping_id has one bit per dimension, set when the dimension is not grouped.
    set_of = F.when(F.col("_gid") == 3, F.lit(0)).when(F.col("_gid") == 1, F.lit(1)).otherwise(F.lit(2))
    return grouped.withColumn("_set", set_of).drop("_gid")


def breakdowns_from_sets(sets: DataFrame) -> DataFrame:
    """All monthly groups (null keys included) with the band and diagnosis maps (empty, not null)."""
    base = sets.where(F.col("_set") == 0).select(*PERIOD_KEY, *MONTHLY_METRICS)
    out = base
    for i, (attribute, map_col) in enumerate(BREAKDOWNS.items(), start=1):
        counts = sets.where((F.col("_set") == i) & F.col(attribute).isNotNull()).select(
            *PERIOD_KEY, attribute, F.col("total_internacoes").alias("internacoes"))
        folded = counts_as_map(counts, PERIOD_KEY, attribute, "internacoes", map_col)
        on = [out[k].eqNullSafe(folded[k]) for k in PERIOD_KEY]
        out = out.join(folded, on, "left").select(*[out[c] for c in out.columns], folded[map_col])
        out = out.withColumn(map_col, F.coalesce(map_col, empty_count_map()))
    return out


def monthly_with_breakdowns(events: DataFrame) -> DataFrame:
    """Keyed monthly measures with the age-band and diagnosis breakdowns as maps.

    Groups with a null state, year or month are left out; a group with no known
    band or diagnosis gets an empty map, not null.
    """
    return keyed_groups(breakdowns_from_sets(monthly_grouping_sets(events)))


def monthly_cost_quantiles(events: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of cost per keyed state and month, with the exact count.

    `percentile_approx` keeps a mergeable sketch per group, so each group's rank
    error stays within n / accuracy without sorting any group in one task.
    """
    q = F.percentile_approx("valor_aih", [0.5, 0.9], accuracy)
    return (
        with_period(events)
        .where(has_full_key(PERIOD_KEY) & F.col("valor_aih").isNotNull())
        .groupBy(*PERIOD_KEY)
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(*PERIOD_KEY, "n",
                F.col("_q")[0].cast("double").alias("valor_p50"),
                F.col("_q")[1].cast("double").alias("valor_p90"))
    )


def monthly_distinct_facilities(events: DataFrame, rsd: float = FACILITY_RSD) -> DataFrame:
    """Exact admissions and an approximate count of distinct facilities per keyed state and month."""
    return (
        with_period(events)
        .where(has_full_key(PERIOD_KEY))
        .groupBy(*PERIOD_KEY)
        .agg(F.count(F.lit(1)).alias("admissions"),
             F.approx_count_distinct("cnes", rsd).cast("long").alias("facilities"))
    )


def top_diagnoses_by_state(events: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent main diagnoses per state, ties broken by code; ranks 1..k.

    Counting first shrinks each state to one row per distinct diagnosis, so the
    ranking window sees a bounded number of rows per state.
    """
    counts = (
        events.where(F.col("uf").isNotNull() & F.col("cid_principal").isNotNull())
        .groupBy("uf", "cid_principal")
        .agg(F.count(F.lit(1)).alias("admissions"))
    )
    w = Window.partitionBy("uf").orderBy(F.col("admissions").desc(), F.col("cid_principal").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("uf", F.col("rank").cast("int"), "cid_principal", "admissions")
    )


def hospital_mortality(events: DataFrame) -> DataFrame:
    """Each hospital's deaths beside those expected from its patients' age band, sex and diagnosis group.

    Replayed and re-archived events count once; events without an id are left out. The
    diagnosis group is the code's first letter. A stratum's death rate is taken over all
    hospitals, so observed and expected deaths have the same total. Rates are summed over
    one row per hospital and stratum, never over single admissions.
    """
    stratum = ["faixa_etaria", "sexo", "_group"]
    letter = F.translate(F.substring("cid_principal", 1, 1), ascii_lowercase, ascii_uppercase)
    admissions = events.where(F.col("id").isNotNull()).select(
        "id", "cnes", "faixa_etaria", "sexo", F.when(letter != "", letter).alias("_group"),
        death_count("obito").alias("_death")).distinct()
    counts = admissions.groupBy("cnes", *stratum).agg(F.count(F.lit(1)).alias("_n"), F.sum("_death").alias("_deaths"))
    everywhere = Window.partitionBy(*stratum)
    rate = F.sum("_deaths").over(everywhere) / F.sum("_n").over(everywhere)
    expected = F.col("obitos_esperados")
    return (
        counts.withColumn("_expected", F.col("_n") * rate)
        .groupBy("cnes")
        .agg(F.sum("_n").alias("internacoes"), F.sum("_deaths").alias("obitos"),
             F.sum("_expected").alias("obitos_esperados"))
        .withColumn("razao", F.when(expected != 0, F.col("obitos") / expected))
    )


def replay_inflation(events: DataFrame) -> DataFrame:
    """Per state and month (null keys as values): all rows, distinct ids and the repeated rows."""
    return (
        with_period(events)
        .groupBy(*PERIOD_KEY)
        .agg(F.count(F.lit(1)).alias("rows"),
             F.count_distinct("id").alias("distinct_ids"),
             F.count("id").alias("_with_id"))
        .select(*PERIOD_KEY, "rows", F.col("distinct_ids").cast("long"),
                (F.col("_with_id") - F.col("distinct_ids")).cast("long").alias("repeated_rows"))
    )
