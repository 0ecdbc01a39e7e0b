"""Gap-free, 1-based row positions in a total order, without a single-task window.

An unpartitioned `row_number()` sorts every row in one task. Instead the rows are
range-partitioned on the order, sorted within each partition, and numbered from
per-partition offsets:

1. `repartitionByRange` + `sortWithinPartitions` lay the rows out so that partition
   i holds a contiguous run of the global order (within each group, if grouped);
2. each row gets its partition id and `monotonically_increasing_id()`, which is
   consecutive within a partition; the result is checkpointed to the shared
   checkpoint folder so both uses below see the same layout even if tasks rerun;
3. a small table of (partition, group) counts gives each run its starting offset
   via a window over at most `partitions x groups-per-partition` rows;
4. position = offset + index within the run + 1.

A hot group spans several range partitions, so no task receives more than its
share of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from admitlake.runtime import checkpoint_dir

# Without groups the offsets table has one row per range partition; up to this many are broadcast.
MAX_BROADCAST_OFFSETS = 1_000_000


def number_rows(
    df: DataFrame,
    order: list[Column],
    out: str = "pos",
    group_by: list[str] | None = None,
    num_partitions: int | None = None,
    keep: list[str] | None = None,
    computed: dict[str, Column] | None = None,
) -> DataFrame:
    """Adds `out` (BIGINT), the 1-based position of each row in `order`, restarting per group.

    With `keep`, only these columns are written to the checkpoint and returned. `computed`
    adds columns once the rows lie in order: what is costly to compute belongs there, as
    everything before is computed twice, once for a sample that finds the ranges.
    """
    group_by = group_by or []
    computed = computed or {}
    keep = [*df.columns, *computed] if keep is None else keep
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    range_order = [F.col(g).asc_nulls_last() for g in group_by] + order
    laid_out = (
        df.repartitionByRange(n, *range_order)
        .sortWithinPartitions(*range_order)
        .withColumns(computed)
        .select(*dict.fromkeys([*keep, *group_by]))
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    runs = laid_out.groupBy("_pid", *group_by).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first_mid")
    )
    spec = Window.partitionBy(*group_by).orderBy("_pid") if group_by else Window.orderBy("_pid")
    before = spec.rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    renamed = {g: f"_g{i}" for i, g in enumerate(group_by)}
    offsets = offsets.select(F.col("_pid").alias("_opid"), *[F.col(g).alias(a) for g, a in renamed.items()],
                             "_first_mid", "_offset")
    if not group_by and n <= MAX_BROADCAST_OFFSETS:
        offsets = F.broadcast(offsets)
    on = [F.col("_pid") == F.col("_opid")] + [F.col(g).eqNullSafe(F.col(a)) for g, a in renamed.items()]
    joined = laid_out.join(offsets, on, "inner")
    position = F.col("_offset") + (F.col("_mid") - F.col("_first_mid")) + F.lit(1)
    return joined.select(*keep, position.cast("long").alias(out))
