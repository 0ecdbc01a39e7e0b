"""Municipalities that patients from elsewhere are drawn to for hospital care."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitlake.functions.text import clean_text
from admitlake.runtime import checkpoint_dir

# Share of a municipality's weight that follows its patients; the rest is spread evenly.
FOLLOWED = 0.85
# Largest relative change of any weight in a last step, well below the error of 0.001 allowed.
SETTLED = 1e-6
# Steps that are mixed for the next guess.
MEMORY = 6


def journeys(admissions: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Patients per pair of municipalities `de` (home) and `para` (hospital), where these differ."""
    rows = admissions.select(clean_text("munic_res").alias("de"), clean_text("munic_mov").alias("para"))
    rows = rows.where("de != para").groupBy("de", "para").agg(F.count(F.lit(1)).alias("n"))
    for place in ("de", "para"):
        known = prefixes.select(F.col("prefixo").alias(f"prefixo_{place}"))
        real = F.col(place).rlike("^[0-9]{6}$") & (F.substring(place, 1, 2) == F.col(f"prefixo_{place}"))
        rows = rows.join(known, real, "left_semi")
    return rows


def referral_centres(admissions: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Municipalities with the journeys to and from them and `posto`, their weight as a centre (PageRank).

    The journeys stay in Spark; only the weights, one number for each municipality of the
    country, come to the driver after each step. A step reads the kept journeys once and moves
    nothing between tasks: each adds up what its own journeys carry. Every guess mixes the last
    steps so that they nearly cancel out (Anderson acceleration), which takes a fraction of the steps.
    """
    spark = admissions.sparkSession
    checkpoint_dir(spark)
    flows = journeys(admissions, prefixes).checkpoint()
    sent = flows.groupBy(F.col("de").alias("municipio")).agg(F.sum("n").alias("enviadas"))
    received = flows.groupBy(F.col("para").alias("municipio")).agg(F.sum("n").alias("recebidas"))
    places = received.join(sent, "municipio", "full").fillna(0).join(
        prefixes.select("prefixo", "uf"), F.substring("municipio", 1, 2) == F.col("prefixo")).drop("prefixo").checkpoint()
    known = places.select(F.col("municipio").cast("int").alias("codigo"), "enviadas").orderBy("codigo").toArrow()
    codes, leaves = known["codigo"].to_numpy(), known["enviadas"].to_numpy() > 0
    share = (F.col("n") / F.col("enviadas")).alias("parcela")
    shares = flows.join(sent, F.col("de") == F.col("municipio")).select(F.col("de").cast("int"), F.col("para").cast("int"), share).persist()

    def step(weights: np.ndarray) -> np.ndarray:
        now = spark.sparkContext.broadcast((codes, weights))

        def carry(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            codes, weights = now.value
            arrived = np.zeros(len(codes))
            for batch in batches:
                home, hospital, share = (column.to_numpy() for column in batch.columns)
                carried = weights[np.searchsorted(codes, home)] * share
                arrived += np.bincount(np.searchsorted(codes, hospital), carried, len(codes))
            at = np.flatnonzero(arrived)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(arrived[at])], ["lugar", "posto"])

        moved = shares.mapInArrow(carry, "lugar long, posto double").toArrow()
        now.destroy()
        arrived = np.bincount(moved["lugar"].to_numpy(), moved["posto"].to_numpy(), len(codes))
        return (1 - FOLLOWED) / len(codes) + FOLLOWED * (arrived + weights[~leaves].sum() / len(codes))

    weights = np.full(len(codes), 1 / max(1, len(codes)))
    results, changes = [], []
    while len(codes):
        result = step(weights)
        results, changes = [*results[-MEMORY:], result], [*changes[-MEMORY:], result - weights]
        if (np.abs(changes[-1]) <= SETTLED * weights).all():
            break
        weights = result
        if len(results) > 1:
            mix = np.linalg.lstsq(np.diff(changes, axis=0).T, changes[-1], rcond=None)[0]
            mixed = result - mix @ np.diff(results, axis=0)
            weights = mixed if (mixed > 0).all() else result
    shares.unpersist()
    ranks = spark.createDataFrame(pa.table({"codigo": codes, "posto": weights}))
    return places.join(ranks, F.col("municipio").cast("int") == F.col("codigo")).select("municipio", "uf", "recebidas", "enviadas", "posto")
