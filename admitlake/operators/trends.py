"""Lasting changes in the death rate of a state's hospitals."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitlake.operators.rollups import PERIOD_KEY, has_full_key, with_period


def misfit(admissions: np.ndarray, deaths: np.ndarray) -> np.ndarray:
    """Twice the negative log-likelihood of periods with one death rate each."""
    alive = admissions - deaths
    with np.errstate(divide="ignore", invalid="ignore"):
        terms = [np.where(part > 0, part * np.log(part / admissions), 0.0) for part in (deaths, alive)]
    return -2 * (terms[0] + terms[1])


def cut_into_periods(admissions: np.ndarray, deaths: np.ndarray) -> list[int]:
    """First months of the periods that fit best, each but the first at a price of 2 ln(months).

    The best cut up to each month comes from the best cuts up to all months before it. Of
    equally good ones, that with fewer periods wins.
    """
    months = len(admissions)
    n, d = (np.concatenate([[0], np.cumsum(x)]) for x in (admissions, deaths))
    price = 2 * np.log(months)
    cost, periods, start = np.full(months + 1, -price), np.zeros(months + 1, dtype=int), np.zeros(months + 1, dtype=int)
    for end in range(1, months + 1):
        total = cost[:end] + price + misfit(n[end] - n[:end], d[end] - d[:end])
        good = np.flatnonzero(total <= total.min() + 1e-9)
        start[end] = good[periods[good].argmin()]
        cost[end], periods[end] = total[start[end]], periods[start[end]] + 1
    firsts, end = [], months
    while end:
        end = start[end]
        firsts.append(int(end))
    return firsts[::-1]


def mortality_shifts(events: DataFrame) -> DataFrame:
    """Each state's months with admissions, cut into periods of steady in-hospital mortality.

    Replayed and repeated events count once; those without id, state or admission month don't
    count. Python sees one row for each month of a state.
    """
    admissions = with_period(events).select("id", *PERIOD_KEY, F.coalesce("obito", F.lit(False)).alias("obito"))
    admissions = admissions.where(has_full_key(["id", *PERIOD_KEY])).distinct()
    months = admissions.groupBy("uf", F.make_date("ano", "mes", F.lit(1)).alias("inicio")).agg(
        F.count(F.lit(1)).alias("internacoes"), F.count_if("obito").alias("obitos"))

    def periods(state: pd.DataFrame) -> pd.DataFrame:
        state = state.sort_values("inicio", ignore_index=True)
        firsts = cut_into_periods(state["internacoes"].to_numpy(), state["obitos"].to_numpy())
        number = np.searchsorted(firsts, state.index, side="right")
        found = state.assign(fim=state["inicio"]).groupby(number).agg(
            {"uf": "first", "inicio": "first", "fim": "last", "internacoes": "sum", "obitos": "sum"})
        return found.assign(taxa=found["obitos"] / found["internacoes"])

    return months.groupBy("uf").applyInPandas(periods, "uf string, inicio date, fim date, internacoes long, obitos long, taxa double")
