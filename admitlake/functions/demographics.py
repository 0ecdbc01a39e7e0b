"""Patient attribute rules: sex, age in years, age band, intensive care and death."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from admitlake.functions.text import as_col, lenient_int

# Age bands as (label, inclusive upper bound); ages above the last bound are "80+".
AGE_BANDS: list[tuple[str, int]] = [
    ("0-4", 4),
    ("5-9", 9),
    ("10-14", 14),
    ("15-19", 19),
    ("20-29", 29),
    ("30-39", 39),
    ("40-49", 49),
    ("50-59", 59),
    ("60-69", 69),
    ("70-79", 79),
]
OLDEST_BAND = "80+"

# Units of the source age field: 2 days, 3 months, 4 years, 5 years over 100.
AGE_UNIT_DAYS = 2
AGE_UNIT_MONTHS = 3
AGE_UNIT_OVER_100 = 5


def decode_sex(c: Column | str) -> Column:
    """'M' for code 1, 'F' for codes 2 and 3, null otherwise."""
    code = as_col(c)
    return F.when(code == 1, F.lit("M")).when(code.isin(2, 3), F.lit("F"))


def age_years(idade: Column | str, cod_idade: Column | str) -> Column:
    """Age in whole years: 0 for ages given in days or months, at least 100 for the over-100 unit."""
    age, unit = lenient_int(idade), lenient_int(cod_idade)
    return (
        F.when(age.isNull(), F.lit(None).cast("int"))
        .when(unit.isin(AGE_UNIT_DAYS, AGE_UNIT_MONTHS), F.lit(0))
        .when(unit == AGE_UNIT_OVER_100, F.greatest(age, F.lit(100)))
        .otherwise(age)
    )


def age_band(age: Column | str) -> Column:
    """The band label of an age in years; negative ages fall in the youngest band."""
    a = as_col(age)
    expr = F.when(a.isNull(), F.lit(None).cast("string"))
    for label, upper in AGE_BANDS:
        expr = expr.when(a <= upper, F.lit(label))
    return expr.otherwise(F.lit(OLDEST_BAND))


def icu_flag(uti_mes_to: Column | str, marca_uti: Column | str, val_uti: Column | str) -> Column:
    """True when any intensive-care indicator is above zero; missing indicators count as zero."""
    return (
        (F.coalesce(as_col(uti_mes_to), F.lit(0)) > 0)
        | (F.coalesce(as_col(marca_uti), F.lit(0)) > 0)
        | (F.coalesce(as_col(val_uti).cast("double"), F.lit(0.0)) > 0)
    )


def death_flag(morte: Column | str) -> Column:
    """True only when the death code is 1; never null."""
    return as_col(morte).eqNullSafe(F.lit(1))


def death_count(obito: Column | str) -> Column:
    """1 for a death, 0 otherwise (null counts as no death); for summing."""
    return F.when(as_col(obito), F.lit(1)).otherwise(F.lit(0))
