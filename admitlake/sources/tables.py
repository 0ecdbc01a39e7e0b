"""Reading the named Parquet tables of a data folder, and the raw admissions table."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from admitlake.schemas import AIH_FIELDS

IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table stored as `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def check_identifier(name: str, what: str) -> str:
    """`name` when it is a plain SQL identifier; anything else is refused before any read."""
    if not isinstance(name, str) or not IDENTIFIER.match(name):
        raise ValueError(f"invalid {what} identifier: {name!r}")
    return name


@dataclass(frozen=True)
class JdbcSource:
    """Connection settings for reading the admissions table from a database.

    The read is split by billing month, so each task fetches one month of the table
    with its own connection and cursor.
    """

    url: str
    properties: dict = field(default_factory=dict)
    first_year: int = 2000
    last_year: int = 2030
    fetch_size: int = 10_000


def billing_slices(first_year: int, last_year: int) -> list[str]:
    """SQL conditions that each admission meets exactly one of: one per billing month, and one for the rest."""
    months = [f"ano_cmpt = {year} AND mes_cmpt = {month}"
              for year in range(first_year, last_year + 1) for month in range(1, 13)]
    rest = (f"ano_cmpt IS NULL OR mes_cmpt IS NULL OR ano_cmpt < {int(first_year)} OR ano_cmpt > {int(last_year)} "
            "OR mes_cmpt < 1 OR mes_cmpt > 12")
    return [*months, rest]


def declared_admissions(df: DataFrame) -> DataFrame:
    """Exactly the 42 declared admission columns, in declared order and with declared types."""
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in AIH_FIELDS])


def scan_admissions(
    spark: SparkSession,
    schema: str,
    table: str,
    data_dir: str | None = None,
    jdbc: JdbcSource | None = None,
) -> DataFrame:
    """The raw admissions table `schema.table`, with only its 42 declared columns.

    Both names must be plain identifiers. With `jdbc` the table is read from the
    database in parallel, one slice per billing month; otherwise `<data_dir>/<table>.parquet`
    is read. Only the declared columns are requested, so the scan is pruned to them.
    """
    check_identifier(schema, "schema")
    check_identifier(table, "table")
    if jdbc is not None:
        props = dict(jdbc.properties)
        props.setdefault("fetchsize", str(jdbc.fetch_size))
        raw = spark.read.jdbc(
            jdbc.url,
            f"{schema}.{table}",
            predicates=billing_slices(jdbc.first_year, jdbc.last_year),
            properties=props,
        )
    else:
        if data_dir is None:
            raise ValueError("either data_dir or jdbc is required")
        raw = read_table(spark, data_dir, table)
    return declared_admissions(raw)


def is_missing_path(err: AnalysisException) -> bool:
    """True when the error says the input path does not exist."""
    cond = getattr(err, "getCondition", None) or getattr(err, "getErrorClass", None)
    name = cond() if cond else None
    return name == "PATH_NOT_FOUND" or "Path does not exist" in str(err)
