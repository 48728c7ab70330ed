"""Cleaning operators usable on any table: column names, dropping columns and
parsing typed date text."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions import qcol

# Date formats tried in order: ISO date, ISO date and time, then month first.
DATE_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "MM/dd/yyyy")


class DuplicateColumnName(ValueError):
    """Two columns would end up with the same name."""


class UnknownColumn(KeyError):
    """A named column is not in the table."""


def normalized_name(name: str) -> str:
    """Every literal '.' becomes '_', then letters are lower-cased."""
    return name.replace(".", "_").lower()


def column_name_map(df: DataFrame) -> list[tuple[int, str, str]]:
    """(1-based position, original name, normalized name) per column; raises
    ``DuplicateColumnName`` if two columns would share a new name."""
    rows = [(i + 1, c, normalized_name(c)) for i, c in enumerate(df.columns)]
    seen: dict[str, str] = {}
    for _, old, new in rows:
        if new in seen:
            raise DuplicateColumnName(f"{seen[new]!r} and {old!r} both become {new!r}")
        seen[new] = old
    return rows


def normalize_column_names(df: DataFrame) -> DataFrame:
    """The same data with normalized column names."""
    return df.toDF(*[new for _, _, new in column_name_map(df)])


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop the named columns; a name the table lacks raises ``UnknownColumn``."""
    columns = list(columns)
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise UnknownColumn(f"columns not in the table: {missing}")
    gone = set(columns)
    return df.select(*[qcol(c) for c in df.columns if c not in gone])


def parse_timestamp(text: str | Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """The first format that parses ``text`` into a real date wins; null if none."""
    c = qcol(text) if isinstance(text, str) else text
    # The first parser only tells whether the format fits: it works in the session's
    # time zone, where some local times do not exist.
    return F.coalesce(
        *[F.when(F.try_to_timestamp(c, F.lit(f)).isNotNull(), F.to_timestamp_ntz(c, F.lit(f))) for f in formats]
    )


def blank(text: str | Column) -> Column:
    """True for null, empty or all-white-space text."""
    c = qcol(text) if isinstance(text, str) else text
    return c.isNull() | (F.regexp_replace(c, r"\s", "") == "")


def parse_timestamps(
    df: DataFrame,
    columns: Iterable[str],
    formats: Sequence[str] = DATE_FORMATS,
    errors: str = "raise",
) -> DataFrame:
    """Convert the listed text columns to timestamps.

    Null or blank text gives null.  Text no format fits raises when
    ``errors='raise'`` (the error fires when the column is computed) and gives
    null when ``errors='null'``.
    """
    cols = {}
    for name in columns:
        parsed = F.when(blank(name), F.lit(None).cast("timestamp_ntz")).otherwise(parse_timestamp(name, formats))
        if errors == "raise":
            bad = ~blank(name) & parsed.isNull()
            msg = F.concat(F.lit(f"unparseable date in {name}: "), qcol(name))
            parsed = F.when(bad, F.raise_error(msg).cast("timestamp_ntz")).otherwise(parsed)
        cols[name] = parsed
    return df.withColumns(cols)
