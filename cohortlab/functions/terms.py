"""Academic term codes.

A term is a (year, semester) pair; its code is the number written year, dot,
semester, such as 2020.2.  Semesters 1 and 2 are regular terms; 3 and 4 are
special terms, some of which count as the preceding regular semester.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlab import academic
from cohortlab.functions.columns import as_col


def term_code(year: str | Column, semester: str | Column) -> Column:
    """The double whose decimal text is ``year.semester``; null if either is null.

    ``concat`` (unlike ``concat_ws``) is null when a part is null, so a missing
    semester never turns into a valid-looking whole year.
    """
    text = F.concat(as_col(year).cast("string"), F.lit("."), as_col(semester).cast("string"))
    return text.try_cast("double")


def term_in(year: str | Column, semester: str | Column, terms: Iterable[tuple[int, int]]) -> Column:
    """True when (year, semester) is one of ``terms``; null when either is null."""
    year, semester = as_col(year), as_col(semester)
    cond = None
    for y, s in terms:
        one = (year == F.lit(y)) & (semester == F.lit(s))
        cond = one if cond is None else (cond | one)
    return cond if cond is not None else F.lit(False)


def fold_semester(
    year: str | Column,
    semester: str | Column,
    folded: Iterable[tuple[int, int]] = academic.FOLDED_TERMS,
    to: int = academic.FOLD_TO_SEMESTER,
) -> Column:
    """The semester with the listed special terms moved to semester ``to``."""
    semester = as_col(semester)
    return F.when(term_in(year, semester, folded), F.lit(to)).otherwise(semester)


def online_tag(
    year: str | Column,
    semester: str | Column,
    terms: Iterable[tuple[int, int]] = academic.ONLINE_TERMS,
    tag: str = "1",
) -> Column:
    """``tag`` for the listed raw terms, else null (null inputs included)."""
    return F.when(term_in(year, semester, terms), F.lit(tag))
