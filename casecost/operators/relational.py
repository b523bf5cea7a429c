"""Projections, filters, sorts and limits used by the reports."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casecost.params import Period


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Keep the columns of ``mapping`` (source name -> new name), in its order."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def report_layout(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select and order the published columns of a report."""
    return df.select(*columns)


def filter_period(df: DataFrame, column: str, period: Period) -> DataFrame:
    """Rows whose ``column`` falls in ``period`` (see :class:`Period`)."""
    return period.restrict(df, column)


def filter_not_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Rows whose listed columns are all present."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def filter_in(df: DataFrame, column: str, values: Iterable[object]) -> DataFrame:
    """Rows whose ``column`` equals one of ``values`` exactly."""
    return df.filter(F.col(column).isin(list(values)))


def filter_not_in(df: DataFrame, column: str, values: Iterable[object]) -> DataFrame:
    """Rows whose ``column`` is present and none of ``values``.

    As with SQL ``NOT IN``, a null value is dropped too.
    """
    return df.filter(~F.col(column).isin(list(values)))


def filter_compare(
    df: DataFrame,
    equal: Mapping[str, object] | None = None,
    not_equal: Mapping[str, object] | None = None,
) -> DataFrame:
    """Conjunction of ``column = value`` and ``column <> value`` tests.

    Nulls fail both tests.
    """
    cond: Column = F.lit(True)
    for c, v in (equal or {}).items():
        cond = cond & (F.col(c) == F.lit(v))
    for c, v in (not_equal or {}).items():
        cond = cond & (F.col(c) != F.lit(v))
    return df.filter(cond)


CASE_ORDER = ("admission_id", "patient_id", "order_series", "order_no")


def case_sort_columns(df: DataFrame) -> list[Column]:
    """Admission ascending with nulls first, then patient, series and order."""
    return [F.col(c).asc_nulls_first() for c in CASE_ORDER if c in df.columns]


def sort_report(df: DataFrame) -> DataFrame:
    """Order a case report by admission, nulls first, ties broken by the case key."""
    return df.orderBy(*case_sort_columns(df))


def preview_report(df: DataFrame, columns: Iterable[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows of the sorted report with a few columns.

    Planned as a top-n per task plus a final merge, never a full sort.
    """
    return df.orderBy(*case_sort_columns(df)).select(*columns).limit(n)
