"""Report parameters: reporting scopes, profitability rules and margin assumptions.

Every business number used by the reports lives here, so one edit changes it
everywhere. Rates and amounts are ``Decimal`` so that money stays exact.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Billing labels of the service catalogue that the reports bucket on. They are
# literal names compared with ``=``: the percent signs are part of the name.
OVERNIGHT_LABEL = "PERNOITE"
HOSPITAL_LABEL = "VALOR HOSPITAL"
ANESTHESIA_LABEL = "ANESTESISTA"
PLAN_LABEL = "CNV"
ANESTHESIA_12_LABEL = "ANEST_12%"
TAX_1433_LABEL = "IMPOST_14,33%"
TAX_1650_LABEL = "IMPOST_16,5%"

# Bucket column -> label, for the four-bucket and the eight-bucket reports.
FIXED_BUCKETS = {
    "overnight": OVERNIGHT_LABEL,
    "hospital": HOSPITAL_LABEL,
    "anesthesia": ANESTHESIA_LABEL,
}
EXTRA_BUCKETS = {
    "plan_amount": PLAN_LABEL,
    "anesthesia_12": ANESTHESIA_12_LABEL,
    "tax_1433": TAX_1433_LABEL,
    "tax_1650": TAX_1650_LABEL,
}

# Labels excluded from insured services (the three fixed buckets).
INSURED_EXCLUDED_LABELS = (HOSPITAL_LABEL, OVERNIGHT_LABEL, ANESTHESIA_LABEL)
SELF_PAY_NAME = "PARTICULAR"
INSURED_SERVICE_TYPE = "S"

# Stock movement types that change a stay's material cost.
ISSUE_OP = "S2"
RETURN_OP = "E4"

# Defaults substituted before the per-case string maximum.
NO_PROCEDURE = "SEM PROCEDIMENTO"
NO_PHYSICIAN = "SEM MÉDICO"

# Widths used for money. Sums are cast to MONEY_SUM so products with rates
# keep their scale; R2 publishes PROFIT_MONEY and R3 MARGIN_MONEY.
MONEY_SUM = "decimal(24,7)"
LINE_AMOUNT = "decimal(27,7)"
PROFIT_MONEY = "decimal(38,11)"
MARGIN_MONEY = "decimal(38,7)"


def _ts(d: date) -> Column:
    return F.lit(datetime(d.year, d.month, d.day).isoformat(sep=" ")).cast("timestamp_ntz")


def _first_of_month(d: date) -> date:
    return date(d.year, d.month, 1)


def _next_month(d: date) -> date:
    return date(d.year + (d.month == 12), d.month % 12 + 1, 1)


@dataclass(frozen=True)
class Period:
    """A reporting period given by two dates.

    By default a timestamp is in the period when ``start 00:00:00 <= t <=
    end 00:00:00``: the end day itself is cut at midnight, as in the original
    reports. ``whole_end_day=True`` keeps the whole last day instead.
    A start after the end selects nothing. Without a start or an end that side
    is open; rows without a time are never in a period.
    """

    start: date | None
    end: date | None
    whole_end_day: bool = False

    grain: tuple[str, ...] = field(default=(), init=False)

    def condition(self, ts: Column | str) -> Column:
        c = F.col(ts) if isinstance(ts, str) else ts
        lower = c >= _ts(self.start) if self.start else c.isNotNull()
        if self.end is None:
            return lower
        if self.whole_end_day:
            return lower & (c < _ts(self.end + timedelta(days=1)))
        return lower & (c <= _ts(self.end))

    def restrict(self, df: DataFrame, ts: str) -> DataFrame:
        """Rows of ``df`` whose ``ts`` falls in the period."""
        return df.filter(self.condition(ts))

    @property
    def label_start(self) -> date | None:
        return self.start


@dataclass(frozen=True)
class Months:
    """Every calendar month from ``first`` to ``last`` as its own period.

    A timestamp belongs to month M when ``first day of M 00:00:00 <= t <
    first day of the next month``, so no time of the last day is lost.
    Restricting a table adds a ``month`` column (a date, the first day), and
    every report computed under this scope groups by it in addition to its
    own keys: one pass computes all months at once. ``None`` bounds leave
    that side open, which covers the whole history.
    """

    first: date | None = None
    last: date | None = None

    grain: tuple[str, ...] = field(default=("month",), init=False)

    def condition(self, ts: Column | str) -> Column:
        c = F.col(ts) if isinstance(ts, str) else ts
        cond = c.isNotNull()
        if self.first is not None:
            cond = cond & (c >= _ts(_first_of_month(self.first)))
        if self.last is not None:
            cond = cond & (c < _ts(_next_month(_first_of_month(self.last))))
        return cond

    def restrict(self, df: DataFrame, ts: str) -> DataFrame:
        return df.filter(self.condition(ts)).withColumn(
            "month", F.trunc(F.col(ts).cast("date"), "month")
        )

    def months(self) -> list[date]:
        """The calendar months of a closed range, first to last."""
        if self.first is None or self.last is None:
            raise ValueError("an open month range has no finite list of months")
        out, m = [], _first_of_month(self.first)
        while m <= _first_of_month(self.last):
            out.append(m)
            m = _next_month(m)
        return out


# The reports' default scope: all history.
ALL_TIME = Period(None, None)


@dataclass(frozen=True)
class AnyTime:
    """Every row, also those without a time."""

    grain: tuple[str, ...] = field(default=(), init=False)

    def restrict(self, df: DataFrame, ts: str) -> DataFrame:
        return df


ANY_TIME = AnyTime()


@dataclass(frozen=True)
class ProfitRules:
    """Constants of the case profitability report."""

    default_materials: Decimal = Decimal("223.66")
    hygiene_fee_long: Decimal = Decimal("100")
    hygiene_fee_short: Decimal = Decimal("50")
    hygiene_threshold_hours: float = 1.0
    revenue_tax_rate: Decimal = Decimal("0.16")
    anesthesia_levy_rate: Decimal = Decimal("0.12")
    levy_names: tuple[str, ...] = ()


@dataclass(frozen=True)
class MarginAssumptions:
    """Fixed per-row costs of the admission margin report."""

    hospital_fee: Decimal = Decimal("5000")
    anesthetist: Decimal = Decimal("1500")
    implants: Decimal = Decimal("2000")
    hygiene_fee: Decimal = Decimal("100")
    taxes: Decimal = Decimal("500")
