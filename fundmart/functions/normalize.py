"""Column-level normalisation and derivation rules shared by the models.

Each function returns a ``Column`` built from Spark built-ins so that it can
be placed in a ``select`` and stay inside whole-stage code generation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fund types the feeds know about.
FII = "FII"
FIAGRO = "FIAGRO"


def cnpj_digits(text: Column) -> Column:
    """Keep only the digits of a registration number ('' when none); no padding, no trim."""
    return F.regexp_replace(text, "[^0-9]", "")


def ticker_upper(text: Column) -> Column:
    """Upper-case a trading code; white space is kept, so 'ABCD11 ' stays distinct."""
    return F.upper(text)


def fund_type_of(text: Column) -> Column:
    """Agribusiness funds are recognised by 'AGRO' anywhere in the type text; all else is FII."""
    return F.when(F.upper(text).contains("AGRO"), F.lit(FIAGRO)).otherwise(F.lit(FII))


def month_start(d: Column) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(d, "month")


def quarter_start(d: Column) -> Column:
    """First day of the date's calendar quarter, as a date."""
    return F.trunc(d, "quarter")


def repaired_high(high: Column, open_: Column, close: Column) -> Column:
    """High of a bar made consistent with its open and close, ignoring NULLs."""
    return F.greatest(high, open_, close)


def repaired_low(low: Column, open_: Column, close: Column) -> Column:
    """Low of a bar made consistent with its open and close, ignoring NULLs."""
    return F.least(low, open_, close)


def md5_key(*parts: Column) -> Column:
    """Lower-case hex MD5 of the parts joined by '|'; any NULL part makes the key NULL.

    Dates are rendered as ``yyyy-MM-dd`` by their string cast.
    """
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit("|"))
        pieces.append(p.cast("string"))
    return F.md5(F.concat(*pieces))


def guarded_ratio(num: Column, den: Column, *, num_positive: bool = False, num_at_most_den: bool = False) -> Column:
    """``num / den`` as a double, only when the denominator is positive.

    ``num_positive`` also requires a positive numerator; ``num_at_most_den``
    requires the numerator to be no larger than the denominator (a ratio above
    one is then NULL rather than clipped).
    """
    n = num.cast("double")
    d = den.cast("double")
    guard = d > 0
    if num_positive:
        guard = guard & (n > 0)
    if num_at_most_den:
        guard = guard & (n <= d)
    return F.when(guard, n / d)


def split_adjusted(amount: Column, factor: Column) -> Column:
    """Amount multiplied by its cumulative split factor, or by 1 when the factor is NULL."""
    return amount.cast("double") * F.coalesce(factor, F.lit(1.0))


def exact_quotient(num: Column, den: Column, *, nonzero_num: bool = False) -> Column:
    """Decimal quotient rounded half up to 12 places, as ``decimal(38,12)``.

    NULL when either side is NULL, when the denominator is 0, and with
    ``nonzero_num`` also when the numerator is 0.  Spark's own division keeps
    only 6 places of such wide numbers.  So the whole part is divided first,
    then six places of its remainder, then six more, each of which is exact.
    Numbers and quotients beyond 1e20 may keep 6 places only.
    """
    whole, six = "decimal(37,10)", F.lit(1_000_000).cast("decimal(7,0)")
    divisor = F.abs(den).try_cast("decimal(30,10)")

    def divided(dividend: Column) -> tuple[Column, Column]:
        """Whole quotient and remainder."""
        rest = (dividend % divisor).try_cast("decimal(30,10)")
        return F.try_divide(dividend - rest, divisor), rest

    units, rest = divided(F.abs(num).try_cast(whole))
    millionths, rest = divided((rest * six).try_cast(whole))
    last, rest = divided((rest * six).try_cast(whole))
    last = last + F.when(rest * F.lit(2) >= divisor, F.lit(1)).otherwise(F.lit(0))
    # A sum keeps its last place only if its type has room for one more digit in front.
    parts = (units, 1, "decimal(37,12)"), (millionths, "1e-6", "decimal(14,12)"), (last, "1e-12", "decimal(14,12)")
    units, millionths, last = ((n.try_cast("decimal(25,0)") * F.lit(Decimal(unit))).try_cast(kind) for n, unit, kind in parts)
    exact = units + (millionths + last)
    signed = F.when((num < 0) != (den < 0), -exact).otherwise(exact)
    guard = den != 0
    if nonzero_num:
        guard = guard & (num != 0)
    return F.when(guard, F.coalesce(signed.try_cast("decimal(38,12)"), F.try_divide(num, den).try_cast("decimal(38,12)")))


def text_or_empty(c: Column) -> Column:
    """The column as text, with NULL written as ''."""
    return F.coalesce(c.cast("string"), F.lit(""))
