"""Column expressions: masking, code decoding, bands, exact rounding, parsing.

Everything here builds a ``Column`` from built-in functions, so it stays
inside whole-stage code generation.  Rates and means are rounded with exact
integer arithmetic instead of floating point, so that a value lying exactly
on a rounding boundary always rounds the documented way.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName | int) -> Column:
    if isinstance(c, str):
        return F.col(c)
    if isinstance(c, (int, float)):
        return F.lit(c)
    return c


def is_integer_text(c: ColumnOrName) -> Column:
    """True when the text is an optionally negative run of digits that fits in 64 bits."""
    c = _col(c)
    return c.rlike(r"^-?[0-9]+$") & c.try_cast("bigint").isNotNull()


def is_plain_decimal_text(c: ColumnOrName) -> Column:
    """True for plain decimal notation such as ``12``, ``-3.5`` or ``0.125``.

    Exponents (``1e3``), words and empty text are not plain notation.
    """
    return _col(c).rlike(r"^-?[0-9]+(\.[0-9]+)?$")


def mask_phone(c: ColumnOrName) -> Column:
    """Hide the 4th to 7th characters of a phone number.

    NULL stays NULL; a value of 7 or more characters keeps its first three
    characters, then ``****``, then everything from the 8th character on; a
    shorter value becomes ``****``.  Characters are Unicode code points.
    """
    c = _col(c)
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(F.char_length(c) >= 7,
                  F.concat(F.substr(c, F.lit(1), F.lit(3)), F.lit("****"), F.substr(c, F.lit(8))))
            .otherwise(F.lit("****")))


# Registration source codes and their names.
REGSOURCE_NAMES = {"1": "PC", "2": "MOBILE", "3": "APP", "4": "WECHAT"}
REGSOURCE_OTHER = "type illegal"

# Platform codes of the registration stream.
PLATFORM_NAMES = {"1": "PC", "2": "APP"}
PLATFORM_OTHER = "Other"


def _decode(c: Column, mapping: dict[str, str], default: str) -> Column:
    expr = None
    for code, name in mapping.items():
        expr = F.when(c == code, name) if expr is None else expr.when(c == code, name)
    return expr.otherwise(default)


def decode_regsource(c: ColumnOrName) -> Column:
    """Registration source code to name, compared exactly; anything else is ``type illegal``."""
    return _decode(_col(c), REGSOURCE_NAMES, REGSOURCE_OTHER)


def decode_platform(c: ColumnOrName) -> Column:
    """Platform code to name: ``1`` PC, ``2`` APP, anything else ``Other``."""
    return _decode(_col(c), PLATFORM_NAMES, PLATFORM_OTHER)


def band_values(c: ColumnOrName, edges: Sequence[float], closed: str = "right") -> Column:
    """Label each value with its band ``lo-hi``; NULL outside the edges.

    ``closed='right'`` gives [e0,e1], (e1,e2], ...; ``closed='left'`` gives
    [e0,e1), [e1,e2), ..., [e(n-1),en].  The outer edges are always included.
    """
    if closed not in ("right", "left"):
        raise ValueError("closed must be 'right' or 'left'")
    c = _col(c)
    expr = None
    n = len(edges) - 1
    for i in range(n):
        lo, hi = edges[i], edges[i + 1]
        label = f"{_fmt(lo)}-{_fmt(hi)}"
        if closed == "right":
            cond = ((c >= lo) if i == 0 else (c > lo)) & (c <= hi)
        else:
            cond = (c >= lo) & ((c <= hi) if i == n - 1 else (c < hi))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(F.lit(None).cast("string"))


def _fmt(x: float) -> str:
    return str(int(x)) if float(x).is_integer() else str(x)


def floor_div(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Exact ``a div b`` for integral ``a >= 0`` and ``b > 0``."""
    a, b = _col(a).cast("bigint"), _col(b).cast("bigint")
    return ((a - a % b).cast("decimal(38,0)") / b.cast("decimal(38,0)")).cast("bigint")


def div_half_up(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``num / den`` rounded half away from zero to an integer, for integral inputs and ``den > 0``."""
    n, d = _col(num).cast("bigint"), _col(den).cast("bigint")
    q = floor_div(F.abs(n) * 2 + d, d * 2)
    return F.when(n < 0, -q).otherwise(q)


def div_half_even(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``num / den`` rounded half to even to an integer, for ``num >= 0`` and ``den > 0``."""
    n, d = _col(num).cast("bigint"), _col(den).cast("bigint")
    q = floor_div(n, d)
    r = n - q * d
    return (F.when(r * 2 > d, q + 1)
            .when((r * 2 == d) & (q % 2 == 1), q + 1)
            .otherwise(q))


def ratio_decimal(num: ColumnOrName, den: ColumnOrName, scale: int = 2,
                  precision: int = 4) -> Column:
    """``num / den`` as ``decimal(precision, scale)``, rounded half-up exactly; NULL when ``den`` is 0."""
    n, d = _col(num), _col(den)
    factor = 10 ** scale
    units = div_half_up(n * factor, F.when(d == 0, F.lit(1)).otherwise(d))
    return F.when(d == 0, F.lit(None).cast(f"decimal({precision},{scale})")).otherwise(
        (units.cast("decimal(38,0)") / F.lit(factor).cast("decimal(38,0)"))
        .cast(f"decimal({precision},{scale})"))


def percent_label(num: ColumnOrName, den: ColumnOrName) -> Column:
    """Whole percent of ``num / den`` rounded half to even, with ``%``; ``0%`` when ``den`` is 0."""
    n, d = _col(num), _col(den)
    safe = F.when(d == 0, F.lit(1)).otherwise(d)
    return F.when(d == 0, F.lit("0%")).otherwise(
        F.concat(div_half_even(n * 100, safe).cast("string"), F.lit("%")))


def millis_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Milliseconds from ``start`` to ``end`` for two timestamps."""
    return F.timestamp_diff("MILLISECOND", _col(start), _col(end))


def strip_trailing(c: ColumnOrName, sep: str) -> Column:
    """Remove every trailing ``sep`` from a text value."""
    return F.regexp_replace(_col(c), "(" + re.escape(sep) + ")+$", "")


def ipv4_to_long(c: ColumnOrName) -> Column:
    """Dotted IPv4 text to ``a*2^24 + b*2^16 + c*2^8 + d``; NULL when it is no address."""
    c = _col(c)
    pattern = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$"
    parts = [F.regexp_extract(c, pattern, i).try_cast("bigint") for i in range(1, 5)]
    ok = F.coalesce(c.rlike(pattern), F.lit(False))
    for p in parts:
        ok = ok & F.coalesce(p <= 255, F.lit(False))
    value = parts[0] * 16777216 + parts[1] * 65536 + parts[2] * 256 + parts[3]
    return F.when(ok, value).otherwise(F.lit(None).cast("bigint"))
