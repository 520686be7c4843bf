"""Column helpers shared by the reports and rules.

All are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.model import SUM_AMOUNT


def line_amounts(cost: Column, qty: Column, rate: Column) -> dict[str, Column]:
    """Gross, discount and net of one line, exact and never rounded.

    ``cost`` is decimal(12,2) and ``qty`` an int, so ``cost * qty`` is exact at
    scale 2 and multiplying by a decimal(5,4) rate is exact at scale 6.  Any
    NULL operand makes the amounts it enters NULL.
    """
    gross = cost * qty
    discount = gross * rate
    net = gross - discount
    return {
        "gross": gross.cast(SUM_AMOUNT),
        "discount_amount": discount.cast(SUM_AMOUNT),
        "net": net.cast(SUM_AMOUNT),
    }


def full_name(second: Column, first: Column, middle: Column) -> Column:
    """``second first middle``; NULL when any part is NULL (no repair)."""
    return F.concat(second, F.lit(" "), first, F.lit(" "), middle)


def percent_text(rate: Column, zero_as_integer: bool) -> Column:
    """Rate times 100 with exactly two decimals, e.g. 0.1000 -> '10.00'.

    With ``zero_as_integer`` a zero rate prints as '0', as a stored numeric
    zero does in the order reports.
    """
    two_places = (rate * F.lit(100)).cast("decimal(20,2)").cast("string")
    if zero_as_integer:
        return F.when(rate == 0, F.lit("0")).otherwise(two_places)
    return two_places


def discount_label(rate: Column, name: Column, infix: str) -> Column:
    return F.concat(percent_text(rate, zero_as_integer=True), F.lit(infix), name)


def _record_field(text: Column) -> Column:
    """One field of a record literal: quoted when empty or holding whitespace,
    a comma, a parenthesis, a double quote or a backslash; inside quotes each
    double quote and backslash is doubled.  NULL prints as nothing."""
    needs_quotes = (text == F.lit("")) | text.rlike(r'[\s,()"\\]')
    quoted = F.concat(F.lit('"'), F.regexp_replace(text, r'(["\\])', "$1$1"), F.lit('"'))
    return F.coalesce(F.when(needs_quotes, quoted).otherwise(text), F.lit(""))


def timestamp_text(ts: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` plus ``.fraction`` when the fraction is non-zero,
    trailing zeros trimmed."""
    base = F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
    frac = F.regexp_replace(F.date_format(ts, "SSSSSS"), "0+$", "")
    return F.when(frac == F.lit(""), base).otherwise(F.concat(base, F.lit("."), frac))


def order_row_text(order_id: Column, waiter: Column, order_date: Column, discount: Column, status: Column) -> Column:
    """An orders row rendered as a record literal: ``(12,4,"2024-03-05 10:00:00",3,billed)``."""
    fields = [
        _record_field(order_id.cast("string")),
        _record_field(waiter.cast("string")),
        _record_field(timestamp_text(order_date)),
        _record_field(discount.cast("string")),
        _record_field(status),
    ]
    parts = [F.lit("(")]
    for i, f in enumerate(fields):
        if i:
            parts.append(F.lit(","))
        parts.append(f)
    parts.append(F.lit(")"))
    return F.concat(*parts)


# An orders row as ``order_row_text`` writes it: numbers, a quoted time, and a status that is quoted if it has to be.
ORDER_ROW = r'\((-?\d+)?,(-?\d+)?,(?:"([^"]+)")?,(-?\d+)?,("(?:[^"\\]++|""|\\\\)*+"|[^\s,()"\\]++)?\)'


def parse_order_row(text: Column, prefix: str) -> Column:
    """The orders row in ``prefix`` + ``order_row_text(...)`` + nothing or a blank and more text.

    A struct of the five columns, or NULL for any other text.  What was read is written
    again and compared, so only texts that some orders row has are accepted.
    """
    record = F.regexp_extract(text, f"(?s)^{re.escape(prefix)}({ORDER_ROW})(?: .*)?\\z", 1)
    field = [F.nullif(F.regexp_extract(record, ORDER_ROW, i), F.lit("")) for i in range(1, 6)]
    inner = F.regexp_replace(F.substring(field[4], F.lit(2), F.length(field[4]) - 2), r'(["\\])\1', "$1")
    values = {
        "order_id": field[0].try_cast("bigint"), "waiter": field[1].try_cast("bigint"), "order_date": field[2].try_cast("timestamp_ntz"),
        "discount": field[3].try_cast("bigint"), "status": F.when(field[4].startswith('"'), inner).otherwise(field[4]),
    }
    return F.when(order_row_text(*values.values()) == record, F.struct(*[v.alias(c) for c, v in values.items()]))


def on_day(ts: Column, day: dt.date | str) -> Column:
    """``ts`` falls on ``day`` (any time of day).

    Written as a half-open range on the raw column so that the predicate reaches
    the Parquet scan and row-group statistics can skip other days.
    """
    d = dt.date.fromisoformat(day) if isinstance(day, str) else day
    lo = dt.datetime.combine(d, dt.time())
    hi = lo + dt.timedelta(days=1)
    return (ts >= ntz(lo)) & (ts < ntz(hi))


def ntz(value: dt.datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal."""
    v = dt.datetime.fromisoformat(value) if isinstance(value, str) else value
    return F.lit(v.isoformat(sep=" ")).cast("timestamp_ntz")


def session_context(now: dt.datetime | str | None = None, actor: str | None = None) -> dict[str, Column]:
    """The current time and user, as explicit values or from the session."""
    return {
        "now": ntz(now) if now is not None else F.localtimestamp(),
        "actor": F.lit(actor) if actor is not None else F.current_user(),
    }
