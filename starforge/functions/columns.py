"""Column expressions: null repair, parsing, derived measures and text rules.

Every function returns a ``Column`` built from ``pyspark.sql.functions`` so the
work stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from starforge.schemas import MONEY

# Unicode-aware white space for Java regular expressions.
WS = r"(?U)\s"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: str | Column) -> Column:
    """Exact two-decimal money, rounded half up from the binary float."""
    return col_(c).cast(MONEY)


def parse_quantity(c: str | Column, unit: str = " years", default: str = "0") -> Column:
    """Text such as ``3 years`` to an integer.

    NULL becomes ``default``; every occurrence of ``unit`` is removed and the
    remainder must be a whole number, otherwise the result is NULL.
    """
    stripped = F.replace(F.coalesce(col_(c), F.lit(default)), F.lit(unit), F.lit(""))
    return F.when(stripped.rlike(r"^[+-]?[0-9]+$"), stripped.try_cast("int"))


def infer_by_rules(target: str | Column, rules: list[tuple[Column, str]]) -> Column:
    """Fill a NULL ``target`` with the value of the first rule whose condition holds."""
    fill = None
    for cond, value in rules:
        fill = F.when(cond, F.lit(value)) if fill is None else fill.when(cond, F.lit(value))
    return F.coalesce(col_(target), fill) if fill is not None else col_(target)


def inferred_order_status(status: str = "order_status", payment: str = "payment_method") -> Column:
    """A NULL status is Completed when a payment method is known, else Cancelled."""
    return F.coalesce(F.col(status),
                      F.when(F.col(payment).isNotNull(), F.lit("Completed"))
                      .otherwise(F.lit("Cancelled")))


# Payment method implied by an order status when none was recorded.
PAYMENT_BY_STATUS = {"Cancelled": "Not Required", "Completed": "Unknown", "Pending": "Not Initiated"}


def inferred_payment_method(payment: str = "payment_method", status: str = "order_status") -> Column:
    return infer_by_rules(payment, [(F.col(status) == k, v) for k, v in PAYMENT_BY_STATUS.items()])


def profit_margin(price: str = "price", discounted: str = "discounted_price") -> Column:
    """The discount amount: 0 when no discount was recorded, else price minus discounted."""
    d = col_(discounted)
    return F.when(d == 0, F.lit(0).cast(MONEY)).otherwise((col_(price) - d).cast(MONEY))


def add_years(date: str | Column, years: str | Column) -> Column:
    """Date plus whole years; 29 February clamps to the 28th; NULL propagates.

    A year outside 1 to 9999 can't be represented and gives NULL.
    """
    span = F.try_add(F.year(col_(date)), col_(years))
    return F.when(span.between(1, 9999), F.add_months(col_(date), col_(years) * 12))


def normalize_text(c: str | Column) -> Column:
    """Trim, collapse each white-space run (line breaks too) to one space, lower-case."""
    collapsed = F.regexp_replace(col_(c), WS + "+", " ")
    return F.lower(F.regexp_replace(collapsed, r"^ | $", ""))


def derive_email(name: str | Column, domain: str = "example.com") -> Column:
    """``first.second@domain`` from the first two words of a name; NULL with fewer."""
    trimmed = F.regexp_replace(col_(name), f"^{WS}+|{WS}+$", "")
    words = F.split(trimmed, WS + "+")
    first, second = F.try_element_at(words, F.lit(1)), F.try_element_at(words, F.lit(2))
    ok = (F.length(trimmed) > 0) & (F.size(words) >= 2)
    return F.when(ok, F.lower(F.concat(first, F.lit("."), second, F.lit("@" + domain))))


def month_start(c: str | Column) -> Column:
    return F.trunc(col_(c), "month")


def first_line_category(message: str | Column) -> Column:
    """Error category: first line, each digit run replaced by N, trimmed."""
    first = F.regexp_extract(col_(message), r"^([^\r\n]*)", 1)
    return F.when(col_(message).isNotNull(),
                  F.regexp_replace(F.regexp_replace(first, "[0-9]+", "N"), f"^{WS}+|{WS}+$", ""))


def tuple_text(cols: list[str], sep: str = "|") -> Column:
    """Parts of a key as text joined by ``sep``; NULL if any part is NULL."""
    parts = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(F.col(c).cast("string"))
    return F.concat(*parts)
