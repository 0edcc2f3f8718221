"""Derived values used by cleaning, features and labels."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from subscriber_analytics.functions.parsing import parse_timestamp


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def service_line(sm_name: Column | str, broadband_brand: str) -> Column:
    """``broadband`` if the brand text contains the broadband brand, else ``tv``.

    NULL brand text gives NULL, so such rows belong to neither line.
    """
    c = _col(sm_name)
    return F.when(c.contains(broadband_brand), F.lit("broadband")).when(
        ~c.contains(broadband_brand), F.lit("tv"))


def tenure_days(open_time: Column | str, as_of: dt.date | Column) -> Column:
    """Calendar days from the opening date to ``as_of``, ignoring the time of day.

    Negative for openings in the future; NULL when the opening time does not parse.
    """
    return F.datediff(F.lit(as_of), F.to_date(parse_timestamp(open_time)))


def exact_mean(total: Column, count: Column, scale: int = 4) -> Column:
    """Mean of a decimal sum as a double, rounded once.

    ``total`` is a decimal sum with ``scale`` digits, ``count`` the number of summed values.
    The numerator and denominator are exact integers, so one double division gives the
    correctly rounded quotient whatever order the values were added in. NULL when the count
    is zero.
    """
    factor = 10 ** scale
    unscaled = (total * F.lit(factor)).cast("decimal(38,0)").cast("double")
    return F.when(count > 0, unscaled / (count.cast("double") * F.lit(float(factor))))


def removed_percent(raw_rows: Column, clean_rows: Column) -> Column:
    """Share of rows removed, as text with two decimals and a percent sign; NULL if no rows.

    Hundredths of a percent are rounded half up in integer arithmetic:
    ``floor((20000 * (raw - clean) + raw) / (2 * raw))``.
    """
    whole = lambda a, b: F.call_function("div", a, b)
    h = whole(F.lit(20000) * (raw_rows - clean_rows) + raw_rows, F.nullif(F.lit(2) * raw_rows, F.lit(0)))
    text = F.concat(whole(h, F.lit(100)).cast("string"), F.lit("."),
                    F.lpad((h % 100).cast("string"), 2, "0"), F.lit("%"))
    return F.when(raw_rows > 0, text)


def map_codes(c: Column | str, mapping: Sequence[tuple[Sequence[str], str]], default: str) -> Column:
    """First-match lookup of exact codes; NULL and unknown codes give ``default``."""
    c = _col(c)
    out = None
    for codes, value in mapping:
        cond = c.isin(list(codes))
        out = F.when(cond, F.lit(value)) if out is None else out.when(cond, F.lit(value))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def band_left_closed(x: Column, edges: Sequence[float], names: Sequence[str], null: str) -> Column:
    """Label of the band ``[edges[i-1], edges[i])`` holding ``x``; ``null`` for NULL."""
    out = F.when(x.isNull(), F.lit(null))
    for edge, name in zip(edges, names):
        out = out.when(x < F.lit(edge), F.lit(name))
    return out.otherwise(F.lit(names[len(edges)]))


def band_right_closed(x: Column, edges: Sequence[float], names: Sequence[str], null: str) -> Column:
    """Label of the band ``(edges[i-1], edges[i]]`` holding ``x``; ``null`` for NULL."""
    out = F.when(x.isNull(), F.lit(null))
    for edge, name in zip(edges, names):
        out = out.when(x <= F.lit(edge), F.lit(name))
    return out.otherwise(F.lit(names[len(edges)]))
