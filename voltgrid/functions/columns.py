"""Scalar column functions.

Each function returns a ``Column`` built only from Spark SQL built-ins, so the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field is either a double-quoted run (with "" as an escaped quote) or any
# run without a comma; every field is followed by a comma once one is
# appended to the line, so no match is ever empty.  Possessive runs keep the
# matcher from recursing, so a field can be of any length.
_CSV_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*),'
_QUOTED = r'(?s)^"(.*)"$'
# Quotes only wrap whole fields, none of which holds a comma or a quote: the line can be split at its commas.
_PLAIN_LINE = r'^[^"]*+(?:(?<![^,])"[^",]*+"(?![^,])[^"]*+)*+\z'
_TYPE_SUFFIX = r"[dDfF]\s*$"
_NO_NUMBER = _TYPE_SUFFIX + r"|[nN][aA][nN][\s\p{Cntrl}]*$"
_REPORT_TS = r"^(\d{4})/(\d{2})/(\d{2}) (\d{2}):(\d{2}):(\d{2})$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cr(line) -> Column:
    """Drop one trailing carriage return (CRLF files)."""
    c = _col(line)
    return F.when(c.endswith("\r"), F.left(c, F.length(c) - 1)).otherwise(c)


def csv_fields(line) -> Column:
    """Split a report line into its CSV fields, unquoted.

    Commas inside double quotes do not split, ``""`` inside quotes is one
    quote and one trailing carriage return is ignored.
    """
    text = strip_cr(line)
    raw = F.regexp_extract_all(F.concat(text, F.lit(",")), F.lit(_CSV_FIELD), 1)
    unquoted = F.transform(
        raw,
        lambda f: F.when(
            f.rlike(_QUOTED), F.replace(F.regexp_extract(f, _QUOTED, 1), F.lit('""'), F.lit('"'))
        ).otherwise(f),
    )
    return F.when(text.rlike(_PLAIN_LINE), F.split(F.replace(text, F.lit('"'), F.lit("")), ",", -1)).otherwise(unquoted)


def parse_report_ts(text, max_year: int = 2262) -> Column:
    """Parse ``yyyy/MM/dd HH:mm:ss`` text to ``timestamp_ntz``.

    Text that does not match, impossible calendar values and years above
    ``max_year`` give NULL, and second 60 is the start of the next minute.  The
    type has no time zone, so the session's can never move a value.  A filter
    may work the expression out again for each use, so it takes the text apart once.
    """
    t = _col(text)
    moment = lambda c: F.replace(c, F.lit("/"), F.lit("-")).try_cast("timestamp_ntz")
    leap = F.when(t.rlike(r":60$"), moment(F.regexp_replace(t, r":60$", ":59")) + F.expr("interval 1 second"))
    return F.when(t.rlike(_REPORT_TS) & (F.substring(t, 1, 4) <= f"{max_year:04d}"), F.coalesce(moment(t), leap))


def to_double(text) -> Column:
    """Numeric text to double; empty or non-numeric text and NaN give NULL."""
    v = F.expr("try_cast(NULL AS double)") if text is None else _col(text).try_cast("double")
    if text is None:
        return v
    return F.when(~F.isnan(v) & ~_col(text).rlike(_TYPE_SUFFIX), v)


def to_doubles(texts) -> Column:
    """``to_double`` for every text of an array; one small loop, where many single columns make code too long to run fast."""
    return F.transform(_col(texts), lambda t: F.when(~t.rlike(_NO_NUMBER), t)).try_cast("array<double>")


def minutes_between(start, end) -> Column:
    """Signed fractional minutes from ``start`` to ``end``."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(60_000_000.0)


def normalize_name(name) -> Column:
    """Lower-case and keep only ``[a-z0-9]``; NULL becomes the empty string."""
    return F.regexp_replace(F.lower(F.coalesce(_col(name), F.lit(""))), "[^a-z0-9]", "")


def map_values(c, mapping: Mapping[str, str], passthrough: bool = False) -> Column:
    """Look a value up in a fixed mapping; unmapped values give NULL or pass through."""
    m = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    looked = F.try_element_at(m, _col(c))
    return F.coalesce(looked, _col(c)) if passthrough else looked


def bucketize(c, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Left-closed bins ``[edges[i], edges[i+1])`` labelled ``labels[i]``.

    Values below the first edge, at or above the last edge, and NULL give NULL.
    """
    if len(labels) != len(edges) - 1:
        raise ValueError("need one label per pair of neighbouring edges")
    x = _col(c)
    out = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (x >= F.lit(lo)) & (x < F.lit(hi))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def bin_order(c, labels: Sequence[str]) -> Column:
    """1-based position of a bin label in ``labels``."""
    return map_values(c, {label: str(i + 1) for i, label in enumerate(labels)}).cast("int")


def season(date) -> Column:
    """'summer' for December to February, 'winter' for June to August, else NULL."""
    m = F.month(_col(date))
    return F.when(m.isin(12, 1, 2), F.lit("summer")).when(m.isin(6, 7, 8), F.lit("winter"))


def month_key(date) -> Column:
    """Calendar month as ``yyyy-MM`` text."""
    return F.date_format(_col(date), "yyyy-MM")


def occurred(count) -> Column:
    """True when a count is above zero, NULL counting as zero."""
    return F.coalesce(_col(count), F.lit(0)) > 0


def csv_field_count(line) -> Column:
    """Number of CSV fields in a report line, without unquoting them."""
    text = strip_cr(line)
    commas = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(","), F.lit("")))
    return F.when(text.rlike(_PLAIN_LINE), commas + 1).otherwise(
        F.size(F.regexp_extract_all(F.concat(text, F.lit(",")), F.lit(_CSV_FIELD), 1)))


def name_part(name, index: int) -> Column:
    """Text between the ``index``-th and next ``#`` of a file name (0-based), NULL if absent."""
    parts = F.split(_col(name), "#")
    return F.when(F.size(parts) > index + 1, F.get(parts, index))


def archive_month(name) -> Column:
    """First day of the month in the six digits right after a name's third ``#``."""
    digits = F.regexp_extract(_col(name), r"^[^#]*#[^#]*#[^#]*#(\d{6})", 1)
    return F.when(digits != "", F.try_to_date(F.concat(digits, F.lit("01")), "yyyyMMdd"))


def is_csv_name(name) -> Column:
    """True when a file name ends in ``.csv`` or ``.CSV``."""
    n = _col(name)
    return n.endswith(".csv") | n.endswith(".CSV")


def date_from_parts(year, month, day) -> Column:
    """Calendar date from year, month and day; impossible dates give NULL."""
    zero = F.lit(0)
    return F.to_date(F.try_make_timestamp_ntz(_col(year), _col(month), _col(day), zero, zero, zero))
