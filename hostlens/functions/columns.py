"""Built-in column expressions; no Python runs per row.

All of these stay inside whole-stage codegen and apply equally to batch and
streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnOrName = Column | str

_UTC_TEXT = "yyyy-MM-dd HH:mm:ss"
# Plain decimal or exponent notation with an optional sign.
_NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# Doubles are exact integers below 2**53, so ceil can only change smaller values.
_EXACT_INTEGER_LIMIT = float(2**53)
# Epoch seconds whose microseconds a timestamp can hold.
_MAX_EPOCH = 9.2e12
_DAY_US = 86_400_000_000


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def series_key(labels: ColumnOrName) -> Column:
    """Sorted label pairs with null and empty values removed.

    A map cannot be grouped or joined on; this array of (key, value) structs
    identifies a series exactly and can.
    """
    m = _col(labels)
    # Null when a value is null and none is empty: take the filtering branch then too.
    may_hold_empty = F.coalesce(F.array_contains(F.map_values(m), F.lit("")), F.lit(True))
    kept = F.map_filter(m, lambda k, v: v.isNotNull() & (v != F.lit("")))
    return F.sort_array(F.map_entries(F.when(may_hold_empty, kept).otherwise(m)))


def clean_labels(labels: ColumnOrName) -> Column:
    """The label map without empty values, keys in sorted order."""
    return F.map_from_entries(series_key(labels))


def label(labels: ColumnOrName, name: str) -> Column:
    """One label's value; an absent label reads as ''."""
    return F.coalesce(_col(labels).getItem(name), F.lit(""))


def is_finite(v: ColumnOrName) -> Column:
    v = _col(v)
    return v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))


def finite_or_null(v: ColumnOrName) -> Column:
    """The value when it is a finite number, otherwise null."""
    v = _col(v)
    return F.when(is_finite(v), v)


def parse_number(text: ColumnOrName) -> Column:
    """Parse sample text to a double; text that is not a number gives 0.0.

    Accepts decimal or exponent notation with an optional sign, and NaN, Inf,
    +Inf and -Inf in any letter case. Surrounding spaces, trailing letters and
    empty text are not numbers.
    """
    t = _col(text)
    low = F.lower(t)
    return (
        F.when(t.rlike(_NUMBER_PATTERN), t.try_cast("double"))
        .when(low == F.lit("nan"), F.lit(float("nan")))
        .when(low.isin("inf", "+inf"), F.lit(float("inf")))
        .when(low == F.lit("-inf"), F.lit(float("-inf")))
        .otherwise(F.lit(0.0))
    )


def ceil_whole(v: ColumnOrName, decimals: int = 9) -> Column:
    """Round up to a whole number kept as a double, after rounding to `decimals`.

    The first rounding stops summation noise (2.0000000000000004) from adding
    a whole unit. NaN and infinities pass through unchanged.
    """
    v = _col(v)
    r = F.round(v, decimals)
    return F.when(~is_finite(v), v).when(
        F.abs(r) < F.lit(_EXACT_INTEGER_LIMIT), F.ceil(r).cast("double")
    ).otherwise(r)


def epoch_seconds(ts: ColumnOrName) -> Column:
    """A timestamp as fractional seconds since the epoch."""
    return F.unix_micros(_col(ts)) / F.lit(1_000_000.0)


def utc_wall_time(ts: ColumnOrName) -> Column:
    """A timestamp as UTC date and time without a zone.

    Counted from the epoch, since a trip through the session's zone is
    ambiguous in the hour that a change of clocks repeats.
    """
    us = F.unix_micros(_col(ts))
    days, rest = F.floor(us / F.lit(_DAY_US)).cast("int"), F.pmod(us, F.lit(_DAY_US))
    seconds = (rest.cast("decimal(18,6)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")) + F.make_dt_interval(days=days, secs=seconds)


def format_utc(ts: ColumnOrName) -> Column:
    """A timestamp as UTC 'yyyy-MM-dd HH:mm:ss', whatever the session zone."""
    return F.date_format(utc_wall_time(ts), _UTC_TEXT)


def from_utc_text(text: ColumnOrName) -> Column:
    """UTC 'yyyy-MM-dd HH:mm:ss' as a timestamp, whatever the session zone; null for other text."""
    return F.try_to_timestamp(F.concat(_col(text), F.lit("+00:00")), F.lit(f"{_UTC_TEXT}XXX"))


def _json_options(allow_nan: bool) -> dict[str, str]:
    return {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": str(allow_nan).lower()}


def parse_json(text: ColumnOrName, schema: T.DataType, allow_nan: bool = True) -> Column:
    """Text that is exactly one JSON value, by its schema; null for anything else.

    Read as the only element of a list, so that text after the value counts.
    NaN and infinite numbers, which strict JSON lacks, pass with `allow_nan`.
    """
    listed = F.concat(F.lit("["), _col(text), F.lit("]"))
    values = F.from_json(listed, T.ArrayType(schema), _json_options(allow_nan))
    # Inside the lambda the text is parsed already, though it is used twice.
    only = F.transform(F.array(values), lambda v: F.when(F.size(v) == F.lit(1), F.get(v, 0)))
    return F.get(only, 0)


def parse_elements(texts: ColumnOrName, schema: T.DataType, allow_nan: bool = True) -> Column:
    """Each JSON object of a list of texts by itself, so that an odd element is null and the others stay."""

    def parsed(text: Column) -> Column:
        return F.when(text.startswith("{"), F.from_json(text, schema, _json_options(allow_nan)))

    return F.transform(_col(texts), parsed)


def text_only(value: Column) -> Column:
    """A parsed JSON value (a variant) if it is text; null for numbers and all else."""
    return F.when(F.schema_of_variant(value) == F.lit("STRING"), F.try_variant_get(value, "$", "string"))


def once(value: Column) -> Column:
    """Compute a costly value once for each row, for use in `select`.

    A plain column is copied into every later filter and projection that reads
    it. The result of a generator is not.
    """
    return F.explode(F.array(value))


def format_epoch(epoch: ColumnOrName) -> Column:
    """Epoch seconds as UTC text, the fraction dropped toward the earlier second.

    Null for null, NaN or infinite input, and beyond what a timestamp can hold.
    """
    e = _col(epoch)
    ok = is_finite(e) & (F.abs(e) < F.lit(_MAX_EPOCH))
    return F.when(ok, format_utc(F.timestamp_seconds(F.floor(e))))
