"""Derived values: hashes, encodings, durations, recoding and JSON documents."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TWO_32 = 4294967296
_TWO_31 = 2147483648


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def java_string_hash(col: str | Column) -> Column:
    """32-bit string hash over UTF-16 code units: ``h = 31 * h + unit``, wrapped signed.

    This is the test-case identity the target derives from a test's unique
    id.  One pass over the characters; one outside the basic plane gives two
    code units.  The fold runs in a long reduced modulo 2^32 at every step, so
    no overflow can occur.
    """

    def fold(acc: Column, char: Column) -> Column:
        point = F.ascii(char).cast("long")  # the character's code point
        beyond = point - 0x10000
        high, low = F.floor(beyond / 0x400) + 0xD800, beyond % 0x400 + 0xDC00
        return F.pmod(
            F.when(char == "", acc).when(point < 0x10000, acc * 31 + point).otherwise((acc * 31 + high) * 31 + low),
            F.lit(_TWO_32),
        )

    folded = F.aggregate(F.split(_c(col), ""), F.lit(0).cast("long"), fold)
    signed = F.when(folded >= _TWO_31, folded - _TWO_32).otherwise(folded)
    return F.when(_c(col).isNull(), F.lit(None)).otherwise(signed).cast("int")


def url_safe_base64(col: str | Column) -> Column:
    """Unpadded URL-safe Base64 of the UTF-8 bytes, never broken into lines."""
    return F.translate(F.base64(F.encode(_c(col), "UTF-8")), "+/=\r\n", "-_")


def epoch_millis(col: str | Column) -> Column:
    """Instant -> epoch milliseconds."""
    return F.unix_millis(_c(col))


def duration_seconds(start: str | Column, end: str | Column) -> Column:
    """Fractional seconds from start to end; NULL if either is NULL; negative kept."""
    return (F.unix_millis(_c(end)) - F.unix_millis(_c(start))) / F.lit(1000.0)


def recode(col: str | Column, mapping: Mapping[str, str], keep_unknown: bool = True) -> Column:
    """Dictionary recode; an unknown value passes through or becomes NULL."""
    pairs: list[Column] = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    found = F.try_element_at(F.create_map(*pairs), _c(col))
    return F.coalesce(found, _c(col)) if keep_unknown else found


def fold_case(col: str | Column, prefix: str | None = None) -> Column:
    """Lower-case a value, or only values starting with ``prefix`` (case-sensitive test)."""
    c = _c(col)
    if prefix is None:
        return F.lower(c)
    return F.when(c.startswith(prefix), F.lower(c)).otherwise(c)


def last_segment(col: str | Column, sep: str = ".") -> Column:
    """Text after the last separator, or all of it."""
    return F.substring_index(_c(col), sep, -1)


def classify(rules: Sequence[tuple[Column, object]], default: object) -> Column:
    """First matching rule's value, else the default."""
    out = None
    for cond, value in rules:
        out = F.when(cond, F.lit(value)) if out is None else out.when(cond, F.lit(value))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def wrap_json(value: Column, key: str) -> Column:
    """JSON text ``{"key": value}``; NULL fields inside ``value`` are left out."""
    return F.to_json(F.struct(value.alias(key)))


def replace_text(col: str | Column, old: str, new: str) -> Column:
    """Replace every occurrence of a literal text."""
    return F.replace(_c(col), F.lit(old), F.lit(new))


def md5_hex(col: str | Column) -> Column:
    """Lower-case hex MD5 of the UTF-8 text."""
    return F.md5(F.encode(_c(col), "UTF-8"))


# ---- table-level forms -------------------------------------------------------


def normalize_times(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Turn each column into a UTC instant: epoch milliseconds, dates (UTC midnight) and timestamps.

    NULL stays NULL.  Dates are converted without the session time zone.
    """
    out = {}
    for name in cols:
        kind = df.schema[name].dataType
        c = F.col(name)
        if isinstance(kind, (T.LongType, T.IntegerType, T.ShortType)):
            out[name] = F.timestamp_millis(c)
        elif isinstance(kind, T.DateType):
            out[name] = F.timestamp_micros(F.unix_date(c).cast("long") * F.lit(86_400_000_000))
        elif isinstance(kind, T.TimestampNTZType):
            out[name] = F.timestamp_micros(F.unix_micros(F.to_utc_timestamp(c, "UTC")))
        elif isinstance(kind, T.TimestampType):
            out[name] = c
        else:
            raise TypeError(f"{name}: cannot read {kind.simpleString()} as an instant")
    return df.withColumns(out)


def with_epoch_millis(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace each instant column by its epoch milliseconds."""
    return df.withColumns({c: epoch_millis(c) for c in cols})


def with_duration(df: DataFrame, start: str, end: str, out: str = "duration") -> DataFrame:
    """Add fractional seconds from ``start`` to ``end`` (NULL if either is NULL, negative kept)."""
    return df.withColumn(out, duration_seconds(start, end))


def with_case_key(df: DataFrame, col: str, out: str = "test_case_id") -> DataFrame:
    """Add the 32-bit string hash of ``col``, the identity of a test across runs."""
    return df.withColumn(out, java_string_hash(col))


def compose_label(template: str, *cols: str | Column) -> Column:
    """Build a text from a ``%s`` template; a NULL part is written as ``null``."""
    return F.format_string(template, *[_c(c) for c in cols])


def edit_document(
    doc: str | Column,
    rename: Mapping[str, str] | None = None,
    drop: Sequence[str] = (),
    put: Mapping[str, Column] | None = None,
) -> Column:
    """Edit an open document held as ``map<string, variant>``, keeping keys it does not name.

    Keys in ``rename`` move to their new name (an absent key stays absent),
    keys in ``drop`` are removed and ``put`` sets keys to new values (given
    as Columns of the map's value type).  Unknown keys pass through, so a
    document with fields no schema lists keeps them.
    """
    rename = dict(rename or {})
    put = dict(put or {})
    d = _c(doc)
    removed = [*rename, *rename.values(), *drop, *put]
    parts = [F.map_filter(d, lambda k, v: ~k.isin(removed))]
    for old, new in rename.items():
        moved = F.create_map(F.lit(new), F.try_element_at(d, F.lit(old)))
        parts.append(F.map_filter(moved, lambda k, v: v.isNotNull()))
    for key, value in put.items():
        parts.append(F.create_map(F.lit(key), value))
    return parts[0] if len(parts) == 1 else F.map_concat(*parts)
