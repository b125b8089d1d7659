"""Coin keys, deterministic IDs and mappings between signal type identifiers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    regexp_replace,
    sha2,
    substring,
    when,
)

from crosswake.domain import COIN, SIGNAL_TYPES
from crosswake.functions.clock import as_column

ID_LENGTH = 24
_SEPARATOR = "\x1f"
_ESCAPE = "\x1b"


def coin_is_complete() -> Column:
    """Return true if all coin key columns are non-null. Empty strings are valid."""
    has_code, has_korea_name, has_english_name = (
        col(name).isNotNull() for name in COIN
    )
    return has_code & has_korea_name & has_english_name


def unpack_coin(key: Column | str) -> list[Column]:
    """Unpack an array key into the coin key columns. Missing elements become null."""
    return [get(as_column(key), index).alias(name) for index, name in enumerate(COIN)]


def stable_id(*parts: Column | str) -> Column:
    """Hash `parts` into a deterministic hex ID that is stable across task retries and reruns.

    Separators within a part are escaped and nulls are replaced with a sentinel, so different
    inputs never concatenate to the same string.
    """
    escape_pattern = f"[{_ESCAPE}{_SEPARATOR}]"
    escaped = [
        regexp_replace(as_column(part).cast("string"), escape_pattern, f"{_ESCAPE}$0")
        for part in parts
    ]
    null_safe = [coalesce(part, lit(f"{_ESCAPE}0")) for part in escaped]
    return substring(sha2(concat_ws(_SEPARATOR, *null_safe), 256), 1, ID_LENGTH)


def translate_type(source: str, target: str) -> Column:
    """Map the signal type identifier in column `source` to `target`, or to null if unknown.

    Both are fields of `SignalType`, as in `translate_type("week_table", "table_header")`.
    """
    cases = [
        when(col(source) == getattr(entry, source), getattr(entry, target))
        for entry in SIGNAL_TYPES
    ]
    return coalesce(*cases).alias(target)
