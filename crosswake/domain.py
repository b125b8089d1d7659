"""Domain definitions shared by all jobs: coins, raw feed kinds and signal types.

A *kind* identifies a raw feed. The cross feed contains two *signal types*, so the three kinds map
to four types. Each type has its own weekly table and its own set of published tables.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import timedelta

# The three columns form a composite key, so a renamed coin is treated as a different coin.
COIN = ("coin_code", "korea_name", "english_name")
PUBLISHED_COIN = ("coin_cd", "kor_nm", "eng_nm")

KINDS = ("pumping", "vol", "cross")

VOL = "vol"
PUMPING = "pumping"
GOLDEN = "goldencross"
DEAD = "deadcross"
CROSS_TYPES = (GOLDEN, DEAD)

# The screener runs once per slot.
SLOT = timedelta(minutes=10)

# UTC offset of the stored wall-clock timestamps. Only schedulers use UTC.
LOCAL_OFFSET = timedelta(hours=9)


@dataclass(frozen=True)
class SignalType:
    """Identifiers for a signal type. Each field name matches the column that stores its value."""

    signal_type: str
    kind: str
    week_table: str
    table_header: str


SIGNAL_TYPES = (
    SignalType(VOL, "vol", "week_vol_time", "WEEK_VOL"),
    SignalType(PUMPING, "pumping", "week_pumping_time", "WEEK_PUMPING"),
    SignalType(GOLDEN, "cross", "week_golden_cross_time", "WEEK_GOLDEN_CROSS"),
    SignalType(DEAD, "cross", "week_dead_cross_time", "WEEK_DEAD_CROSS"),
)
TYPE_NAMES = tuple(entry.signal_type for entry in SIGNAL_TYPES)
TABLE_HEADERS = tuple(entry.table_header for entry in SIGNAL_TYPES)


def validate_choice(value: str, allowed: Iterable[str], label: str) -> str:
    """Return `value` if it is allowed, otherwise raise ValueError listing the allowed values."""
    allowed = tuple(allowed)
    if value not in allowed:
        raise ValueError(
            f"unknown {label} {value!r}; expected one of: {', '.join(allowed)}"
        )
    return value


def code_column(kind: str) -> str:
    """Return the column name for the writer's signal code in this kind's raw and daily tables."""
    return f"{validate_choice(kind, KINDS, 'kind')}_code"


def get_signal_types_by(field: str, values: Iterable[str]) -> list[SignalType]:
    """Return the signal types whose `field` is in `values`. Unknown values raise ValueError."""
    allowed = dict.fromkeys(getattr(entry, field) for entry in SIGNAL_TYPES)
    requested = {
        validate_choice(value, allowed, field.replace("_", " ")) for value in values
    }
    return [entry for entry in SIGNAL_TYPES if getattr(entry, field) in requested]


def get_feed_kinds(signal_types: Iterable[str]) -> list[str]:
    """Return the distinct feed kinds for the given signal types."""
    return list(
        dict.fromkeys(
            entry.kind for entry in get_signal_types_by("signal_type", signal_types)
        )
    )
