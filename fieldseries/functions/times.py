"""Date and time SQL expressions. All are independent of the session time zone; malformed input parses to null."""

from datetime import date

DAY_MS = 86_400_000


def date_literal(day: date) -> str:
    """Format a Python date as a SQL date literal."""
    return f"DATE'{day.isoformat()}'"


def epoch_ms_to_date(time_ms: str) -> str:
    """Convert epoch milliseconds to a UTC date."""
    return f"date_from_unix_date(int(floor({time_ms} / {DAY_MS})))"


def parse_compact_time(text: str) -> str:
    """Strictly parse ``yyyyMMddHHmm`` as a ``timestamp_ntz``."""
    return _parse(
        text,
        r"(?!0000)(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)",
        "$1-$2-$3 $4:$5",
        "timestamp_ntz",
    )


def parse_slashed_time(text: str) -> str:
    """Strictly parse ``yyyy/MM/dd HH:mm`` as a ``timestamp_ntz``."""
    # The fields are already in ISO order, so a regex match is sufficient and much cheaper than regexp_replace.
    matches_format = rf"{text} RLIKE r'\A(?!0000)\d\d\d\d/\d\d/\d\d \d\d:\d\d\z'"
    return f"IF({matches_format}, try_cast(replace({text}, '/', '-') AS timestamp_ntz), NULL)"


def parse_day_first_date(text: str) -> str:
    """Strictly parse ``d/M/yyyy`` as a date, with or without leading zeros."""
    return _parse(text, r"(\d\d?)/(\d\d?)/(?!0000)(\d{4})", "$3-$2-$1", "date")


def _parse(text: str, pattern: str, iso_template: str, data_type: str) -> str:
    """Rewrite to ISO format and cast, since Spark's datetime parser raises on near matches rather than return null."""
    # Malformed input matches the ``.*`` alternative, which leaves the capture groups empty, so the cast returns null.
    return rf"try_cast(regexp_replace({text}, r'(?s)\A(?:{pattern}|.*)\z', '{iso_template}') AS {data_type})"
