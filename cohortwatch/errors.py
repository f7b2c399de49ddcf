"""Input validation errors."""

from collections.abc import Iterable


class InputError(ValueError):
    """Raised when a required table, column or class of rows is missing."""


def require_columns(
    columns: Iterable[str], required: Iterable[str], source_name: str
) -> None:
    """Raise ``InputError`` listing any required columns missing from ``source_name``."""
    columns = set(columns)
    missing = [name for name in required if name not in columns]
    if missing:
        raise InputError(
            f"{source_name} lacks the required column(s): {', '.join(missing)}"
        )
