"""Input validation errors, raised before any expensive processing starts."""

from collections.abc import Iterable


class MissingInputError(FileNotFoundError):
    """A required file, folder or table doesn't exist."""


class MissingColumnError(ValueError):
    """An input is missing a required column."""


class MalformedTextError(ValueError):
    """A delimited file can't be parsed unambiguously."""


class MixedEncodersError(ValueError):
    """A store already contains embeddings from a different encoder."""


def require_columns(
    available: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise `MissingColumnError`, naming `source` and the missing columns, if any required column is absent."""
    available = set(available)
    missing = [name for name in required if name not in available]
    if missing:
        raise MissingColumnError(f"{source} lacks the column(s) {', '.join(missing)}")
