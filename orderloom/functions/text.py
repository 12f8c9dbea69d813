"""Format arrays of names as comma-separated strings."""

from __future__ import annotations

LIST_SEPARATOR = ", "


def join_names(names: str) -> str:
    """Return SQL that joins the non-null names in an array into a string, or null if there are none."""
    return (
        f"if(array_max({names}) IS NULL, NULL, array_join({names}, '{LIST_SEPARATOR}'))"
    )


def join_sorted_names(names: str) -> str:
    """Like ``join_names``, with the names sorted in ascending order."""
    return join_names(f"sort_array({names})")
