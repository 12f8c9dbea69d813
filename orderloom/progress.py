"""Callbacks for reporting job progress."""

from __future__ import annotations

import logging
from collections.abc import Callable

# Called with an event and a table name, e.g. ("published", "fct_orders").
ProgressListener = Callable[[str, str], None]


def log_progress(event: str, table: str) -> None:
    """Log a progress event to the ``orderloom`` logger. This is the default listener."""
    logging.getLogger("orderloom").info("%s: %s", table, event)
