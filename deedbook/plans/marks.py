"""Keys of the watermarks that jobs commit with their tables to track incremental progress.

Dates are stored as ordinals.
"""

LAST_RAW_ID = "last raw id"

# The snapshot's run date and, if it was built from the warehouse's own raw table, the highest raw id it covers.
SNAPSHOT_DATE = "snapshot date"
SNAPSHOT_RAW_ID = "snapshot raw id"


def stream_date_key(name: str) -> str:
    """Return the watermark key for the latest run date that a stream has validated its rows against."""
    return f"stream {name} date"


def last_id_key(column: str) -> str:
    """Return the watermark key for the highest id assigned so far in a column."""
    return f"last {column}"
