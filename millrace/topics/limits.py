"""Topic configuration limits and defaults. Ranges are inclusive."""

_HOUR_MS = 3_600_000
_DAY_MS = 24 * _HOUR_MS

PARTITION_RANGE = (1, 100)
RETENTION_RANGE_MS = (_HOUR_MS, 30 * _DAY_MS)
DEFAULT_RETENTION_MS = 7 * _DAY_MS
