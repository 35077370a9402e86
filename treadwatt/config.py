"""Model constants and defaults.

Every operator takes these as arguments so that a deployment can change them;
the defaults are the harvesting model the tiles are rated for.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

UTC = dt.timezone.utc

# The reporting clock used when a caller gives none: the end of the 2025 data.
DEFAULT_AS_OF = dt.datetime(2026, 1, 1, tzinfo=UTC)

# Largest tile catalog broadcast to the event join: four narrow columns per tile, about
# 150 MB at this bound. A larger catalog is joined by shuffle.
MAX_BROADCAST_TILES = 2_000_000

# Largest micro-batch whose keys (event ids, delivery numbers) are broadcast when it is
# checked against the stored history; a larger batch is checked by shuffle.
MAX_BROADCAST_BATCH_KEYS = 2_000_000

# Largest payload accepted by ingest, in UTF-8 bytes.
MAX_PAYLOAD_BYTES = 8192

# Longest accepted event id, in characters.
MAX_EVENT_ID_LENGTH = 128

# The one event type on the wire.
EVENT_TYPE = "tile_compression"

# The six keys of an event payload, in wire order.
EVENT_FIELDS = ("event_id", "event_type", "tile_id", "mass_kg", "impact_multiplier", "timestamp")

JOULES_PER_WATT_HOUR = 3600.0


@dataclass(frozen=True)
class TileModel:
    """Piezo tile rating: gravity, activation threshold, output band and full-scale load."""

    gravity: float = 9.81
    threshold_newtons: float = 100.0
    min_joules: float = 2.0
    max_joules: float = 5.0
    full_scale_kg: float = 90.0
    min_impact: float = 1.0
    max_impact: float = 1.5
    max_mass_kg: float = 500.0


DEFAULT_TILE = TileModel()


@dataclass(frozen=True)
class QuotaRules:
    """Per-client request quota: a fixed window restarted at the first request after it
    ends, escalating penalties, a permanent block and a violation reset."""

    limit: int = 60
    window_seconds: int = 60
    penalty_minutes: tuple[int, ...] = (5, 15, 60, 1440)
    block_after: int = 5
    reset_hours: int = 24
    idle_minutes: int = 120


DEFAULT_QUOTA = QuotaRules()

# Days of inactivity after which an active tile counts as stale.
STALE_AFTER_DAYS = 5

# Longest daily series the API serves, in 24-hour days.
SERIES_MAX_DAYS = 744

# Longest calendar window of the trend dashboard, in months.
CALENDAR_MAX_MONTHS = 13

# Ledger and tile pages: default and largest page size.
PAGE_SIZE_DEFAULT = 50
PAGE_SIZE_MAX = 200
