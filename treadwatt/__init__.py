"""Footfall energy analytics on Spark.

Floor tiles at pedestrian sites emit one event per footstep. This package turns
delivered events into scored facts (ingest), and offers DataFrame-in,
DataFrame-out reports over them: energy per site, city and day, a filterable
ledger, tile inventory, device feasibility, what-if scenarios and request quotas.
"""

__all__ = ["config", "schemas", "session"]
