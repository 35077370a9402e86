"""Readers for stored tables, the event stream and the JSON catalogs."""
