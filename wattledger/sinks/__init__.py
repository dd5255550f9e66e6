"""Sinks for stored tables, the catalog, file exports, the archive and external databases."""
