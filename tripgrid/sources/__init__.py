"""Readers and writers for input tables, CSV exports, OSM data, stored tables and tile files."""
