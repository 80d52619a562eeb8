"""Readers and writers for input tables, CSV and JSON, landed API pages and job output tables."""
