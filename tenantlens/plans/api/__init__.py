"""Calls to the directory API: bronze, silver and gold tables, usage, security and anomalies."""
