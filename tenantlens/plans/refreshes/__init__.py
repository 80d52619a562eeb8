"""Data refresh policy, load and risk for the report server, which enforces no limits itself."""
