"""Cross-domain reporting models, report requests and the alert table."""
