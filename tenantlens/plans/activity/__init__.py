"""Audit events of the analytics service: archive, exports, usage, reliability and access audits."""
