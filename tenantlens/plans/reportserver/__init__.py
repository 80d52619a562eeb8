"""Report server catalog audits, server migration and execution health checks."""
