"""Server monitoring: portal probes, model server logs, backups and file fingerprints."""
