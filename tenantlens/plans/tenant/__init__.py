"""The analytics tenant: its workspaces, items, capacities and scheduled-refresh counters."""
