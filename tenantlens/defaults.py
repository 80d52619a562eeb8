"""Organisation-specific defaults for job parameters."""

from datetime import UTC, datetime

# Reference time for lookback windows such as "the last seven days". Never read from the system
# clock, so reruns are deterministic; a scheduler passes the start of its own interval.
AS_OF = datetime(2026, 4, 1, tzinfo=UTC)

# Run timestamps for the tenant collection: the start of each month up to AS_OF.
COLLECTION_RUNS = (
    datetime(2026, 2, 1, tzinfo=UTC),
    datetime(2026, 3, 1, tzinfo=UTC),
    AS_OF,
)

# Cutoff timestamps for intermediate lakehouse runs. The final run has no cutoff.
LAKEHOUSE_CUTOFFS = (datetime(2026, 3, 4, 10, tzinfo=UTC),)

# The quarter covered by reviews: the last complete quarter before AS_OF.
QUARTER = "2026-Q1"

OWN_TENANT_ID = "00000000-0000-4000-8000-00000000c0de"
API_HOST = "https://graph.example"
REPORT_SERVER_URL = "https://reports.example/ReportServer"
