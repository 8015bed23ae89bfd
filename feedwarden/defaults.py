"""Default parameters for the built-in queries. Naive datetimes are interpreted as UTC.

Timestamps are fixed rather than read from the system clock, so query results are reproducible on the same tables.
"""

from datetime import datetime

# Reference timestamp used in place of the current time.
AS_OF = datetime(2024, 1, 31, 6)

# Defaults for the point-in-time, diff and snapshot queries.
HISTORY_AT = datetime(2024, 1, 20, 8)
DIFF_BEFORE = datetime(2024, 1, 10, 12)
DIFF_AFTER = datetime(2024, 1, 29, 12)
SNAPSHOT_AT = datetime(2024, 1, 27)
SNAPSHOT_NUMBER = 2

# Default package for history lookups.
PACKAGE_ID = "93a1a6ee6f89cb45"

# CVE pages fetched at or after this time are merged as new.
NEW_CVES_SINCE = datetime(2024, 1, 25)

# Verdicts at or after this time are held out from classifier training.
TEST_SPLIT_START = datetime(2024, 1, 20)

# Keyword and id watchlists for the saved CVE searches.
WATCHED_KEYWORDS = ("code assistant", "AI agent")
WATCHED_CVES = ("CVE-2022-900000007", "CVE-2023-900000007", "CVE-2024-900000007")

# Hostname used in source repository URLs.
CODE_HOST = "code.example"
