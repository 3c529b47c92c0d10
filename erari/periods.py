"""Default periods for jobs and reports. Update these annually."""

CURRENT_YEAR = 2026
FIRST_INVOICE_YEAR = 2022
BUBBLE_YEARS = (CURRENT_YEAR - 2, CURRENT_YEAR - 1, CURRENT_YEAR)

# Cutoff between the first and second runs when replaying the year's downloads.
SECOND_RUN_START = f"{CURRENT_YEAR}-09-01T00:00:00Z"
