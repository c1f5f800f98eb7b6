"""Retry policy for remote teachers, shared by the client and the jobs that read its call log."""

SUCCESS = 200
RATE_LIMITED = 429

# Backoff in seconds after the first, second and third attempt, for rate limits and other errors respectively.
RATE_LIMIT_WAITS = (1, 2, 4)
ERROR_WAITS = (1, 1, 0)
MAX_ATTEMPTS = len(RATE_LIMIT_WAITS)
