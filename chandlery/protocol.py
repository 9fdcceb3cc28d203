"""Limits and HTTP status codes of the paginated candle feed."""

STATUS_OK = 200
STATUS_THROTTLED = 429

MAX_PAGE_SIZE = 1000
CALLS_PER_MINUTE = 1200

# Timeouts and throttled calls are retried. The limit includes the first attempt.
MAX_ATTEMPTS = 5
TIMEOUT_S = 30.0
MIN_BACKOFF_S = 2.0
MAX_BACKOFF_S = 30.0
DEFAULT_RETRY_AFTER_S = 60

# SQL predicates over landed responses. A null status means a timeout or a network error.
IS_PAGE = f"(http_status <=> {STATUS_OK})"
IS_THROTTLED = f"(http_status <=> {STATUS_THROTTLED})"
IS_TIMEOUT = "(http_status IS NULL)"
IS_RETRYABLE = f"({IS_THROTTLED} OR {IS_TIMEOUT})"
IS_FATAL_ERROR = f"(NOT {IS_PAGE} AND NOT {IS_RETRYABLE})"
