"""Transient error detection and retries with exponential backoff."""

from __future__ import annotations

import random
import re
import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, lower, try_element_at

T = TypeVar("T")

# Substrings of an error's type or message that mark it as transient.
TRANSIENT_ERROR_KEYWORDS = ("timeout", "temporar", "deadlock", "retry", "busy")
_TRANSIENT_ERROR_PATTERN = "|".join(TRANSIENT_ERROR_KEYWORDS)


def is_transient_error(*texts: Column | str) -> Column:
    """Check whether any of `texts` contains a transient error keyword, ignoring case and nulls."""
    return lower(concat_ws(" ", *texts)).rlike(_TRANSIENT_ERROR_PATTERN)


def is_transient(error: BaseException) -> bool:
    """Check whether an exception's type or message contains a transient error keyword."""
    return (
        re.search(_TRANSIENT_ERROR_PATTERN, f"{type(error).__name__} {error}".lower())
        is not None
    )


@dataclass(frozen=True)
class RetryPolicy:
    """Capped exponential backoff for errors that satisfy `is_retryable`."""

    max_attempts: int = 5
    first_wait_ms: int = 50
    longest_wait_ms: int = 2000
    growth: float = 2.0
    is_retryable: Callable[[Exception], bool] = is_transient

    def run(self, attempt: Callable[[int], T]) -> T:
        """Call `attempt(n)` from n=1 until success, a non-retryable error or `max_attempts`."""
        for attempt_number, wait_ms in enumerate(self.waits_ms, start=1):
            try:
                return attempt(attempt_number)
            except Exception as error:
                if not self.is_retryable(error):
                    raise
            time.sleep(random.uniform(0.5, 1) * wait_ms / 1000)
        return attempt(self.max_attempts)

    @property
    def waits_ms(self) -> list[int]:
        """The backoff delay before each retry, in milliseconds."""
        return [
            int(min(self.first_wait_ms * self.growth**retry, self.longest_wait_ms))
            for retry in range(self.max_attempts - 1)
        ]

    def wait_after(self, attempt: Column) -> Column:
        """Return the backoff delay after `attempt` (1-based), or null if retries are exhausted."""
        return try_element_at(lit(self.waits_ms).cast("array<int>"), attempt)
