"""Retry and backoff policies for failed writes."""

from collections.abc import Iterator
from dataclasses import dataclass
from time import sleep


@dataclass(frozen=True)
class RetryPolicy:
    """Allows up to `tries` attempts, with an initial delay of `pause_s` and a backoff multiplier of `growth`."""

    tries: int
    pause_s: float
    growth: float = 1.0

    def __post_init__(self) -> None:
        if self.tries < 1:
            raise ValueError("A retry policy needs at least one try.")

    def attempts(self) -> Iterator[int]:
        """Yield attempt numbers starting at 1, sleeping only when the caller requests a retry."""
        yield 1
        for failures in range(1, self.tries):
            sleep(self.pause_s * self.growth ** (failures - 1))
            yield failures + 1


SAVE_RETRY_POLICY = RetryPolicy(tries=3, pause_s=2.0)
SEND_RETRY_POLICY = RetryPolicy(tries=3, pause_s=1.0, growth=2.0)
