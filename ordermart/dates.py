"""Date and date range helpers for job parameters."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from ordermart.errors import InvalidRequestError


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching the warehouse's timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def today() -> date:
    """Return the current UTC date."""
    return utc_now().date()


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range. Raises `InvalidRequestError` if `start` is after `end`."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise InvalidRequestError(
                f"range starts on {self.start}, after its end {self.end}"
            )

    def days(self) -> list[date]:
        return [
            self.start + timedelta(n) for n in range((self.end - self.start).days + 1)
        ]
