"""Date ranges in the local calendar."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start >= self.end:
            raise ValueError(
                f"a period must end after it starts: {self.start} to {self.end}"
            )

    @classmethod
    def months(cls, year: int, month: int, count: int = 1) -> Period:
        """Return a period of ``count`` full months, starting with the given month."""
        year_offset, end_month_index = divmod(month - 1 + count, 12)
        return cls(
            date(year, month, 1), date(year + year_offset, end_month_index + 1, 1)
        )

    @classmethod
    def quarter(cls, year: int, quarter: int) -> Period:
        """Return the period for a calendar quarter (1-4)."""
        return cls.months(year, 3 * quarter - 2, 3)

    @classmethod
    def year(cls, year: int) -> Period:
        """Return the period for a calendar year."""
        return cls.months(year, 1, 12)
