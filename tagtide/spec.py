"""Board configuration: window duration, slide interval and number of entries."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

EPOCH = datetime(1970, 1, 1)

# A feed is considered idle after this many empty global boards, not necessarily consecutive.
EMPTY_WINDOWS_UNTIL_IDLE = 4


@dataclass(frozen=True)
class BoardSpec:
    """A board of the top `size` tags in the last `window_seconds`, published every `slide_seconds`.

    Time is split into epoch-aligned *panes* of one slide each. A *window* spans consecutive whole
    panes. Both are half-open intervals `[start, end)`, identified by their end time.
    """

    window_seconds: int = 60
    slide_seconds: int = 5
    size: int = 10

    def __post_init__(self) -> None:
        if min(self.window_seconds, self.slide_seconds, self.size) < 1:
            raise ValueError(f"window, slide and size must be positive: {self}")
        if self.window_seconds % self.slide_seconds:
            raise ValueError(f"the window must be a whole number of slides: {self}")

    @property
    def slide(self) -> timedelta:
        return timedelta(seconds=self.slide_seconds)

    @property
    def window(self) -> timedelta:
        return timedelta(seconds=self.window_seconds)

    @property
    def panes_per_window(self) -> int:
        return self.window_seconds // self.slide_seconds

    @property
    def overlap_seconds(self) -> int:
        """Seconds between the first and last windows that contain a given pane."""
        return self.window_seconds - self.slide_seconds

    def first_window_of(self, timestamp: datetime) -> datetime:
        """Return the end time of the first window that contains `timestamp`."""
        return timestamp - (timestamp - EPOCH) % self.slide + self.slide

    def last_window_of(self, timestamp: datetime) -> datetime:
        """Return the end time of the last window that contains `timestamp`."""
        return self.first_window_of(timestamp) + self.window - self.slide


DEFAULT_SPEC = BoardSpec()
