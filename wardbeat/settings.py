"""Per-ward configuration for the alert and archive jobs."""

import math
from dataclasses import dataclass

from wardbeat.functions.signals import SPIKE_MV
from wardbeat.functions.times import MINUTE_MS, SECOND_MS

ALERT_WINDOW_MS = 10 * SECOND_MS
ARCHIVE_WINDOW_MS = MINUTE_MS
IDLE_AFTER_MS = 30 * SECOND_MS


@dataclass(frozen=True)
class WardSettings:
    """Window durations, the spike threshold in mV, and the allowed lateness.

    Values are validated on construction, so invalid settings fail before a job writes any output.
    """

    alert_window_ms: int = ALERT_WINDOW_MS
    archive_window_ms: int = ARCHIVE_WINDOW_MS
    threshold: float = SPIKE_MV
    lateness_ms: int = 0

    def __post_init__(self) -> None:
        for name, minimum in (
            ("alert_window_ms", 1),
            ("archive_window_ms", SECOND_MS),
            ("lateness_ms", 0),
        ):
            value = getattr(self, name)
            if not isinstance(value, int) or value < minimum:
                raise ValueError(
                    f"{name} must be an integer of at least {minimum}, not {value!r}"
                )
        if self.archive_window_ms % SECOND_MS:
            raise ValueError(
                "archive_window_ms must be whole seconds, because object names end at the second"
            )
        if not (math.isfinite(self.threshold) and self.threshold > 0):
            raise ValueError(
                f"threshold must be a positive number of mV, not {self.threshold!r}"
            )


DEFAULT_SETTINGS = WardSettings()
