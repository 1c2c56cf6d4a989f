"""Constants and defaults shared across jobs."""

from dataclasses import dataclass

ID = "id"
LABEL = "response"
SEED = 42

# Decision threshold for models saved without one.
DEFAULT_THRESHOLD = 0.35
# Candidate values for threshold sweeps: 0.10, 0.15, ... 0.85.
THRESHOLD_GRID = tuple(step / 20 for step in range(2, 18))
# Sentinel for missing or infinite values in a training matrix.
FILL_VALUE = -999.0


@dataclass(frozen=True)
class ErrorCosts:
    """Cost per false positive (unnecessary inspection) and per false negative (shipped defect)."""

    false_alarm: int = 10
    missed_defect: int = 500


DEFAULT_COSTS = ErrorCosts()
