"""Changepoint detection for artificial shifts in a site's temperature series.

Neighboring sites share the same weather, so their difference series are flat unless a site itself changes.
Changepoints in the median difference are located with the standard normal homogeneity test (Alexandersson, 1986).
A changepoint is attributed to the site only if most pairwise comparisons with its neighbors confirm it
(after Menne and Williams, 2009).
"""

import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Daily deviations from the median difference are clipped to this limit to reduce the effect of outliers.
_SPIKE_CELSIUS = 5.0
# Readings have one decimal place, so a lower noise variance is an artifact of a short series.
_MIN_VARIANCE = 0.01


@dataclass(frozen=True)
class ShiftTest:
    """Homogeneity test with the thresholds a changepoint must meet to be reported as a shift."""

    min_celsius: float = 0.75
    min_score: float = 50.0
    min_days: int = 30
    min_neighbors: int = 2

    def shifts_of_site(self, monthly_pdf: pd.DataFrame) -> pd.DataFrame:
        """Return each shift's ``day``, size and score, given the monthly arrays of a site and its neighbors."""
        month_starts, month_index = np.unique(
            monthly_pdf["first_day"], return_inverse=True
        )
        temperatures = np.stack(monthly_pdf["temperatures"])
        aligned = np.full(
            (
                monthly_pdf["neighbor_rank"].max() + 1,
                len(month_starts),
                temperatures.shape[1],
            ),
            np.nan,
        )
        aligned[monthly_pdf["neighbor_rank"], month_index] = temperatures
        series = aligned.reshape(len(aligned), -1)
        days = (month_starts[:, None] + np.arange(temperatures.shape[1])).ravel()

        diffs = series[0] - series[1:]
        valid_mask = np.isfinite(diffs).sum(axis=0) >= self.min_neighbors
        location_id = monthly_pdf["location_id"].iloc[0]
        rows = [
            (location_id, days[valid_mask][index], *rest)
            for index, *rest in self.shifts(diffs[:, valid_mask])
        ]
        return pd.DataFrame(
            rows, columns=["location_id", "day", "shift_celsius", "score"]
        )

    def shifts(self, diffs: np.ndarray) -> list[tuple[int, float, float]]:
        """Return each shift's starting column index, size and score from a neighbors-by-days difference matrix."""
        if diffs.shape[1] < 2 * self.min_days:
            return []
        median_diffs = _nanmedian(diffs - _nanmedian(diffs.T)[:, None])
        changepoints = dict(self._steps(median_diffs, 0, len(median_diffs)))
        # Pruning the weakest unconfirmed changepoint lengthens the segments used to evaluate the others.
        while changepoints:
            bounds = [0, *changepoints, len(median_diffs)]
            sizes = {
                split: self._size(diffs, start, split, end)
                for start, split, end in zip(bounds, bounds[1:], bounds[2:])
            }
            weakest = min(sizes, key=lambda split: abs(sizes[split]))
            if abs(sizes[weakest]) >= self.min_celsius:
                return [
                    (split, size, changepoints[split]) for split, size in sizes.items()
                ]
            del changepoints[weakest]
        return []

    def _steps(
        self, series: np.ndarray, start: int, end: int
    ) -> list[tuple[int, float]]:
        """Find changepoints scoring at least ``min_score`` by recursive binary segmentation."""
        length = end - start
        if length < 2 * self.min_days:
            return []
        segment = np.clip(
            series[start:end] - np.median(series[start:end]),
            -_SPIKE_CELSIUS,
            _SPIKE_CELSIUS,
        )
        left_lengths = np.arange(self.min_days, length - self.min_days + 1)
        cusum = np.cumsum(segment - segment.mean())[left_lengths - 1]
        # Estimate the noise variance from first differences so that level shifts do not inflate it.
        noise_variance = max(np.diff(segment).var() / 2, _MIN_VARIANCE)
        scores = (
            cusum**2
            * length
            / (left_lengths * (length - left_lengths))
            / noise_variance
        )
        if scores.max() < self.min_score:
            return []
        split = start + int(left_lengths[scores.argmax()])
        return [
            *self._steps(series, start, split),
            (split, float(scores.max())),
            *self._steps(series, split, end),
        ]

    def _size(self, diffs: np.ndarray, start: int, split: int, end: int) -> float:
        """Return the median shift across neighbors with enough data on both sides, or 0 unless most confirm it."""
        before = diffs[:, start:split].T
        after = diffs[:, split:end].T
        has_coverage = (
            np.minimum(np.isfinite(before).sum(axis=0), np.isfinite(after).sum(axis=0))
            >= self.min_days // 2
        )
        pairwise_shifts = (_nanmedian(after) - _nanmedian(before))[has_coverage]
        if len(pairwise_shifts) < self.min_neighbors:
            return 0.0
        median_shift = float(np.median(pairwise_shifts))
        num_agreeing = (
            pairwise_shifts * np.sign(median_shift) >= abs(median_shift) / 2
        ).sum()
        return median_shift if 2 * num_agreeing > len(pairwise_shifts) else 0.0


def _nanmedian(matrix: np.ndarray) -> np.ndarray:
    """Return column medians, ignoring NaNs (which sort last). Much faster than ``np.nanmedian`` on small arrays."""
    sorted_values = np.sort(matrix, axis=0)
    valid_counts = (~np.isnan(matrix)).sum(axis=0)
    columns = np.arange(matrix.shape[1])
    return (
        sorted_values[(valid_counts - 1) // 2, columns]
        + sorted_values[valid_counts // 2, columns]
    ) / 2


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
