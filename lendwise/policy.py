"""Every threshold, weight and calendar rule of the risk models in one frozen object.

Operators take a ``Policy`` instead of hard-coding numbers, so a data team can
run what-if variants (another cap, other peak hours) without touching code.
``DOCUMENTED`` follows the written business rules; ``AS_CODED`` reproduces the
legacy application's flag combination, February calendar, growth formula and
warning omissions so that old reports can be reconciled.
"""

from __future__ import annotations

from dataclasses import dataclass, replace


# Loan multiplier (beta) matrix: rows are growth bands from high to low, columns
# are daily-sales bands from high to low. A band excludes its lower bound and
# includes its upper bound; the last growth row (G <= 0.8) pays 0.2 everywhere.
GROWTH_BANDS = (2.0, 1.5, 1.2, 1.0, 0.8)
SALES_BANDS = (5000.0, 4000.0, 3000.0, 2000.0, 1000.0)
BETA_MATRIX = (
    (1.5, 1.3, 1.2, 1.0, 0.9, 0.0),
    (1.3, 1.1, 1.0, 0.8, 0.7, 0.0),
    (1.2, 1.0, 0.9, 0.7, 0.6, 0.0),
    (1.0, 0.9, 0.8, 0.6, 0.5, 0.0),
    (0.9, 0.7, 0.6, 0.4, 0.2, 0.0),
)
BETA_LOW_GROWTH = 0.2

# Growth weights of the ratios R1..R5 (newest step first).
GROWTH_WEIGHTS = (0.3, 0.2, 0.2, 0.15, 0.15)

# Hours of the day counted as busy by the same-day ratio rule.
PEAK_HOURS = (10, 11, 12, 16, 17, 18, 19)


@dataclass(frozen=True)
class Policy:
    """Parameters of the fraud, access, credit and warning models."""

    # Anti-fraud thresholds.
    yearly_ratio_limit: float = 2.5  # fqz1 flags above this
    weekday_ratio_limit: float = 3.0  # fqz2 flags above this
    repeat_buyer_limit: int = 2  # fqz3 flags above this
    near_km: float = 0.1  # fqz4 flags below this
    far_km: float = 5.0  # ... or above this
    earth_radius_km: float = 6371.004
    peak_ratio_limit: float = 2.45  # fqz5 flags at or above this in peak hours
    offpeak_ratio_limit: float = 2.55  # ... and this in other hours
    peak_hours: tuple[int, ...] = PEAK_HOURS

    # Business calendar.
    cutoff_day: int = 15  # the run month counts from this day on
    scoring_months: int = 12
    rate_months: int = 6

    # Access model.
    min_duration: int = 6
    min_day_sales: float = 1000.0
    min_sale_rate: float = 1.0
    max_faked_rate: float = 0.2

    # Credit model.
    growth_weights: tuple[float, ...] = GROWTH_WEIGHTS
    growth_bands: tuple[float, ...] = GROWTH_BANDS
    sales_bands: tuple[float, ...] = SALES_BANDS
    beta_matrix: tuple[tuple[float, ...], ...] = BETA_MATRIX
    beta_low_growth: float = BETA_LOW_GROWTH
    credit_days: int = 30
    credit_cap: float = 500000.0

    # Warning model.
    warning_rate: float = 0.7

    # Legacy behaviours, all off in the documented rules.
    ignore_yearly_flag: bool = False  # is_faked ignores the fqz1 flag
    february_run_month: bool = False  # runs from Feb 15 on start at February
    drop_unsold_warnings: bool = False  # no warning row without clean L(3) sales
    pooled_growth: bool = False  # growth compares all shops' earlier sales with the shop's own
    full_month_days: bool = False  # credit divides the unfinished run month by its full length

    def with_(self, **changes) -> "Policy":
        return replace(self, **changes)


DOCUMENTED = Policy()
AS_CODED = Policy(
    ignore_yearly_flag=True,
    february_run_month=True,
    drop_unsold_warnings=True,
    pooled_growth=True,
    full_month_days=True,
)
