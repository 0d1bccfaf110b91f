"""Model parameters shared by the risk jobs."""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class RiskParams:
    """Monte Carlo and backtest parameters.

    Defaults are those of the live risk job: zero drift, 30% annual volatility,
    a one-trading-day horizon (1/252 year), 10,000 scenarios and 95% confidence.
    """

    confidence: float = 0.95
    drift: float = 0.0
    sigma: float = 0.30
    horizon: float = 1.0 / 252.0
    num_simulations: int = 10_000
    seed: int = 42

    def with_(self, **changes) -> "RiskParams":
        return replace(self, **changes)


DEFAULT_PARAMS = RiskParams()

# Trading periods per year, used to annualize per-period volatility.
PERIODS_PER_YEAR = 252

# Kupiec proportion-of-failures cut-off: the 95% point of a chi-square with one degree of freedom.
KUPIEC_CRITICAL_VALUE = 3.84

# Dashboard risk bands, in currency per unit: "high" above 15, "medium" above 8, else "low".
BAND_HIGH_LIMIT = 15.0
BAND_MEDIUM_LIMIT = 8.0

# Live job layout: 30-second tumbling event-time windows, one minute of allowed lateness.
WINDOW_DURATION = "30 seconds"
WATERMARK_DELAY = "1 minute"
TRIGGER_INTERVAL = "30 seconds"

# Realized volatility looks at the last 20 returns; GARCH needs at least 60.
REALIZED_WINDOW = 20
GARCH_MIN_RETURNS = 60

# Coarse GARCH(1,1) starting grid (alpha, beta), alpha + beta < 1.
GARCH_ALPHA_GRID = (0.02, 0.05, 0.1, 0.2)
GARCH_BETA_GRID = (0.5, 0.7, 0.85, 0.92)
