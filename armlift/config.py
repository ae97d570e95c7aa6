"""Business constants and the parameter objects of the analysis.

Every constant here is a default: the operators take it as an argument so a
team can change it without editing code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from decimal import Decimal

# Placement codes of the three nested placement levels, narrowest first.
# pp_do: the narrowest level; pp_km adds the codes listed with it to pp_do;
# pp_market adds its own codes to pp_km.
PP_DO_CODES = (200, 201, 205, 206, 207, 208, 209)
PP_KM_EXTRA_CODES = (6, 13, 21, 26, 27, 61, 62, 63, 64, 144, 210, 211, 251)
PP_MARKET_EXTRA_CODES = (7, 22, 24, 25, 28, 59, 68, 69, 106, 143, 145, 146, 160, 161, 238, 239, 250)

PLACEMENT_LEVELS: dict[str, tuple[int, ...]] = {
    "pp_do": PP_DO_CODES,
    "pp_km": PP_DO_CODES + PP_KM_EXTRA_CODES,
    "pp_market": PP_DO_CODES + PP_KM_EXTRA_CODES + PP_MARKET_EXTRA_CODES,
}
LEVEL_NAMES: tuple[str, ...] = tuple(PLACEMENT_LEVELS)
WIDEST_LEVEL = "pp_market"

# The ten metrics of the experiment cube, in report order.
METRICS: tuple[str, ...] = (
    "cpc_clicks_num",
    "cpa_clicks_num",
    "cpc_clicks_price",
    "cpc_orders_num",
    "cpa_orders_num",
    "cpa_order_is_billed_num",
    "cpa_order_is_billed_revenue",
    "all_clicks_num",
    "all_money",
    "all_orders",
)

# The metrics drawn as box plots, in plot order: click spend, click count, orders.
BOX_METRICS: tuple[str, ...] = ("cpc_clicks_price", "cpc_clicks_num", "all_orders")

# Money: log prices are hundredths of a billing unit, order revenue whole units,
# and both are reported in the local currency at a fixed rate of 30 per unit.
EXCHANGE_RATE = Decimal(30)
# price / 100 * 30 written as one exact factor.
PRICE_TO_LOCAL = Decimal("0.3")

HOME_REGION_GEO_ID = 213
# Orders count from the first event day through the last event day plus this many days.
ORDER_LAG_DAYS = 7
# Significance threshold of both tests, applied to the p-value rounded to 3 decimals.
ALPHA = 0.05
# Samples below this size on both sides and without ties take the exact rank test.
EXACT_RANK_LIMIT = 50
DEFAULT_NUM_SPLITS = 20


@dataclass(frozen=True)
class BuildSpec:
    """Parameters of one fact build: the event days, both ends included."""

    start_day: dt.date
    end_day: dt.date
    order_lag_days: int = ORDER_LAG_DAYS
    exchange_rate: Decimal = EXCHANGE_RATE
    price_factor: Decimal = PRICE_TO_LOCAL
    home_geo_id: int = HOME_REGION_GEO_ID
    levels: dict[str, tuple[int, ...]] = field(default_factory=lambda: dict(PLACEMENT_LEVELS))

    @property
    def order_end_day(self) -> dt.date:
        return self.end_day + dt.timedelta(days=self.order_lag_days)


@dataclass(frozen=True)
class ExperimentSpec:
    """One comparison request: arms, analysis days, split count and region segment.

    ``segment_geo_id`` keeps only fact rows of that region (NULL regions excluded).
    Lists keep their order; it decides the order of the report rows.
    """

    test_ids: tuple[int, ...]
    control_ids: tuple[int, ...]
    start_day: dt.date
    end_day: dt.date
    num_splits: int = DEFAULT_NUM_SPLITS
    segment_geo_id: int | None = None

    def bucket_ids(self) -> tuple[int, ...]:
        """All requested buckets, sorted, each once."""
        return tuple(sorted(set(self.test_ids) | set(self.control_ids)))


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)
