"""The six feeds as lazy layer frames: feeds -> bronze -> silver -> gold.

These functions compose plans. Silver tables are built on first access; the
product build and the gold dimensions checkpoint their key ranges into the shared
folder when they are built, everything else runs when a frame is written or
collected. ``stratum.plans.jobs`` stores the same frames as tables.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from stratum.plans import gold, silver
from stratum.session import run_clock
from stratum.sources.staged import staged_sales


@dataclass(frozen=True)
class RunClock:
    """Load timestamp and business date of one run (fixed on the driver at start)."""

    load_ts: _dt.datetime
    as_of: _dt.date

    @staticmethod
    def now() -> "RunClock":
        ts, day = run_clock()
        return RunClock(ts, day)


def bronze_frames(feeds: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Bronze tables from raw feeds: sales converted and filtered, the rest unchanged."""
    out = dict(feeds)
    out["crm_sales_details"] = staged_sales(feeds["crm_sales_details"])
    return out


class LazyTables(Mapping):
    """Tables built on first access: builds that materialise (such as the product
    version ranges) run only for the tables a query actually reads."""

    def __init__(self, builders: dict[str, Callable[[], DataFrame]]):
        self._builders = builders
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = self._builders[name]()
        return self._built[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._builders)

    def __len__(self) -> int:
        return len(self._builders)


def silver_frames(bronze: Mapping[str, DataFrame], clock: RunClock) -> LazyTables:
    """The six silver tables from bronze, all stamped with the run's load time."""
    ts = clock.load_ts
    return LazyTables(
        {
            "crm_cust_info": lambda: silver.silver_customers(bronze["crm_cust_info"], ts),
            "crm_prd_info": lambda: silver.silver_products(bronze["crm_prd_info"], ts),
            "crm_sales_details": lambda: silver.silver_sales(bronze["crm_sales_details"], ts),
            "erp_cust_az12": lambda: silver.silver_demographics(bronze["erp_cust_az12"], clock.as_of, ts),
            "erp_loc_a101": lambda: silver.silver_locations(bronze["erp_loc_a101"], ts),
            "erp_px_cat_g1v2": lambda: silver.silver_categories(bronze["erp_px_cat_g1v2"], ts),
        }
    )


@dataclass
class Gold:
    dim_customers: DataFrame
    dim_products: DataFrame
    fact_sales: DataFrame

    def frames(self) -> dict[str, DataFrame]:
        return {
            "dim_customers": self.dim_customers,
            "dim_products": self.dim_products,
            "fact_sales": self.fact_sales,
        }


def gold_frames(silver_tables: dict[str, DataFrame]) -> Gold:
    """The star schema over silver; the fact reads the two dimensions."""
    customers = gold.dim_customers(
        silver_tables["crm_cust_info"], silver_tables["erp_cust_az12"], silver_tables["erp_loc_a101"]
    )
    products = gold.dim_products(silver_tables["crm_prd_info"], silver_tables["erp_px_cat_g1v2"])
    fact = gold.fact_sales(silver_tables["crm_sales_details"], products, customers)
    return Gold(customers, products, fact)
