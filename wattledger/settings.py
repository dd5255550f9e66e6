"""Settings shared by the jobs."""

from __future__ import annotations

import math
import os
from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    """Pricing and calendar settings for a run.

    Attributes:
        spot_margin: the seller's margin on top of the spot price, in c/kWh.
        fixed_price: the fixed-price offer that spot pricing is compared with, in c/kWh.
        vat_rate: value added tax, as a fraction of the net price.
        zone: the time zone of meter timestamps and the reporting calendar.
        years: the years to land, combine and read from the consumption table; empty means all years.
        select_by_note: select the consumption metering point to land by its note (a connection with
            production), as the web service does, instead of by its type.
    """

    spot_margin: float = 0.6
    fixed_price: float = 8.5
    vat_rate: float = 0.255
    zone: str = "Europe/Helsinki"
    years: tuple[int, ...] = ()
    select_by_note: bool = False

    def __post_init__(self) -> None:
        for name in ("spot_margin", "fixed_price", "vat_rate"):
            if not math.isfinite(getattr(self, name)):
                raise ValueError(
                    f"{name} must be a finite number, not {getattr(self, name)}"
                )

    @classmethod
    def from_environment(cls, env: Mapping[str, str] = os.environ) -> Settings:
        """Read SPOT_MARGIN, FIXED_PRICE and YEAR if set. A price of 0 is not replaced by the default."""
        return cls(
            spot_margin=float(env.get("SPOT_MARGIN") or cls.spot_margin),
            fixed_price=float(env.get("FIXED_PRICE") or cls.fixed_price),
            years=tuple(int(year) for year in env.get("YEAR", "").split(",") if year),
        )


DEFAULTS = Settings()
