"""Calendar features derived from the block number. Block 0 is a January."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.columns import BLOCK

MONTHS_PER_YEAR = 12


def month_of_year() -> Column:
    """Return the month of the year, from 0 (January) to 11 (December)."""
    return F.pmod(BLOCK, F.lit(MONTHS_PER_YEAR))


def year_index() -> Column:
    """Return the number of full years since block 0."""
    return F.floor(F.col(BLOCK) / MONTHS_PER_YEAR).cast("int")


def calendar_features() -> dict[str, Column]:
    """Return the numeric month and year features."""
    return {"month": month_of_year(), "year": year_index()}


def cyclic_month() -> dict[str, Column]:
    """Return a cyclical sine/cosine encoding of the month, so that December is adjacent to January."""
    angle = month_of_year() * math.tau / MONTHS_PER_YEAR
    return {"month_sin": F.sin(angle), "month_cos": F.cos(angle)}
