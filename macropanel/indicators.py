"""Indicator definitions and the year ranges used to request them."""

from __future__ import annotations

import re
from dataclasses import dataclass


@dataclass(frozen=True)
class Indicator:
    """A metric published by the source, and the name of its target table."""

    id: str
    table_name: str

    @property
    def ranked_name(self) -> str:
        return f"{self.table_name}_ranked"


@dataclass(frozen=True)
class YearRange:
    """An inclusive range of years from `first` to `last`, formatted as `2019:2021`."""

    first: int
    last: int

    @classmethod
    def parse(cls, text: str) -> YearRange:
        match = re.fullmatch(r"([0-9]{1,4}):([0-9]{1,4})", str(text))
        if not match or int(match[1]) > int(match[2]):
            raise ValueError(
                f"a year range reads 'FIRST:LAST', as in '2019:2021'; got {text!r}"
            )
        return cls(int(match[1]), int(match[2]))

    def years(self) -> range:
        return range(self.first, self.last + 1)

    def __str__(self) -> str:
        return f"{self.first}:{self.last}"


# Source IDs and table names of the five main indicators.
UNEMPLOYMENT = Indicator("SL.UEM.TOTL.ZS", "unemployment")
EXPORTS = Indicator("TX.VAL.MRCH.XD.WD", "exports")
INDUSTRIAL = Indicator("NV.IND.TOTL.KD.ZG", "industrial")
CPI = Indicator("FP.CPI.TOTL", "cpi")
GDP = Indicator("NY.GDP.MKTP.CD", "gdp")

MAIN_INDICATORS = (GDP, CPI, UNEMPLOYMENT, EXPORTS, INDUSTRIAL)

# Default year range for the initial load, unless overridden in the settings.
FIRST_LOAD_YEARS = YearRange(2019, 2021)

# Default country filter for the exports job, unless overridden in the settings.
EXPORT_COUNTRIES = ("Australia", "New Zealand", "Italy", "United States")
