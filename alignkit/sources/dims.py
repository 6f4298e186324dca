"""Fixed dimensions: indicators, fiscal-year periods and the reporting year."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

# The nine indicators in display order, each with its menu label (code, label).
INDICATORS = [
    ("HTS_TST", "HTS_TST"),
    ("PMTCT_ART", "PMTCT_ART"),
    ("PMTCT_STAT", "PMTCT_STAT"),
    ("TB_PREV_LEGACY", "TB_PREV (2018-2019)"),
    ("TB_PREV", "TB_PREV (2020-Present)"),
    ("TX_NEW", "TX_NEW"),
    ("TX_CURR", "TX_CURR"),
    ("TX_PVLS_NUM", "TX_PVLS_NUM"),
    ("TX_PVLS_DEN", "TX_PVLS_DEN"),
]
INDICATOR_CODES = [code for code, _ in INDICATORS]

# Viral-load indicators whose rows before this fiscal year are not shown.
VIRAL_LOAD_INDICATORS = ["TX_PVLS_NUM", "TX_PVLS_DEN"]
VIRAL_LOAD_FIRST_YEAR = 2022

# First fiscal year of the reconciliation.
FIRST_FISCAL_YEAR = 2018

# Default "as of" date used to derive the last reporting year (as-of year - 1).
DEFAULT_AS_OF = dt.date(2027, 1, 1)


def current_year(as_of: dt.date | None = None) -> int:
    """Last complete reporting year: the calendar year of ``as_of`` minus one."""
    return (as_of or DEFAULT_AS_OF).year - 1


def indicator_dim(spark: SparkSession) -> DataFrame:
    """indicator, label and display order ``ord`` (1..9)."""
    rows = [(code, label, i + 1) for i, (code, label) in enumerate(INDICATORS)]
    return spark.createDataFrame(rows, "indicator string, label string, ord int")
