"""Code-to-label mappings of the silver layer.

Each mapping is a plain table from normalised source code to label.  Values
that match no code, and NULL, take the default ``N/A``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import col_of

#: Label for a code that no mapping knows.
UNKNOWN = "N/A"

# CRM marital status codes, compared upper-cased with trailing spaces removed.
MARITAL_STATUS = {"S": "Single", "M": "Married"}

# CRM gender codes, compared upper-cased with trailing spaces removed.
CRM_GENDER = {"M": "Male", "F": "Female"}

# CRM product line codes, compared trimmed and upper-cased.
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}

# ERP gender codes and spellings, compared trimmed and upper-cased.
ERP_GENDER = {"M": "Male", "MALE": "Male", "F": "Female", "FEMALE": "Female"}

# ERP country codes, names and synonyms, compared trimmed and upper-cased.
# 'UK' itself is not listed, so the mapping is not idempotent.
COUNTRY = {
    "US": "USA",
    "USA": "USA",
    "UNITED STATES": "USA",
    "DE": "Germany",
    "GERMANY": "Germany",
    "FRANCE": "France",
    "CANADA": "Canada",
    "UNITED KINGDOM": "UK",
    "AUSTRALIA": "Australia",
}

#: Expected silver label sets, used by the value-list quality checks.
EXPECTED_MARITAL_STATUS = ["Single", "Married", UNKNOWN]
EXPECTED_GENDER = ["Male", "Female", UNKNOWN]
EXPECTED_PRODUCT_LINE = ["Mountain", "Road", "Touring", "Other Sales", UNKNOWN]
EXPECTED_COUNTRY = ["USA", "Germany", "France", "Canada", "UK", "Australia", UNKNOWN]
EXPECTED_MAINTENANCE = ["Yes", "No"]


def normalised_code(c: str | Column, trim: bool = True) -> Column:
    """Form a code is compared in: upper-cased, and trimmed on both sides or,
    with ``trim=False``, only of trailing spaces (so ``' S'`` stays unmatched)."""
    c = col_of(c)
    return F.upper(F.trim(c) if trim else F.rtrim(c))


def map_codes(c: str | Column, mapping: dict[str, str], default: str = UNKNOWN, trim: bool = True) -> Column:
    """Map a code column to labels with a CASE chain that stays in codegen."""
    key = normalised_code(c, trim)
    expr = None
    for code, label in mapping.items():
        expr = F.when(key == F.lit(code), F.lit(label)) if expr is None else expr.when(key == F.lit(code), F.lit(label))
    return expr.otherwise(F.lit(default))


def maps_to_unknown(c: str | Column, mapping: dict[str, str], trim: bool = True) -> Column:
    """True where ``map_codes`` would return the default."""
    key = normalised_code(c, trim)
    return F.coalesce(~key.isin(list(mapping)), F.lit(True))
