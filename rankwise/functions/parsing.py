"""Parsing of scraped text fields and small lookups, as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction, no spaces.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]*)?$"

# Countries that keep their own source weights; every other non-NULL value is looked up as US.
LOOKUP_COUNTRIES = ("US", "GB")
DEFAULT_COUNTRY = "US"


def plain_number(text: Column) -> Column:
    """The text as a double when it is a plain decimal number, else NULL."""
    return F.when(text.rlike(PLAIN_NUMBER), text.cast("double"))


def parse_review_number(text: Column, blank_is_zero: bool = False) -> Column:
    """Scraped rating or review count as a number.

    NULL stays NULL; '' and any text containing 'No' ('No rating', 'No reviews') give 0;
    with ``blank_is_zero`` a single space gives 0 too; plain numbers give their value;
    anything else gives NULL. Values are not rescaled.
    """
    zero = (text == "") | text.contains("No")
    if blank_is_zero:
        zero = zero | (text == " ")
    return F.when(text.isNull(), F.lit(None).cast("double")).when(zero, F.lit(0.0)).otherwise(
        plain_number(text)
    )


def country_lookup(country: Column) -> Column:
    """US and GB unchanged, NULL stays NULL, anything else becomes US."""
    return F.when(country.isNull(), F.lit(None).cast("string")).when(
        country.isin(*LOOKUP_COUNTRIES), country
    ).otherwise(F.lit(DEFAULT_COUNTRY))


def flag(condition: Column) -> Column:
    """1 when the condition is true, 0 when false or NULL."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def ascii_only(text: Column) -> Column:
    """Delete every non-ASCII character."""
    return F.regexp_replace(text, r"[^\x00-\x7F]", "")
