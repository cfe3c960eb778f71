"""The listing field rules as native column expressions over page fragments.

Inputs are the fragment arrays of a detail page (``names``, ``codes``,
``prices``, ``summary``, ``description``, ``rooms``, ``facilities``).  Every
rule returns null where the site parser would fail; callers turn those nulls
into reject reasons or sentinels.  Indexes start at 0, ``line(s, i)`` is item
``i`` of ``s`` split on newline and ``val(i)`` is line 1 of description item
``i``, stripped, read as a plain decimal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from villaledger.functions.text import (capitalize_words, decimal_to_double, digits_to_int, line, price_amount,
                                        strip_ws)

UNKNOWN = "Unknown"
ON_REQUEST = "on request"
ONE_TIME = "one time"
POOL_FACILITY = "\npoolPool"

# Furnishing spellings (compared without case) and the value each maps to.
FURNISHING_SPELLINGS = {
    "Furnished": ["yes", "furnish"],
    "Fully Furnished": ["full furnished", "fully", "full furnish", "full"],
    "Unfurnished": ["no furnish", "no", "un-furnish"],
    "Semi Furnished": ["semi", "semi-furnished", "semi frunished", "semi furnish"],
}


def item(arr: Column, i: int | Column) -> Column:
    """Array item ``i`` (from 0); null when the array is shorter."""
    return F.get(arr, i if isinstance(i, Column) else F.lit(i))


def val(description: Column, i: int | Column) -> Column:
    return decimal_to_double(strip_ws(line(item(description, i), 1)))


# --- identity ------------------------------------------------------------

def title(names: Column) -> Column:
    return item(names, 0)


def code(codes: Column) -> Column:
    return item(codes, 0)


# --- location and tenure --------------------------------------------------

def location(summary: Column) -> Column:
    """Last line of the first summary block, leading spaces kept; Unknown if hyphenated."""
    last = F.try_element_at(F.split(item(summary, 0), "\n"), F.lit(-1))
    return F.when(last.contains("-"), F.lit(UNKNOWN)).otherwise(last)


def sale_type(summary: Column) -> Column:
    """Line 2 of the second summary block up to its first space, plus ``hold``."""
    return F.concat(F.substring_index(line(item(summary, 1), 2), " ", 1), F.lit("hold"))


def lease_years(summary: Column) -> Column:
    """For ``leasehold``: the number between ``'/ '`` and ``' y'`` on line 3; else 0."""
    text = F.substring_index(F.get(F.split(line(item(summary, 1), 3), "/ "), F.lit(1)), " y", 1)
    return F.when(sale_type(summary) == F.lit("leasehold"), digits_to_int(strip_ws(text))) \
            .when(sale_type(summary).isNotNull(), F.lit(0))


def tenure_ok(summary: Column) -> Column:
    return item(summary, 0).isNotNull() & sale_type(summary).isNotNull() & lease_years(summary).isNotNull()


# --- rooms and pool --------------------------------------------------------

def bedrooms(rooms: Column) -> Column:
    return digits_to_int(strip_ws(line(item(rooms, 3), 1)))


def bathrooms(rooms: Column) -> Column:
    return digits_to_int(strip_ws(item(rooms, 5)))


def pool(facilities: Column) -> Column:
    return F.when(F.array_contains(F.coalesce(facilities, F.array().cast("array<string>")),
                                   F.lit(POOL_FACILITY)), F.lit("yes")).otherwise(F.lit("no"))


# --- sale villa specifications ---------------------------------------------

def has_year(description: Column) -> Column:
    return F.coalesce(item(description, 5).contains("Year Built"), F.lit(False))


def sale_year_built(description: Column) -> Column:
    """Year text after ``': '`` in item 5 when it mentions Year Built, else Unknown;
    null when item 5 is missing or has no ``': '``."""
    d5 = item(description, 5)
    return F.when(d5.isNull(), F.lit(None)) \
            .when(has_year(description), F.get(F.split(d5, ": "), F.lit(1))) \
            .otherwise(F.lit(UNKNOWN))


def sale_land_size(description: Column) -> Column:
    return val(description, 3)


def sale_building_size(description: Column) -> Column:
    return val(description, F.when(has_year(description), 6).otherwise(5))


def raw_furnishing(description: Column) -> Column:
    return strip_ws(line(item(description, F.when(has_year(description), 7).otherwise(6)), 1))


def normalize_furnishing(raw: Column) -> Column:
    """Map the spellings to the canonical values (ignoring case), pass other text
    through, Unknown for null; then capitalise every space-separated word."""
    up = F.upper(raw)
    mapped = None
    for value, spellings in FURNISHING_SPELLINGS.items():
        cond = up.isin(*[s.upper() for s in spellings])
        mapped = F.when(cond, F.lit(value)) if mapped is None else mapped.when(cond, F.lit(value))
    mapped = mapped.when(raw.isNull(), F.lit(UNKNOWN)).otherwise(raw)
    return capitalize_words(mapped)


# --- rent and land sizes ---------------------------------------------------

def rent_land_size(description: Column) -> Column:
    return val(description, 3)


def rent_building_size(description: Column) -> Column:
    return F.coalesce(val(description, 4), val(description, 5))


def land_land_size(description: Column) -> Column:
    return F.coalesce(val(description, 3), F.lit(0.0))


# --- prices -----------------------------------------------------------------
# Each returns struct(price bigint, period string); a failed parse is (0, 'on request').

def _priced(amount: Column, period: Column) -> Column:
    ok = amount.isNotNull() & period.isNotNull()
    return F.struct(F.when(ok, amount).otherwise(F.lit(0).cast("bigint")).alias("price"),
                    F.when(ok, period).otherwise(F.lit(ON_REQUEST)).alias("period"))


def sale_price(raw: Column) -> Column:
    return _priced(price_amount(raw), F.lit(ONE_TIME))


def rent_price(raw: Column) -> Column:
    """Amount before the first ``/`` (across lines); period after it, from line 1 when
    the text has two lines."""
    amount = price_amount(F.substring_index(raw, "/", 1))
    source = F.when(raw.contains("\n"), line(raw, 1)).otherwise(raw)
    period = strip_ws(F.get(F.split(source, "/"), F.lit(1)))
    return _priced(amount, period)


def land_price(raw: Column) -> Column:
    """From line 0 only: amount before the first ``/`` and the period after it,
    unstripped; ``one time`` when there is no ``/``."""
    line0 = F.substring_index(raw, "\n", 1)
    slash = line0.contains("/")
    amount = F.when(slash, price_amount(F.substring_index(line0, "/", 1))).otherwise(price_amount(line0))
    period = F.when(slash, F.get(F.split(line0, "/"), F.lit(1))).otherwise(F.lit(ONE_TIME))
    return _priced(amount, period)
