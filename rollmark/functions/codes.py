"""Expressions for building and parsing school codes. Codes match exactly, with no trimming or case folding."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, lpad, right, substring

from rollmark.schools import COUNTY_CODE_LENGTH, DISTRICT_CODE_LENGTH, SITE_CODE_LENGTH


def zero_pad(number: Column, width: int = SITE_CODE_LENGTH) -> Column:
    """Left-pad an integer with zeros to `width` characters. Longer values are truncated on the right."""
    return lpad(number.cast("string"), width, "0")


def compound_key(
    prefix: Column, number: Column, width: int = SITE_CODE_LENGTH
) -> Column:
    """Concatenate a prefix and a zero-padded integer, returning null if either is null."""
    return concat(prefix, zero_pad(number, width))


def extract_county_code(school_code: Column | str) -> Column:
    """Extract the county code from a school code."""
    return substring(school_code, 1, COUNTY_CODE_LENGTH)


def extract_district_code(school_code: Column | str) -> Column:
    """Extract the district code, including its county prefix, from a school code."""
    return substring(school_code, 1, DISTRICT_CODE_LENGTH)


def extract_site_code(school_code: Column | str) -> Column:
    """Extract the site code from a school code. Site codes are not unique across districts."""
    return right(school_code, lit(SITE_CODE_LENGTH))
