"""Parts of product names, as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cup-size tokens that end the name of a sized drink: small, regular, large.
CUP_SIZES = ("Sm", "Rg", "Lg")

CUP_SIZE_PATTERN = " (" + "|".join(CUP_SIZES) + ")$"


def cup_size(detail: Column) -> Column:
    """The cup size that ends a product name after a space; NULL for unsized names.

    Names are matched as exact bytes, so a trailing space or another spelling of
    the token leaves the name unsized.
    """
    token = F.regexp_extract(detail, CUP_SIZE_PATTERN, 1)
    return F.when(token != "", token)
