"""Marking columns that can identify a person.

Shop tables hold legal names, VAT numbers and street addresses, and for a sole trader
these name a person. Such columns carry ``{"personal": true}`` in their field metadata,
which survives selects, joins and Parquet writes, so a consumer can drop or mask them
without keeping a list of names (:func:`drop_personal`).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Vendor columns that can hold a person's name, tax number or address.
PERSONAL_VENDOR_COLUMNS = ("legal_name", "vat", "location", "address_commercial", "address_hq")


def tag_personal(df: DataFrame, columns: Iterable[str] = PERSONAL_VENDOR_COLUMNS) -> DataFrame:
    """``df`` with the given columns (those present) tagged as personal."""
    wanted = set(columns)
    fields = {f.name: f for f in df.schema.fields}
    return df.select(*[F.col(f"`{c}`").alias(c, metadata={**fields[c].metadata, "personal": True})
                       if c in wanted else F.col(f"`{c}`") for c in df.columns])


def personal_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.metadata.get("personal")]


def drop_personal(df: DataFrame) -> DataFrame:
    """``df`` without its columns tagged as personal."""
    return df.drop(*personal_columns(df))
