"""Record keys: a fixed-size fingerprint of a raw review record.

Stores that must remember every record they have seen (streaming
de-duplication state, the ingested-row index of an incremental table) keep a
32-byte SHA-256 digest instead of the nine text fields, which can reach tens of
kilobytes.  The digest is taken over an unambiguous encoding: each field is
``N`` when NULL, else ``S<length>:<text>``, so NULL, the empty string and any
text all encode differently and no two records share an encoding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlens.schema import RAW_COLUMNS


def _field(c: Column) -> Column:
    return F.when(c.isNull(), F.lit("N")).otherwise(
        F.concat(F.lit("S"), F.length(c).cast("string"), F.lit(":"), c)
    )


def record_encoding(cols: list[str] | None = None) -> Column:
    """Injective text encoding of the given string columns (default: the nine raw ones)."""
    return F.concat(*[_field(F.col(c)) for c in (cols or RAW_COLUMNS)])


def row_key(cols: list[str] | None = None) -> Column:
    """32-byte SHA-256 digest of ``record_encoding(cols)`` as binary."""
    return F.unhex(F.sha2(record_encoding(cols), 256))
