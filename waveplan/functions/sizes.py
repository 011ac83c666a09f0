"""Sizes as the mail system prints them, such as `1.5 GB (1,610,612,736 bytes)`."""

from pyspark.sql import Column
from pyspark.sql.functions import bround, lit, regexp_extract, replace

GIGABYTE = 2**30


def byte_count(size_text: Column | str) -> Column:
    """Extract N from the first `(N bytes)`. Return null if it is absent, as in `Unlimited`, or not a valid bigint."""
    digits = regexp_extract(size_text, r"\(([0-9,]+) bytes\)", 1)
    return replace(digits, lit(","), lit("")).try_cast("long")


def bytes_to_gigabytes(size_bytes: Column) -> Column:
    """Convert bytes to gigabytes in single precision, rounded half-even to three decimal places.

    Scaling uses float arithmetic, where it is exact. The optimizer would remove a plain cast to float
    and back to double, making some sizes come out 0.01 higher.
    """
    size_gb = size_bytes.cast("float") * lit(1 / GIGABYTE).cast("float")
    return bround(size_gb.cast("double"), 3)
