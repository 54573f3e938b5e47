"""Deterministic pseudorandom numbers derived by hashing a seed and a row's key columns.

Unlike ``rand``, results are independent of partitioning, row order and task retries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions import ColumnOrName

Seed = int | str
MANTISSA_BITS = 53


def random_bits(seed: Seed, *key: ColumnOrName) -> Column:
    """Return 64 pseudorandom bits for each value of ``key``. Different seeds give uncorrelated results."""
    return F.xxhash64(F.lit(str(seed)), F.xxhash64(F.lit(str(seed)), *key))


def random_uniform(seed: Seed, *key: ColumnOrName) -> Column:
    """Return a uniformly distributed double in ``[0, 1)``."""
    return F.shiftrightunsigned(random_bits(seed, *key), 64 - MANTISSA_BITS) / float(
        2**MANTISSA_BITS
    )


def random_int(bound: Column | int, seed: Seed, *key: ColumnOrName) -> Column:
    """Return a uniformly distributed integer in ``[0, bound)``."""
    return F.pmod(random_bits(seed, *key), bound)
