"""Deterministic random values derived only from a seed, a salt and the row's key.

Unlike ``rand()``, they do not change with partitioning, row order or task retries. Values generated with
different salts are independent of each other.
"""

import zlib
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def random_hash(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a seeded 64-bit hash of the key. Sorting by it puts the rows in random order."""
    return F.xxhash64(F.lit(zlib.crc32(f"{seed}:{salt}".encode())), *keys)


def uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a uniform random value in [0, 1) for each key."""
    return F.shiftrightunsigned(random_hash(seed, salt, *keys), 11) / float(1 << 53)


def random_index(
    size: Column | int, seed: int, salt: str, *keys: Column | str
) -> Column:
    """Return a uniform random integer from 0 to ``size - 1`` for each key."""
    return F.pmod(random_hash(seed, salt, *keys), F.lit(size))


def weighted_choice(probabilities: Mapping[str, float], draw: Column) -> Column:
    """Map a uniform draw to one of the given values according to their probabilities."""
    *values, last_value = probabilities
    choices = [
        F.when(draw < bound, value)
        for value, bound in zip(values, accumulate(probabilities.values()))
    ]
    return F.coalesce(*choices, F.lit(last_value))
