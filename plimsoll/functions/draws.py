"""Deterministic pseudo-random numbers generated by hashing a row's key.

Unlike ``rand``, a hash gives each row the same value regardless of partitioning or task retries.
"""

from hashlib import blake2b

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64

_DOUBLE_BITS = 53


def random_bits(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a uniform 64-bit integer per key. Different salts produce independent values."""
    digest = blake2b(f"{seed}:{salt}".encode(), digest_size=7).digest()
    return xxhash64(lit(int.from_bytes(digest)), *key_cols)


def random_fraction(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a uniform double in [0, 1) per key."""
    bits = shiftrightunsigned(random_bits(seed, salt, *key_cols), 64 - _DOUBLE_BITS)
    return bits / float(2**_DOUBLE_BITS)


def random_number(
    max_value: int, seed: int, salt: str, *key_cols: Column | str
) -> Column:
    """Return a uniform integer in [1, ``max_value``] per key."""
    return pmod(random_bits(seed, salt, *key_cols), lit(max_value)) + 1
