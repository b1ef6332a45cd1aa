"""Deterministic hash bucketing of ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's xxhash64 starts from seed 42 and seeds each argument with the hash of the previous one.
# This value hashes to 0 under seed 42, so the next argument is hashed with seed 0.
_RESETS_SEED = -365884300664092260


def hash_bucket(identifier: Column | str, num_buckets: Column | int) -> Column:
    """Return the unsigned XXH64 (seed 0) of the id's little-endian bytes, modulo `num_buckets`.

    This is the standard form of the hash, so other systems assign a user to the same bucket.
    """
    signed_hash = F.xxhash64(F.lit(_RESETS_SEED), identifier)
    modulus = F.lit(num_buckets).cast("long")
    # The unsigned value is twice its upper 63 bits plus its lowest bit, and both parts fit in a signed long.
    high_bits = F.shiftrightunsigned(signed_hash, 1)
    low_bit = signed_hash.bitwiseAND(1)
    return ((high_bits % modulus * 2 + low_bit) % modulus).cast("int")
