"""Hash addresses and prefix buckets, for operators that refine a row selection a few hash bits at a time.

An address is a sentinel 1 bit followed by 60 hash bits. The sentinel keeps prefixes of different lengths distinct:
the empty prefix (the root bucket) is 1, and the children of prefix p are 2p and 2p + 1.
"""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, shiftrightunsigned, xxhash64

HASH_BITS = 60
ROOT_BUCKET = 1


def address(key: Column, seed: int = 0) -> Column:
    """Compute a key's hash address. Keys are hashed as strings, so widening an ID column's type does not change it."""
    key_hash = xxhash64(lit(seed), key.cast("string"))
    return shiftrightunsigned(key_hash, 64 - HASH_BITS).bitwiseOR(
        ROOT_BUCKET << HASH_BITS
    )


def prefix(full_address: Column | str, depth: Column | int) -> Column:
    """Return the bucket given by the first `depth` hash bits of an address."""
    return call_function("shiftright", full_address, HASH_BITS - lit(depth))
