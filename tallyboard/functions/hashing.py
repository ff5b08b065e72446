"""Hash families that map an id to one bucket in each row of a sketch."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGEST_DIGITS = 64
# Maximum number of hex digits guaranteed to fit in a signed 64-bit integer.
LIMB_DIGITS = 15
# Up to this width, the product of two remainders fits in a signed 64-bit integer.
MAX_WIDTH = 2**31 - 1


def sha256_bucket(id_column: str, row: int, width: int) -> Column:
    """Return the SHA-256 of the row number concatenated with the id, modulo ``width``.

    This matches the bucketing used by JSON state files. Spark has no 256-bit integer type, so the
    digest is split into limbs, which are weighted by place value and summed modulo ``width``.
    """
    digest = f"cast(sha2(concat('{row}', `{id_column}`), 256) as binary)"
    terms = []
    for end in range(DIGEST_DIGITS, 0, -LIMB_DIGITS):
        start = max(end - LIMB_DIGITS, 0)
        digits = f"cast(substr({digest}, {start + 1}, {end - start}) as string)"
        place_value = pow(16, DIGEST_DIGITS - end, width)
        terms.append(
            f"cast(conv({digits}, 16, 10) as bigint) % {width} * {place_value} % {width}"
        )
    return F.expr(f"({' + '.join(terms)}) % {width}")


def xxhash64_bucket(id_column: str, row: int, width: int) -> Column:
    """Return the xxHash64 bucket: much faster, but incompatible with JSON state files."""
    return F.pmod(F.xxhash64(F.lit(row), id_column), F.lit(width))


HASH_FAMILIES = {"sha256": sha256_bucket, "xxhash64": xxhash64_bucket}
