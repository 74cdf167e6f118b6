"""Hashing and deterministic sampling. Results depend only on row values, so they are stable across task retries."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def short_digest(text: Column) -> Column:
    """Return the first 16 hex digits of a string's SHA-256 digest."""
    return F.substring(F.sha2(text, 256), 1, 16)


def shuffle_key(key: Column, seed: int) -> Column:
    """Return the MD5 of '<key>:<seed>', a pseudorandom sort key that is reproducible across engines."""
    return F.md5(F.concat(key.cast("string"), F.lit(f":{seed}")))


def hex_value(digest: Column, start: int, num_digits: int) -> Column:
    """Parse up to seven hex digits of a digest as an integer, from the zero-based offset `start`."""
    return F.conv(F.substring(digest, start + 1, num_digits), 16, 10).cast("int")


def hash_bucket(key: Column, seed: int, salt: str, num_buckets: int) -> Column:
    """Hash a key to an integer in [0, num_buckets). Different salts give independent assignments."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), key), F.lit(num_buckets))
