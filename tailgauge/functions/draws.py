"""Deterministic random columns.

Each value depends only on a hash of the seed, the salt and the row's key. Unlike ``rand``, it is
stable across task retries and repartitioning. Equal keys get equal values, and null is treated
like any other key. Different salts or seeds produce independent samples, so use a distinct salt
for each column generated by the same function.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from itertools import accumulate
from math import ceil, isfinite, tau

from pyspark.sql import Column
from pyspark.sql import functions as F

from tailgauge.functions.clock import EPOCH, SECOND, to_utc

DEFAULT_SEED = 42
ID_POPULATION = 2**31

_FRACTION_BITS = 52


def _hash(key: Column | str, seed: int, salt: str) -> Column:
    return F.xxhash64(F.lit(f"{seed}:{salt}"), key)


def uniform(key: Column | str, seed: int, salt: str = "uniform") -> Column:
    """Sample a double uniformly from the open interval (0, 1)."""
    bits = F.shiftrightunsigned(_hash(key, seed, salt), 64 - _FRACTION_BITS)
    return (bits + 0.5) * 2.0**-_FRACTION_BITS


def random_int(
    key: Column | str, limit: int, seed: int, salt: str = "integer"
) -> Column:
    """Sample an integer uniformly from 0 to ``limit - 1``."""
    if limit < 1:
        raise ValueError("there is nothing to draw from")
    return F.pmod(_hash(key, seed, salt), F.lit(limit))


def normal(key: Column | str, seed: int, salt: str = "normal") -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = F.sqrt(-2 * F.log(uniform(key, seed, f"{salt}:radius")))
    return radius * F.cos(tau * uniform(key, seed, f"{salt}:angle"))


def lognormal(
    key: Column | str, mu: Column, sigma: Column, seed: int, salt: str = "lognormal"
) -> Column:
    """Sample a log-normal value whose log has mean ``mu`` and standard deviation ``sigma``."""
    return F.exp(mu + sigma * normal(key, seed, salt))


def beta(key: Column | str, a: int, b: float, seed: int, salt: str = "beta") -> Column:
    """Sample from Beta(a, b), where ``a`` is an integer.

    ``U^(1/c)`` follows Beta(c, 1), and the product of such samples for ``c = b, ..., b + a - 1``
    follows Beta(b, a). This needs only ``a`` uniform samples and no rejection sampling.
    """
    if a < 1 or b <= 0:
        raise ValueError("Beta shapes must be positive")
    log_product = sum(
        F.log(uniform(key, seed, f"{salt}:{i}")) / (b + i) for i in range(a)
    )
    return 1 - F.exp(log_product)


def weighted_choice(
    key: Column | str,
    weights: Mapping[object, float],
    seed: int,
    salt: str = "weighted_choice",
) -> Column:
    """Sample a key from ``weights`` with probability proportional to its weight."""
    if not any(weights.values()) or not all(
        isfinite(w) and w >= 0 for w in weights.values()
    ):
        raise ValueError("weights must be finite, not negative and not all 0")
    cum_weights = list(accumulate(weights.values()))
    sample = uniform(key, seed, salt)
    branches = [
        (sample < bound / cum_weights[-1], value)
        for value, bound in zip(weights, cum_weights)
    ]
    choice = F.when(*branches[0])
    for branch in branches[1:]:
        choice = choice.when(*branch)
    return choice


def uniform_choice(
    key: Column | str, values: Sequence[object], seed: int, salt: str = "uniform_choice"
) -> Column:
    """Sample one of ``values`` with equal probability."""
    return F.lit(list(values))[random_int(key, len(values), seed, salt).cast("int")]


def random_timestamp_before(
    key: Column | str,
    end: datetime,
    duration: timedelta,
    seed: int,
    salt: str = "second",
) -> Column:
    """Sample a timestamp with second precision uniformly from ``[end - duration, end)``."""
    start, stop = (
        ceil((to_utc(dt) - EPOCH) / SECOND) for dt in (to_utc(end) - duration, end)
    )
    return F.timestamp_seconds(start + random_int(key, stop - start, seed, salt))


def stand_in_id(
    key: Column | str,
    prefix: str,
    seed: int,
    cardinality: int = ID_POPULATION,
    salt: str = "id",
) -> Column:
    """Generate a test id: ``prefix`` plus an integer below ``cardinality``. Not secure."""
    return F.concat(
        F.lit(prefix), random_int(key, cardinality, seed, salt).cast("string")
    )


def uuid(key: Column | str, seed: int, salt: str = "uuid") -> Column:
    """Return a 128-bit digest of the key in the 8-4-4-4-12 UUID format."""
    key_text = (F.col(key) if isinstance(key, str) else key).cast("string")
    digest = F.md5(F.concat_ws(":", F.lit(f"{seed}:{salt}"), key_text))
    lengths = (8, 4, 4, 4, 12)
    starts = accumulate(lengths, initial=1)
    return F.concat_ws(
        "-", *(F.substring(digest, s, n) for s, n in zip(starts, lengths))
    )


def fast_round(sample: Column, decimals: int) -> Column:
    """Round a continuous sample to ``decimals`` decimal places, with ties rounded up.

    Ties are negligible in continuous samples, so this skips ``round``'s slow decimal arithmetic.
    """
    return F.floor(sample * 10**decimals + 0.5) / 10**decimals
