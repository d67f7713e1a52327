"""Reproducible random sampling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_rows(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Sample exactly ``size`` rows uniformly without replacement, or all rows if there are fewer.

    Selects the rows with the lowest seeded hash of a unique key, so unlike ``DataFrame.sample``
    the result does not depend on partitioning. A hash threshold prefilters the input to about
    ``2 * size + 200`` rows; the probability that too few remain is below one in 10 ** 60.
    """
    fraction = min((2 * size + 200) / max(df.count(), 1), 1)
    key_hash = F.xxhash64(F.lit(seed), key)
    return (
        df.filter(key_hash <= int(fraction * 2**64) - 2**63 - 1)
        .orderBy(key_hash, key)
        .limit(size)
    )
