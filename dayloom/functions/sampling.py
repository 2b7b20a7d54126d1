"""Deterministic sampling based only on a seed and each row's keys.

``rand`` and ``randomSplit`` depend on partitioning, so a retried task could move a row from the training
set to the test set. Hashing the keys gives reproducible results across runs and clusters.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, shiftrightunsigned, when, xxhash64

DEFAULT_SEED = 32
TRAIN = "train"
TEST = "test"


def uniform(
    keys: Sequence[str | Column], salt: str, seed: int = DEFAULT_SEED
) -> Column:
    """Hash the keys to a uniform value in [0, 1). Different salts give independent draws."""
    return shiftrightunsigned(xxhash64(lit(f"{salt}/{seed}"), *keys), 11) / float(2**53)


def holdout(
    keys: Sequence[str], test_fraction: float, seed: int = DEFAULT_SEED
) -> Column:
    """Assign ``test`` with probability ``test_fraction``, else ``train``. Rows with equal keys get the same split."""
    return when(uniform(keys, "holdout", seed) < test_fraction, TEST).otherwise(TRAIN)


def assign_fold(keys: Sequence[str], n_folds: int, seed: int = DEFAULT_SEED) -> Column:
    """Assign a 0-based cross-validation fold."""
    return floor(uniform(keys, "fold", seed) * n_folds).cast("int")
