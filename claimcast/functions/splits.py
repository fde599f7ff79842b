"""Assign claims to training/validation splits and cross-validation folds.

Assignments depend only on the id, so rows of the same claim never leak across splits. Results are
deterministic regardless of row order, partitioning or task retries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    floor,
    lit,
    md5,
    pmod,
    shiftrightunsigned,
    substring,
    when,
    xxhash64,
)

# Default evaluation setup: a seeded 75/25 split and 10-fold cross-validation.
SEED = 12345
TRAINING_SHARE = 0.75
N_FOLDS = 10


def _uniform_draw(seed: int, salt: str) -> Column:
    """Hash each id to a uniform value in [0, 1). Different salts give independent values."""
    id_hash = xxhash64(lit(f"{salt}:{seed}"), col("id"))
    return shiftrightunsigned(id_hash, 11) / float(2**53)


def _split_label(is_training: Column) -> Column:
    return when(is_training, "training").otherwise("validation")


def random_split(training_fraction: float = TRAINING_SHARE, seed: int = SEED) -> Column:
    """Assign each id to ``training`` with the given probability, otherwise to ``validation``."""
    return _split_label(_uniform_draw(seed, "split") < training_fraction)


def md5_split(training_percent: int = 75, seed: int = SEED) -> Column:
    """Split by the MD5 digest of ``seed:id``, which is reproducible in any SQL engine."""
    digest = md5(concat(lit(f"{seed}:"), col("id").cast("string")))
    bucket = conv(substring(digest, 1, 8), 16, 10).cast("bigint") % 100
    return _split_label(bucket < training_percent)


def every_nth_id_split(n: int = 4) -> Column:
    """Assign ids divisible by ``n`` to ``validation`` and the rest to ``training``."""
    return _split_label(pmod("id", lit(n)) != 0)


def random_fold(n_folds: int = N_FOLDS, seed: int = SEED) -> Column:
    """Assign each id a zero-based fold, uniformly and independently of the split."""
    return floor(_uniform_draw(seed, "fold") * n_folds).cast("int")


def fold_by_id(n_folds: int = N_FOLDS) -> Column:
    """Assign folds by id modulo ``n_folds``, which is easy to verify by hand."""
    return pmod("id", lit(n_folds)).cast("int")
