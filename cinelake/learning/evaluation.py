"""Train/holdout split for model evaluation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOLDOUT_MODULUS = 5


def is_held_out(key: str) -> Column:
    """Return whether an example is in the holdout set. The split is based on the id, so it is deterministic."""
    return F.col(key) % HOLDOUT_MODULUS == 0
