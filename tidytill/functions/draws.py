"""Deterministic pseudo-random values, hashed from row keys so partitioning and task retries cannot change them."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


@dataclass(frozen=True)
class KeyedRandom:
    """Pseudo-random generator keyed on the `keys` columns. Different labels produce independent values."""

    keys: Sequence[str]
    seed: int = DEFAULT_SEED

    def uniform(self, label: str) -> Column:
        """Return a uniformly distributed double in [0, 1)."""
        key_hash = F.xxhash64(*self.keys, F.lit(f"{self.seed}:{label}"))
        return F.shiftrightunsigned(key_hash, 11) / float(2**53)

    def below(self, label: str, bound: int) -> Column:
        """Return a random integer in [0, `bound`)."""
        return F.floor(self.uniform(label) * bound)

    def choice(self, label: str, options: Sequence[Column | str]) -> Column:
        """Choose one of the given string literals or columns with equal probability."""
        return F.get(
            F.array(*map(F.lit, options)), self.below(label, len(options)).cast("int")
        )

    def day(self, label: str, start_date: date, end_date: date) -> Column:
        """Return a random date between `start_date` and `end_date`, inclusive."""
        return F.date_add(
            F.lit(start_date),
            self.below(label, (end_date - start_date).days + 1).cast("int"),
        )
