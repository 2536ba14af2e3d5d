"""Deterministic pseudorandom column expressions.

``rand(seed)`` changes with the partitioning and when a failed task is retried on shuffled
input. Hashing the seed, the draw name and the row id is stable in both cases.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    element_at,
    floor,
    lit,
    shiftrightunsigned,
    timestamp_micros,
    xxhash64,
)

from cartwright.functions.dates import epoch_micros
from cartwright.functions.money import from_cents

_MANTISSA_BITS = 53


@dataclass(frozen=True)
class RowRandomGenerator:
    """Generates per-row random values keyed on ``id_column``. Each name is an independent draw."""

    seed: int
    id_column: str

    def uniform(self, name: str) -> Column:
        """Draw a uniform double in [0, 1)."""
        bits = xxhash64(lit(f"{self.seed}/{self.id_column}/{name}"), self.id_column)
        return shiftrightunsigned(bits, 64 - _MANTISSA_BITS) / float(2**_MANTISSA_BITS)

    def integer(self, name: str, low: int, high: int) -> Column:
        """Draw an integer in [low, high]; rounding makes the endpoints half as likely."""
        return floor(self.uniform(name) * (high - low) + 0.5) + low

    def label(self, name: str, labels: Sequence[str]) -> Column:
        """Draw one of the labels; the first and last are half as likely as the rest."""
        return element_at(
            lit(list(labels)), self.integer(name, 1, len(labels)).cast("int")
        )

    def amount(self, name: str, low: int, high: int) -> Column:
        """Draw a uniform monetary amount, rounded to the cent."""
        return from_cents(self.integer(name, low * 100, high * 100))

    def instant(self, name: str, start: datetime, end: datetime) -> Column:
        """Draw a uniform timestamp in [start, end], rounded to the microsecond."""
        return timestamp_micros(
            self.integer(name, epoch_micros(start), epoch_micros(end))
        )
