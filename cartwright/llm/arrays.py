"""Array expressions whose cost is near-linear in document length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression for every element when it is referenced inside a lambda.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def total(values: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(values, lit(0).cast("long"), lambda acc, value: acc + value)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan with ``combine``, doubling the stride at each step.

    Appending to an accumulator would copy the array once per element.
    """

    def scan_step(items: Column, stride: Column) -> Column:
        return transform(
            items,
            lambda item, i: when(i < stride, item).otherwise(
                combine(items[i - stride], item)
            ),
        )

    def scan(items: Column) -> Column:
        powers = sequence(lit(0), log2(greatest(size(items), lit(1))).cast("int"))
        strides = transform(powers, lambda power: F.pow(2, power).cast("int"))
        return aggregate(strides, items, scan_step)

    return bind_once(values, scan)


def ngram_hashes(tokens: Column, width: int) -> Column:
    """Return a 64-bit hash of every n-gram of ``width`` tokens, in order."""
    if width == 1:
        return transform(tokens, lambda token: xxhash64(token.cast("binary")))
    shift = width // 2

    def combine_halves(half_hashes: Column) -> Column:
        right_hashes = F.slice(half_hashes, shift + 1, size(half_hashes))
        return transform(right_hashes, lambda right, i: xxhash64(half_hashes[i], right))

    return bind_once(ngram_hashes(tokens, width - shift), combine_halves)


def sorted_distinct(items: Column) -> Column:
    """Sort and deduplicate an array. Avoids ``array_distinct``, which is quadratic for structs."""

    def drop_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items, lambda item, i: ~item.eqNullSafe(get(sorted_items, i - 1))
        )

    return bind_once(sort_array(items), drop_adjacent_duplicates)
