"""Spark expressions over arrays that several operators use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def running_sums(values: Column, block: int = 256) -> Column:
    """Sums of all numbers before each element, and of all of them at the end.

    Works in blocks, so that time stays near the length of the array.
    """
    def sums(numbers: Column) -> Column:
        return F.aggregate(numbers, F.array(F.lit(0).cast("long")), lambda done, x: F.array_append(done, F.element_at(done, -1) + x))

    blocks = F.transform(F.sequence(F.lit(0), F.greatest(F.size(values) - 1, F.lit(0)).cast("int"), F.lit(block)),
                         lambda first: sums(F.slice(values, first + 1, block)))
    before = sums(F.transform(blocks, lambda b: F.element_at(b, -1)))
    return F.concat(F.array(F.lit(0).cast("long")),
                    F.flatten(F.zip_with(blocks, F.slice(before, 1, F.size(blocks)), lambda b, base: F.transform(F.slice(b, 2, block), lambda x: x + base))))
