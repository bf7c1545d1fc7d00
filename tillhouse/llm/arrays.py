"""Column expressions for per-row array operations, all subquadratic in array length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    concat,
    element_at,
    flatten,
    get,
    greatest,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    zip_with,
)

Combine = Callable[[Column, Column], Column]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for all uses in `body`. Spark would re-evaluate it inside a lambda."""
    return transform(array(value), body)[0]


def expand_struct(record: Column) -> Column:
    """Expand a struct into columns, evaluating it once even if a later filter reads many fields."""
    return inline(array(record))


def array_sum(values: Column, data_type: str = "long") -> Column:
    return aggregate(values, lit(0).cast(data_type), lambda acc, value: acc + value)


def prefix_scan(values: Column, combine: Combine) -> Column:
    """Return the running sum or maximum of an array of non-negative integers.

    Appending to an array copies it, so the scan works in blocks of about sqrt(n) elements.
    """
    zero = lit(0).cast("long")

    def scan(items: Column, initial: Column, step: Combine) -> Column:
        return aggregate(
            items,
            array(initial).cast("array<long>"),
            lambda acc, item: concat(acc, array(step(element_at(acc, -1), item))),
        )

    def scan_blocks(blocks: Column) -> Column:
        carries = scan(
            blocks, zero, lambda carry, block: aggregate(block, carry, combine)
        )
        return flatten(
            zip_with(
                blocks,
                F.slice(carries, 1, size(blocks)),
                lambda block, carry: F.slice(
                    scan(block, carry, combine), 2, size(block)
                ),
            )
        )

    def split_into_blocks(items: Column) -> Column:
        block_size = ceil(sqrt(size(items) + 1)).cast("int")
        block_indices = sequence(lit(0), block_size - 1)
        return transform(
            block_indices, lambda i: F.slice(items, i * block_size + 1, block_size)
        )

    return let(let(values, split_into_blocks), scan_blocks)


def filter_repeated(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items with duplicate keys. Sorting the items must order them by that key."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(get(sorted_items, i + 1)))
            | (key(item) == key(get(sorted_items, i - 1))),
        )

    return let(sort_array(items), filter_adjacent_duplicates)


def span(start: Column, end: Column) -> Column:
    """Build a struct for the half-open interval [`start`, `end`)."""
    return struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def merged(spans: Column) -> Column:
    """Merge overlapping or adjacent (`start`, `end`) structs into sorted, disjoint spans."""

    def merge_sorted(sorted_spans: Column) -> Column:
        def build_spans(max_ends: Column) -> Column:
            def starts_new_span(i: Column) -> Column:
                return coalesce(
                    get(sorted_spans, i)["start"] > get(max_ends, i - 1), lit(True)
                )

            starts = F.filter(sorted_spans["start"], lambda _, i: starts_new_span(i))
            return zip_with(
                starts, F.filter(max_ends, lambda _, i: starts_new_span(i + 1)), span
            )

        return let(
            prefix_scan(sorted_spans["end"], lambda acc, end: greatest(acc, end)),
            build_spans,
        )

    return let(sort_array(spans), merge_sorted)


def span_gaps(merged_spans: Column, length: Column) -> Column:
    """Return the gaps before, between and after spans from `merged`; the outer two may be empty."""
    starts = concat(array(lit(0)), merged_spans["end"])
    return zip_with(starts, concat(merged_spans["start"], array(length)), span)
