"""Order expressions: totals, allergen notes and notification text."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

CURRENCY_ERROR = "Error: Multiple currencies found"

# Allergen rules, checked against exact ingredient names, listed in output order:
# (names that trigger the note, the note).
ALLERGEN_NOTES = [
    (["Hazelnuts", "Almonds", "Pecans"], "/!\\ warning: this order's recipes contain tree nuts."),
    (["chilli"], "/!\\ warning: this order's recipes are very spicy."),
    (["egg"], "/!\\ warning: this order's recipes contains fresh eggs."),
]


def dish_total(dishes: Column) -> tuple[Column, Column]:
    """``(total_value, total_currency)`` of an order's dishes.

    With exactly one distinct currency (exact strings) the total is the sum of
    price times quantity as a long; otherwise, also for no dishes, it is
    ``(0, 'Error: Multiple currencies found')``.
    """
    currencies = F.array_distinct(F.transform(dishes, lambda d: d["price"]["currency"]))
    single = F.coalesce(F.size(currencies) == 1, F.lit(False))
    total = F.aggregate(
        dishes,
        F.lit(0).cast("long"),
        lambda acc, d: acc + d["price"]["value"].cast("long") * d["quantity"].cast("long"),
    )
    value = F.when(single, total).otherwise(F.lit(0).cast("long"))
    currency = F.when(single, F.get(currencies, 0)).otherwise(F.lit(CURRENCY_ERROR))
    return value, currency


def ingredient_names(dishes: Column) -> Column:
    """All ingredient names of all dishes, in order."""
    return F.flatten(
        F.transform(
            F.coalesce(dishes, F.array()),
            lambda d: F.coalesce(F.transform(d["ingredients"], lambda i: i["name"]), F.array()),
        )
    )


def _is_one_of(terms: list[str]):
    return lambda name: F.coalesce(name.isin(*terms), F.lit(False))


def allergen_comments(dishes: Column) -> Column:
    """The allergen notes that apply to an order, in the fixed order above."""
    names = ingredient_names(dishes)
    notes = [
        F.when(F.coalesce(F.exists(names, _is_one_of(terms)), F.lit(False)), F.lit(note))
        for terms, note in ALLERGEN_NOTES
    ]
    return F.filter(F.array(*notes), lambda x: x.isNotNull())


def resembled_notes(dishes: Column) -> Column:
    """The notes that an order lacks although an ingredient resembles one of a note's names: (note, ingredients).

    Two names resemble each other when, without spaces around them and in lower case, at most one character was
    inserted, deleted or replaced.  ``ingredients`` are the resembling names as written, each once, in byte order.
    """
    names = F.array_distinct(ingredient_names(dishes))
    present = allergen_comments(dishes)

    def resembles(terms: list[str]):
        def check(name: Column) -> Column:
            plain = F.lower(F.trim(name))
            near = [F.levenshtein(plain, F.lit(term.lower()), 1) >= 0 for term in terms]
            return F.coalesce(reduce(Column.__or__, near), F.lit(False))
        return check

    missed = F.array(*[
        F.struct(F.lit(note).alias("note"), F.array_sort(F.filter(names, resembles(terms))).alias("ingredients"))
        for terms, note in ALLERGEN_NOTES
    ])
    return F.filter(missed, lambda m: (F.size(m["ingredients"]) > 0) & ~F.array_contains(present, m["note"]))


def truck_message(order_number: Column, item_count: Column) -> Column:
    """Notification text for a street-food order."""
    return F.concat(
        F.lit("Processing the order: ORDER-"),
        order_number.cast("string"),
        F.lit(", preparing "),
        item_count.cast("string"),
        F.lit(" items"),
    )
