"""Text expressions: word tokens and profile-update lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word character is an ASCII letter, digit or underscore; anything else separates.
NON_WORD_RUN = "[^A-Za-z0-9_]+"


def tokens(line: Column) -> Column:
    """Lower-case ``line`` and cut it into tokens between runs of non-word characters.

    A leading run gives a leading empty token, a trailing run gives nothing,
    an empty line gives one empty token, and a non-empty line without any
    word character gives no token.  A null line gives null.
    """
    lowered = F.lower(line)
    stripped = F.regexp_replace(lowered, NON_WORD_RUN + "$", "")
    return (
        F.when(lowered.isNull(), F.lit(None).cast("array<string>"))
        .when(lowered == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, NON_WORD_RUN))
    )


MEAL_FIELD = ",goto-meal:"


def meal_status(line: Column) -> Column:
    """'meal', 'no_meal' or 'other' for a raw ``<user>,<field>:<value>`` line.

    A line is about the favourite meal when it contains ``,goto-meal:``
    (case-sensitive).  Its meal is the second colon-separated field once
    trailing empty fields are dropped; a line without one is 'no_meal'.
    """
    parts = F.split(line, ":")
    has_second = F.exists(F.slice(parts, 2, F.greatest(F.size(parts), F.lit(1))), lambda p: p != "")
    return (
        F.when(line.isNull(), F.lit(None))
        .when(~line.contains(MEAL_FIELD), F.lit("other"))
        .when(has_second, F.lit("meal"))
        .otherwise(F.lit("no_meal"))
    )


def meal_user(line: Column) -> Column:
    """The user of a profile line: text before the first comma, lower-cased."""
    return F.lower(F.substring_index(line, ",", 1))


def meal_name(line: Column) -> Column:
    """The meal of a profile line: its second colon-separated field, lower-cased."""
    return F.lower(F.get(F.split(line, ":"), 1))
