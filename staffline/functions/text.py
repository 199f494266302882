"""Text comparison rules of the HR database.

The source database compares text keys ignoring case and accents while
white space still counts. Spark expresses that with the ICU collation
``UNICODE_CI_AI``; comparisons, joins and groupings on collated columns use
that rule inside the JVM, so no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CI_AI = "UNICODE_CI_AI"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def folded(c: Column | str) -> Column:
    """The value under the case- and accent-insensitive collation."""
    return F.collate(_col(c), CI_AI)


def same_text(a: Column | str, b: Column | str) -> Column:
    """Equality ignoring case and accents; white space counts; NULL never matches."""
    return folded(a) == folded(b)


def text_in(c: Column | str, values: tuple[str, ...] | list[str]) -> Column:
    """Membership ignoring case and accents (white space counts)."""
    return folded(c).isin(list(values))


def normalised_status(c: Column | str) -> Column:
    """Free-text status trimmed and upper-cased ('Active ' -> 'ACTIVE')."""
    return F.upper(F.trim(_col(c)))


def email_key(c: Column | str) -> Column:
    """Identity of a person in the staff feed: email trimmed and lower-cased."""
    return F.lower(F.trim(_col(c)))


# Leave entitlement per policy name, in days; any other policy gets 0.
ENTITLEMENT_DAYS = (("Annual", "15.00"), ("Sick", "8.00"))


def entitlement(type_name: Column | str) -> Column:
    """Days granted by a leave policy, matched by name ignoring case and accents."""
    out = None
    for name, days in ENTITLEMENT_DAYS:
        cond = same_text(type_name, F.lit(name))
        value = F.lit(days).cast("decimal(6,2)")
        out = F.when(cond, value) if out is None else out.when(cond, value)
    return out.otherwise(F.lit("0.00").cast("decimal(6,2)"))


def sorted_problems(*flags: tuple[str, Column]) -> Column:
    """Sorted array of the names whose flag is true; empty when none is."""
    arr = F.array(*[F.when(cond, F.lit(name)) for name, cond in flags])
    return F.array_sort(F.array_distinct(F.filter(arr, lambda x: x.isNotNull())))


def pick_by_index(index: Column, values: tuple[str, ...]) -> Column:
    """``values[index]`` as a literal, for rules that cycle through a short list by id."""
    out = None
    for i, v in enumerate(values):
        out = F.when(index == i, F.lit(v)) if out is None else out.when(index == i, F.lit(v))
    return out
