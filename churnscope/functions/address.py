"""Province tokens parsed from signup addresses.

Addresses mostly read ``street, city, PR A1A 1A1``. Two rules exist:

* the *warehouse* rule takes the third space-separated field from the end and,
  when it is longer than two characters (a city glued to the province such as
  ``Town,ON``), its second comma-separated field;
* the *exploration* rule takes the same field and, when longer, its last two
  characters.

Both split on single spaces, so doubled spaces make empty fields, and both
keep case and accents.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_count(address: Column | str) -> Column:
    """Number of space characters in the address."""
    a = _col(address)
    return F.length(a) - F.length(F.replace(a, F.lit(" "), F.lit("")))


def warehouse_province(address: Column | str) -> Column:
    """Province by the warehouse rule; NULL for a NULL address or under two spaces."""
    a = _col(address)
    n = space_count(a)
    token = F.split_part(a, F.lit(" "), F.greatest(n - 1, F.lit(1)))
    province = F.when(F.length(token) > 2, F.split_part(token, F.lit(","), F.lit(2))).otherwise(token)
    return F.when(a.isNotNull() & (n >= 2), province)


def exploration_province(address: Column | str) -> Column:
    """Province by the exploration rule; NULL for a NULL address or under three fields."""
    a = _col(address)
    fields = F.split(a, " ", -1)
    token = F.try_element_at(fields, F.lit(-3))
    province = F.when(F.length(token) > 2, F.right(token, F.lit(2))).otherwise(token)
    return F.when(a.isNotNull() & (F.size(fields) >= 3), province)
