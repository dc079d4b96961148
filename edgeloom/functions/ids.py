"""The identifier rules that turn one feed line into typed edge ends.

Comparisons are exact: case and surrounding spaces matter, so ``unmatched``
or a dataset type ``cookie`` are ordinary values.  Lengths count code points.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Household value meaning "this device belongs to no household".
UNMATCHED = "UNMATCHED"
# Separator of identifiers packed into one value.
PIECE_SEPARATOR = "::"
# Text a missing identifier becomes once packed.
MISSING_TEXT = "null"
# A real household id: 49 characters starting with this prefix.
HOUSEHOLD_PREFIX = "hY"
HOUSEHOLD_LENGTH = 49
# Dataset type of cookie feeds; every other value means device feeds.
COOKIE_DATASET = "Cookie"
# Individual id of an opt-out.
OPT_OUT_INDIVIDUAL = "0"

# Edge constants: X end provider and type, link provider and type.
X_PROVIDER = "LV"
X_TYPE = "INDL"
LINK_PROVIDER = "LV"
LINK_TYPE = "DT"
# Y end types and providers: households (never output), cookies, devices.
HOUSEHOLD_TYPE, HOUSEHOLD_PROVIDER = "HOUSEH", "LV"
COOKIE_TYPE, COOKIE_PROVIDER = "COOKIE", "NM"
DEVICE_TYPE, DEVICE_PROVIDER = "DEVICE", "MB"
# Edge kinds: an opt-out detaches, everything else merges.
MERGE, DETACH = "merge", "detach"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def packed_ids(device: Column | str, household: Column | str) -> Column:
    """The device alone when the household is ``UNMATCHED``, otherwise
    ``device::household`` with a missing side written as ``null``.

    A null household is not ``UNMATCHED``, so it packs as ``device::null``.
    """
    d, h = _col(device), _col(household)
    packed = F.concat(
        F.coalesce(d, F.lit(MISSING_TEXT)),
        F.lit(PIECE_SEPARATOR),
        F.coalesce(h, F.lit(MISSING_TEXT)),
    )
    return F.when(h == F.lit(UNMATCHED), d).otherwise(packed)


def split_pieces(packed: Column | str) -> Column:
    """Split a packed value on ``::`` keeping empty pieces; null stays null."""
    return F.split(_col(packed), PIECE_SEPARATOR, -1)


def present_pieces(device: Column | str, household: Column | str) -> Column:
    """Pieces when missing values are skipped instead of written ``null``.

    With both sides present they are those of ``device::household``, with
    one side present its own, and with none there are no pieces (null).
    With household ``UNMATCHED`` only the device counts.
    """
    d, h = _col(device), _col(household)
    packed = F.when(F.coalesce(d, h).isNotNull(), F.concat_ws(PIECE_SEPARATOR, d, h))
    return split_pieces(F.when(h == F.lit(UNMATCHED), d).otherwise(packed))


def household_shaped(value: Column | str) -> Column:
    """True when a value looks like a household id (49 long, starts ``hY``)."""
    v = _col(value)
    return (F.length(v) == HOUSEHOLD_LENGTH) & v.startswith(HOUSEHOLD_PREFIX)


def node_y_type(piece: Column | str, dataset_type: Column | str) -> Column:
    """``HOUSEH`` for a household-shaped piece, else ``COOKIE`` for a cookie
    feed, else ``DEVICE`` (a lower-case or missing dataset type included)."""
    p, t = _col(piece), _col(dataset_type)
    return (
        F.when(household_shaped(p), F.lit(HOUSEHOLD_TYPE))
        .when(t.eqNullSafe(F.lit(COOKIE_DATASET)), F.lit(COOKIE_TYPE))
        .otherwise(F.lit(DEVICE_TYPE))
    )


def node_y_provider(piece: Column | str, dataset_type: Column | str) -> Column:
    """The provider of a Y end: ``LV``, ``NM`` or ``MB`` by the same cases."""
    p, t = _col(piece), _col(dataset_type)
    return (
        F.when(household_shaped(p), F.lit(HOUSEHOLD_PROVIDER))
        .when(t.eqNullSafe(F.lit(COOKIE_DATASET)), F.lit(COOKIE_PROVIDER))
        .otherwise(F.lit(DEVICE_PROVIDER))
    )


def node_key(provider: Column | str, value: Column | str) -> Column:
    """Provider and id glued together; a null id gives a null key."""
    return F.concat(_col(provider), _col(value))


def link_custom_value(individual: Column | str) -> Column:
    """The first two characters of the individual id."""
    return F.substring(_col(individual), 1, 2)


def edge_type(individual: Column | str) -> Column:
    """``detach`` for the opt-out individual, ``merge`` for any other."""
    i = _col(individual)
    return F.when(i == F.lit(OPT_OUT_INDIVIDUAL), F.lit(DETACH)).otherwise(F.lit(MERGE))
