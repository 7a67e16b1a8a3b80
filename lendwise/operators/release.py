"""An order history that can be given to outsiders: no personal data, but the same reports from all models.

Customers get pseudonyms and delivery points are turned around their shop, so that distances stay.  Both
come from a keyed hash (HMAC-SHA-256): without the secret nobody can compute the pseudonym of a known
customer or turn a point back.  The secret stands in the query plan, so keep plans and event logs private.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise.functions.geo import great_circle_km
from lendwise.functions.parse import point_numbers
from lendwise.policy import DOCUMENTED
from lendwise.schemas import ORDER_COLUMNS

PERSONAL = ("custom_name", "custom_mobile", "delivery_address")
NOWHERE = "[0,0]"


def keyed_hash(secret: str, message: Column) -> Column:
    """HMAC-SHA-256 of a text as lowercase hex digits."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message.cast("binary")), 256))), 256)


def _turned(lat: Column, lng: Column, km: Column, turn: Column) -> Column:
    """The point ``km`` away from another one, in the direction ``turn`` (0 to 1), as an order's point text."""
    lat, arc, turn = F.radians(lat), km / DOCUMENTED.earth_radius_km, turn * F.lit(2.0) * F.pi()
    # The new point seen from the earth's axis: to the front, to the side and up.
    front = F.cos(arc) * F.cos(lat) - F.sin(arc) * F.sin(lat) * F.cos(turn)
    side = F.sin(arc) * F.sin(turn)
    up = F.cos(arc) * F.sin(lat) + F.sin(arc) * F.cos(lat) * F.cos(turn)
    new_lat = F.degrees(F.atan2(up, F.sqrt(front * front + side * side)))
    new_lng = F.pmod(lng + F.degrees(F.atan2(side, front)) + 180, F.lit(360.0)) - 180
    return F.format_string("[%.12f,%.12f]", new_lat, new_lng)


def without_personal_data(orders: DataFrame, locations: DataFrame, secret: str) -> DataFrame:
    """Typed ``orders`` without names, phones and addresses, with pseudonyms and turned delivery points.

    Repeated rows stay repeated and equal.  Orders without a customer keep their empty id.  A delivery
    point keeps its distance from the shop's place in ``locations``, to well under a millimetre nearby; orders of shops
    without a place get the point [0,0], since no model looks at it.
    """
    if not secret:
        raise ValueError("a secret is needed")
    # Each order is turned on its own, so several orders to one address don't reveal it.
    whole_row = F.to_json(F.struct(*ORDER_COLUMNS))
    turn = F.conv(F.substring(keyed_hash(secret, F.concat(F.lit("point "), whole_row)), 1, 13), 16, 10).cast("double") / float(1 << 52)
    lat, lng = point_numbers(F.col("lng_lat"))
    km = great_circle_km(F.col("shop_lat"), F.col("shop_lng"), lat, lng, DOCUMENTED.earth_radius_km)
    pseudonym = keyed_hash(secret, F.concat(F.lit("customer "), F.col("custom_id")))
    released = {
        "custom_id": F.when(F.col("custom_id") == "", "").otherwise(pseudonym),
        "lng_lat": F.coalesce(F.when(km.isNotNull(), _turned(F.col("shop_lat"), F.col("shop_lng"), km, turn)), F.lit(NOWHERE)),
        **{c: F.lit(None).cast("string") for c in PERSONAL},
    }
    joined = orders.join(locations, "shop_id", "left")
    return joined.select(*(released[c].alias(c) if c in released else F.col(c) for c in ORDER_COLUMNS))
