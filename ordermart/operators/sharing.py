"""Order lines that can leave the company.

Contact details and names are left out and customer ids become pseudonyms.
A rare combination of country, state and segment could still point at one
customer, so it is blurred until enough customers share it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.storage import stored

PROFILE = ["country", "state", "segment"]
SHARED_COLUMNS = ["product_id", "category", "sub_category", "quantity", "price", "discount", "profit"]
_HMAC_BLOCK = 64


def pseudonym(value: Column, secret: str) -> Column:
    """HMAC-SHA256 of a text as hexadecimal digits. Without the secret nobody
    can work it out from the text or tell which text it stands for. The query
    plan holds keys derived from the secret, so its logs are confidential."""
    if not secret:
        raise ValueError("pseudonyms need a secret that is not empty")
    key = secret.encode()
    if len(key) > _HMAC_BLOCK:
        key = hashlib.sha256(key).digest()
    key = key.ljust(_HMAC_BLOCK, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))), 256)


def blurred_profiles(fact: DataFrame, min_customers: int = 10) -> DataFrame:
    """Every combination of country, state and segment in ``fact`` with what
    to show for it, ``shown``. State is left out where fewer than
    ``min_customers`` customers share the combination, and all three where
    the rest is still that rare. NULL is a value like any other."""
    people = stored(fact.select("customer_id", F.struct(*PROFILE).alias("profile")).distinct())

    few = F.count_distinct("customer_id") < min_customers
    state = F.when(~F.col("few"), F.col("profile.state")).alias("state")
    first = stored(people.groupBy("profile").agg(few.alias("few")).select(
        "profile", F.struct("profile.country", state, "profile.segment").alias("shown")))
    nothing = F.struct(*[F.lit(None).cast("string").alias(c) for c in PROFILE])
    second = people.join(first, "profile").groupBy("shown").agg(few.alias("few")).select(
        "shown", F.when(F.col("few"), nothing).otherwise(F.col("shown")).alias("now"))
    return first.join(second, "shown").select("profile", F.col("now").alias("shown"))


def shareable_order_lines(fact: DataFrame, secret: str, min_customers: int = 10) -> DataFrame:
    """One row per fact line: ``customer_key`` (see ``pseudonym``), the
    blurred country, state and segment, the order's month, and the product
    and amounts unchanged."""
    profiles = stored(blurred_profiles(fact, min_customers))
    lines = fact.withColumn("profile", F.struct(*PROFILE)).join(profiles, "profile")
    return lines.select(
        pseudonym(F.col("customer_id"), secret).alias("customer_key"), *[F.col(f"shown.{c}").alias(c) for c in PROFILE],
        F.trunc("order_date", "month").alias("month"), *SHARED_COLUMNS)
