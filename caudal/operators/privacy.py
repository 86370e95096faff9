"""Protection of customer personal data.

Masks keep a hint of the value for support staff; tokens are keyed one-way digests
(HMAC-SHA256) that let analysts join on a value without seeing it. The token key is a
secret supplied by the caller, never stored in code or output.
"""

from __future__ import annotations

import hashlib
import logging
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

TOKEN_KEY_CONF = "spark.caudal.privacy.tokenKey"
# Age bands used for analysis, as (label, lower bound inclusive, upper bound exclusive).
AGE_BANDS = (("<18", 0, 18), ("18-24", 18, 25), ("25-34", 25, 35), ("35-44", 35, 45),
             ("45-54", 45, 55), ("55-64", 55, 65), ("65+", 65, None))
DEFAULT_AS_OF = "2026-01-01"


def token_key(spark: SparkSession) -> bytes:
    """The secret token key from the session setting ``spark.caudal.privacy.tokenKey``.

    When the setting is absent a random key is created for the session, so tokens still
    join within it but cannot be reproduced by anyone later."""
    key = spark.conf.get(TOKEN_KEY_CONF, None)
    if not key:
        log.warning("no %s is set: tokens of this session match no others", TOKEN_KEY_CONF)
        key = secrets.token_hex(32)
        spark.conf.set(TOKEN_KEY_CONF, key)
    return key.encode("utf-8")


class TokenMaker:
    """HMAC-SHA256 (hex) of text columns, built from Spark's SHA-256.

    The two padded blocks of the key are rows of a small table that the query looks up while
    it runs, so the key is in no plan, and thus in no log of plans."""

    def __init__(self, spark: SparkSession, key: bytes):
        block = 64
        padded = (hashlib.sha256(key).digest() if len(key) > block else key).ljust(block, b"\x00")
        blocks = [bytearray(b ^ pad for b in padded) for pad in (0x36, 0x5C)]
        held = spark.createDataFrame([tuple(blocks)], "inner_block binary, outer_block binary")
        self.inner, self.outer = (held.select(name).scalar() for name in held.columns)

    def __call__(self, c: Column) -> Column:
        inner = F.unhex(F.sha2(F.concat(self.inner, F.encode(c, "UTF-8")), 256))
        return F.when(c.isNotNull(), F.sha2(F.concat(self.outer, inner), 256))


def mask_name(c: Column) -> Column:
    """Initials: the first letter of each space-separated word followed by a dot."""
    words = F.filter(F.split(c, " "), lambda w: w != "")
    return F.when(c.isNotNull(), F.array_join(F.transform(words, lambda w: F.concat(F.substring(w, 1, 1),
                                                                                     F.lit("."))), " "))


def mask_email(c: Column) -> Column:
    """First character, then '***@' and the domain."""
    return F.when(c.isNotNull(), F.concat(F.substring(c, 1, 1), F.lit("***@"), F.substring_index(c, "@", -1)))


def mask_phone(c: Column) -> Column:
    """Six stars and the last four digits."""
    return F.when(c.isNotNull(), F.concat(F.lit("******"), F.substring(c, -4, 4)))


def age_band(birth_date: Column, as_of: Column) -> Column:
    """Age band of whole years from birth to ``as_of``; null when unknown or in the future."""
    years = (F.year(as_of) - F.year(birth_date)
             - F.when((F.month(as_of) < F.month(birth_date))
                      | ((F.month(as_of) == F.month(birth_date)) & (F.dayofmonth(as_of) < F.dayofmonth(birth_date))),
                      1).otherwise(0))
    band = F.lit(None).cast("string")
    for label, lo, hi in reversed(AGE_BANDS):
        cond = years >= lo if hi is None else (years >= lo) & (years < hi)
        band = F.when(cond, F.lit(label)).otherwise(band)
    return F.when(birth_date.isNotNull() & (birth_date <= as_of), band)


def postal_zone(address: Column) -> Column:
    """First two digits of the five-digit postal code after 'C.P. '."""
    code = F.regexp_extract(address, r"C\.P\. ([0-9]{5})(?![0-9])", 1)
    return F.when(code != "", F.substring(code, 1, 2))


def email_domain(email: Column) -> Column:
    return F.when(email.isNotNull(), F.substring_index(email, "@", -1))


def generalized_columns(as_of: str = DEFAULT_AS_OF) -> list[Column]:
    """``age_band``, ``zone`` and ``email_domain`` of a customer record."""
    return [age_band(F.col("birth_date"), F.lit(as_of).cast("date")).alias("age_band"),
            postal_zone(F.col("address")).alias("zone"),
            email_domain(F.col("email")).alias("email_domain")]


def generalized_attributes(customers: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Personal data replaced with age band, postal zone and email domain."""
    return customers.select("customer_id", "global_customer_id", *generalized_columns(as_of))


def protect(customers: DataFrame, key: bytes) -> DataFrame:
    """Masked and tokenized contact data; the address is replaced by its zone. No raw
    name, email, phone, address or birth date is kept."""
    token = TokenMaker(customers.sparkSession, key)
    return customers.select(
        "customer_id", "global_customer_id",
        mask_name(F.col("name")).alias("name_masked"),
        mask_email(F.col("email")).alias("email_masked"),
        mask_phone(F.col("phone")).alias("phone_masked"),
        token(F.col("email")).alias("email_token"),
        token(F.col("phone")).alias("phone_token"),
        postal_zone(F.col("address")).alias("zone"),
        "customer_segment", "customer_status")
