"""Events without personal data, in which visits can still be followed."""

import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.operators.filters import present

# Bytes of the shortest key that can't be found by trying.
KEY_BYTES = 16


def pseudonym(value: Column, key: bytes) -> Column:
    """A keyed digest (HMAC-SHA-256) of a text: equal texts give equal digests.

    The key travels inside the function's code and not as a value of the query,
    so plans, event logs and stored tables never show it.
    """
    if len(key) < KEY_BYTES:
        raise ValueError(f"the key needs at least {KEY_BYTES} bytes")

    @F.pandas_udf("string")
    def digest(texts: pd.Series) -> pd.Series:
        known = {text: hmac.new(key, text.encode(), hashlib.sha256).hexdigest() for text in texts.dropna().unique()}
        return texts.map(known).astype(object).where(texts.notna(), None)

    return digest(value)


def impersonal_url(url: Column) -> Column:
    """A URL without query, fragment and user info."""
    page = F.regexp_extract(url, r"^[^?#]*", 0)
    scheme_end = F.locate("://", page)
    rest = F.regexp_replace(F.substring(page, scheme_end + 3, F.length(page)), r"^[^/]*@", "")
    return F.when(scheme_end > 0, F.concat(F.substring(page, F.lit(1), scheme_end + 2), rest)).otherwise(page)


def pseudonymised_events(events: DataFrame, key: bytes) -> DataFrame:
    """What analysts may see of each event, with `visitor` in place of the device id."""
    return events.select(
        "id",
        "time_stamp",
        pseudonym(F.when(present("device_id"), F.col("device_id")), key).alias("visitor"),
        "store_id",
        "collection",
        "product_id",
        impersonal_url(F.col("current_url")).alias("page"),
        impersonal_url(F.col("referrer_url")).alias("referrer"),
    )
