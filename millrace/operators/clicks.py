"""Click-counting transformations, from requests to published counts. All support batch and streaming.

A click is any record with a non-null value, keyed by user. Clicks with a null key count only towards the total.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from millrace.functions.numbers import parse_count
from millrace.functions.strings import strip_padding

INPUT_TOPIC = "clicks"
OUTPUT_TOPIC = "click-counts"
PUBLISH_INTERVAL = timedelta(seconds=1)
CLICK_VALUE = "click"
ANONYMOUS = "anonymous"
# Key of the total count. It may collide with a user name; the scope distinguishes the two.
TOTAL_KEY = "totalClicks"
USER_SCOPE = "user"
TOTAL_SCOPE = "total"


def request_user() -> Column:
    """Return the request's trimmed user ID, or ``anonymous`` if it is null."""
    return coalesce(strip_padding(col("user_id")), lit(ANONYMOUS))


def from_requests(requests: DataFrame, refuse_blank: bool = False) -> DataFrame:
    """Convert requests to click records, using the request ID as ``seq``.

    A blank user ID produces an empty key. Set ``refuse_blank`` to drop those records.
    """
    records = requests.select(
        col("request_id").alias("seq"),
        "ts",
        request_user().alias("record_key"),
        lit(CLICK_VALUE).alias("record_value"),
    )
    return records.filter(col("record_key") != "") if refuse_blank else records


def all_clicks(records: DataFrame) -> DataFrame:
    """Return all click records, including those with a null key."""
    return records.filter(col("record_value").isNotNull())


def user_clicks(records: DataFrame) -> DataFrame:
    """Return clicks with a non-null key, renaming the key to ``user_name``."""
    keyed_clicks = all_clicks(records).filter(col("record_key").isNotNull())
    return keyed_clicks.withColumnRenamed("record_key", "user_name")


def exclude_total_key(df: DataFrame) -> DataFrame:
    """Filter out the user whose name equals ``TOTAL_KEY``, as the dashboard does."""
    return df.filter(col("user_name") != TOTAL_KEY)


def explode_by_counter(records: DataFrame) -> DataFrame:
    """Explode each click into one row per counter it increments, keyed by ``scope`` and ``record_key``."""

    def counter_key(scope: str, key: Column) -> Column:
        return struct(lit(scope).alias("scope"), key.alias("record_key"))

    counter_keys = array(
        counter_key(USER_SCOPE, col("record_key")),
        counter_key(TOTAL_SCOPE, lit(TOTAL_KEY)),
    )
    other_cols = [
        name for name in records.columns if name not in ("record_key", "record_value")
    ]
    return (
        all_clicks(records)
        .select(*other_cols, inline(counter_keys))
        .filter(col("record_key").isNotNull())
    )


def count(records: DataFrame) -> DataFrame:
    """Return ``(scope, record_key, clicks)`` for each user, plus a total row if there are any clicks.

    Both scopes share one aggregation. Map-side partial aggregation keeps the total from becoming a hot key.
    """
    return (
        explode_by_counter(records)
        .groupBy("scope", "record_key")
        .agg(F.count("*").alias("clicks"))
    )


def select_user_counts(counts: DataFrame) -> DataFrame:
    """Return the user-scoped counts as ``(user_name, clicks)``."""
    return counts.filter(col("scope") == USER_SCOPE).select(
        col("record_key").alias("user_name"), "clicks"
    )


def get_count(counts: DataFrame, user: str | None = None) -> DataFrame:
    """Return one row with the user's count, or the total if ``user`` is None. Missing keys default to 0."""
    scope, key = (TOTAL_SCOPE, TOTAL_KEY) if user is None else (USER_SCOPE, user)
    matched_df = counts.filter((col("scope") == scope) & (col("record_key") == key))
    return matched_df.agg(
        lit(key).alias("record_key"), coalesce(F.sum("clicks"), lit(0)).alias("clicks")
    )


def to_records(counts: DataFrame) -> DataFrame:
    """Serialize counts as decimal strings for publishing."""
    return counts.select(
        "scope", "record_key", col("clicks").cast("string").alias("record_value")
    )


def classify_updates(updates: DataFrame) -> DataFrame:
    """Parse published counts, adding ``clicks`` (null for tombstones) and ``fault`` (null for valid records)."""
    error_reason = when(col("record_key").isNull(), "no_key").when(
        col("record_value").isNotNull() & col("clicks").isNull(), "bad_value"
    )
    return updates.withColumn("clicks", parse_count(col("record_value"))).withColumn(
        "fault", error_reason
    )
