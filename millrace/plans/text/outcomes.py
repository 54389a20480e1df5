"""Rejection reports for the text cleaner: daily outcomes, sender profiles, trigger words and samples."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    row_number,
    size,
    xxhash64,
)

from millrace.functions.strings import words
from millrace.functions.times import utc_date
from millrace.operators import messages
from millrace.operators.messages import DEFAULT_RULES, FORBIDDEN_PREFIX, ValidationRules
from millrace.operators.ordered import KeyOrder, RunningSum
from millrace.plans.text.validation import load_verdicts
from millrace.sources.tables import load


def aggregate_daily_outcomes(validated: DataFrame) -> DataFrame:
    """Count messages and distinct senders per UTC date and outcome, with each outcome's share of daily messages."""
    per_sender = validated.groupBy(
        utc_date("ts").alias("event_date"),
        coalesce("reason", lit("valid")).alias("outcome"),
        "record_key",
    ).count()
    outcomes = per_sender.groupBy("event_date", "outcome").agg(
        F.sum("count").alias("messages"), count("record_key").alias("senders")
    )
    daily_total = F.sum("messages").over(Window.partitionBy("event_date"))
    return outcomes.withColumn("day_share", col("messages") / daily_total)


def profile_senders(
    records: DataFrame, rules: ValidationRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each sender's rejection counts by type and longest run of consecutive rejections.

    The running count of accepted messages is constant within a run, so it serves as the run ID.
    """
    keyed = records.filter(col("record_key").isNotNull()).withColumnRenamed(
        "record_key", "sender"
    )
    reason = col("reason")
    validated = messages.validate(keyed, rules).select("sender", "seq", "reason")
    with_run_id = KeyOrder(keyed, ["sender"], ["seq"]).scan(
        validated, run=RunningSum(reason.isNull().cast("int"))
    )
    count_exprs = {
        "messages": count("*"),
        "empty_messages": count_if(reason == "empty"),
        "long_messages": count_if(reason == "too_long"),
        "forbidden_messages": count_if(reason.startswith(FORBIDDEN_PREFIX)),
    }
    runs = with_run_id.groupBy("sender", "run").agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        count(reason).alias("rejected"),
    )
    return runs.groupBy("sender").agg(
        *(F.sum(name).alias(name) for name in count_exprs),
        (F.sum("rejected") / F.sum("messages")).alias("rejected_share"),
        F.max("rejected").alias("longest_rejected_run"),
    )


def find_trigger_words(
    validated: DataFrame, rules: ValidationRules = DEFAULT_RULES
) -> DataFrame:
    """Find words containing a forbidden term and count how often each was the sole cause of a rejection."""
    triggers = array_distinct(
        F.filter(words(col("clean_text")), rules.has_forbidden_word)
    )
    occurrences = (
        messages.filter_forbidden(validated)
        .select("record_key", triggers.alias("triggers"))
        .select(
            "record_key",
            explode("triggers").alias("word"),
            (size("triggers") == 1).alias("alone"),
        )
    )
    per_word = occurrences.groupBy("word").agg(
        count("*").alias("messages"),
        count_distinct("record_key").alias("senders"),
        count_if("alone").alias("sole_cause"),
    )
    terms = explode(lit(list(rules.forbidden_words))).alias("term")
    return per_word.select(terms, "*").filter(col("word").contains(col("term")))


def sample_rejections(
    validated: DataFrame, samples_per_reason: int = 50, seed: int = 0
) -> DataFrame:
    """Return a uniform sample of rejected messages for each reason, with their original text.

    Records are ranked by a hash of ``seq``, so the sample is deterministic for a given log. Spark
    applies the rank limit in every task before the shuffle.
    """
    rejected = validated.filter(col("reason").isNotNull()).select(
        "seq", "reason", "record_key", "record_value"
    )
    sample_window = Window.partitionBy("reason").orderBy(
        xxhash64(lit(seed), "seq"), "seq"
    )
    sampled = rejected.withColumn("place", row_number().over(sample_window)).filter(
        col("place") <= samples_per_reason
    )
    reason_counts = rejected.groupBy("reason").agg(count("*").alias("population"))
    return sampled.join(reason_counts, "reason").select(*rejected.columns, "population")


def daily_text_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily message and sender counts by validation outcome."""
    return aggregate_daily_outcomes(load_verdicts(spark, data_dir))


def sender_rejection_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rejections per sender to distinguish broken clients and abuse from occasional mistakes."""
    return profile_senders(load(spark, data_dir, "text_input"))


def forbidden_word_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report words that trigger the forbidden-substring rule so that false positives can be reviewed."""
    return find_trigger_words(load_verdicts(spark, data_dir))


def sample_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of up to 50 rejected messages per reason for manual review."""
    return sample_rejections(load_verdicts(spark, data_dir))
