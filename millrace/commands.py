"""CLI command handlers. Each function's parameters define its command-line options."""

from datetime import date, timedelta
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.catalog import all_queries
from millrace.errors import MillraceError
from millrace.functions.times import utc_midnight
from millrace.models import (
    automation,
    climate,
    daily_high,
    forbidden_messages,
    user_return,
)
from millrace.operators import json_records, messages, readings
from millrace.plans.clicks import estimates
from millrace.plans.logs import replay, retention
from millrace.plans.text import redrive
from millrace.plans.weather import daily_table, json_feeds, parsing, state
from millrace.sources.saved_table import read_table
from millrace.sources.scratch import materialize
from millrace.sources.sharded_log import ShardedLog
from millrace.sources.tables import (
    COUNT_LOOKUP_SCHEMA,
    RECORD_SCHEMA,
    SCHEMAS,
    read_parquet,
)
from millrace.streaming import (
    applications,
    click_counter,
    click_dashboard,
    click_ingest,
    click_sessions,
    click_views,
    count_table,
    heat_alerts,
    progress,
    request_delivery,
    station_views,
    takeover,
    text_cleaner,
    weather_analyzer,
    word_counter,
)


def _read_log(spark: SparkSession, source: str) -> DataFrame:
    return read_parquet(spark, source, RECORD_SCHEMA)


def _load_readings(spark: SparkSession, source: str) -> DataFrame:
    return readings.parse_lines(_read_log(spark, source))


def run_query(spark: SparkSession, name: str, data: str) -> DataFrame:
    """Run a built-in query against a data directory."""
    queries = all_queries()
    if name not in queries:
        raise MillraceError(
            f"There is no query named {name}; the command 'list' shows them all"
        )
    return queries[name](spark, data)


def count(
    spark: SparkSession, checkpoint: str, user: str | None = None, by_user: bool = False
) -> DataFrame:
    """Read the total, one user's count or all users' counts from a click counter's checkpoint."""
    if by_user:
        return click_counter.read_user_counts(spark, checkpoint)
    return click_counter.read_count(spark, checkpoint, user)


def watch(
    spark: SparkSession,
    checkpoint: str,
    seconds: float = 1.5,
    refreshes: int = 0,
    lines: int = 50,
) -> None:
    """Poll and print a running click counter's dashboard. Runs until stopped unless a refresh limit is set."""
    dashboards = click_dashboard.poll_dashboard(
        spark, checkpoint, timedelta(seconds=seconds)
    )
    for dashboard in islice(dashboards, refreshes or None):
        dashboard.orderBy("list_position", "section").show(lines, truncate=False)


def answer_lookups(spark: SparkSession, source: str, checkpoint: str) -> DataFrame:
    """Resolve a table of count lookups against a click counter's checkpoint."""
    return click_counter.answer_lookups(
        read_parquet(spark, source, COUNT_LOOKUP_SCHEMA), checkpoint
    )


def clean_messages(spark: SparkSession, source: str, output: str) -> None:
    """Process a stored message log into a table of cleaned messages and dead letters."""
    redrive.route_to_tables(_read_log(spark, source), output)


def redrive_messages(
    spark: SparkSession, source: str, output: str, max_length: int
) -> None:
    """Revalidate dead letters with a new length limit and move the valid ones to the cleaned messages."""
    redrive.redrive(
        _read_log(spark, source), output, messages.ValidationRules(max_length)
    )


def quarantine_lines(spark: SparkSession, source: str, output: str) -> None:
    """Quarantine malformed lines from a stored sensor log, along with their rejection reasons."""
    parsing.quarantine_lines(_read_log(spark, source), output)


def load_days(spark: SparkSession, source: str, output: str) -> None:
    """Incrementally merge sensor lines added since the last run into the daily per-station table."""
    daily_table.load_increment(_read_log(spark, source), output)


def export_readings(
    spark: SparkSession, source: str, output: str, batch_id: int
) -> None:
    """Append high-temperature readings to a log as JSON. Each export requires a unique batch id."""
    json_feeds.export_readings(_load_readings(spark, source), output, batch_id)


def decode_json(
    spark: SparkSession, source: str, station_state: bool = False, strict: bool = False
) -> DataFrame:
    """Decode a log of JSON readings or station state. In strict mode, a malformed record fails the job."""
    fields = (
        json_records.STATION_STATE_FIELDS
        if station_state
        else json_records.READING_FIELDS
    )
    return json_records.decode(_read_log(spark, source), fields, strict)


def snapshot_stations(
    spark: SparkSession, source: str, output: str, number: int
) -> None:
    """Compute station state from a stored sensor log and append it to a changelog as a numbered snapshot."""
    state.save_snapshot(
        readings.station_state(_load_readings(spark, source)), output, number
    )


def restore_stations(
    spark: SparkSession, source: str, output: str, quarantine: str
) -> None:
    """Rebuild the station state table from its changelog."""
    state.restore(_read_log(spark, source), output, quarantine)


def summarize_users(
    spark: SparkSession, source: str, output: str, batch_id: int
) -> DataFrame:
    """Add a batch of clicks to the daily summaries and estimate active users from them."""
    estimates.save_daily_summaries(_read_log(spark, source), output, batch_id)
    return estimates.estimate_active_users(read_table(spark, output))


def shard_log(spark: SparkSession, source: str, output: str, shards: int = 8) -> None:
    """Append a stored log's new records to a sharded log, preserving per-key ordering."""
    ShardedLog(spark, output, shards).append(_read_log(spark, source))


def store_log(
    spark: SparkSession, source: str, logs: str, name: str, batch_id: int
) -> None:
    """Append a batch from one input table, such as click_log, to a directory of stored logs."""
    if name not in SCHEMAS:
        raise MillraceError(f"There is no input table named {name}")
    retention.append_to_log_table(
        read_parquet(spark, source, SCHEMAS[name]), logs, name, batch_id
    )


def erase_users(spark: SparkSession, users: str, logs: str) -> DataFrame:
    """Delete rows matching a table of user names from the stored click, request and lookup logs."""
    return retention.erase_users(read_parquet(spark, users, "user_name string"), logs)


def expire_logs(spark: SparkSession, logs: str, base: str, cutoff: date) -> DataFrame:
    """Compact weather and click records before the cutoff into a base snapshot and rebuild the published values."""
    retention.expire_records(spark, logs, base, utc_midnight(cutoff))
    return retention.rebuild_published_values(spark, logs)


def climate_groups(
    spark: SparkSession, source: str, model: str, train: bool = False
) -> DataFrame:
    """Assign the stations in a sensor log to climate clusters."""
    station_features = materialize(
        climate.build_station_features(_load_readings(spark, source))
    )
    if train:
        climate.train(station_features, model)
    return climate.assign_clusters(station_features, model)


def daily_highs(
    spark: SparkSession, source: str, model: str, cutoff: date, train: bool = False
) -> DataFrame:
    """Forecast each station's daily highs on or after the cutoff."""
    station_days = materialize(
        daily_high.station_days(_load_readings(spark, source), with_next_day=True)
    )
    if train:
        daily_high.train(station_days, model, before=cutoff)
    return daily_high.forecast(station_days, model, since=cutoff)


def user_returns(
    spark: SparkSession, source: str, model: str, cutoff: date, train: bool = False
) -> DataFrame:
    """Predict which users will click in the week starting at the cutoff."""
    daily_clicks = materialize(
        user_return.count_daily_user_clicks(
            _read_log(spark, source), utc_midnight(cutoff)
        )
    )
    if train:
        user_return.train(daily_clicks, model)
    return user_return.predict(daily_clicks, model)


def suspect_messages(
    spark: SparkSession, source: str, model: str, cutoff: date, train: bool = False
) -> DataFrame:
    """Score messages on or after the cutoff by their similarity to forbidden messages."""
    masked_messages = forbidden_messages.mask_forbidden_words(
        messages.validate(_read_log(spark, source))
    )
    if train:
        forbidden_messages.train(masked_messages, model, before=utc_midnight(cutoff))
    return forbidden_messages.score(
        masked_messages.filter(col("ts") >= utc_midnight(cutoff)), model
    )


def automated_users(
    spark: SparkSession, source: str, model: str, train: bool = False
) -> DataFrame:
    """Score the users in a click log for bot-like click patterns."""
    interval_stats = materialize(
        automation.compute_click_interval_stats(_read_log(spark, source))
    )
    if train:
        automation.train(interval_stats, model)
    return automation.score(interval_stats, model)


TOP_LEVEL = {
    "query": run_query,
    "applications": applications.start_applications,
    "dashboard": click_dashboard.read_dashboard,
    "watch": watch,
    "count": count,
    "stations": weather_analyzer.read_station_state,
    "text-flow": text_cleaner.read_text_flow,
    "weather-flow": weather_analyzer.read_weather_flow,
    "lag": applications.measure_lag,
    "reports": progress.read_reports,
    "table": read_table,
}
BATCH_JOBS = [
    replay.replay,
    shard_log,
    clean_messages,
    redrive_messages,
    quarantine_lines,
    load_days,
    export_readings,
    decode_json,
    snapshot_stations,
    restore_stations,
    answer_lookups,
    summarize_users,
    click_dashboard.refresh_dashboard,
    store_log,
    erase_users,
    expire_logs,
]
MODELS = [climate_groups, daily_highs, user_returns, suspect_messages, automated_users]
STREAMING_JOBS = [
    text_cleaner.start_text_cleaner,
    word_counter.start_word_counter,
    weather_analyzer.start_weather_analyzer,
    weather_analyzer.start_line_quarantine,
    heat_alerts.start_heat_alerts,
    station_views.start_station_windows,
    station_views.start_station_days,
    station_views.start_latest_readings,
    takeover.start_weather_takeover,
    click_ingest.start_click_ingest,
    click_counter.start_click_counter,
    click_sessions.start_click_sessions,
    request_delivery.start_request_delivery,
    count_table.start_count_table,
    click_views.start_distinct_clicks,
    click_views.start_hourly_clicks,
    click_views.start_leaderboard,
    takeover.start_click_takeover,
]
