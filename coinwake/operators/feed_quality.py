"""Data quality checks for the feed: health metrics, outages, schema drift, late data and invalid records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinwake.functions.json_paths import child_nodes_sql, json_type_sql, walk_documents
from coinwake.functions.strict_json import MAX_DEPTH, parse_json_object
from coinwake.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    seconds_between,
    window_number,
    window_start,
)
from coinwake.operators.bars import TREND_WINDOW
from coinwake.operators.ordered import (
    running_max,
    previous_non_null,
    scan_rows,
    scan_windows,
)
from coinwake.operators.parsing import validate_messages
from coinwake.scratch import materialize_with_metric

MAX_GAP_SECONDS = 30
LATENESS_THRESHOLDS = (0, 10, MINUTE, 5 * MINUTE, HOUR, DAY)

# The number of nesting levels profiled in the JVM. A transaction has six.
_MAX_PROFILE_DEPTH = 8
# Spark's parser also rejects 1,000-digit numbers and 50,000-character keys, even in otherwise valid JSON.
_NEAR_PARSER_LIMIT = rf"""length(payload) > 50000 OR payload RLIKE r'\d{{300}}'
    OR regexp_count(payload, r'[\[{{]') > {MAX_DEPTH}"""


def compute_feed_health(messages: DataFrame) -> DataFrame:
    """Return message counts, payload sizes and the rejection rate per minute. Supports streaming input."""
    return (
        validate_messages(messages)
        .groupBy(F.window("event_time", "1 minute"))
        .agg(
            F.count("*").alias("messages"),
            F.count("reason").alias("rejected"),
            F.sum("payload_bytes").alias("payload_bytes"),
            F.max("payload_bytes").alias("max_bytes"),
        )
        .selectExpr(
            "window.start AS minute_start",
            "messages",
            "messages - rejected AS parsed",
            "rejected",
            "rejected / messages AS reject_share",
            "payload_bytes",
            "max_bytes",
        )
    )


def find_outages(
    events: DataFrame, max_gap_seconds: float = MAX_GAP_SECONDS
) -> DataFrame:
    """Return the gaps between consecutive events that exceed ``max_gap_seconds``.

    Such a gap cannot fit inside a window of that length, so only each window's first and last event times matter.
    """
    windows = events.groupBy(
        window_start("event_time", max_gap_seconds).alias("start")
    ).agg(F.min("event_time").alias("gap_end"), F.max("event_time").alias("last_time"))
    return (
        scan_windows(
            windows,
            [],
            "start",
            max_gap_seconds,
            gap_start=previous_non_null("last_time"),
        )
        .select(
            "gap_start",
            "gap_end",
            seconds_between("gap_start", "gap_end").alias("gap_seconds"),
        )
        .filter(F.col("gap_seconds") > max_gap_seconds)
    )


def profile_schema(messages: DataFrame) -> DataFrame:
    """Return counts and first/last seen times for each JSON path and type in well-formed messages."""
    levels = messages.selectExpr(
        "event_time",
        "payload",
        f"explode(array({parse_json_object('payload', 'variant')})) AS root",
    )
    levels = levels.selectExpr(
        "*", "array(struct('$' AS path, root AS value)) AS level_0"
    )
    for depth in range(_MAX_PROFILE_DEPTH):
        levels = levels.selectExpr(
            "*", f"{child_nodes_sql(f'level_{depth}')} AS level_{depth + 1}"
        )
    nodes_sql = " || ".join(f"level_{depth}" for depth in range(_MAX_PROFILE_DEPTH))
    path_types_sql = f"transform({nodes_sql}, node -> struct(node.path AS json_path, {json_type_sql('node.value')} AS json_kind))"
    needs_fallback_sql = f"if(root IS NULL, {_NEAR_PARSER_LIMIT}, size(level_{_MAX_PROFILE_DEPTH}) > 0) AS is_hard"
    # A payload that cannot be profiled in the JVM is kept intact, as its own group, for the Python fallback.
    counts, has_fallback_rows = materialize_with_metric(
        levels.selectExpr(
            "event_time",
            "payload",
            f"inline(array(struct({needs_fallback_sql}, if(root IS NULL, NULL, {path_types_sql}) AS found)))",
        )
        .selectExpr(
            "event_time",
            "if(is_hard, payload, NULL) AS payload",
            "if(is_hard, NULL, sort_array(found)) AS found",
        )
        .selectExpr("*", "posexplode_outer(found) AS (pos, value)")
        .groupBy("value.json_path", "value.json_kind", "payload")
        .agg(
            F.count("*").alias("occurrences"),
            F.expr(
                "count_if(value IS NULL OR NOT value <=> get(found, pos - 1)) AS messages"
            ),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        ),
        "count(payload) > 0",
    )
    profile = counts.filter("json_path IS NOT NULL").drop("payload")
    if not has_fallback_rows:
        return profile
    fallback_rows = counts.filter("payload IS NOT NULL").select(
        "payload", "messages", "first_seen", "last_seen"
    )
    fallback_profile = fallback_rows.mapInArrow(
        walk_documents, profile.schema
    ).withColumn("occurrences", F.expr("occurrences * messages"))
    agg_exprs = "sum(occurrences)", "sum(messages)", "min(first_seen)", "max(last_seen)"
    return (
        profile.union(fallback_profile)
        .groupBy("json_path", "json_kind")
        .agg(*map(F.expr, agg_exprs))
        .toDF(*profile.columns)
    )


def with_lateness(records: DataFrame) -> DataFrame:
    """Add ``lateness``: the seconds by which a record lags the maximum event time seen so far in arrival order."""
    scanned = scan_rows(records, [], ["rec_id"], newest=running_max("event_time"))
    return scanned.select(
        *records.columns, seconds_between("event_time", "newest").alias("lateness")
    )


def build_lateness_report(
    records: DataFrame,
    thresholds: Sequence[int] = LATENESS_THRESHOLDS,
    window: float = TREND_WINDOW,
) -> DataFrame:
    """For each lateness threshold in seconds, count the records it would drop and the windows affected."""
    per_window = (
        with_lateness(records.select("rec_id", "event_time"))
        .groupBy(window_number("event_time", window))
        .agg(
            F.count("*").alias("n"),
            *(
                F.expr(f"count_if(lateness > {threshold}) AS over_{threshold}")
                for threshold in thresholds
            ),
        )
    )
    report_rows_sql = ", ".join(
        f"""struct({threshold} AS allowance_seconds, coalesce(sum(over_{threshold}), 0) AS late_records,
            coalesce(sum(over_{threshold}) / sum(n), 0) AS late_share, count_if(over_{threshold} > 0) AS windows_hit)"""
        for threshold in thresholds
    )
    return per_window.selectExpr(f"array({report_rows_sql}) AS lines").selectExpr(
        "inline(lines)"
    )


def find_record_problems(records: DataFrame) -> DataFrame:
    """Return one row per failed check for each typed record. A record without a body reports only ``no_body``."""
    amounts_sql = "array(total_input, total_output) || nvl(inputs.prev_out.value, array()) || nvl(outs.value, array())"
    counts_match_sql = "vin_sz = array_size(inputs.prev_out.value) AND vout_sz = array_size(outs.value)"
    checks = {
        "no_key": "coalesce(tx_hash, '') = ''",
        "count_mismatch": f"({counts_match_sql}) IS NOT TRUE",
        "bad_amount": f"exists({amounts_sql}, a -> (a >= 0 AND a < double('Infinity')) IS NOT TRUE)",
        "negative_fee": "fees < 0",
    }
    checks_sql = ", ".join(
        f"CASE WHEN {check} THEN '{problem}' END" for problem, check in checks.items()
    )
    problems_sql = f"explode(if(tx_index IS NULL, array('no_body'), array_compact(array({checks_sql})))) AS problem"
    return records.selectExpr("rec_id", problems_sql, "tx_hash")
