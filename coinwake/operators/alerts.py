"""Alerts and alert digests for the two largest size categories."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinwake.functions.amounts import SIZE_BOUNDS, is_finite, is_alert_amount, severity
from coinwake.functions.times import (
    HOUR,
    MINUTE,
    to_micros,
    window_number,
    window_start,
)
from coinwake.operators.firsts import transactions

SEVERITIES = ("high", "very_high")

# Message formats expected by alert feed consumers, and the prefixes used for console output.
HEADLINE_FORMAT = "ALERT_%s: transaction with hash: %s"
MESSAGE_FORMATS = {
    "high": "%s\n{high} <= Value: %s < {very_high} btc\n",
    "very_high": "%s\n{very_high} <= Value: %s btc\n",
}
CONSOLE_PREFIXES = {"high": "1) ", "very_high": "2) "}

BURST_GAP = 5 * MINUTE


def alerts(records: DataFrame, bounds: Sequence[float] = SIZE_BOUNDS) -> DataFrame:
    """Build an alert for each high-value record: a headline and a two-line message with the record as JSON."""
    amount = F.col("total_input")
    thresholds = {"high": f"{bounds[-2]:.15g}", "very_high": f"{bounds[-1]:.15g}"}
    messages = (
        F.when(
            F.col("severity") == level,
            F.format_string(template.format(**thresholds), "headline", "record"),
        )
        for level, template in MESSAGE_FORMATS.items()
    )
    return (
        records.filter(is_alert_amount(amount, bounds))
        .withColumns(
            {
                "severity": severity(amount, bounds),
                "record": _to_single_line_json(F.struct(*records.columns)),
            }
        )
        .withColumn(
            "headline",
            F.format_string(
                HEADLINE_FORMAT, "severity", F.coalesce("tx_hash", F.lit("null"))
            ),
        )
        .select(
            "rec_id",
            "severity",
            "tx_hash",
            "total_input",
            "headline",
            F.coalesce(*messages).alias("message"),
        )
    )


def _to_single_line_json(record: Column) -> Column:
    """Serialise a record to JSON, also escaping the Unicode line breaks that JSON leaves unescaped."""
    options = {
        "ignoreNullFields": "false",
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    }
    json_text = F.to_json(record, options)
    for line_break in (
        "\N{NEXT LINE}",
        "\N{LINE SEPARATOR}",
        "\N{PARAGRAPH SEPARATOR}",
    ):
        json_text = F.replace(
            json_text, F.lit(line_break), F.lit(f"\\u{ord(line_break):04x}")
        )
    return json_text


def build_hourly_digest(records: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank the ``top_n`` largest alerting transactions per hour, using each transaction's first record."""
    amount = F.col("total_input")
    # Spark applies the rank limit inside each task before the shuffle, so a busy hour stays cheap.
    rank_window = Window.partitionBy("hour_start").orderBy(amount.desc(), "rec_id")
    return (
        transactions(
            records,
            window_start("event_time", HOUR).alias("hour_start"),
            "tx_hash",
            "total_input",
        )
        .filter(is_finite(amount) & is_alert_amount(amount))
        .withColumns(
            {"place": F.row_number().over(rank_window), "severity": severity(amount)}
        )
        .filter(F.col("place") <= top_n)
        .select(
            "hour_start",
            "place",
            "rec_id",
            "tx_index",
            "tx_hash",
            "total_input",
            "severity",
        )
    )


def aggregate_partial_bursts(records: DataFrame, gap: float = BURST_GAP) -> DataFrame:
    """Pre-aggregate each relay's alerts into tumbling windows of ``gap`` seconds, which cannot span two bursts."""
    amount = F.col("total_input")
    return (
        records.filter(is_alert_amount(amount))
        .groupBy("relayed_by", window_number("event_time", gap).alias("stretch"))
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            F.count("*").alias("alerts"),
            F.count_if(severity(amount) == "very_high").alias("very_high"),
            F.max(amount).alias("max_input"),
        )
        .drop("stretch")
    )


def merge_bursts(partial_bursts: DataFrame, gap: float = BURST_GAP) -> DataFrame:
    """Merge each relay's partial bursts that are at most ``gap`` seconds apart.

    The session window runs over partial aggregates, so its input scales with elapsed time, not relay traffic.
    """
    session_micros = (
        F.unix_micros("last_time") - F.unix_micros("first_time") + to_micros(gap)
    )
    session = F.session_window(
        "first_time",
        F.make_interval(secs=session_micros.cast("decimal(18, 0)") / 1_000_000),
    )
    return (
        partial_bursts.groupBy("relayed_by", session)
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("alerts").alias("alerts"),
            F.sum("very_high").alias("very_high"),
            F.max("max_input").alias("max_input"),
        )
        .drop("session_window")
    )
