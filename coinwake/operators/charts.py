"""Serialisation of trend rows for chart consumers: Avro records and text values with windowed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinwake.functions.avro import AvroCodec
from coinwake.functions.wire import (
    encode_window_key,
    decode_window_key_millis,
    decode_window_key_series,
)
from coinwake.operators.indicators import with_window_rsi
from coinwake.schemas import BINARY, DOUBLE, LONG, STRING, struct

# Maps each chart name to the trend column it displays.
CHART_COLUMNS = {"ad": "ad_line", "rsi": "rsi", "adx": "adx"}

CHART_POINT = struct(window_key=BINARY, value_text=STRING, chart=STRING)
TREND_FRAME = struct(window_key=BINARY, value_bytes=BINARY)

# The published trend record, in field order: 23 doubles and the tick count.
_TREND_DOUBLE_FIELDS = """open close volume mean high low advances declines unchanged ad_line gains losses window_rsi
    avg_gain avg_loss rsi avg_up avg_down atr plus_di minus_di dx adx""".split()
TREND_CODEC = AvroCodec(
    "trend",
    struct(**dict.fromkeys(_TREND_DOUBLE_FIELDS, DOUBLE), ticks=LONG),
    schema_id=5,
)

_CHART_NUMBER_PATTERN = (
    r"\A(?:[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN|-?Infinity)\z"
)


def _window_key() -> Column:
    return encode_window_key(F.col("series_key"), F.col("window_start")).alias(
        "window_key"
    )


def to_chart_points(trends: DataFrame) -> DataFrame:
    """Return one point per window and chart. Indicators default to 0.0 during their warm-up period."""
    stack_args = ", ".join(
        f"'{chart}', string(double(coalesce({column}, 0)))"
        for chart, column in CHART_COLUMNS.items()
    )
    return trends.select(
        _window_key(),
        F.expr(f"stack({len(CHART_COLUMNS)}, {stack_args}) AS (chart, value_text)"),
    )


def encode_trends(trends: DataFrame, codec: AvroCodec = TREND_CODEC) -> DataFrame:
    """Encode each window's full trend record as an Avro frame. Indicators default to 0.0 during warm-up."""
    double_fields = ", ".join(
        f"double(coalesce({name}, 0)) AS {name}" for name in _TREND_DOUBLE_FIELDS
    )
    value = codec.encode(F.expr(f"struct({double_fields}, ticks)"))
    directional_exprs = (
        f"CASE WHEN dx IS NOT NULL THEN levels.{move} END AS avg_{move}"
        for move in ("up", "down")
    )
    enriched = with_window_rsi(trends).selectExpr(
        "*", "volume / ticks AS mean", *directional_exprs
    )
    return enriched.select(_window_key(), value.alias("value_bytes"))


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Keep the update with the highest log offset for each point, including tombstones. Supports streaming."""
    return (
        updates.filter("length(window_key) >= 8")
        .groupBy("chart", "window_key")
        .agg(
            F.max("update_id").alias("update_id"),
            F.max_by("value_text", "update_id").alias("value_text"),
        )
    )


def decode_points(points: DataFrame) -> DataFrame:
    """Add each point's decoded series key, window start and numeric value. Non-numeric text yields null."""
    key = F.col("window_key")
    text = F.col("value_text")
    return points.withColumns(
        {
            "series_key": decode_window_key_series(key),
            "window_start_ms": decode_window_key_millis(key),
            "chart_value": F.when(
                text.rlike(_CHART_NUMBER_PATTERN), text.try_cast("double")
            ),
        }
    )
