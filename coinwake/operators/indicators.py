"""Advance/decline line, RSI and ADX indicators for bar series.

The indicators are recurrences, but each series is partitioned into time slices so that no task scans all of it.
Wilder smoothing is linear, so the effect of consecutive bars can be summarized as a decay and an offset. A short
scan over these summaries gives each slice its initial averages, and then all slices are scanned in parallel.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinwake.functions.wilder import SMOOTHED_COLUMNS, add_levels, underflow_floor
from coinwake.operators.bars import BAR_SCHEMA, BAR_KEY, TREND_WINDOW, build_bars
from coinwake.operators.ordered import SLICE, scan_windows, slice_by_time, total
from coinwake.schemas import DOUBLE, LONG, STRING, TIMESTAMP, struct
from coinwake.scratch import materialize_with_metric

PERIODS = 14

_LEVELS = struct(**dict.fromkeys(SMOOTHED_COLUMNS, DOUBLE))
# The per-series state needed to process the next bar. ``position`` is the 1-based bar index.
_PRICES = struct(window_start=TIMESTAMP, high=DOUBLE, low=DOUBLE, close=DOUBLE)
_STATE_FIELDS = {"position": LONG, "ad_line": LONG, "levels": _LEVELS}
SERIES_STATE = struct(_PRICES, **_STATE_FIELDS, series_key=STRING)
# A trend row holds the state after its bar, and the previous state in ``prior_state``.
TREND = struct(
    BAR_SCHEMA,
    **_STATE_FIELDS,
    prior_state=struct(_PRICES, **_STATE_FIELDS),
    **dict.fromkeys(
        [
            "avg_gain",
            "avg_loss",
            "rsi",
            "prior_rsi",
            "atr",
            "plus_di",
            "minus_di",
            "dx",
            "adx",
        ],
        DOUBLE,
    ),
)

# A bar's input to each smoothed average, given the previous bar as ``prior``.
_PRICE_MOVES_SQL = """struct(
    greatest(close - prior.close, 0) AS gain,
    greatest(prior.close - close, 0) AS loss,
    if(high - prior.high > greatest(prior.low - low, 0), high - prior.high, 0) AS up,
    if(prior.low - low > greatest(high - prior.high, 0), prior.low - low, 0) AS down,
    greatest(high, prior.close) - least(low, prior.close) AS range,
    0D AS dx)"""
_ZERO_LEVELS_SQL = (
    "struct(" + ", ".join(f"0D AS {name}" for name in SMOOTHED_COLUMNS) + ")"
)


def trends(
    ticks: DataFrame, window: float = TREND_WINDOW, periods: int = PERIODS
) -> DataFrame:
    """Return the bar and indicators of every window that has ticks."""
    return compute_indicators(build_bars(ticks), window, periods)


def compute_advance_decline(
    ticks: DataFrame, window: float = TREND_WINDOW
) -> DataFrame:
    """Return each window's advances and declines, their difference ``ad_net`` and its running total ``ad_line``."""
    moves = build_bars(ticks).selectExpr(
        *BAR_KEY, "advances", "declines", "advances - declines AS ad_net"
    )
    return scan_windows(
        moves, ["series_key"], "window_start", window, ad_line=total("ad_net")
    )


def compute_indicators(
    bars: DataFrame,
    window: float = TREND_WINDOW,
    periods: int = PERIODS,
    resume_from: DataFrame | None = None,
) -> DataFrame:
    """Add indicators to bars. Each bar is compared with the previous one, regardless of the time gap.

    RSI and the directional indicators are null until ``periods`` changes have been seen, and ADX until
    ``periods`` DX values have been seen. ``resume_from`` may hold one ``SERIES_STATE`` row per series,
    which is used as the initial state of that series.
    """
    if periods < 2:
        raise ValueError(f"smoothing needs at least 2 periods, got {periods}")
    # The running sums of ``step`` and ``net`` give ``position`` and ``ad_line``.
    df = bars.selectExpr(
        *BAR_SCHEMA.names,
        "1L AS step",
        "advances - declines AS net",
        f"{_ZERO_LEVELS_SQL} AS levels",
        "'bar' AS role",
    )
    if resume_from is not None:
        df = _union_state_rows(df, resume_from.select(*SERIES_STATE.names), "resumed")
    df, has_multiple_slices = materialize_with_metric(
        slice_by_time(df, "window_start", window), f"min({SLICE}) < max({SLICE})"
    )

    # DX is derived from the other averages, so smoothing it takes a second pass. A single slice has no carry-in state.
    scanned = (
        df if has_multiple_slices else _scan_groups(df, ["series_key", SLICE], periods)
    )
    for _ in range(2 if has_multiple_slices else 0):
        seeded = _union_state_rows(
            df,
            _compute_carry_in_states(scanned.select(*df.columns), periods),
            "inherited",
        )
        scanned = _scan_groups(seeded, ["series_key", SLICE], periods).filter(
            "role != 'inherited'"
        )

    prior_state_sql = (
        "prior.*, position - 1 AS position, ad_line - net AS ad_line, before AS levels"
    )
    return scanned.filter("role = 'bar'").selectExpr(
        *BAR_SCHEMA.names,
        *_STATE_FIELDS,
        f"if(prior IS NULL, NULL, struct({prior_state_sql})) AS prior_state",
        *_indicator_exprs(periods),
    )


def with_window_rsi(bars: DataFrame) -> DataFrame:
    """Add each bar's count of unchanged ticks and the RSI of the price changes within its window."""
    return bars.selectExpr(
        "*",
        "ticks - 1 - advances - declines AS unchanged",
        f"{_percent('gains', 'gains + losses', 50)} AS window_rsi",
    )


def _union_state_rows(df: DataFrame, states: DataFrame, role: str) -> DataFrame:
    """Union bars with state rows that seed each series' running totals and smoothed averages."""
    seed_rows = states.withColumnsRenamed(
        {"position": "step", "ad_line": "net"}
    ).withColumn("role", F.lit(role))
    return df.unionByName(seed_rows, allowMissingColumns=True)


def _scan_groups(
    df: DataFrame, partition_columns: list[str], periods: int
) -> DataFrame:
    """Scan each group in time order, starting from the totals and ``levels`` of its first row."""
    running_window = (
        f"OVER (PARTITION BY {', '.join(partition_columns)} ORDER BY window_start)"
    )
    running_totals = df.selectExpr(
        "*",
        f"sum(step) {running_window} AS position",
        f"sum(net) {running_window} AS ad_line",
        f"lag(struct({', '.join(_PRICES.names)})) {running_window} AS prior",
    )
    moves = running_totals.sortWithinPartitions(
        *partition_columns, "window_start"
    ).selectExpr(
        "* EXCEPT (levels)",
        "if(prior IS NULL, 0, position - 1) AS changes",
        f"if(prior IS NULL OR step > 1, levels, {_PRICE_MOVES_SQL}) AS moves",
    )
    output_schema = struct(moves.drop("moves").schema, before=_LEVELS, levels=_LEVELS)
    return moves.mapInArrow(partial(add_levels, periods=periods), output_schema)


def _compute_carry_in_states(df: DataFrame, periods: int) -> DataFrame:
    """Return each slice's final state, keyed by the next slice in its series."""
    next_slice = F.expr(
        f"lead({SLICE}) OVER (PARTITION BY series_key ORDER BY window_start)"
    )
    scanned = _scan_groups(
        _summarize_slices(df, periods).withColumn("following", next_slice),
        ["series_key"],
        periods,
    )
    return scanned.filter(f"following > {SLICE}").select(
        *SERIES_STATE.names, F.col("following").alias(SLICE)
    )


def _summarize_slices(df: DataFrame, periods: int) -> DataFrame:
    """Keep each slice's leading rows, which may be in the warm-up period, and aggregate the rest into one row."""
    slice_window = f"OVER (PARTITION BY series_key, {SLICE} ORDER BY window_start)"
    moves = df.selectExpr(
        "*",
        f"row_number() {slice_window} AS place",
        f"lag(struct(high, low, close)) {slice_window} AS prior",
        f"count(*) OVER (PARTITION BY series_key, {SLICE}) AS places",
    ).withColumns(
        {
            "moves": F.expr(_PRICE_MOVES_SQL).withField(
                "dx", F.expr(_directional_index())
            ),
            "half_decay": F.expr(f"pow(1 - 1 / {periods}, (places - place) / 2)"),
        }
    )
    weighted_sums_sql = ", ".join(
        f"""greatest(sum(moves.{name} / {periods} * half_decay * half_decay),
            least(max(moves.{name}) / {periods}, double('{underflow_floor(periods)}'))) AS {name}"""
        for name in SMOOTHED_COLUMNS
    )
    return moves.groupBy(
        "series_key", SLICE, F.expr(f"least(place, {2 * periods + 1}) AS run")
    ).agg(
        *(F.max_by(name, "place").alias(name) for name in _PRICES.names),
        F.sum("step").alias("step"),
        F.sum("net").alias("net"),
        F.expr(
            f"if(count(*) = 1, first(levels), struct({weighted_sums_sql})) AS levels"
        ),
    )


def _directional_index() -> str:
    return _percent("abs(levels.up - levels.down)", "levels.up + levels.down", 0)


def _indicator_exprs(periods: int) -> list[str]:
    """Return a SQL expression for each indicator that is null during its warm-up period."""
    indicators = {
        "avg_gain": (periods + 1, "levels.gain"),
        "avg_loss": (periods + 1, "levels.loss"),
        "rsi": (periods + 1, _percent("levels.gain", "levels.gain + levels.loss", 50)),
        "prior_rsi": (
            periods + 2,
            _percent("before.gain", "before.gain + before.loss", 50),
        ),
        "atr": (periods + 1, "levels.range"),
        "plus_di": (periods + 1, _percent("levels.up", "levels.range", 0)),
        "minus_di": (periods + 1, _percent("levels.down", "levels.range", 0)),
        "dx": (periods + 1, _directional_index()),
        "adx": (2 * periods, "least(levels.dx, 100)"),
    }
    return [
        f"CASE WHEN position >= {min_position} THEN {expr} END AS {name}"
        for name, (min_position, expr) in indicators.items()
    ]


def _percent(part: str, whole: str, if_zero: int) -> str:
    """Return SQL for ``part`` as a percentage of ``whole``: ``if_zero`` if ``whole`` is 0, exactly 100 if equal."""
    return f"CASE WHEN {whole} = 0 THEN {if_zero} WHEN {part} = {whole} THEN 100 ELSE 100 * ({part}) / ({whole}) END"
