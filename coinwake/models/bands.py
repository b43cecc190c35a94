"""Amount bands fitted with one-dimensional k-means on log-transformed amounts.

Spark aggregates the amounts into a histogram of bounded size, and dynamic programming finds the optimal split
of its bins. Bins are subdivided until the within-bin variance is too small to affect the result.
"""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinwake.schemas import DOUBLE, INT, LONG, ROUTE_RULE, struct

BAND_SCHEMA = struct(
    band=INT,
    min_input=DOUBLE,
    max_input=DOUBLE,
    records=LONG,
    mean_log10=DOUBLE,
    next_min=DOUBLE,
)

DEFAULT_NUM_BANDS = 6

_CUTS_PER_PASS = 512
# Refinement stops once the within-bin squared error is at most this fraction of the split's squared error.
_TOLERANCE = 0.005


def fit_bands(records: DataFrame, num_bands: int = DEFAULT_NUM_BANDS) -> DataFrame:
    """Split the finite, positive amounts into ``num_bands`` ranges, or one per distinct value if there are fewer."""
    amounts = records.select("total_input").where(
        "total_input > 0 AND total_input < double('Infinity')"
    )
    bins = _refine_histogram(amounts, num_bands)
    bands = (
        bins.assign(log_sum=bins.n * bins.centre)
        .groupby("band", as_index=False)
        .agg(
            min_input=("low", "min"),
            max_input=("high", "max"),
            records=("n", "sum"),
            log_sum=("log_sum", "sum"),
        )
    )
    bands["mean_log10"] = bands.log_sum / bands.records
    bands["next_min"] = bands.min_input.shift(-1, fill_value=math.inf)
    return records.sparkSession.createDataFrame(
        pa.Table.from_pandas(bands[BAND_SCHEMA.names]), BAND_SCHEMA
    )


def bands_to_rules(bands: DataFrame, rule_set: str = "learned") -> DataFrame:
    """Convert fitted bands to a contiguous rule set, in which each band ends where the next begins."""
    rules = bands.withColumn("rule_set", F.lit(rule_set)).selectExpr(
        "bigint(band) AS rule_id",
        "rule_set",
        "band AS priority",
        "if(band = 1, NULL, min_input) AS lower_bound",
        "nullif(next_min, double('Infinity')) AS upper_bound",
        "'band_' || band AS branch_name",
    )
    return rules.select(*ROUTE_RULE.names)


def _refine_histogram(amounts: DataFrame, num_bands: int) -> pd.DataFrame:
    """Refine the histogram to within tolerance and return it with the ``band`` of each bin.

    Every pass splits at least one bin, so the loop terminates.
    """
    # The initial cut points span one satoshi to a hundred million coins; later passes adapt to the data.
    cuts = set(np.geomspace(1e-8, 1e8, _CUTS_PER_PASS))
    while True:
        bins = _compute_histogram(amounts, cuts)
        bins["band"], split_error = _find_optimal_bands(bins, min(num_bands, len(bins)))
        splittable_bins = bins[bins.low < bins.high]
        if splittable_bins.empty or (
            len(bins) >= num_bands
            and splittable_bins.error.sum() <= _TOLERANCE * split_error
        ):
            return bins
        cuts = {*bins.low, *_choose_refinement_cuts(splittable_bins)}


def _compute_histogram(amounts: DataFrame, cuts: set[float]) -> pd.DataFrame:
    """Return one row per non-empty bin: its count, min and max, and the mean and squared error of its log amounts."""
    splits = [-math.inf, *sorted(map(float, cuts)), math.inf]
    return (
        Bucketizer(splits=splits, inputCol="total_input", outputCol="bin")
        .transform(amounts)
        .groupBy("bin")
        .agg(
            F.count("*").alias("n"),
            F.min("total_input").alias("low"),
            F.max("total_input").alias("high"),
            F.expr("avg(log10(total_input)) AS centre"),
            F.expr("var_pop(log10(total_input)) * count(*) AS error"),
        )
        .toArrow()
        .to_pandas()
        .sort_values("low", ignore_index=True)
    )


def _choose_refinement_cuts(splittable_bins: pd.DataFrame) -> np.ndarray:
    """Distribute one pass's cut points over the highest-error bins; each is cut at least at its maximum."""
    worst_bins = splittable_bins.nlargest(_CUTS_PER_PASS // 4, "error")
    return np.geomspace(
        worst_bins.low.to_numpy(),
        worst_bins.high.to_numpy(),
        _CUTS_PER_PASS // len(worst_bins),
    ).ravel()


def _find_optimal_bands(bins: pd.DataFrame, num_bands: int) -> tuple[np.ndarray, float]:
    """Return each bin's 1-based band label and the weighted within-band squared error of the bin centres."""
    num_bins = len(bins)
    weights = bins.n.to_numpy(float)
    centres = bins.centre.to_numpy()
    # min_error[k, end] is the minimum error of splitting bins[:end] into k bands; the last begins at band_start[k, end].
    min_error = np.full((num_bands + 1, num_bins + 1), math.inf)
    min_error[0, 0] = 0
    band_start = np.zeros(min_error.shape, int)
    for end in range(1, num_bins + 1):
        # Suffix sums from each candidate start to ``end``. Centring on the last bin avoids catastrophic cancellation.
        offsets = centres[:end] - centres[end - 1]
        counts, sums, sums_sq = (
            np.cumsum((weights[:end] * offsets**power)[::-1])[::-1]
            for power in range(3)
        )
        errors = min_error[:-1, :end] + (sums_sq - sums**2 / counts)
        band_start[1:, end], min_error[1:, end] = errors.argmin(axis=1), errors.min(
            axis=1
        )
    labels, end = np.zeros(num_bins, np.int32), num_bins
    for band in range(num_bands, 0, -1):
        labels[band_start[band, end] : end] = band
        end = band_start[band, end]
    return labels, min_error[num_bands, num_bins]
