"""A blocked Bloom filter that is stored as a DataFrame and probed with a join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 11 bits per key and 7 hash functions give a false positive rate of about 0.5%.
_BITS_PER_KEY, _PROBES = 11, 7
# The size of the bitmaps that Spark aggregates.
_BLOCK_BITS = 1 << 15


def build_bloom_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter of the non-null ``key`` values, with one ``block, bits, blocks`` row per ~3,000 keys.

    All bits of a key fall in one block, so the filter scales with the data: it is built by an aggregation,
    broadcast while it is small, and otherwise never has to fit on a single machine.
    """
    keys = df.select(key).dropna()
    num_blocks = (
        keys.select(F.approx_count_distinct(key, 0.02)).first()[0]
        * _BITS_PER_KEY
        // _BLOCK_BITS
        + 1
    )
    return (
        keys.select(
            _block_index(key, num_blocks).alias("block"),
            F.explode(_bit_positions(key)).alias("place"),
        )
        .groupBy("block")
        .agg(
            F.bitmap_construct_agg("place").alias("bits"),
            F.lit(num_blocks).cast("long").alias("blocks"),
        )
    )


def probe_bloom_filter(df: DataFrame, key: str, bloom_filter: DataFrame) -> DataFrame:
    """Add ``maybe_known``, which is true for every key in the filter and for a few false positives."""

    def is_bit_set(position: Column) -> Column:
        byte = F.conv(
            F.hex(F.substring("bits", F.shiftright(position, 3).cast("int") + 1, 1)),
            16,
            10,
        ).cast("int")
        return F.bit_get(byte, (position % 8).cast("int")) == 1

    layout = bloom_filter.select("blocks").first()
    joined = df.withColumn(
        "block", _block_index(key, layout.blocks if layout else 1)
    ).join(bloom_filter, "block", "left")
    return joined.select(
        *df.columns,
        F.coalesce(F.forall(_bit_positions(key), is_bit_set), F.lit(False)).alias(
            "maybe_known"
        ),
    )


def _block_index(key: str, num_blocks: int) -> Column:
    return F.expr(f"pmod(xxhash64({key}), {num_blocks})")


def _bit_positions(key: str) -> Column:
    return F.array(
        *(
            F.expr(f"pmod(xxhash64({key}, {hash_index}), {_BLOCK_BITS})")
            for hash_index in range(_PROBES)
        )
    )
