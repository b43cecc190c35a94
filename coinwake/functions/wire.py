"""Binary serialization and deserialization of topic record keys and primitive values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def encode_long(value: Column) -> Column:
    """Encode an integer as eight big-endian bytes."""
    return F.unhex(F.lpad(F.hex(value), 16, "0"))


def decode_long(data: Column) -> Column:
    """Decode eight big-endian bytes as a signed integer, returning null for any other length."""
    return F.when(F.length(data) == 8, F.conv(F.hex(data), 16, -10).cast("long"))


def decode_text(data: Column) -> Column:
    """Decode UTF-8, replacing each malformed sequence with U+FFFD."""
    return F.make_valid_utf8(data.cast("string"))


def encode_window_key(series: Column, start: Column) -> Column:
    """Encode a windowed key as the UTF-8 series name followed by the window start in epoch milliseconds."""
    return F.concat(series.cast("binary"), encode_long(F.unix_millis(start)))


def decode_window_key_series(key: Column) -> Column:
    """Extract the series name from a windowed key."""
    return decode_text(F.substring(key, F.lit(1), F.length(key) - 8))


def decode_window_key_millis(key: Column) -> Column:
    """Extract the window start, in epoch milliseconds, from a windowed key."""
    return decode_long(F.substring(key, -8, 8))
