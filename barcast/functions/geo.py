"""Geohash decoding and Web Mercator tile coordinates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from barcast.functions.columns import ColumnOrName, as_column

# The geohash base-32 alphabet, ordered by digit value.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

_BASE32_DIGITS = "0123456789abcdefghijklmnopqrstuv"
_MAX_LENGTH = 12
_BITS_PER_CHARACTER = 5
_STEPS_PER_AXIS = 1 << (_BITS_PER_CHARACTER * _MAX_LENGTH // 2)

# Standard Morton decoding masks: each step compacts groups of twice as many bits.
_EVEN_BITS = 0x5555555555555555
_DEINTERLEAVE_MASKS = (
    0x3333333333333333,
    0x0F0F0F0F0F0F0F0F,
    0x00FF00FF00FF00FF,
    0x0000FFFF0000FFFF,
    0x00000000FFFFFFFF,
)


def is_geohash(text: ColumnOrName) -> Column:
    """Check whether a string consists of 1 to 12 geohash characters. Never returns null."""
    text = as_column(text)
    return text.isNotNull() & text.rlike(rf"^[{GEOHASH_ALPHABET}]{{1,{_MAX_LENGTH}}}\z")


def geohash_bits(geohash: ColumnOrName) -> Column:
    """Convert a valid geohash to a 60-bit integer, right-padded with zeros."""
    digits = F.rpad(
        F.translate(geohash, GEOHASH_ALPHABET, _BASE32_DIGITS), _MAX_LENGTH, "0"
    )
    return F.conv(digits, 32, 10).cast("bigint")


def decode_cell_extent(geohash: ColumnOrName, bits: ColumnOrName) -> dict[str, Column]:
    """Decode a cell's south-west corner and extent from its :func:`geohash_bits`, keyed by column name.

    Longitude and latitude bits are interleaved, and each bit bisects the range of its axis.
    """
    bits_per_axis = _BITS_PER_CHARACTER * F.length(geohash) / 2
    return {
        "min_lat": _deinterleave_bits(as_column(bits)) * (180 / _STEPS_PER_AXIS) - 90,
        "lat_extent": 180 / F.pow(2.0, F.floor(bits_per_axis)),
        "min_lon": _deinterleave_bits(F.shiftright(bits, 1)) * (360 / _STEPS_PER_AXIS)
        - 180,
        "lon_extent": 360 / F.pow(2.0, F.ceil(bits_per_axis)),
    }


def _deinterleave_bits(bits: Column) -> Column:
    bits = bits.bitwiseAND(_EVEN_BITS)
    for step, mask in enumerate(_DEINTERLEAVE_MASKS):
        bits = bits.bitwiseOR(F.shiftright(bits, 1 << step)).bitwiseAND(mask)
    return bits


def tile_x(lon: ColumnOrName, zoom: ColumnOrName) -> Column:
    """Return the Web Mercator tile x index for a longitude."""
    return _tile_index((as_column(lon) + 180) / 360, zoom)


def tile_y(lat: ColumnOrName, zoom: ColumnOrName) -> Column:
    """Return the Web Mercator tile y index for a latitude, clamping polar latitudes to the first or last row."""
    northing = F.asinh(F.tan(F.radians(lat)))
    return _tile_index((1 - northing / F.pi()) / 2, zoom)


def _tile_index(normalised_coord: Column, zoom: ColumnOrName) -> Column:
    n_tiles = F.pow(2.0, as_column(zoom))
    return F.greatest(
        F.lit(0), F.least(n_tiles - 1, F.floor(n_tiles * normalised_coord))
    ).cast("int")
