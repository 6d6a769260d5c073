"""Morphological operations on boolean rasters of any size, using only column expressions.

A raster is packed into *words*: one row per ``image_id, word_x, y``, in which each bit *plane* is a bigint with
one bit for each of 60 adjacent cells. The ``present`` plane marks the cells that exist. Packing is an aggregation,
so it shrinks the data sixtyfold before any shuffle and deduplicates pixels.

:func:`with_halo` then partitions the words into overlapping square tiles. Every later step groups by tile, so a
chain of neighbourhood operators needs no further shuffle, and no task holds more than a tile of an image.
"""

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import DataFrame

from fieldseries.functions import named_columns, evaluate_once
from fieldseries.functions.numbers import floor_div

WORD_BITS = 60
TILE_SIZE = 16 * WORD_BITS

WORD_KEY = ("image_id", "word_x", "y")
TILE_KEY = ("image_id", "tile_x", "tile_y")
TILED_WORD_KEY = (*TILE_KEY, "word_x", "y")

WORD_X_EXPR = floor_div("x", WORD_BITS)

_ALL_BITS = (1 << WORD_BITS) - 1


def is_bit_set(plane: str) -> str:
    """Return a SQL predicate that checks whether the bit for the cell in column ``x`` is set in ``plane``."""
    return f"(getbit({plane}, pmod(x, {WORD_BITS})) = 1)"


def pack_pixels(pixels_df: DataFrame, **predicates: str) -> DataFrame:
    """Pack pixels into words with a ``present`` plane and one plane per named predicate. Null is treated as false."""
    bit_mask = f"shiftleft(1L, pmod(x, {WORD_BITS}))"
    plane_aggs = {
        name: f"bit_or(IF({predicate}, {bit_mask}, 0L))"
        for name, predicate in {"present": "true", **predicates}.items()
    }
    return pixels_df.groupBy("image_id", *named_columns(word_x=WORD_X_EXPR), "y").agg(
        *named_columns(**plane_aggs)
    )


def unpack_pixels(words: DataFrame, planes: Sequence[str]) -> DataFrame:
    """Unpack words into one row per present cell, with a boolean column for each plane."""
    cells_df = words.selectExpr(
        "*", f"explode(sequence(0, {WORD_BITS - 1})) AS bit"
    ).filter("getbit(present, bit) = 1")
    flag_exprs = (f"getbit({plane}, bit) = 1 AS {plane}" for plane in planes)
    return cells_df.selectExpr(
        "image_id", f"int(word_x * {WORD_BITS}L + bit) AS x", "y", *flag_exprs
    )


def with_halo(
    words: DataFrame, halo_size: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Partition words by tile, replicating each word to every tile within ``halo_size`` cells of it."""

    def explode_tiles(low: str, high: str) -> str:
        return f"explode(sequence({floor_div(f'{low} - {halo_size}L', tile_size)}, {floor_div(f'{high} + {halo_size}L', tile_size)}))"

    return (
        words.selectExpr(
            "*",
            f"{explode_tiles(f'word_x * {WORD_BITS}L', f'word_x * {WORD_BITS}L + {WORD_BITS - 1}')} AS tile_x",
        )
        .selectExpr("*", f"{explode_tiles('y', 'y')} AS tile_y")
        .repartition(*TILE_KEY)
    )


def drop_halo(words: DataFrame, tile_size: int = TILE_SIZE) -> DataFrame:
    """Drop the halo copies, keeping each word only in the tile that contains it."""
    return words.filter(
        f"tile_x = {floor_div('word_x', tile_size // WORD_BITS)} AND tile_y = {floor_div('y', tile_size)}"
    )


def dilate(words: DataFrame, plane: str, radius: int, into: str) -> DataFrame:
    """Add the plane ``into``, marking present cells within ``radius`` (at most one word) of a cell set in ``plane``.

    The disc is decomposed into horizontal chords. For each chord, a word's bits are dilated by its half-width and
    shifted to the word ``dy`` rows away. Bits that overflow go to that word's neighbours on either ``side``.
    """
    if not 0 <= radius <= WORD_BITS:
        raise ValueError(f"the radius must be 0 to {WORD_BITS} cells, not {radius}")
    chords = ", ".join(
        f"({dy}, {isqrt(radius**2 - dy**2)})" for dy in range(-radius, radius + 1)
    )
    shift_exprs = (
        f"""IF({dx} > half_width, 0L, shiftleft(stay, {dx}) | shiftright(stay, {dx})
            | shiftright(to_right, {WORD_BITS - dx}) | shiftleft(to_left, {WORD_BITS - dx}))"""
        for dx in range(1, radius + 1)
    )
    chord_expr = f"({' | '.join(['stay', *shift_exprs])}) & {_ALL_BITS}L"
    side_rows = "-1, source, 0L, 0L,  0, 0L, source, 0L,  1, 0L, 0L, source"
    shifted_df = (
        words.selectExpr("*", f"coalesce({plane}, 0L) AS source")
        .selectExpr("*", f"stack(3, {side_rows}) AS (side, to_left, stay, to_right)")
        .selectExpr(
            "*",
            f"inline(IF(source = 0, array((0, 0)), array({chords}))) AS (dy, half_width)",
        )
        .selectExpr("*", f"{evaluate_once(chord_expr)} AS bits")
    )
    return _merge_shifted_bits(shifted_df, words.columns, into)


def erode(words: DataFrame, plane: str, radius: int, into: str) -> DataFrame:
    """Add the plane ``into``, marking cells whose whole disc of ``radius`` is in ``plane``. Ignore absent cells."""
    near_gap_df = dilate(words, f"present & ~({plane})", radius, into="near_gap")
    return near_gap_df.selectExpr(*words.columns, f"present & ~near_gap AS {into}")


def expand_to_blocks(plane: str, block_size: int) -> str:
    """Return a SQL expression that sets every bit in each block of ``block_size`` cells that has any bit set."""
    block_start_mask = sum(1 << bit for bit in range(0, WORD_BITS, block_size))
    any_set = " | ".join(f"shiftright({plane}, {bit})" for bit in range(block_size))
    return f"((({any_set}) & {block_start_mask}L) * {(1 << block_size) - 1})"


def project_blocks(
    words: DataFrame,
    plane: str,
    block_size: int,
    angle_col: str,
    max_steps: int,
    into: str,
) -> DataFrame:
    """Add the plane ``into``, marking square blocks with ``plane`` set within ``max_steps`` blocks in one direction.

    ``angle_col`` gives the direction in radians, counterclockwise from the x axis, and is dropped from the result.
    Where it is null, only the block itself is considered.
    """

    def offset_expr(trig_func: str) -> str:
        return (
            f"{-block_size} * coalesce(int(round(step * {trig_func}({angle_col}))), 0)"
        )

    word_offset = floor_div("dx", WORD_BITS)
    bit_offset = f"pmod(dx, {WORD_BITS})"
    side_rows = f"{word_offset}, shiftleft(source, {bit_offset}) & {_ALL_BITS}L, {word_offset} + 1, shiftright(source, {WORD_BITS} - {bit_offset})"
    shifted_df = (
        words.selectExpr("*", f"{expand_to_blocks(plane, block_size)} AS source")
        .selectExpr(
            "*",
            f"explode(IF(source = 0 OR {angle_col} IS NULL, array(0), sequence(0, {max_steps}))) AS step",
        )
        .selectExpr(
            "*",
            f"{offset_expr('cos')} AS dx",
            f"{offset_expr('sin')} - pmod(y, {block_size}) AS bottom",
        )
        .selectExpr("*", f"stack(2, {side_rows}) AS (side, bits)")
        .filter("bits != 0 OR (step = 0 AND side = 0)")
        .selectExpr("*", f"explode(sequence(0, {block_size - 1})) AS row_in_block")
        .selectExpr("*", "bottom + row_in_block AS dy")
    )
    return _merge_shifted_bits(
        shifted_df, [column for column in words.columns if column != angle_col], into
    )


def _merge_shifted_bits(
    shifted_df: DataFrame, columns: Sequence[str], into: str
) -> DataFrame:
    """Aggregate ``bits`` by target word with bitwise OR. Existing planes are taken from the zero-offset row."""
    is_unshifted = "side = 0 AND dy = 0"
    plane_aggs = {
        c: f"bit_or(IF({is_unshifted}, {c}, 0L))"
        for c in columns
        if c not in TILED_WORD_KEY
    }
    return (
        shifted_df.filter(f"bits != 0 OR ({is_unshifted})")
        .groupBy(*TILE_KEY, *named_columns(word_x="word_x + side", y="try_add(y, dy)"))
        .agg(*named_columns(**plane_aggs, reached="bit_or(bits)"))
        .filter("present != 0")
        .selectExpr(*columns, f"reached & present AS {into}")
    )
