"""NTILE arithmetic for deriving tiles from row positions without a global window.

`n` ordered rows are split into consecutive tiles of equal size, with one extra row in each of the
first `n mod num_tiles` tiles. Positions and tiles are 1-based.

The functions return SQL strings so that they work in both stored views and DataFrames. The SQL
references the column `n` and, for a run of `copies` rows, the preceding row count `ahead`.
"""

DECILES = 10
QUARTILES = 4

# Greater than the bucket of any number, since nulls sort last.
NULL_BUCKET = 2**62


def magnitude_bucket(column: str, splits: int = 1) -> str:
    """Return SQL for an integer log-scale bucket that preserves the sort order of finite numbers.

    Two monetary amounts in the same bucket differ by less than 0.8%, and the full range of the
    money type spans fewer than 11,000 buckets. Each is subdivided into `splits` narrower buckets.
    """
    return (
        f"floor(signum({column}) * log1p(abs(double({column})) * 100) * {128 * splits})"
    )


def tile_end_position(tile: str, num_tiles: int) -> str:
    """Return SQL for the position of the last row in `tile`, or 0 for tile 0."""
    return f"(({tile}) * (n div {num_tiles}) + least({tile}, n % {num_tiles}))"


def tile_for_position(position: str, num_tiles: int) -> str:
    """Return SQL for the tile containing `position`: the first one that ends at or after it."""
    large_tile_index = f"({position} - 1) div (n div {num_tiles} + 1)"
    small_tile_index = (
        f"({position} - n % {num_tiles} - 1) div greatest(n div {num_tiles}, 1)"
    )
    return f"int(greatest({large_tile_index}, {small_tile_index}) + 1)"


def tiles_spanned(num_tiles: int) -> str:
    """Return SQL for the array of tiles that a run of rows spans."""
    return f"sequence({tile_for_position('ahead + 1', num_tiles)}, {tile_for_position('ahead + copies', num_tiles)})"


def holds_cut(num_tiles: int) -> str:
    """Return a SQL predicate for whether a run of rows crosses a tile boundary."""
    return f"({tile_for_position('ahead + 1', num_tiles)} != {tile_for_position('ahead + copies', num_tiles)})"


def row_count_in_tile(tile: str, num_tiles: int) -> str:
    """Return SQL for the number of a run's rows that fall in `tile`."""
    start = f"greatest(ahead, {tile_end_position(f'{tile} - 1', num_tiles)})"
    return f"greatest(least(ahead + copies, {tile_end_position(tile, num_tiles)}) - {start}, 0)"
