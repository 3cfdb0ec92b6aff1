"""Column-level expressions: code padding, file names, strict sums, exact rounding."""

from regiscope.functions.codes import (
    COMMUNE_WIDTH,
    DEPARTMENT_WIDTH,
    REGION_WIDTH,
    SIZE_BAND_WIDTH,
    YEAR_OFFSET,
    as_code,
    as_whole_number,
    file_name,
    file_stem,
    pad_code,
    year_from_stem,
)
from regiscope.functions.measures import list_position, ratio_half_even, strict_sum, strict_window_sum

__all__ = [
    "COMMUNE_WIDTH",
    "DEPARTMENT_WIDTH",
    "REGION_WIDTH",
    "SIZE_BAND_WIDTH",
    "YEAR_OFFSET",
    "as_code",
    "as_whole_number",
    "file_name",
    "file_stem",
    "list_position",
    "pad_code",
    "ratio_half_even",
    "strict_sum",
    "strict_window_sum",
    "year_from_stem",
]
