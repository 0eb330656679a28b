"""String trimming and CSV line parsing.

Spark's CSV reader applies one header to all files in a scan and silently repairs unescaped quotes.
Each raw file has its own header and malformed lines must be skipped, so lines are parsed here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points with the Unicode White_Space property.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_OPENING_QUOTE = r'\p{IsWhite_Space}*+"'
_CELL_PATTERN = rf'{_OPENING_QUOTE}(?:[^"]++|"")*+"|[^",]*+'


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def default_if_empty(text: Column, default: str) -> Column:
    """Replace nulls and empty strings with ``default``."""
    return F.when(text != "", text).otherwise(default)


def is_well_quoted(line: Column) -> Column:
    """Check that a line has no misplaced or unclosed double quotes."""
    return ~line.contains('"') | line.rlike(
        rf"^(?>{_CELL_PATTERN})(?:,(?>{_CELL_PATTERN}))*+\z"
    )


def split_cells(line: Column) -> Column:
    """Split a correctly quoted CSV line into unquoted, untrimmed cells."""

    def unquote(cell: Column) -> Column:
        return F.replace(
            F.regexp_replace(cell, rf'^{_OPENING_QUOTE}|"\z', ""),
            F.lit('""'),
            F.lit('"'),
        )

    quoted_cells = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_CELL_PATTERN})"), 1
    )
    return F.when(line.contains('"'), F.transform(quoted_cells, unquote)).otherwise(
        F.split(line, ",")
    )


def parse_header_names(header: Column) -> Column:
    """Parse a header into normalized column names, so ``Job Name`` and ``job-name`` both become ``job_name``."""
    return F.transform(
        split_cells(header), lambda cell: F.translate(F.lower(strip(cell)), " -", "__")
    )


def last_positions(names: Column, target_names: list[str] | Column) -> Column:
    """Return the last zero-based index of each target name in ``names``, or null if it is absent."""
    return F.transform(
        F.lit(target_names),
        lambda name: F.when(
            F.array_contains(names, name),
            (F.size(names) - F.array_position(F.reverse(names), name)).cast("int"),
        ),
    )
