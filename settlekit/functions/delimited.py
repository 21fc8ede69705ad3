"""Delimited text: lines and cells with double-quote quoting, as spreadsheet programs write them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATORS = (",", ";", "\t", "|")

# A line with its line break; quoted parts may hold line breaks of their own.
_LINE = r'(?!\z)((?:[^"\r\n]++|"[^"]*+(?:"|\z))*+)(?:\r\n|\r|\n|\z)'
# A cell behind its separator: the quoted text, then whatever follows the closing quote.
_QUOTED = r'(?s)^."((?:[^"]++|"")*+)"?(.*)$'


def split_lines(text: Column) -> Column:
    """Lines of a text, blank ones included; a line break inside quotes belongs to its cell."""
    return F.regexp_extract_all(text, F.lit(_LINE), F.lit(1))


def split_cells(line: Column, separator: str = ",") -> Column:
    """Cells of one line. A doubled quote in a quoted cell is one quote; quotes inside an unquoted cell stay."""
    pattern = rf'[{separator}](?:"(?:[^"]++|"")*+"?)?[^{separator}]*+'

    def cell(found: Column) -> Column:
        quoted = F.replace(F.regexp_extract(found, _QUOTED, 1), F.lit('""'), F.lit('"'))
        whole = F.concat(quoted, F.regexp_extract(found, _QUOTED, 2))
        return F.when(F.substring(found, 2, 1) == '"', whole).otherwise(F.substring(found, 2, 1 << 30))

    return F.transform(F.regexp_extract_all(F.concat(F.lit(separator), line), F.lit(pattern), F.lit(0)), cell)


def separator_uses(text: Column) -> list[Column]:
    """How often a text uses each separator outside quotes."""
    bare = F.regexp_replace(text, '"[^"]*+"', "")
    return [F.length(bare) - F.length(F.replace(bare, F.lit(s), F.lit(""))) for s in SEPARATORS]


def most_used(uses: list[Column]) -> Column:
    """The separator with the greatest count, a comma when all are 0; the first of equal ones."""
    most = F.array_max(F.array(*[F.struct(n.alias("n"), F.lit(-i).alias("i")) for i, n in enumerate(uses)]))
    return F.element_at(F.array(*map(F.lit, SEPARATORS)), 1 - most["i"])


def separator_of(text: Column) -> Column:
    """The separator that a text uses most outside quotes, a comma when it uses none."""
    return most_used(separator_uses(text))
