"""Normalisation of free-text labels (maker, model, state, colour, fuel, type).

Raw labels arrive in mixed case, with ``-``/``_``/space swaps, padding, tabs and
no-break spaces.  ``normalise_label`` maps every spelling of a label to one
canonical form so that, for example, ``ROLLS-ROYCE`` and ``Rolls Royce`` count
as the same maker.  The rule, in order:

1. null becomes ``Unknown``;
2. leading and trailing white space (any Unicode white space) is removed;
3. every ``_`` and ``-`` becomes a space;
4. every run of white space becomes one space;
5. in each maximal run of cased letters the first letter is upper-cased and the
   rest lower-cased, so ``W.P. TELUK INDAH`` becomes ``W.P. Teluk Indah`` and
   ``540I`` stays ``540I``.

Spark's ``initcap`` alone starts words only after spaces; applying it to each run
of cased letters gives the rule above.  The whole expression is built from
built-in functions and runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space for trimming and collapsing: Java's ASCII \s, every Unicode
# separator (\p{Z}, which includes U+00A0), the information separators
# U+001C-U+001F and NEXT LINE U+0085.
WHITESPACE = r"[\s\p{Z}\x{1c}-\x{1f}\x{85}]"

# Letters that have case (lower, upper or title case).
CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"

# Runs of cased letters alternating with runs of anything else.
CASED_RUNS = f"[{CASED}]+|[^{CASED}]+"

UNKNOWN = "Unknown"

# The six text columns of a registration row.
LABEL_COLUMNS = ("type", "maker", "model", "colour", "fuel", "state")


def _as_column(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_whitespace(col: str | Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_as_column(col), f"^{WHITESPACE}+|{WHITESPACE}+$", "")


def title_case(col: str | Column) -> Column:
    """Upper-case the first letter of each run of cased letters, lower-case the rest."""
    runs = F.regexp_extract_all(_as_column(col), F.lit(CASED_RUNS), 0)
    return F.array_join(F.transform(runs, F.initcap), "")


def normalise_label(col: str | Column) -> Column:
    """Canonical form of a raw label; see the module docstring for the rule."""
    text = _as_column(col).cast("string")
    spaced = F.translate(strip_whitespace(text), "_-", "  ")
    collapsed = F.regexp_replace(spaced, f"{WHITESPACE}+", " ")
    return F.coalesce(title_case(collapsed), F.lit(UNKNOWN))
