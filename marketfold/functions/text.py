"""Text helpers: missing-value tokens and city-name normalization.

Everything here builds Spark Column expressions, so the work runs inside the
JVM's generated code; the only Python is the one-off construction of the
accent-folding table on the Spark driver.
"""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that the source files use for a missing value. A field equal to
# one of these, exactly and case-sensitively, is read as NULL. The empty
# string is one of them.
MISSING_VALUE_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Letters that do not decompose into a base letter plus combining marks, and
# their ASCII spellings.
SPECIAL_FOLDS = {"ß": "ss", "æ": "ae", "œ": "oe", "ø": "o", "ł": "l", "đ": "d"}

# Unicode blocks searched for accented Latin letters: Latin-1 Supplement,
# Latin Extended-A and -B, and Latin Extended Additional.
_LATIN_BLOCKS = ((0x00C0, 0x024F), (0x1E00, 0x1EFF))


@functools.lru_cache(maxsize=1)
def accent_translation() -> tuple[str, str]:
    """Source and target strings for ``F.translate``.

    Built by rule: every precomposed lower-case Latin letter whose canonical
    decomposition is one base letter plus combining marks maps to that base
    letter (``ǽ`` to ``æ``, which the special spellings then turn into
    ``ae``). Upper case is not needed because the text is lower-cased first.
    """
    src, dst = [], []
    for lo, hi in _LATIN_BLOCKS:
        for code in range(lo, hi + 1):
            ch = chr(code)
            if ch.lower() != ch:
                continue
            base = "".join(c for c in unicodedata.normalize("NFD", ch) if not unicodedata.combining(c))
            if len(base) == 1 and base != ch:
                src.append(ch)
                dst.append(base)
    return "".join(src), "".join(dst)


def fold_accents(col: Column) -> Column:
    """Remove accents from lower-case text, composed or decomposed."""
    src, dst = accent_translation()
    out = F.regexp_replace(col, r"\p{M}+", "")
    out = F.translate(out, src, dst)
    for letter, spelled in SPECIAL_FOLDS.items():
        out = F.replace(out, F.lit(letter), F.lit(spelled))
    return out


def normalize_city(col: Column | str) -> Column:
    """Normalize a free-text place name.

    Lower case, accents folded, every run of characters outside ``a-z0-9``
    turned into one space, and the ends trimmed. Text without a letter or
    digit gives the empty string; NULL stays NULL.
    """
    if isinstance(col, str):
        col = F.col(col)
    out = fold_accents(F.lower(col))
    out = F.regexp_replace(out, "[^a-z0-9]+", " ")
    return F.trim(out)


def null_if_missing(col: Column | str) -> Column:
    """NULL when the text is exactly a missing-value token."""
    if isinstance(col, str):
        col = F.col(col)
    return F.when(~col.isin(*MISSING_VALUE_TOKENS), col)


def missing_as_null_sql(column: str) -> str:
    """DuckDB expression: ``column`` with missing-value tokens as NULL."""
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_VALUE_TOKENS)
    return f"CASE WHEN {column} IN ({tokens}) THEN NULL ELSE {column} END"


def normalize_city_sql(column: str) -> str:
    """DuckDB expression computing ``normalize_city`` of ``column``."""
    out = f"strip_accents(lower({column}))"
    for letter, spelled in SPECIAL_FOLDS.items():
        out = f"replace({out}, '{letter}', '{spelled}')"
    return f"trim(regexp_replace({out}, '[^a-z0-9]+', ' ', 'g'))"
