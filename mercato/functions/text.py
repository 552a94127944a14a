"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words that a yes/no text field may use for true and for false.
TRUE_WORDS = ["true", "1", "yes", "t"]
FALSE_WORDS = ["false", "0", "no", "f"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean(c) -> Column:
    """Trimmed text; NULL when the value is NULL or blank after trimming."""
    t = F.trim(_col(c))
    return F.when(t != "", t)


def blank_to_null(c) -> Column:
    """Alias of :func:`clean`, named for its use on optional attributes."""
    return clean(c)


def title_words(c) -> Column:
    """Trimmed text with each word's first letter upper-case, the rest lower-case.

    A word is a run of letters or digits, so a new word starts after any other
    character (``d'oeste`` -> ``D'Oeste``, ``mogi-guacu`` -> ``Mogi-Guacu``).
    Spark's ``initcap`` only splits on spaces, so each run is capitalised on its
    own and the pieces joined back; accents are kept as given.
    """
    runs = F.regexp_extract_all(F.trim(_col(c)), F.lit(r"([\p{L}\p{N}]+|[^\p{L}\p{N}]+)"), 0)
    return F.array_join(F.transform(runs, lambda w: F.initcap(w)), "")


def pad_zip(c) -> Column:
    """Zip prefix: trimmed, left-padded with '0' to 5 characters; longer kept whole."""
    t = F.trim(_col(c))
    return F.when(t == "", F.lit(None)).when(F.length(t) < 5, F.lpad(t, 5, "0")).otherwise(t)


def flag_from_words(c, otherwise=None) -> Column:
    """Three-valued flag from free text: true/1/yes/t, false/0/no/f, else ``otherwise``."""
    t = F.lower(F.trim(_col(c)))
    out = F.when(t.isin(TRUE_WORDS), F.lit(True)).when(t.isin(FALSE_WORDS), F.lit(False))
    return out.otherwise(F.lit(otherwise).cast("boolean"))
