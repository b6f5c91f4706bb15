"""Column expressions for barcodes, feature names, labels and values.

All of these are native Catalyst expressions, so they stay inside whole-stage
code generation and are pushed next to the scan; none is a Python UDF.

Barcode layout: ``STUDY-SS-PPPP-TTV-...``.  Characters 1-12 name the subject,
1-15 the sample, and ``TT`` is the sample type (``01`` primary tumour,
``06`` metastasis, ``11`` normal tissue).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SUBJECT_KEY_LENGTH = 12
SAMPLE_KEY_LENGTH = 15
PRIMARY_TUMOUR = "01"
# Prefix of the study in clinical cohort text; removed to get the cohort code.
STUDY_PREFIX = "PCSA-"

# ASCII white space removed from both ends of ids (blank, tab, LF, CR, VT, FF).
WHITE_SPACE = " \t\n\r\x0b\x0c"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (not only blanks), without a regex."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def normalized_barcode(c) -> Column:
    """Trimmed, ``_`` replaced by ``-``, upper-cased barcode text."""
    return F.upper(F.translate(strip_ws(c), "_", "-"))


def subject_key(c) -> Column:
    """First 12 characters of the normalised barcode; shorter text stays whole."""
    return F.substring(normalized_barcode(c), 1, SUBJECT_KEY_LENGTH)


def sample_key(c) -> Column:
    """First 15 characters of the normalised barcode."""
    return F.substring(normalized_barcode(c), 1, SAMPLE_KEY_LENGTH)


def sample_type(c) -> Column:
    """Two-character sample type code, not upper-cased.

    The first two characters of the 4th dash field when it has two; else
    characters 14-15 when the text has 15; else NULL.
    """
    norm = F.translate(strip_ws(c), "_", "-")
    field4 = F.get(F.split(norm, "-"), 3)
    return (
        F.when(F.length(field4) >= 2, F.substring(field4, 1, 2))
        .when(F.length(norm) >= 15, F.substring(norm, 14, 2))
    )


def clean_feature_name(c) -> Column:
    """Feature id trimmed, cut before the first ``|``, one trailing ``.digits`` removed."""
    head = F.substring_index(strip_ws(c), "|", 1)
    return F.regexp_replace(head, r"\.[0-9]+$", "")


def usable_feature(c) -> Column:
    """True for a cleaned name that is not NULL, empty or ``?``."""
    name = _col(c)
    return name.isNotNull() & (name != "") & (name != "?")


def normalize_label(c, prefix: str = STUDY_PREFIX) -> Column:
    """Upper-cased cohort text with every study prefix removed; no trimming."""
    return F.replace(F.upper(_col(c)), F.lit(prefix.upper()), F.lit(""))


def nullify_nan(c) -> Column:
    """NaN becomes NULL; infinities are kept."""
    v = _col(c).cast("double")
    return F.when(~F.isnan(v), v)


def nullify_nonfinite(c) -> Column:
    """NaN, +inf and -inf become NULL."""
    v = _col(c).cast("double")
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)
