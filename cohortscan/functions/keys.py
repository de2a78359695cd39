"""Column builders for participant ids and variant keys.

Variant keys are ``CHR_BP_REF_ALT`` strings.  Saved cohort lists are exported
text, so member ids can carry surrounding white space or carriage returns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Chromosome names a clean variant key may carry, and the autosomes plotted.
CHROMOSOMES = [str(i) for i in range(1, 23)] + ["X", "Y", "MT"]
AUTOSOMES = [str(i) for i in range(1, 23)]
SEX_CHROMOSOMES = ["X", "Y"]

# A well-formed key: known chromosome, a position of digits, and REF and ALT
# made only of A, C, G, T and N.  ``\z`` anchors at the very end of the text
# (``$`` would also accept a trailing line break).
VALID_VARIANT_PATTERN = r"^(?:[1-9]|1[0-9]|2[0-2]|X|Y|MT)_[0-9]+_[ACGTN]+_[ACGTN]+\z"

# White space stripped from the ends of exported ids: space, tab, line feed,
# vertical tab, form feed, carriage return.
EDGE_SPACE = " \t\n\x0b\f\r"


def clean_member_id(c: Column) -> Column:
    """Member id without surrounding white space (carriage returns included)."""
    return F.btrim(c, F.lit(EDGE_SPACE))


def participant_id_text(eid: Column) -> Column:
    """A participant id as decimal text without padding, as calls carry it."""
    return eid.cast("string")


def dosage(type_col: Column) -> Column:
    """ALT alleles of one call: 2 for exactly ``hom``, otherwise 1 (null included)."""
    return F.when(type_col == F.lit("hom"), F.lit(2)).otherwise(F.lit(1))


def variant_parts(variant: Column) -> Column:
    """The key split on ``_`` (all parts, empty ones kept)."""
    return F.split(variant, "_", -1)


def parse_variant(variant: Column) -> dict[str, Column]:
    """``CHR``, ``BP``, ``REF``, ``ALT`` of a four-part key; all null otherwise.

    ``CHR`` is the first part unchanged; ``BP`` is the second part as a 64-bit
    integer, null unless it is all digits and fits.
    """
    parts = variant_parts(variant)
    four = F.size(parts) == 4
    bp_text = F.get(parts, 1)
    bp = F.when(bp_text.rlike(r"^[0-9]+\z"), bp_text.try_cast("bigint"))
    return {
        "CHR": F.when(four, F.get(parts, 0)),
        "BP": F.when(four, bp),
        "REF": F.when(four, F.get(parts, 2)),
        "ALT": F.when(four, F.get(parts, 3)),
    }


def valid_variant(variant: Column) -> Column:
    return variant.rlike(VALID_VARIANT_PATTERN)


def chromosome_of(variant: Column) -> Column:
    """Text before the first ``_`` of the key (the whole key when there is none)."""
    return F.substring_index(variant, "_", 1)
