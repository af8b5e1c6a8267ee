"""Text rules: padding, carriage returns, key matching and code decoding.

All rules are built-in Spark expressions, so they stay inside whole-stage codegen.
``trim``, ``ltrim`` and ``rtrim`` remove the space character only; tabs, CR and LF
are kept, which is exactly the padding rule the feeds use.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

CR = "\r"
LF = "\n"
NOT_AVAILABLE = "N/A"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def match_key(c: Column | str) -> Column:
    """The form in which text keys are compared: case and trailing spaces ignored.

    Joins, groupings and membership tests on text keys use this form, while the
    original value is what gets output.
    """
    return F.upper(F.rtrim(col_of(c)))


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing spaces (not tabs, CR or inner spaces)."""
    return F.trim(col_of(c))


def remove_all(c: Column | str, text: str) -> Column:
    """Remove every literal occurrence of ``text``."""
    return F.replace(col_of(c), F.lit(text), F.lit(""))


def strip_carriage_returns(c: Column | str) -> Column:
    """Trim spaces first, then remove every CR, so a space just before a CR survives."""
    return remove_all(trim_spaces(c), CR)


def normalise_code(c: Column | str) -> Column:
    """Trim, drop CRs, drop the spaces a CR was hiding, upper-case: ``'de \\r'`` -> ``'DE'``."""
    return F.upper(F.rtrim(strip_carriage_returns(c)))


def decode(
    code: Column, mapping: Mapping[str, str], default: str | None = NOT_AVAILABLE
) -> Column:
    """Map an already normalised code to a label; anything else gives ``default``."""
    expr = None
    for raw, label in mapping.items():
        cond = code == F.lit(raw)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def decode_codes(
    c: Column | str, mapping: Mapping[str, str], default: str | None = NOT_AVAILABLE
) -> Column:
    """Trim and upper-case a one-letter code, then decode it (marital status, gender, line)."""
    return decode(F.upper(trim_spaces(c)), mapping, default)


def decode_synonyms(
    c: Column | str,
    spellings: Mapping[str, Iterable[str]],
    default: str | None = NOT_AVAILABLE,
) -> Column:
    """Normalise a value (trim, drop CR, upper-case) and map any of several spellings to a label."""
    norm = normalise_code(c)
    expr = None
    for label, words in spellings.items():
        cond = norm.isin(list(words))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def standardize_country(
    c: Column | str,
    spellings: Mapping[str, Iterable[str]],
    blank: str = NOT_AVAILABLE,
    unmatched: str | None = None,
) -> Column:
    """Map country codes to names; blank or NULL gives ``blank``.

    Any other value gives ``unmatched``, which is NULL by default: the rule has no
    catch-all, so full names such as 'Germany' also come out NULL. Pass
    ``unmatched='keep'`` to keep the original text instead.
    """
    raw = col_of(c)
    norm = normalise_code(raw)
    expr = None
    for label, words in spellings.items():
        cond = norm.isin(list(words))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    blank_cond = (norm == F.lit("")) | raw.isNull()
    expr = F.when(blank_cond, F.lit(blank)) if expr is None else expr.when(blank_cond, F.lit(blank))
    fallback = raw if unmatched == "keep" else F.lit(unmatched).cast("string")
    return expr.otherwise(fallback)


def split_composite_key(c: Column | str, prefix_len: int = 5, rest_from: int = 7) -> tuple[Column, Column]:
    """Split ``'CO-RF-FR-R92B-58'`` into the category id ``'CO_RF'`` and the key ``'FR-R92B-58'``.

    The first ``prefix_len`` characters, with '-' turned into '_', form the category
    id; the characters from position ``rest_from`` (1-based) to the end form the key.
    """
    k = col_of(c)
    category = F.replace(F.substring(k, 1, prefix_len), F.lit("-"), F.lit("_"))
    rest = F.substr(k, F.lit(rest_from))
    return category, rest


def strip_key_prefix(c: Column | str, marker: str = "NAS", drop: int = 3) -> Column:
    """If the id contains ``marker`` anywhere (any case), drop its first ``drop`` characters."""
    k = col_of(c)
    return F.when(k.ilike(f"%{marker}%"), F.substr(k, F.lit(drop + 1))).otherwise(k)


def strip_key_separators(c: Column | str, chars: str = "-") -> Column:
    """Remove every separator character so ERP ids match CRM keys."""
    out = col_of(c)
    for ch in chars:
        out = remove_all(out, ch)
    return out


def has_padding(c: Column | str) -> Column:
    """True when the value differs from itself with surrounding spaces removed (NULL never)."""
    v = col_of(c)
    return v.isNotNull() & (v != F.trim(v))


def line_break_label(c: Column | str) -> Column:
    """'Has CR' when the text holds a carriage return, else 'Has LF' for a line feed, else 'Clean'."""
    v = col_of(c)
    return (
        F.when(F.contains(v, F.lit(CR)), F.lit("Has CR"))
        .when(F.contains(v, F.lit(LF)), F.lit("Has LF"))
        .otherwise(F.lit("Clean"))
    )
