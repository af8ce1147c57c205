"""Text cleansing expressions: identifiers, hashes, blanks and numbers written as text."""

from __future__ import annotations

import re
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_DEVICE = "desconhecido"

# Text values that mean "no value" in the accident files.
BLANK_TOKENS = ["", "NA", "N/A", "(null)", "null"]


@lru_cache(maxsize=1)
def _accent_table() -> tuple[str, str]:
    """Precomposed characters whose canonical decomposition is one ASCII letter or
    digit followed only by combining marks, paired with that base character.

    Built from the Unicode database by rule, so ``translate`` with it equals
    "decompose (NFD) and drop the marks" for every such character.
    """
    src, dst = [], []
    for cp in range(0xC0, 0x10000):
        ch = chr(cp)
        dec = unicodedata.normalize("NFD", ch)
        if len(dec) < 2:
            continue
        base, marks = dec[0], dec[1:]
        if base.isascii() and base.isalnum() and all(unicodedata.combining(m) for m in marks):
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


def strip_accents(c: Column) -> Column:
    """Canonical decomposition with combining marks removed (Latin letters lose accents)."""
    src, dst = _accent_table()
    return F.regexp_replace(F.translate(c, src, dst), r"\p{M}+", "")


def normalise_id(c: Column) -> Column:
    """Accents dropped, every run outside [A-Za-z0-9] becomes '-', '-' trimmed; case kept."""
    dashed = F.regexp_replace(strip_accents(c), r"[^A-Za-z0-9]+", "-")
    return F.regexp_replace(dashed, r"^-+|-+$", "")


def normalise_device(c: Column) -> Column:
    """Canonical camera key: ``normalise_id`` lower-cased; empty becomes 'desconhecido'.

    Null stays null so callers can tell a missing id from an unreadable one. Keys that are canonical already, as most
    are, skip the cleansing.
    """
    n = F.lower(normalise_id(c))
    return F.when(c.isNull() | c.rlike(r"\A[a-z0-9]+(-[a-z0-9]+)*\z"), c).when(n == "", F.lit(UNKNOWN_DEVICE)).otherwise(n)


def driver_hash(code: Column) -> Column:
    """Hex SHA-256 of the UTF-8 bytes of the lower-cased normalised driver code."""
    return F.sha2(F.lower(normalise_id(code)), 256)


def is_blank(c: Column) -> Column:
    """Null, or trimmed text in the blank tokens."""
    return c.isNull() | F.trim(c).isin(BLANK_TOKENS)


def clean_text(c: Column) -> Column:
    """Trimmed text, blank tokens become null."""
    return F.when(is_blank(c), F.lit(None)).otherwise(F.trim(c))


def decimal_text(c: Column, precision: int, scale: int) -> Column:
    """A number written with a decimal comma; when both '.' and ',' appear the dot is a
    thousands mark. Blank gives null; unreadable text gives null."""
    t = F.trim(c)
    plain = F.when(t.contains(".") & t.contains(","), F.regexp_replace(t, r"\.", "")).otherwise(t)
    plain = F.regexp_replace(plain, ",", ".")
    num = plain.try_cast(f"decimal(38,{max(scale, 10)})")
    return F.when(is_blank(c), F.lit(None)).otherwise(F.round(num, scale).try_cast(f"decimal({precision},{scale})"))


def int_text(c: Column) -> Column:
    """Count written as text: blank or unreadable gives 0, fractions truncate toward zero."""
    t = F.regexp_replace(F.trim(c), ",", ".")
    d = t.try_cast("double")
    return F.when(is_blank(c) | d.isNull(), F.lit(0)).otherwise(d.try_cast("int")).cast("int")


def road_number(c: Column) -> Column:
    """Federal road number: digits only, leading zeros removed, all zeros give '0'; blank null."""
    digits = F.regexp_replace(F.coalesce(c, F.lit("")), r"[^0-9]", "")
    stripped = F.regexp_replace(digits, r"^0+", "")
    return (
        F.when(is_blank(c) | (digits == ""), F.lit(None))
        .when(stripped == "", F.lit("0"))
        .otherwise(stripped)
    )


def python_normalise_id(value: str) -> str:
    """Plain-Python twin of ``normalise_id`` for small helpers and tests."""
    bare = "".join(ch for ch in unicodedata.normalize("NFD", value) if not unicodedata.combining(ch))
    return re.sub(r"[^A-Za-z0-9]+", "-", bare.strip()).strip("-")

