"""Expressions that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document from 0: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def text_crc32(text: Column) -> Column:
    """Unsigned CRC-32 of the UTF-8 bytes of a text; 0 for null and empty texts."""
    return F.crc32(F.coalesce(text, F.lit("")).cast("binary"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often and deep in ``body`` it stands."""
    return F.transform(F.array(value), body)[0]
