"""Choosing one tag per snapshot from the labels the source attached to it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time tags look like 20221027-120131: fifteen characters. Only the length is checked.
TAG_LENGTH = 15


def canonical_tag(tags: str | Column = "tags", tag_length: int = TAG_LENGTH) -> Column:
    """The greatest non-null element of exactly ``tag_length`` characters, else NULL.

    Comparison is plain text order, so a fifteen-character label such as ``manual-snapshot``
    qualifies and beats any time tag. An empty or NULL list gives NULL.
    """
    candidates = F.filter(tags, lambda t: t.isNotNull() & (F.length(t) == tag_length))
    return F.array_max(candidates)
