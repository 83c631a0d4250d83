"""Expressions over destination entry names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from urlferry.functions._col import ColumnOrName, to_col

# Suffix a Hadoop shell copy leaves on a file it has not finished.
COPYING_SUFFIX = "._COPYING_"
# Marker of a hidden temporary name: ``.<final>.tmp-<token>``.
TMP_INFIX = ".tmp-"
# Job-completion marker written by Hadoop output committers.
SUCCESS_MARKER = "_SUCCESS"


def is_temp_name(name: ColumnOrName) -> Column:
    """A temporary leftover: ends with '._COPYING_', or starts with '.' and
    holds '.tmp-'."""
    n = to_col(name)
    return n.endswith(COPYING_SUFFIX) | (n.startswith(".") & n.contains(TMP_INFIX))


def temp_final_name(name: ColumnOrName) -> Column:
    """The final name a temporary file was written for: '._COPYING_' removed,
    or the leading '.' and everything from the last '.tmp-' removed."""
    n = to_col(name)
    copying = F.substring(n, F.lit(1), F.length(n) - len(COPYING_SUFFIX))
    # Position of the last '.tmp-': reverse the string and find the reversed infix.
    rev_pos = F.locate(TMP_INFIX[::-1], F.reverse(n))
    last_tmp = F.length(n) - rev_pos - len(TMP_INFIX) + 2
    hidden = F.substring(n, F.lit(2), last_tmp - 2)
    return F.when(n.endswith(COPYING_SUFFIX), copying).when(
        n.startswith(".") & n.contains(TMP_INFIX), hidden
    )
