"""Weekly batch ids taken from landed file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A path part that looks like it names a week.
WEEK_HINT = r"[0-9]{4}[-_]?[wW]"
# A part without such a hint (only its digits are looked at closely), and what may follow the week in a part that has one.
_PLAIN = r"[^/0-9]*+(?:[0-9](?![0-9]{3}[-_]?[wW])[^/0-9]*+)*+"
_END = r"(?:\.[a-zA-Z0-9]+)?(?=/|\z)"
# The whole path: plain parts, one that names a week (groups: year, week without
# its leading zero), then plain parts and parts that name the same week again.
_PATH = (
    rf"\A(?:{_PLAIN}/)*+([0-9]{{4}})[-_]?[wW](?=[0-9]{{1,2}}(?![0-9]))0?([0-9]{{1,2}}){_END}"
    rf"(?:/(?:{_PLAIN}|\1[-_]?[wW](?=[0-9]{{1,2}}(?![0-9]))0?\2{_END})(?=/|\z))*+\z"
)


def batch_id_from_path(path: Column) -> Column:
    """``YYYY-WNN`` named by the path, or null when it is missing, malformed or ambiguous.

    Every '/'-separated part containing a week hint must have the full week
    shape, otherwise the path has no batch. All such parts must name the same
    week: the same year and the same week number, so 2025_w7 and 2025-W07
    agree. The pattern runs once for a path; its result is held by a lambda's
    variable, since Spark would otherwise search anew at each use of it.
    """
    # The path itself, if the pattern doesn't match; no path that matches begins with a line break.
    found = F.regexp_replace(path, _PATH, "\n$1-W0$2")

    def label(text: Column) -> Column:
        return F.when(text != path, F.concat(F.substring(text, 2, 6), F.right(text, F.lit(2))))

    return F.get(F.transform(F.array(found), label), F.lit(0))
