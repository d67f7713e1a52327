"""Helpers for resolving column name collisions and keeping wide projections fast."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def make_unique_names(
    names: Iterable[str], reserved: Iterable[str], preserved: Iterable[str] = ()
) -> list[str]:
    """Return names that do not collide with each other or with ``reserved``, ignoring case.

    The first occurrence of each ``preserved`` name is left unchanged. Any other name is suffixed
    with underscores until it is unique; an empty name always counts as a collision.
    """
    unseen = set(preserved)
    used_names = {"", *(name.lower() for name in (*reserved, *unseen))}
    unique_names = []
    for name in names:
        if name in unseen:
            unseen.remove(name)
        else:
            while name.lower() in used_names:
                name += "_"
            used_names.add(name.lower())
        unique_names.append(name)
    return unique_names


def without_whole_stage_codegen(column: Column) -> Column:
    """Wrap a column in an identity transform to disable whole-stage codegen for its projection.

    Whole-stage codegen would fuse the parsing of many fields into one Java method too large to
    JIT-compile, which runs ten times slower. A lambda makes Spark emit many short methods instead.
    """
    return F.transform(F.array(column), lambda x: x)[0]
