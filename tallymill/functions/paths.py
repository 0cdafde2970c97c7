"""Column expressions for slash-separated relative paths. The root path is the empty string."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def join_path(parent: Column, child: Column) -> Column:
    """Join two paths, either of which may be empty."""
    return F.when((parent == "") | (child == ""), F.concat(parent, child)).otherwise(
        F.concat(F.rtrim(parent, F.lit("/")), F.lit("/"), child)
    )


def base_name(path: Column) -> Column:
    """Return the last component of a path."""
    return F.substring_index(path, "/", -1)


def parent_path(path: Column) -> Column:
    """Return a path without its last component."""
    return F.left(path, F.length(path) - F.length(base_name(path)) - 1)


def path_depth(path: Column) -> Column:
    """Count the components in a path."""
    return F.when(path == "", 0).otherwise(F.size(F.split(path, "/")))


def path_and_ancestors(path: Column) -> Column:
    """Return all ancestors of ``path``, starting at the root, followed by ``path`` itself."""
    return F.transform(
        F.sequence(F.lit(0), path_depth(path)),
        lambda depth: F.call_function("substring_index", path, F.lit("/"), depth),
    )
