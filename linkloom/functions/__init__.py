"""Column-level helpers shared by the operators (all JVM-side expressions)."""

from linkloom.functions.text import (
    clean_label,
    clean_op,
    host_of_key,
    strip_ws,
    url_key,
)

__all__ = ["clean_label", "clean_op", "host_of_key", "strip_ws", "url_key"]
