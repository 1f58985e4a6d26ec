"""Label each group of near duplicates with its minimum ID.

Rows with identical content, such as a fingerprint, form a single node. Each node key is prefixed with the node's
minimum ID, so the group ID can be decoded from a connected component's minimum key without an extra join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    lit,
    lpad,
    substr,
    substring,
    unhex,
    when,
)

from waytally.operators.components import connected_components

_SIGN_BIT = -(1 << 63)


def node_key(min_id: Column, content: Column) -> Column:
    """Build a binary key from an order-preserving encoding of `min_id` (nulls last), followed by `content`."""
    hex_id = lpad(F.hex(min_id.cast("long").bitwiseXOR(_SIGN_BIT)), 18, "0")
    return concat(unhex(coalesce(hex_id, lit("F" * 18))), content)


def node_key_content(node: Column) -> Column:
    """Extract the content bytes from a node key."""
    return substr(node, lit(10))


def assign_components(edges: DataFrame) -> DataFrame:
    """Return the `content` and `component_id` (minimum reachable ID) of each node key in `edges` (`a`, `b`).

    `is_root` is true for exactly one node per component, even if several nodes share the minimum ID.
    """
    hex_id = F.hex(substring("component", 1, 9))
    min_id = when(
        hex_id.startswith("00"),
        conv(hex_id, 16, -10).cast("long").bitwiseXOR(_SIGN_BIT),
    )
    nodes = connected_components(edges)
    is_root = (col("node") == col("component")).alias("is_root")
    return nodes.select(
        node_key_content(col("node")).alias("content"),
        min_id.alias("component_id"),
        is_root,
    )
