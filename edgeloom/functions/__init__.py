"""Column expressions used across the jobs; all run inside Spark's codegen."""

from edgeloom.functions.keys import (
    date_token,
    dataset_type_token,
    feed_date,
    feed_date_text,
    file_type_token,
    key_token,
    strict_date,
)
from edgeloom.functions.ids import (
    edge_type,
    household_shaped,
    link_custom_value,
    node_key,
    node_y_provider,
    node_y_type,
    packed_ids,
    present_pieces,
    split_pieces,
)

__all__ = [
    "date_token",
    "dataset_type_token",
    "edge_type",
    "feed_date",
    "feed_date_text",
    "file_type_token",
    "household_shaped",
    "key_token",
    "link_custom_value",
    "node_key",
    "node_y_provider",
    "node_y_type",
    "packed_ids",
    "present_pieces",
    "split_pieces",
    "strict_date",
]
