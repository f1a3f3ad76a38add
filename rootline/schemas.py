"""Schemas of the library's input logs.

In every log, rows with the same offset (``seq`` or ``record_offset``) are duplicate deliveries of one
record, and offsets may have gaps.
"""

EDGE_LOG = "seq BIGINT, child_id STRING, parent_id STRING, sent_at TIMESTAMP"
SOURCE_RECORDS = (
    "record_offset BIGINT, record_key BINARY, record_value BINARY, sent_at TIMESTAMP"
)
PARTITIONED_RECORDS = f"{SOURCE_RECORDS}, partition_id INT"
STOCK_UPDATES = "update_id BIGINT, node_id STRING, quantity BIGINT, booked_at TIMESTAMP"
EDGE_LINES = "line_no BIGINT, line STRING"

MOVES = "seq BIGINT, child_id STRING, old_parent_id STRING, new_parent_id STRING"
CHILD_DELTAS = "seq BIGINT, parent_id STRING, child_id STRING, is_add BOOLEAN"
CHILD_SET_LOG = "seq BIGINT, parent_id STRING, children ARRAY<STRING>"
LINEAGE_LOG = "seq BIGINT, id STRING, parents ARRAY<STRING>"
TOPIC_RECORDS = (
    "record_offset BIGINT, topic STRING, record_key BINARY, record_value BINARY"
)

LINEAGE = "id STRING, parents ARRAY<STRING>"

# Sentinel ``seq`` for derived rows that do not correspond to a single log record.
NO_SEQ = -1
