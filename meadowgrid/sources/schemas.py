"""Explicit schemas for the experiment's tables. Schemas are never inferred from data."""

MESSAGE_ID = ["msg_partition", "msg_offset"]
# Sort key for topic arrival order.
MESSAGE_ORDER = ["logged_at", *MESSAGE_ID]

_ENVELOPE_SCHEMA = (
    "msg_partition bigint, msg_offset bigint, logged_at timestamp, msg_key string"
)
TEXT_MESSAGES_SCHEMA = f"{_ENVELOPE_SCHEMA}, msg_value string"
BINARY_MESSAGES_SCHEMA = f"{_ENVELOPE_SCHEMA}, msg_value binary"
# Count messages published by this library carry their window and kind alongside the payload. A 'closing'
# grid is final unless a 'correction' follows; a 'snapshot' or 'shutdown' grid describes an open window.
COUNT_MESSAGES_SCHEMA = f"{TEXT_MESSAGES_SCHEMA}, window_start bigint, kind string"
REJECTED_MESSAGES_SCHEMA = (
    "msg_partition bigint, msg_offset bigint, reason string, msg_value string"
)

LANDINGS_SCHEMA = (
    "landing_id bigint, bee_id string, ts bigint, x int, y int, received_at timestamp"
)
TRAVELLERS_SCHEMA = "id bigint, bee_id string, square_count bigint"
COMMITS_SCHEMA = "consumer_group string, msg_partition bigint, next_offset bigint, committed_at timestamp"
RUN_SETTINGS_SCHEMA = "setting_id bigint, grid_width int, grid_height int, window_seconds int, square_limit int"

# Maximum length of bee_id in the traveller table, in code points.
MAX_BEE_ID_LENGTH = 255

TABLE_SCHEMAS = {
    "landings": LANDINGS_SCHEMA,
    "landing_messages": TEXT_MESSAGES_SCHEMA,
    "traveller_messages": BINARY_MESSAGES_SCHEMA,
    "count_messages": TEXT_MESSAGES_SCHEMA,
    "visit_changelog": TEXT_MESSAGES_SCHEMA,
    "saved_travellers": TRAVELLERS_SCHEMA,
    "committed_offsets": COMMITS_SCHEMA,
    "run_settings": RUN_SETTINGS_SCHEMA,
}
