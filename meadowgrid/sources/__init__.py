"""Data sources: Parquet tables, ordered table replays, and topics."""
