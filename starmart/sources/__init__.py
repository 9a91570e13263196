"""Sources: landed Parquet tables and raw JSON log and catalogue files."""

from starmart.sources.tables import read_table, staged_events_view, staged_songs_view

__all__ = ["read_table", "staged_events_view", "staged_songs_view"]
