"""Sources and sinks: the raw log, report files and named tables."""
from sessionflow.sources.tables import fresh_path, load_table, session_settings, shared_dir, small_tasks

__all__ = [
    "fresh_path",
    "load_table",
    "session_settings",
    "shared_dir",
    "small_tasks",
]
