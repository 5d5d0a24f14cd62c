"""Ready-made jobs over a folder of tables.

Each function takes the session and the folder holding the tables
(``messages``, ``stored_events``, ``window_snapshots``, ``checkpoint_offsets``,
``event_types``, one Parquet file or folder each) and returns a DataFrame.
"""
