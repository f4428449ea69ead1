"""Sources and sinks: Parquet datasets under a root, dataset inventories and SQLite snapshots."""
