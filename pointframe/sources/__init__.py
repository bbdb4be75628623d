"""Sources and sinks: Parquet-backed databases, line protocol files, columnar files and remote stores."""
