"""Writers: Parquet folders, catalog tables, month partitions and JDBC targets."""
