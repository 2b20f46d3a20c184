"""Writers: partitioned Parquet layers, versioned catalog snapshots, topic files and JDBC tables and Kafka topics."""
