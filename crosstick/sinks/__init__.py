"""Output sinks: partitioned history, keyed tables, micro-batch files, the broker and a key-value store."""
