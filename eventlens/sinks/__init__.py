"""Writers: tables, routed outputs, text, shards, console, JDBC and per-partition callbacks."""
