"""Raw deliveries and the server-partitioned store."""
