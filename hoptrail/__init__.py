"""Message-trace analytics on Spark: delivery tracking, latency and duplicate consumption."""
