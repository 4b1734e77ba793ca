"""Column-level building blocks: time buckets, text keys, JSON and labels."""
