"""Structured Streaming jobs: landed report snapshots applied as they
arrive, and the daily events report kept current from the event stream."""
