"""User profiles ingested as JSON strings, then stored and queried as VARIANT."""
