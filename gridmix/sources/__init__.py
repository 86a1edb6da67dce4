"""Request planning, downloading, validation and decoding for raw source data."""
