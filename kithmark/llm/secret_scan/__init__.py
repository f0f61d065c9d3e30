"""Secret detection based on known formats and token randomness tests. Uses only native Spark expressions."""

from kithmark.llm.secret_scan.scanning import (
    FORMATS,
    RANDOM_KIND,
    calibrate,
    find_secrets,
    redact_secrets,
)

__all__ = ["FORMATS", "RANDOM_KIND", "calibrate", "find_secrets", "redact_secrets"]
