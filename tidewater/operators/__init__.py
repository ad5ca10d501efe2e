"""DataFrame operators: decoding, windows, keep-latest, lateness, schema, conformance."""
