"""Writers that are safe to replay: archive, tables with saved schemas, quarantine."""
