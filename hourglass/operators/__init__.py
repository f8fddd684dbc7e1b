"""The monthly process as DataFrame transformations: prepare, audit, reports and checks."""
