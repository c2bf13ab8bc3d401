"""The star schema: staging models, dimensions, facts and reports over the flat base table."""
