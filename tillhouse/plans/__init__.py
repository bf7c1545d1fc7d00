"""The shop's models as DataFrame transformations: silver, staging, star schema and metrics."""
