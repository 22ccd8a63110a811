"""The listing pipeline: statistics, silver, star schema, checks, reports."""
