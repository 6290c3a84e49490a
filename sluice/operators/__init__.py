"""Lazy DataFrame operators: cleaning, enrichment, aggregation, quality checks,
table mutations, change-data capture and nested-record handling."""
