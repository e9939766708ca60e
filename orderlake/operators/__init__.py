"""DataFrame -> DataFrame operators: cleaning, joins, audits, analytics, sketches."""
