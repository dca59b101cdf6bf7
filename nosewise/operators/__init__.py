"""Table jobs: extraction, cleaning, joins, matching, features, warehouse and analyses."""
