"""DataFrame operators: actions, candidates, histories, joins, backfills, features, checks."""
