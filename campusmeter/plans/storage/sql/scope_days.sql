-- Every pair of a reported day and a scope.
SELECT *, unnest(['computational', 'market', 'vault', 'all']) AS scope FROM {{report_days}}
