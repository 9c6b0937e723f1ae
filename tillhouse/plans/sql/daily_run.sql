-- The sales summary after loading the outstanding days.
-- depends_on: summaries_after_load
SELECT * EXCLUDE (scope) FROM summaries_after_load WHERE scope = 'due'
