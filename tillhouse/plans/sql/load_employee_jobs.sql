-- The links between employees and jobs after loading the rosters into an empty warehouse.
-- depends_on: accepted_records
SELECT document_id AS employee_id, scalars['guid'] AS job_id, scalars['externalId'] AS external_id
FROM accepted_records WHERE entity = 'job'
