-- The records that a load takes: those of loadable documents in complete batches.
-- depends_on: fit_records
SELECT * FROM fit_records WHERE scanned
