-- uses: pooled_extractions
SELECT * EXCLUDE (pool) FROM pooled_extractions WHERE pool = 'all'
