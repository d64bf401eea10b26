-- uses: matched_ledger
SELECT CAST(count(*) AS BIGINT) AS total_records FROM matched_ledger
