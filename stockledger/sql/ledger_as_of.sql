-- uses: statement_ledger
SELECT * FROM statement_ledger
