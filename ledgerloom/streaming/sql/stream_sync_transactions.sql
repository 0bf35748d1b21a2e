SELECT * FROM synced_ledger
