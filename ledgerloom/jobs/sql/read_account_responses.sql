SELECT * FROM listed_accounts
