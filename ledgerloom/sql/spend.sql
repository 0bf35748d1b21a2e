-- Owned, posted money out.
SELECT * FROM owned WHERE amount > 0 AND NOT pending
