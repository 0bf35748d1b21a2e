SELECT * FROM ranked_merchants
