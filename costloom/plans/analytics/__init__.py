"""Analytics on tenant spend, product costs and restock cadence."""
