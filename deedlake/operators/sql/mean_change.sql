(round_even(sum((variation_pct * 100)::BIGINT) / count(variation_pct), 0) / 100)::DECIMAL(18, 2)
