SELECT company, automation_type, target_market, price_usd_k, ai_integrated, works_alongside_humans
FROM competitors
