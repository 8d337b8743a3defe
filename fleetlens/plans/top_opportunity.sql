SELECT segment, base_size, cagr_pct, adoption_pct, CAST(printf('%.2f', base_size * pow(1.0 + cagr_pct / 100.0, 5.0) * (adoption_pct / 100.0)) AS DOUBLE) AS addressable_market
FROM segments
WHERE round_even((fit_score * 0.5 + adoption_pct / 10.0 * 0.3 + cagr_pct / 10.0 * 0.2) * 100.0, 0) / 100.0 IS NOT NULL
ORDER BY round_even((fit_score * 0.5 + adoption_pct / 10.0 * 0.3 + cagr_pct / 10.0 * 0.2) * 100.0, 0) / 100.0 DESC, segment
LIMIT 1
