SELECT row_number() OVER (ORDER BY count_ev DESC, make NULLS LAST)::INTEGER AS rank, *
FROM (SELECT make, count(make) AS count_ev FROM vehicles GROUP BY ALL)
QUALIFY rank <= 3
