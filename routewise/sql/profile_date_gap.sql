WITH g AS (SELECT (sd - od)::BIGINT AS gap FROM ({raw_dates}) WHERE od IS NOT NULL AND sd IS NOT NULL)
SELECT count(*)::BIGINT AS n, avg(gap) AS mean, CASE WHEN count(*) >= 2 THEN stddev_samp(gap) END AS std,
       min(gap)::BIGINT AS gap_min, quantile_cont(gap, 0.25) AS p25, quantile_cont(gap, 0.5) AS p50,
       quantile_cont(gap, 0.75) AS p75, max(gap)::BIGINT AS gap_max
FROM g
