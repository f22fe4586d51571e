-- Weighted 5th and 95th percentiles of delivered heat per unit per fuel, against fixed bounds.
WITH raw AS (SELECT nullif(upper(trim(energy_source_code)), '') AS esc,
                    fuel_mmbtu_per_unit AS x, fuel_received_units AS w FROM fuel_deliveries),
groups AS (SELECT DISTINCT esc FROM raw),
d AS (SELECT esc, x, sum(w) AS w FROM raw
      WHERE x IS NOT NULL AND w IS NOT NULL AND isfinite(x) AND isfinite(w) GROUP BY ALL),
p AS (SELECT *, (sum(w) OVER (PARTITION BY esc ORDER BY x ROWS UNBOUNDED PRECEDING) - w / 2)
                / sum(w) OVER (PARTITION BY esc) AS pt FROM d),
qs AS (SELECT unnest([0.05, 0.95]) AS q),
gq AS (SELECT * FROM groups, qs),
ends AS (SELECT esc, arg_min(x, pt) AS first_x, arg_max(x, pt) AS last_x, min(pt) AS pmin,
                max(pt) AS pmax
         FROM p GROUP BY ALL),
lo AS (SELECT a.esc, b.q, arg_max(a.x, a.pt) AS x_lo, max(a.pt) AS pt_lo
       FROM p a JOIN qs b ON a.pt <= b.q GROUP BY ALL),
hi AS (SELECT a.esc, b.q, arg_min(a.x, a.pt) AS x_hi, min(a.pt) AS pt_hi
       FROM p a JOIN qs b ON a.pt >= b.q GROUP BY ALL),
wq AS (
SELECT gq.esc, gq.q,
       CASE WHEN e.pmin IS NULL THEN NULL
            WHEN gq.q <= e.pmin THEN e.first_x
            WHEN gq.q >= e.pmax THEN e.last_x
            WHEN hi.pt_hi = lo.pt_lo THEN lo.x_lo
            ELSE lo.x_lo + (hi.x_hi - lo.x_lo) * (gq.q - lo.pt_lo) / (hi.pt_hi - lo.pt_lo) END AS value
FROM gq
LEFT JOIN ends e ON gq.esc IS NOT DISTINCT FROM e.esc
LEFT JOIN lo ON gq.esc IS NOT DISTINCT FROM lo.esc AND gq.q = lo.q
LEFT JOIN hi ON gq.esc IS NOT DISTINCT FROM hi.esc AND gq.q = hi.q),
bounds AS (SELECT * FROM (VALUES ('BIT', 20.0, 29.0), ('SUB', 15.0, 20.0), ('NG', 0.95, 1.15), ('DFO', 5.5, 6.2))
           t(energy_source_code, lo, hi)),
w2 AS (SELECT esc, max(CASE WHEN q = 0.05 THEN value END) AS low_value,
              max(CASE WHEN q = 0.95 THEN value END) AS high_value FROM wq GROUP BY esc)
SELECT bounds.energy_source_code, w2.low_value, w2.high_value,
       CASE WHEN w2.low_value IS NOT NULL AND w2.high_value IS NOT NULL
            THEN w2.low_value >= bounds.lo AND w2.high_value <= bounds.hi END AS ok
FROM bounds LEFT JOIN w2 ON w2.esc = bounds.energy_source_code
