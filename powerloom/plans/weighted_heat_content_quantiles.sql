-- Quantity-weighted quantiles of delivered heat per unit, per fuel and year (equal values merged).
WITH raw AS (SELECT nullif(upper(trim(energy_source_code)), '') AS esc, CAST(year(report_date) AS INT) AS report_year,
                    fuel_mmbtu_per_unit AS x, fuel_received_units AS w FROM fuel_deliveries),
groups AS (SELECT DISTINCT esc, report_year FROM raw),
d AS (SELECT esc, report_year, x, sum(w) AS w FROM raw
      WHERE x IS NOT NULL AND w IS NOT NULL AND isfinite(x) AND isfinite(w) GROUP BY ALL),
p AS (SELECT *, (sum(w) OVER (PARTITION BY esc, report_year ORDER BY x ROWS UNBOUNDED PRECEDING) - w / 2)
                / sum(w) OVER (PARTITION BY esc, report_year) AS pt FROM d),
qs AS (SELECT unnest([0.05, 0.5, 0.95]) AS q),
gq AS (SELECT * FROM groups, qs),
ends AS (SELECT esc, report_year, arg_min(x, pt) AS first_x, arg_max(x, pt) AS last_x, min(pt) AS pmin,
                max(pt) AS pmax
         FROM p GROUP BY ALL),
lo AS (SELECT a.esc, a.report_year, b.q, arg_max(a.x, a.pt) AS x_lo, max(a.pt) AS pt_lo
       FROM p a JOIN qs b ON a.pt <= b.q GROUP BY ALL),
hi AS (SELECT a.esc, a.report_year, b.q, arg_min(a.x, a.pt) AS x_hi, min(a.pt) AS pt_hi
       FROM p a JOIN qs b ON a.pt >= b.q GROUP BY ALL)
SELECT gq.esc AS energy_source_code, gq.report_year, gq.q,
       CASE WHEN e.pmin IS NULL THEN NULL
            WHEN gq.q <= e.pmin THEN e.first_x
            WHEN gq.q >= e.pmax THEN e.last_x
            WHEN hi.pt_hi = lo.pt_lo THEN lo.x_lo
            ELSE lo.x_lo + (hi.x_hi - lo.x_lo) * (gq.q - lo.pt_lo) / (hi.pt_hi - lo.pt_lo) END AS value
FROM gq
LEFT JOIN ends e ON gq.esc IS NOT DISTINCT FROM e.esc AND gq.report_year = e.report_year
LEFT JOIN lo ON gq.esc IS NOT DISTINCT FROM lo.esc AND gq.report_year = lo.report_year AND gq.q = lo.q
LEFT JOIN hi ON gq.esc IS NOT DISTINCT FROM hi.esc AND gq.report_year = hi.report_year AND gq.q = hi.q
