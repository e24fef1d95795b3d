-- The covariance matrix is inverted by its cofactors.
WITH features AS (
    SELECT *, ln(trade_count) AS x, ln(volume) AS y, ln(1 + price_range_bps) AS z FROM (${window_summaries})
),
fitted AS (
    SELECT symbol, window_start, trade_count,
           x - avg(x) OVER s AS dx, y - avg(y) OVER s AS dy, z - avg(z) OVER s AS dz,
           var_samp(x) OVER s + 0.001 AS xx, var_samp(y) OVER s + 0.001 AS yy, var_samp(z) OVER s + 0.001 AS zz,
           covar_samp(x, y) OVER s AS xy, covar_samp(x, z) OVER s AS xz, covar_samp(y, z) OVER s AS yz
    FROM features
    WINDOW s AS (PARTITION BY symbol)
    QUALIFY count(*) OVER s >= 10
)
SELECT symbol, window_start, trade_count,
       sqrt((dx * dx * (yy * zz - yz * yz) + dy * dy * (xx * zz - xz * xz) + dz * dz * (xx * yy - xy * xy)
             + 2 * dx * dy * (xz * yz - xy * zz) + 2 * dx * dz * (xy * yz - xz * yy)
             + 2 * dy * dz * (xy * xz - xx * yz))
            / (xx * yy * zz + 2 * xy * yz * xz - xx * yz * yz - yy * xz * xz - zz * xy * xy)) AS anomaly_score,
       anomaly_score > 3 AS is_anomalous
FROM fitted
