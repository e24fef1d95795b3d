-- The risk signal table with plain UTC timestamps.
SELECT * REPLACE (window_start::TIMESTAMP AS window_start, window_end::TIMESTAMP AS window_end,
                  computed_at::TIMESTAMP AS computed_at)
FROM risk_signals
