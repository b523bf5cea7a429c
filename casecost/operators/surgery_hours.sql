SELECT admission_id, order_series, order_no, started_at, ended_at,
       (epoch_us(ended_at) - epoch_us(started_at)) / 3600000000.0 AS hours,
       round_even((epoch_us(ended_at) - epoch_us(started_at)) / 3600000000.0 * 100, 0) / 100 AS rounded_hours
FROM surgeries
