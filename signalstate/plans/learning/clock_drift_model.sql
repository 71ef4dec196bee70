SELECT did, n_points, n_kept, offset_ms, drift_ms_per_day FROM clocks
