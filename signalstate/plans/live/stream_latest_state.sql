SELECT * EXCLUDE (log_name) FROM arrival_states WHERE log_name = 'signal_events'
