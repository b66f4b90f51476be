SELECT DISTINCT * FROM checkpoint_times WHERE cp_ticks IS NOT NULL
