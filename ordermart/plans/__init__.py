"""How the jobs are put together and stored: the lazy mart frames, the
versioned table store and refresh, incremental loads and exports."""
