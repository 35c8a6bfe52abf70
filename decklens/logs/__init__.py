"""Raw log lines and file listings: cleaning, parsing, profiling and change detection."""
