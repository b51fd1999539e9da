"""Jobs and reports: named, runnable plans over a folder of stored tables."""
